"""Archive jobs: preview, scan, validate, load, deduplicate, merge.

The archive is the largest table.  Every job reads it with a declared
schema and narrows it before the first shuffle; merges into the readings
table are anti-joins on (location_id, captured_at_utc), so a rerun adds
nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast import schemas
from smogcast.functions.parse import is_valid_instant, parse_decimal, parse_instant
from smogcast.functions.timeutil import hour_floor
from smogcast.operators.readings import (
    archive_pm25_candidates, hourly_mean, keep_smallest_sensor, parse_archive)
from smogcast.operators.tasks import bounded_tasks
from smogcast.plans import sqlparts as _q
from smogcast.session import fresh_dir
from smogcast.sources import tables
from smogcast.sources.archive import land_files, path_month, path_year, read_archive_csv, typed_archive
from smogcast.operators import merge as M

ARCHIVE_COLUMNS = [f.name for f in schemas.ARCHIVE_RECORDS.fields]

#: Schema of the raw tables.
RAW_SCHEMA = "smogcast_raw"

#: Default load time stamped on raw-table rows.
DEFAULT_LOAD_TIME = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)


def archive_day_preview(spark: SparkSession, tables_dir: str, location_id: int = 1203577,
                        day: str = "20251103", n: int = 5) -> DataFrame:
    """First ``n`` lines of one station-day file by instant (invalid times last)."""
    suffix = f"location-{location_id}-{day}.csv.gz"
    day_file = tables.read_table(spark, tables_dir, "archive_records",
                                 (F.col("location_id") == F.lit(location_id)) & F.col("source_file").endswith(suffix))
    ts = parse_instant("datetime")
    return day_file.orderBy(ts.isNull(), ts, "sensors_id", "parameter", "value").limit(n)


def parameter_station_scan(spark: SparkSession, tables_dir: str, parameter: str = "pm25",
                           location_id: int | None = None) -> DataFrame:
    """Every archive line of one parameter (exact match), optionally of one station."""
    a = tables.archive_records(spark, tables_dir, parameter=parameter)
    cond = F.col("parameter") == F.lit(parameter)
    if location_id is not None:
        cond = cond & (F.col("location_id") == F.lit(location_id))
    return a.where(cond)


def quarantine(archive: DataFrame) -> DataFrame:
    """Archive lines that fail validation, with the first failing check as ``reason``.

    'bad_datetime': not an ISO date-time; 'bad_value': no finite decimal;
    'repeat': the extra copies of a line repeated exactly in every column.
    """
    checked = archive.withColumn(
        "reason", F.when(~is_valid_instant("datetime"), F.lit("bad_datetime"))
        .when(parse_decimal("value").isNull(), F.lit("bad_value")))
    failed = checked.where(F.col("reason").isNotNull())
    passed = checked.where(F.col("reason").isNull()).drop("reason")
    dealt = bounded_tasks(passed, archive, "location_id", "sensors_id", "datetime", "parameter", "value")
    copies = dealt.groupBy(*ARCHIVE_COLUMNS).agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") > 1)
    repeats = copies.select(*ARCHIVE_COLUMNS, F.explode(F.sequence(F.lit(2), F.col("_c"))).alias("_i")).drop(
        "_i").withColumn("reason", F.lit("repeat"))
    return failed.unionByName(repeats)


def archive_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines to hold back from loading, with the reason."""
    return quarantine(tables.archive_records(spark, tables_dir))


def raw_rows(archive: DataFrame, load_time: dt.datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """Archive lines typed for the raw table (valid instants only), stamped with ``load_time``."""
    ts = parse_instant("datetime")
    return archive.where(ts.isNotNull()).select(
        "location_id", "sensors_id", "location", ts.alias("datetime"), "lat", "lon", "parameter", "units",
        "value", path_month().alias("month"), path_year().alias("year"),
        F.lit(load_time).cast("timestamp").alias("ingestion_datetime"))


def create_raw_table(spark: SparkSession, table: str, folder: str) -> None:
    """Create the raw table ``schema.table`` and its schema unless they exist; its files lie in ``folder``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.split('.')[0]}")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_TABLE.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{folder}'")


def load_raw(archive: DataFrame, table: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, quarantine_dir: str | None = None) -> None:
    """Append archive lines to the raw table named ``table``.

    Lines whose datetime is invalid go to ``quarantine_dir`` (when given)
    instead.  Appending the same input twice stores every line twice, as the
    source system does.
    """
    raw_rows(archive, load_time).write.mode("append").format("parquet").partitionBy("year", "month").saveAsTable(table)
    if quarantine_dir is not None:
        bad = archive.where(parse_instant("datetime").isNull()).withColumn("reason", F.lit("bad_datetime"))
        bad.write.mode("append").parquet(quarantine_dir)


def scan_raw(spark: SparkSession, table: str, parameter: str | None = "pm25", location_id: int | None = None,
             year: int | None = None, month: str | None = None) -> DataFrame:
    """Read one parameter (and optionally one station, year or month) from the raw table.

    Year and month are partition columns, so those filters prune folders;
    parameter and station filters are pushed into the Parquet scan.
    """
    df = spark.table(table)
    for column, wanted in (("year", year), ("month", month), ("parameter", parameter), ("location_id", location_id)):
        if wanted is not None:
            df = df.where(F.col(column) == F.lit(wanted))
    return df


def load_archive_table(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME, table: str | None = None) -> str:
    """Load the archive once into a raw table and return the table's name.

    ``table`` is a schema and table name.  Without it a new table is made, so
    that loads of different archives stay apart.
    """
    folder = fresh_dir(spark, "raw_archive_load")
    table = table or f"{RAW_SCHEMA}.archive_{folder.rsplit('/', 1)[1]}"
    create_raw_table(spark, table, f"{folder}/raw")
    load_raw(tables.archive_records(spark, tables_dir), table, load_time, f"{folder}/quarantine")
    return table


def raw_archive_load(spark: SparkSession, tables_dir: str, load_time: dt.datetime = DEFAULT_LOAD_TIME,
                     table: str | None = None) -> DataFrame:
    """Load every valid archive line into a raw table, partitioned by year and month, and return the table."""
    return spark.table(load_archive_table(spark, tables_dir, load_time, table)).select(*schemas.RAW_TABLE.names)


def raw_table_inventory(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """What the raw table holds per station, month and parameter after a load, asked by the table's name."""
    name = load_archive_table(spark, tables_dir, table=table)
    return spark.sql(f"""
        SELECT location_id, year, month, parameter, count(*) AS n_rows, count(DISTINCT sensors_id) AS n_sensors,
               min(datetime) AS first_datetime, max(datetime) AS last_datetime
        FROM {name} GROUP BY location_id, year, month, parameter""")


def archive_csv_scan(spark: SparkSession, tables_dir: str, location_id: int | None = None, year: int | None = None) -> DataFrame:
    """Land the archive's files gzipped in their folders and read them back as text, of one station or year if given."""
    root = fresh_dir(spark, "archive_csv_scan")
    land_files(tables.archive_files(spark, tables_dir), root)
    return read_archive_csv(spark, root, location_id, year)


def dedupe(archive: DataFrame) -> DataFrame:
    """One reading per (location_id, parameter, instant); smallest sensors_id then value, NULL last."""
    parsed = parse_archive(archive.select("location_id", "sensors_id", "parameter", "datetime", "value"))
    rows = (parsed.where(F.col("ts").isNotNull())
            .select("location_id", "parameter", "ts", "sensors_id", F.col("num").alias("value"))
            .withColumn("hour_utc", hour_floor("ts")))
    return keep_smallest_sensor(bounded_tasks(rows, archive, "location_id", "parameter", "hour_utc"), ["location_id", "parameter", "hour_utc", "ts"])


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive readings collapsed to one per station, parameter and instant."""
    d = dedupe(tables.archive_records(spark, tables_dir))
    return d.select("location_id", "parameter", "ts", "sensors_id", "value", "n_rows")


def hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean and count of every parameter at every station (deduplicated, no range filter)."""
    d = dedupe(tables.archive_records(spark, tables_dir))
    return hourly_mean(d, ["location_id", "parameter"], value="value", mean_name="mean", count_name="n")


def archive_backfill(spark: SparkSession, tables_dir: str, readings_dir: str | None = None,
                     archive_csv_root: str | None = None) -> DataFrame:
    """Merge the archive's PM2.5 rows into the readings table, adding only new station-times.

    The archive is the deployment's archive table, or, with
    ``archive_csv_root``, the landed CSV files read with an all-text
    schema.  ``readings_dir`` is the readings table; when not given, a
    fresh table seeded from the deployment's stored readings is made under
    the shared root.  Returns the inserted rows.  Lines with invalid
    datetimes are quarantined beside the table.  A second run inserts
    nothing.
    """
    run = fresh_dir(spark, "archive_backfill")
    if readings_dir is None:
        readings_dir = f"{run}/readings"
        M.seed_readings(tables.stored_readings(spark, tables_dir), readings_dir)
    if archive_csv_root is not None:
        archive = typed_archive(read_archive_csv(spark, archive_csv_root)).where(F.col("parameter") == "pm25")
    else:
        archive = tables.archive_records(spark, tables_dir, parameter="pm25")
    archive.where(parse_instant("datetime").isNull()).withColumn("reason", F.lit("bad_datetime")) \
        .write.mode("append").parquet(f"{run}/quarantine")
    candidates = archive_pm25_candidates(archive)
    inserted = M.insert_if_absent(spark, candidates, readings_dir, f"{run}/inserted")
    return inserted.select("location_id", "captured_at_utc", "pm25_value")


def unify(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Stored rows plus archive candidates for station-times not stored; the stored write wins."""
    st = stored.select("location_id", "captured_at_utc",
                       F.when(~F.isnan("pm25_value"), F.col("pm25_value")).alias("pm25_value"),
                       "raw_json", F.lit("stored").alias("origin"))
    cand = archive_pm25_candidates(archive)
    fresh = cand.join(stored.select("location_id", "captured_at_utc"), ["location_id", "captured_at_utc"], "left_anti")
    return st.unionByName(fresh.select("location_id", "captured_at_utc", "pm25_value",
                                       F.lit(None).cast("string").alias("raw_json"), F.lit("archive").alias("origin")))


def unified_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One PM2.5 history per station: stored rows plus archive rows not yet stored."""
    return unify(tables.stored_readings(spark, tables_dir), tables.archive_records(spark, tables_dir, parameter="pm25"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLS = "location_id, sensors_id, location, datetime, lat, lon, parameter, units, value, source_file"

#: Five earliest lines of station 1203577's file for 2025-11-03.
ARCHIVE_DAY_PREVIEW_SQL = f"""
SELECT {_COLS} FROM archive_records
WHERE location_id = 1203577 AND source_file LIKE '%location-1203577-20251103.csv.gz'
ORDER BY {_q.instant('datetime')} IS NULL, {_q.instant('datetime')}, sensors_id, parameter, value
LIMIT 5"""

#: Every PM2.5 archive line.
PARAMETER_STATION_SCAN_SQL = f"SELECT {_COLS} FROM archive_records WHERE parameter = 'pm25'"

#: Lines failing validation, with the first failing reason.
ARCHIVE_QUARANTINE_SQL = f"""
WITH c AS (
  SELECT {_COLS}, CASE WHEN {_q.instant('datetime')} IS NULL THEN 'bad_datetime'
                      WHEN {_q.decimal('value')} IS NULL THEN 'bad_value' END AS reason
  FROM archive_records)
SELECT {_COLS}, reason FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT {_COLS}, 'repeat' FROM (
  SELECT {_COLS}, row_number() OVER (PARTITION BY {_COLS}) AS k FROM c WHERE reason IS NULL) WHERE k > 1"""

#: Raw-table rows loaded at 2026-01-02 00:00 UTC.
RAW_ARCHIVE_LOAD_SQL = f"""
SELECT location_id, sensors_id, location, {_q.instant('datetime')} AS datetime, lat, lon, parameter, units, value,
  regexp_extract(source_file, 'month=(\\d+)', 1) AS month,
  CAST(regexp_extract(source_file, 'year=(\\d+)', 1) AS BIGINT) AS year,
  TIMESTAMPTZ '2026-01-02 00:00:00+00' AS ingestion_datetime
FROM archive_records WHERE {_q.instant('datetime')} IS NOT NULL"""

#: What the raw table holds per station, month and parameter.
RAW_TABLE_INVENTORY_SQL = f"""
SELECT location_id, year, month, parameter, count(*) AS n_rows, count(DISTINCT sensors_id) AS n_sensors,
  min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM ({RAW_ARCHIVE_LOAD_SQL}) GROUP BY ALL"""

_PARSED = f"""
p AS (SELECT location_id, sensors_id, parameter, {_q.instant('datetime')} AS ts, {_q.decimal('value')} AS v
      FROM archive_records),
d AS (SELECT location_id, parameter, ts, sensors_id, v,
        count(*) OVER (PARTITION BY location_id, parameter, ts) AS n_rows
      FROM p WHERE ts IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY location_id, parameter, ts ORDER BY sensors_id, v NULLS LAST) = 1)"""

#: One reading per station, parameter and instant.
DEDUPE_READINGS_SQL = "WITH " + _PARSED + "\nSELECT location_id, parameter, ts, sensors_id, v AS value, n_rows FROM d"

#: Hourly mean per station and parameter of the deduplicated readings.
HOURLY_MEANS_SQL = "WITH " + _PARSED + f"""
SELECT location_id, parameter, {_q.hour('ts')} AS hour_utc, avg(v) AS mean, count(v) AS n
FROM d WHERE v IS NOT NULL GROUP BY ALL"""

_CANDIDATES = f"""
p AS (SELECT location_id, sensors_id, {_q.instant('datetime')} AS ts, {_q.decimal('value')} AS v
      FROM archive_records WHERE parameter = 'pm25'),
cand AS (SELECT location_id, ts AS captured_at_utc, v AS pm25_value FROM p WHERE ts IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY location_id, ts ORDER BY sensors_id, v NULLS LAST) = 1)"""

#: Archive PM2.5 candidates whose station-time is not stored yet.
ARCHIVE_BACKFILL_SQL = "WITH " + _CANDIDATES + """
SELECT location_id, captured_at_utc, pm25_value FROM cand
WHERE NOT EXISTS (SELECT 1 FROM stored_readings s
                  WHERE s.location_id = cand.location_id AND s.captured_at_utc = cand.captured_at_utc)"""

#: Stored rows plus archive rows for station-times not stored.
UNIFIED_READINGS_SQL = "WITH " + _CANDIDATES + """
SELECT location_id, captured_at_utc, CASE WHEN isnan(pm25_value) THEN NULL ELSE pm25_value END AS pm25_value,
  raw_json, 'stored' AS origin FROM stored_readings
UNION ALL
SELECT location_id, captured_at_utc, pm25_value, NULL, 'archive' FROM cand
WHERE NOT EXISTS (SELECT 1 FROM stored_readings s
                  WHERE s.location_id = cand.location_id AND s.captured_at_utc = cand.captured_at_utc)"""
