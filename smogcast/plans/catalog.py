"""Station catalog jobs: flatten listings, export names, filter by box, rank by recency.

Listings are fetched repeatedly, so a station appears once per listing.
"Current" facts come from each id's latest listing, picked with
``max_by`` in one keyed aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions.parse import parse_instant
from smogcast.operators.ranking import global_row_number
from smogcast.plans import sqlparts as _q
from smogcast.session import fresh_dir
from smogcast.sources import tables

#: Default longitude-latitude box (min_lon, min_lat, max_lon, max_lat).
DEFAULT_BOX = (35.782471, -1.988126, 39.924316, 0.834931)


def flatten(catalog: DataFrame) -> DataFrame:
    """Distinct listing rows as plain columns."""
    distinct = catalog.dropDuplicates()
    return distinct.select(
        "id", "seen_at", "name",
        F.col("coordinates.latitude").alias("latitude"), F.col("coordinates.longitude").alias("longitude"),
        F.col("provider.name").alias("provider"), "is_monitor",
        F.when(F.col("sensors").isNotNull(), F.array_size("sensors")).cast("int").alias("sensor_count"),
        parse_instant(F.col("datetime_first.local")).alias("first_seen"),
        parse_instant(F.col("datetime_last.local")).alias("last_seen"))


def latest_listing(catalog: DataFrame) -> DataFrame:
    """Each id's row from its latest listing (ties between copies are identical)."""
    cols = [c for c in catalog.columns if c != "id"]
    latest = catalog.groupBy("id").agg(F.max_by(F.struct(*cols), "seen_at").alias("_l"))
    return latest.select("id", "_l.*")


def station_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested station listings as a plain station table."""
    return flatten(tables.station_catalog(spark, tables_dir))


def name_lookup(catalog: DataFrame) -> DataFrame:
    """id -> latest non-null name."""
    named = catalog.where(F.col("name").isNotNull())
    return named.groupBy("id").agg(F.max_by("name", "seen_at").alias("name"))


def write_name_json(lookup: DataFrame, path: str) -> None:
    """Write the lookup as one JSON object keyed by id, in id order, to a single file."""
    ordered = F.sort_array(F.collect_list(F.struct("id", "name")))  # by number, before ids become text
    obj = lookup.agg(F.to_json(F.map_from_entries(F.transform(
        ordered, lambda x: F.struct(x["id"].cast("string").alias("id"), x["name"])))).alias("value"))
    obj.coalesce(1).write.mode("errorifexists").text(path)


def station_name_export(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The id -> name lookup (latest name per id), exported as one JSON object and returned by id."""
    lookup = name_lookup(tables.station_catalog(spark, tables_dir))
    write_name_json(lookup, f"{target_dir or fresh_dir(spark, 'station_name_export')}/names.json")
    return lookup.orderBy("id")


def stations_in_box(spark: SparkSession, tables_dir: str, box: tuple = DEFAULT_BOX) -> DataFrame:
    """Stations whose latest listed position lies in the box (edges included)."""
    min_lon, min_lat, max_lon, max_lat = box
    cur = latest_listing(tables.station_catalog(spark, tables_dir))
    lat, lon = F.col("coordinates.latitude"), F.col("coordinates.longitude")
    inside = F.col("coordinates").isNotNull() & lat.between(min_lat, max_lat) & lon.between(min_lon, max_lon)
    return cur.where(inside).select("id", "name", lat.alias("latitude"), lon.alias("longitude"))


def stations_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations ranked by their latest listing's last reading, most recent first."""
    cur = latest_listing(tables.station_catalog(spark, tables_dir))
    rows = cur.select("id", "name", parse_instant(F.col("datetime_last.local")).alias("last_seen"))
    return global_row_number(rows, [F.col("last_seen").desc_nulls_last(), F.col("id").asc()], "recency_rank")


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Distinct listing rows flattened.
STATION_FLATTEN_SQL = f"""
SELECT id, seen_at, name, coordinates.latitude AS latitude, coordinates.longitude AS longitude,
  provider.name AS provider, is_monitor, CAST(len(sensors) AS INTEGER) AS sensor_count,
  {_q.instant('datetime_first.local')} AS first_seen, {_q.instant('datetime_last.local')} AS last_seen
FROM (SELECT DISTINCT * FROM station_catalog)"""

#: Latest non-null name per id.
STATION_NAME_EXPORT_SQL = """
SELECT id, arg_max(name, seen_at) AS name FROM station_catalog WHERE name IS NOT NULL GROUP BY id ORDER BY id"""

_LATEST = """
cur AS (SELECT * FROM station_catalog QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_at DESC) = 1)"""

#: Stations whose latest position lies in the default box.
STATIONS_IN_BOX_SQL = "WITH " + _LATEST + """
SELECT id, name, coordinates.latitude AS latitude, coordinates.longitude AS longitude FROM cur
WHERE coordinates IS NOT NULL AND coordinates.latitude BETWEEN -1.988126 AND 0.834931
  AND coordinates.longitude BETWEEN 35.782471 AND 39.924316"""

#: Stations ranked by last reading.
STATIONS_BY_RECENCY_SQL = "WITH " + _LATEST + f""",
r AS (SELECT id, name, {_q.instant('datetime_last.local')} AS last_seen FROM cur)
SELECT id, name, last_seen, CAST(row_number() OVER (ORDER BY last_seen DESC NULLS LAST, id) AS INTEGER) AS recency_rank
FROM r"""
