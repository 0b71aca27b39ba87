"""Station-local time: offsets learned from the archive, local display labels, file-day checks.

Archive timestamps are written in station-local time with a UTC offset,
and each archive file holds one station-local day.  A station's offset
is the offset its archive lines carry most often (ties to the smaller
text), learned with one keyed aggregate, so no offset table needs to be
maintained by hand.  A station without any such line is taken to be at UTC.  Local times are computed from instants by adding
the offset, never from the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.functions.parse import parse_instant
from smogcast.functions.timeutil import hour_floor, local_clock, local_date, local_micros
from smogcast.operators.readings import SERVING, TRAINING, hourly_mean, valid_readings
from smogcast.plans import sqlparts as _q
from smogcast.plans.archive import UNIFIED_READINGS_SQL, unified_readings
from smogcast.sources import tables

#: Labels shown with local times: the day heading and the short timestamp.
DAY_LABEL = "EEEE, dd MMM yyyy"
TIME_LABEL = "dd MMM, HH:mm"
OFFSET_TEXT = r"[+-]\d{2}:\d{2}$"


def station_offsets(archive: DataFrame) -> DataFrame:
    """Each station's UTC offset in minutes: the most frequent explicit ±HH:MM of its valid lines."""
    text = F.regexp_extract("datetime", OFFSET_TEXT, 0)
    counted = archive.where(parse_instant("datetime").isNotNull() & (text != "")).groupBy(
        "location_id", text.alias("offset_text")).agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("location_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("offset_text").alias("t"))).alias("_b"))
    t = F.col("_b.t")
    sign = F.when(F.substring(t, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = sign * (F.substring(t, 2, 2).cast("int") * 60 + F.substring(t, 5, 2).cast("int"))
    return best.select("location_id", minutes.alias("offset_minutes"))


def with_offsets(df: DataFrame, offsets: DataFrame) -> DataFrame:
    """``df`` with its stations' offsets; 0 for stations without one."""
    return df.join(offsets, "location_id", "left").withColumn("offset_minutes", F.coalesce("offset_minutes", F.lit(0)))


def local_wall_clock(ts, offset_minutes) -> Column:
    """Wall-clock time at a fixed UTC offset of an instant, as a zone-less timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    o = F.col(offset_minutes) if isinstance(offset_minutes, str) else offset_minutes
    shifted = F.timestamp_micros(F.unix_micros(t) + o.cast("long") * F.lit(60_000_000))
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), shifted)


def readings_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stored readings with their station-local time and the dashboard's time labels."""
    stored = valid_readings(tables.stored_readings(spark, tables_dir), SERVING)
    offs = station_offsets(tables.archive_records(spark, tables_dir))
    joined = with_offsets(stored.select("location_id", "captured_at_utc", "pm25_value"), offs)
    local = local_wall_clock("captured_at_utc", "offset_minutes")
    return joined.select("location_id", "captured_at_utc", "pm25_value", "offset_minutes",
                         local.alias("local_time"), F.date_format(local, DAY_LABEL).alias("day_label"),
                         F.date_format(local, TIME_LABEL).alias("time_label"))


def daily_summary(readings: DataFrame, zone: str = "Africa/Nairobi", threshold: float = 150.0) -> DataFrame:
    """Hourly PM2.5 means of a readings table, summed up by calendar day in a named time zone.

    An hour belongs to the day of its start by the zone's rule at that instant,
    daylight saving included.  Columns: location_id, local_date, hours, mean,
    max, peak_local (wall-clock start of the highest hour, the earliest of
    equals) and hours_above the threshold.  Days without readings are left out.
    """
    valid = valid_readings(readings, TRAINING).withColumn("hour_utc", hour_floor("captured_at_utc"))
    hourly = hourly_mean(valid, ["location_id"], value="pm25_value").withColumn("_local", local_micros("hour_utc", zone))
    peak = F.min_by("_local", F.struct(-F.col("pm25"), "hour_utc"))
    return hourly.groupBy("location_id", local_date(F.col("_local")).alias("local_date")).agg(
        F.count("pm25").alias("hours"), F.avg("pm25").alias("mean"), F.max("pm25").alias("max"), local_clock(peak).alias("peak_local"),
        F.count_if(F.col("pm25") > threshold).alias("hours_above"))


def local_day_summary(spark: SparkSession, tables_dir: str, zone: str = "Africa/Nairobi") -> DataFrame:
    """Daily PM2.5 per station over stored and archive readings, by calendar day in ``zone``."""
    return daily_summary(unified_readings(spark, tables_dir), zone)


def archive_misfiled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines stored in a file other than their station-local day's file.

    The expected file is rebuilt from the station and the line's local
    date (its instant at the station's offset): locationid=<id>/year=<yyyy>/
    month=<mm>/location-<id>-<yyyymmdd>.csv.gz.  Lines with invalid times
    are left to the quarantine.
    """
    archive = tables.archive_records(spark, tables_dir)
    offs = station_offsets(archive)
    lines = archive.select("location_id", "sensors_id", "parameter", "datetime", "source_file",
                           parse_instant("datetime").alias("_ts")).where(
        F.col("_ts").isNotNull() & F.col("location_id").isNotNull())
    local = local_wall_clock("_ts", "offset_minutes")
    expected = F.format_string("locationid=%d/year=%s/month=%s/location-%d-%s.csv.gz", F.col("location_id"),
                               F.date_format(local, "yyyy"), F.date_format(local, "MM"), F.col("location_id"),
                               F.date_format(local, "yyyyMMdd"))
    checked = with_offsets(lines, offs).withColumn("expected_file", expected)
    return checked.where(F.col("source_file") != F.col("expected_file")).select(
        "location_id", "sensors_id", "parameter", "datetime", "source_file", "expected_file")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OFFSETS = f"""
o AS (SELECT location_id, regexp_extract(datetime, '[+-]\\d{{2}}:\\d{{2}}$') AS t, count(*) AS n
      FROM archive_records WHERE {_q.instant('datetime')} IS NOT NULL
        AND regexp_extract(datetime, '[+-]\\d{{2}}:\\d{{2}}$') <> '' GROUP BY ALL),
offs AS (SELECT location_id,
           (CASE WHEN t[1] = '-' THEN -1 ELSE 1 END) * (CAST(t[2:3] AS INTEGER) * 60 + CAST(t[5:6] AS INTEGER))
             AS offset_minutes
         FROM o QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY n DESC, t) = 1)"""

#: Valid stored readings with local time and labels.
READINGS_LOCAL_TIME_SQL = "WITH " + _OFFSETS + """,
r AS (SELECT s.location_id, captured_at_utc, pm25_value, coalesce(offs.offset_minutes, 0) AS offset_minutes,
        (captured_at_utc AT TIME ZONE 'UTC') + coalesce(offs.offset_minutes, 0) * INTERVAL 1 MINUTE AS local_time
      FROM stored_readings s LEFT JOIN offs USING (location_id)
      WHERE pm25_value IS NOT NULL AND NOT isnan(pm25_value) AND pm25_value >= 0 AND pm25_value <= 500)
SELECT location_id, captured_at_utc, pm25_value, offset_minutes, local_time,
  strftime(local_time, '%A, %d %b %Y') AS day_label, strftime(local_time, '%d %b, %H:%M') AS time_label FROM r"""

#: Archive lines whose file is not their station-local day's file.
ARCHIVE_MISFILED_ROWS_SQL = "WITH " + _OFFSETS + f""",
l AS (SELECT a.location_id, sensors_id, parameter, datetime, source_file,
        ({_q.instant('datetime')} AT TIME ZONE 'UTC') + coalesce(offset_minutes, 0) * INTERVAL 1 MINUTE AS lt
      FROM archive_records a LEFT JOIN offs USING (location_id) WHERE {_q.instant('datetime')} IS NOT NULL),
e AS (SELECT *, printf('locationid=%d/year=%s/month=%s/location-%d-%s.csv.gz', location_id, strftime(lt, '%Y'),
        strftime(lt, '%m'), location_id, strftime(lt, '%Y%m%d')) AS expected_file FROM l)
SELECT location_id, sensors_id, parameter, datetime, source_file, expected_file FROM e
WHERE source_file <> expected_file"""

#: Daily summary by calendar day in Nairobi.
LOCAL_DAY_SUMMARY_SQL = f"""
WITH u AS ({UNIFIED_READINGS_SQL}),
h AS (SELECT location_id, {_q.hour('captured_at_utc')} AS hour_utc, avg(pm25_value) AS v FROM u
      WHERE pm25_value > 0 AND pm25_value <= 500 GROUP BY ALL),
l AS (SELECT *, hour_utc AT TIME ZONE 'Africa/Nairobi' AS t FROM h)
SELECT location_id, CAST(t AS DATE) AS local_date, count(*) AS hours, avg(v) AS mean, max(v) AS max,
  strftime(first(t ORDER BY v DESC, hour_utc), '%H:%M') AS peak_local, count(*) FILTER (v > 150) AS hours_above
FROM l GROUP BY ALL"""
