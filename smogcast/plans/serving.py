"""Serving views over the readings table: the clean series and the current status.

The serving clean-up keeps zero readings, averages each UTC hour and
linearly interpolates every gap, so the series handed to forecasting is
hourly and gap-free.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions import labels
from smogcast.functions.timeutil import hour_floor, hours_between
from smogcast.operators import grid as G
from smogcast.operators.readings import SERVING, serving_hourly, valid_readings
from smogcast.plans import sqlparts as _q
from smogcast.sources import tables

#: Default evaluation time for freshness: the start of 2026, UTC.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def serving_frame(stored: DataFrame) -> DataFrame:
    """The serving grid with a flag on hours that held a valid reading.

    Columns: location_id, hour_utc, pm25 (gap-free), observed.
    """
    hourly = serving_hourly(stored).select("location_id", "hour_utc", "pm25")
    gridded = G.hourly_grid(hourly, ["location_id"])
    return gridded.select("location_id", "hour_utc", G.linear_fill().alias("pm25"),
                          (F.col("_k") == 0).alias("observed"))


def serving_series(stored: DataFrame) -> DataFrame:
    """Gap-free hourly PM2.5 per station from a readings table.

    Valid readings (0 <= v <= 500) are averaged per UTC hour; every empty
    run of g hours between values a and b gets a + (b - a) k / (g + 1) at
    its k-th hour.  Columns: location_id, hour_utc, pm25.
    """
    return serving_frame(stored).drop("observed")


def series_since(hourly: DataFrame, start: str) -> DataFrame:
    """The serving series of each station from its hour ``start`` on, a column of ``hourly``.

    It begins at the latest hour with readings at or before the start, from
    which a gap around the start is filled; earlier hours stay out of the grid.
    """
    before = F.max(F.when(F.col("hour_utc") <= F.col(start), F.col("hour_utc"))).over(Window.partitionBy("location_id"))
    needed = hourly.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("hour_utc") >= F.col("_before")))
    gridded = G.hourly_grid(needed.select("location_id", "hour_utc", "pm25"), ["location_id"])
    return gridded.select("location_id", "hour_utc", G.linear_fill().alias("pm25"))


def latest_series(stored: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest hours of each station's serving series.

    The n + 1 latest hours with readings reach back far enough, so only these
    are put on the grid.
    """
    latest = Window.partitionBy("location_id").orderBy(F.col("hour_utc").desc())
    hourly = serving_hourly(stored).select("location_id", "hour_utc", "pm25").withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") <= n + 1)
    gridded = G.hourly_grid(hourly.drop("_rn"), ["location_id"])
    return last_n_hours(gridded.select("location_id", "hour_utc", G.linear_fill().alias("pm25")), n)


def latest_hour_status(stored: DataFrame) -> DataFrame:
    """Each station's latest valid hour, its exact mean rounded to 2 places, and the status."""
    valid = valid_readings(stored.select("location_id", "captured_at_utc", "pm25_value"), SERVING)
    per_hour = (valid.withColumn("hour_utc", hour_floor("captured_at_utc"))
                .groupBy("location_id", "hour_utc")
                .agg(F.sum(F.col("pm25_value").cast("decimal(38,20)")).alias("s"),
                     F.count("pm25_value").alias("c")))
    latest = per_hour.groupBy("location_id").agg(
        F.max_by(F.struct("hour_utc", "s", "c"), "hour_utc").alias("last"))
    pm25 = F.bround(F.col("last.s") / F.col("last.c"), 2).cast("double")
    return latest.select("location_id", F.col("last.hour_utc").alias("hour_utc"), pm25.alias("pm25")).withColumn(
        "status", labels.aqi_status("pm25"))


def latest_valid_hour(stored: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each station's latest valid hour, its age at ``as_of`` and the freshness status."""
    valid = valid_readings(stored.select("location_id", "captured_at_utc", "pm25_value"), SERVING)
    last = valid.groupBy("location_id").agg(hour_floor(F.max("captured_at_utc")).alias("last_hour"))
    age = hours_between(F.lit(as_of).cast("timestamp"), "last_hour")
    return last.withColumn("age_hours", age).withColumn("status", labels.freshness("age_hours"))


# ---------------------------------------------------------------- jobs

def valid_readings_job(spark: SparkSession, tables_dir: str, mode: str = SERVING) -> DataFrame:
    """Readings-table rows with a plausible PM2.5 value (serving keeps 0, training drops it)."""
    return valid_readings(tables.stored_readings(spark, tables_dir), mode)


def forecast_ready_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving clean-up of the readings table: a gap-free hourly series per station."""
    return serving_series(tables.stored_readings(spark, tables_dir))


def current_air_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's current PM2.5 level and class from its latest valid hour."""
    return latest_hour_status(tables.stored_readings(spark, tables_dir))


def station_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Active / Delayed / Offline per station from the age of its latest valid hour."""
    return latest_valid_hour(tables.stored_readings(spark, tables_dir), as_of)


def aqi_band_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every observed hourly PM2.5 mean with its band on the six-band scale."""
    hourly = serving_hourly(tables.stored_readings(spark, tables_dir))
    return hourly.select("location_id", "hour_utc", "pm25", labels.six_band("pm25").alias("band"))


def recent_hours(spark: SparkSession, tables_dir: str, n: int = 48) -> DataFrame:
    """The ``n`` latest hours of each station's serving series (top-n per station)."""
    return latest_series(tables.stored_readings(spark, tables_dir), n)


def last_n_hours(series: DataFrame, n: int) -> DataFrame:
    w = Window.partitionBy("location_id").orderBy(F.col("hour_utc").desc())
    return series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


# ---------------------------------------------------------------- reference SQL (DuckDB)


#: Valid readings in serving mode.
VALID_READINGS_SQL = """
SELECT * FROM stored_readings
WHERE pm25_value IS NOT NULL AND NOT isnan(pm25_value) AND pm25_value >= 0 AND pm25_value <= 500"""

#: Gap-free hourly serving series.
FORECAST_READY_SERIES_SQL = "WITH " + _q.SERVING_SERIES + "\nSELECT location_id, hour_utc, pm25 FROM series"

#: Latest valid hour per station with its exact rounded mean and status.
CURRENT_AIR_QUALITY_SQL = "WITH " + _q.SERVING_READINGS + """,
last AS (SELECT location_id, max(hour_utc) AS hour_utc FROM sv GROUP BY ALL),
m AS (
  SELECT location_id, hour_utc,
    CAST(round_even(avg(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 20))), 2) AS DOUBLE) AS pm25
  FROM sv JOIN last USING (location_id, hour_utc) GROUP BY ALL)
SELECT location_id, hour_utc, pm25,
  CASE WHEN pm25 <= 12 THEN 'Good' WHEN pm25 <= 35 THEN 'Moderate' ELSE 'Unhealthy' END AS status
FROM m"""

#: Freshness of each station's latest valid hour at 2026-01-01 00:00 UTC.
STATION_FRESHNESS_SQL = "WITH " + _q.SERVING_READINGS + """,
last AS (SELECT location_id, max(hour_utc) AS last_hour FROM sv GROUP BY ALL),
aged AS (SELECT location_id, last_hour,
  (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(last_hour)) / 3600.0 AS age_hours FROM last)
SELECT location_id, last_hour, age_hours,
  CASE WHEN age_hours < 1.5 THEN 'Active' WHEN age_hours < 3 THEN 'Delayed' ELSE 'Offline' END AS status
FROM aged"""

#: Observed hourly means with their six-band label.
AQI_BAND_LABELS_SQL = "WITH " + _q.SERVING_READINGS + """,
h AS (SELECT location_id, hour_utc, avg(v) AS pm25 FROM sv GROUP BY ALL)
SELECT location_id, hour_utc, pm25,
  CASE WHEN pm25 <= 50 THEN 'Good' WHEN pm25 <= 100 THEN 'Satisfactory'
       WHEN pm25 <= 200 THEN 'Moderately polluted' WHEN pm25 <= 300 THEN 'Poor'
       WHEN pm25 <= 400 THEN 'Very Poor' ELSE 'Severe' END AS band
FROM h"""

#: The 48 latest serving hours per station.
RECENT_HOURS_SQL = "WITH " + _q.SERVING_SERIES + """
SELECT location_id, hour_utc, pm25 FROM series
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY hour_utc DESC) <= 48"""
