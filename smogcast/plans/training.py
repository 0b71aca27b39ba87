"""Training clean-up of the archive: hourly grid, gap cascade, features.

Training readings are PM2.5 archive rows with a valid instant and a
value in (0, 500], one per station and instant.  They are averaged per
UTC hour on a dense grid, short gaps are closed by the ffill → time
interpolation → bfill cascade, and the frame gains the lag, missing
flag, zero-imputed value and log transform the mean model is fitted on.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.functions.timeutil import add_hours, hour_floor
from smogcast.operators import grid as G
from smogcast.operators.readings import (
    TRAINING, archive_parameter, parse_archive, plausible, training_hourly)
from smogcast.operators.profile import describe_numeric
from smogcast.plans import sqlparts as _q
from smogcast.sources import tables

#: Readings strictly above this PM2.5 level (µg/m³) count as exceedances.
EXCEEDANCE_THRESHOLD = 150.0


def _segments(archive: DataFrame) -> DataFrame:
    """Observed hours with the gap that follows each: location_id, hour_utc, pm25, n_readings, g."""
    hourly = training_hourly(archive)
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    nxt = F.lead("hour_utc").over(w)
    g = F.coalesce((F.unix_micros(nxt) - F.unix_micros("hour_utc")) / F.lit(3_600_000_000) - 1, F.lit(0))
    return hourly.withColumn("g", g.cast("long"))


def grid_frame(archive: DataFrame) -> DataFrame:
    """The training hourly grid with gap descriptors (see ``operators.grid``)."""
    hourly = training_hourly(archive)
    return G.hourly_grid(hourly, ["location_id"], carry=["n_readings"])


def cascade_frame(archive: DataFrame) -> DataFrame:
    """Every grid hour after the fill cascade: location_id, hour_utc, pm25, filled."""
    g = grid_frame(archive)
    filled = G.cascade_fill()
    return g.select("location_id", "hour_utc", filled.alias("pm25"),
                    ((F.col("_k") > 0) & filled.isNotNull()).alias("filled"))


def training_frame_of(archive: DataFrame) -> DataFrame:
    """The model-ready frame per station (first grid hour dropped).

    pm25 is the filled value, lag1 the previous hour's, is_missing flags
    hours the cascade left empty, imputed fills them with 0, log_offset is
    half the station's smallest positive pm25, y = ln(imputed + log_offset).
    """
    cf = cascade_frame(archive)
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    lagged = (cf.withColumn("lag1", F.lag("pm25").over(w))
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") > 1))
    station = Window.partitionBy("location_id")
    offset = F.min(F.when(F.col("pm25") > 0, F.col("pm25"))).over(station) / 2
    frame = (lagged
             .withColumn("is_missing", F.col("pm25").isNull().cast("int"))
             .withColumn("imputed", F.coalesce("pm25", F.lit(0.0)))
             .withColumn("log_offset", offset))
    return frame.select("location_id", "hour_utc", "pm25", "lag1", "is_missing", "imputed", "log_offset",
                        F.ln(F.col("imputed") + F.col("log_offset")).alias("y"))


def training_pm25_readings(archive: DataFrame) -> DataFrame:
    """Training readings before deduplication (repeats kept): location_id, ts, sensors_id, value."""
    parsed = parse_archive(archive_parameter(archive.select(
        "location_id", "sensors_id", "datetime", "value", "parameter")))
    return (parsed.where(F.col("ts").isNotNull() & plausible("num", TRAINING))
            .select("location_id", "ts", "sensors_id", F.col("num").alias("value")))


# ---------------------------------------------------------------- jobs

def hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's PM2.5 hourly means on a dense hourly grid, empty hours NULL."""
    g = grid_frame(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return g.select("location_id", "hour_utc", "pm25", F.coalesce("n_readings", F.lit(0)).alias("n_readings"))


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty hours inside each station's PM2.5 grid."""
    g = grid_frame(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return g.where(F.col("_k") > 0).select("location_id", "hour_utc")


def outage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of empty hours per station, read straight off the gap after each observed hour."""
    seg = _segments(tables.archive_records(spark, tables_dir, parameter="pm25"))
    runs = seg.where(F.col("g") > 0)
    return runs.select("location_id", add_hours("hour_utc", 1).alias("gap_start"),
                       add_hours("hour_utc", F.col("g")).alias("gap_end"), F.col("g").alias("hours"))


def gap_fill_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The PM2.5 grid after the fill cascade, with a flag on hours that received a value."""
    return cascade_frame(tables.archive_records(spark, tables_dir, parameter="pm25"))


def gap_fill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: grid hours, empty hours before and after the cascade, longest gap.

    Computed from one row per observed hour and the gap after it: a gap of
    g hours leaves max(0, g - 9) hours empty after the 2 + 5 + 2 cascade.
    """
    seg = _segments(tables.archive_records(spark, tables_dir, parameter="pm25"))
    reach = G.FFILL_LIMIT + G.INTERP_LIMIT + G.BFILL_LIMIT
    return seg.groupBy("location_id").agg(
        F.sum(F.col("g") + 1).alias("grid_hours"),
        F.sum("g").alias("empty_before"),
        F.sum(F.greatest(F.col("g") - reach, F.lit(0))).alias("empty_after"),
        F.max("g").alias("longest_gap"))


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training clean-up: hourly, gap-filled, lagged, flagged, log-transformed frame per station."""
    return training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each grid hour (but the first) with the previous hour's PM2.5: the lag scatter data."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return frame.select("location_id", "hour_utc", "pm25", "lag1")


def rolling_week_mean(spark: SparkSession, tables_dir: str, hours: int = 168) -> DataFrame:
    """Trailing mean of the non-null filled PM2.5 over the last ``hours`` grid hours."""
    cf = cascade_frame(tables.archive_records(spark, tables_dir, parameter="pm25"))
    w = Window.partitionBy("location_id").orderBy("hour_utc").rowsBetween(-(hours - 1), 0)
    return cf.select("location_id", "hour_utc", "pm25", F.avg("pm25").over(w).alias("mean_168h"))


def log_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: the smallest positive filled hourly value and half of it, the log shift."""
    frame = training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return (frame.where(F.col("pm25") > 0).groupBy("location_id")
            .agg(F.min("pm25").alias("min_positive"))
            .withColumn("log_offset", F.col("min_positive") / 2))


def fourier_terms_of(frame: DataFrame, periods=(24, 168)) -> DataFrame:
    """Sine-cosine regressors indexed by observed-row position t = 0, 1, 2, ..."""
    w = Window.partitionBy("location_id").orderBy("hour_utc")
    obs = frame.where(F.col("is_missing") == 0).withColumn("t", (F.row_number().over(w) - 1).cast("long"))
    cols = []
    for p in periods:
        angle = F.lit(2 * math.pi) * F.col("t") / F.lit(float(p))
        cols += [F.sin(angle).alias(f"sin_{p}"), F.cos(angle).alias(f"cos_{p}")]
    return obs.select("location_id", "hour_utc", "t", *cols)


def fourier_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly sine-cosine regressors of the observed training rows."""
    return fourier_terms_of(training_frame_of(tables.archive_records(spark, tables_dir, parameter="pm25")))


def exceedance_readings(spark: SparkSession, tables_dir: str,
                        threshold: float = EXCEEDANCE_THRESHOLD) -> DataFrame:
    """Training PM2.5 readings strictly above ``threshold``, repeats kept."""
    r = training_pm25_readings(tables.archive_records(spark, tables_dir, parameter="pm25"))
    return r.where(F.col("value") > F.lit(threshold))


def exceedance_summary(spark: SparkSession, tables_dir: str,
                       threshold: float = EXCEEDANCE_THRESHOLD) -> DataFrame:
    """Count and summary statistics of each station's exceedances (readings, not days)."""
    ex = exceedance_readings(spark, tables_dir, threshold)
    return describe_numeric(ex, ["location_id"], "value")


def distinct_exceedance_values(spark: SparkSession, tables_dir: str,
                               threshold: float = EXCEEDANCE_THRESHOLD) -> DataFrame:
    """Distinct exceedance values per station with their first instant and count."""
    ex = exceedance_readings(spark, tables_dir, threshold)
    return ex.groupBy("location_id", "value").agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n"))


def sampling_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each spacing (ms) between consecutive PM2.5 readings per station.

    A station can hold a large share of all readings, so consecutive
    differences are not taken in one per-station window.  Readings are
    windowed per (station, UTC hour) instead; the first reading of each
    hour is paired with the latest reading of the station's previous
    non-empty hour, found on the much smaller per-hour summary.
    """
    r = training_pm25_readings(tables.archive_records(spark, tables_dir, parameter="pm25")).select(
        "location_id", "ts", hour_floor("ts").alias("hour_utc"))
    micros = F.unix_micros("ts")
    in_hour = Window.partitionBy("location_id", "hour_utc").orderBy("ts")
    within = (r.withColumn("_prev", F.lag(micros).over(in_hour))
              .where(F.col("_prev").isNotNull())
              .select("location_id", ((micros - F.col("_prev")) / 1000).cast("long").alias("gap_ms")))
    per_hour = r.groupBy("location_id", "hour_utc").agg(F.min(micros).alias("_first"), F.max(micros).alias("_last"))
    by_hour = Window.partitionBy("location_id").orderBy("hour_utc")
    across = (per_hour.withColumn("_prev", F.lag("_last").over(by_hour))
              .where(F.col("_prev").isNotNull())
              .select("location_id", ((F.col("_first") - F.col("_prev")) / 1000).cast("long").alias("gap_ms")))
    return within.unionByName(across).groupBy("location_id", "gap_ms").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- reference SQL (DuckDB)


#: Dense training grid.
HOURLY_GRID_SQL = "WITH " + _q.TRAINING_GRID + "\nSELECT location_id, hour_utc, pm25, n_readings FROM grid"

#: Empty grid hours.
MISSING_HOURS_SQL = "WITH " + _q.TRAINING_GRID + "\nSELECT location_id, hour_utc FROM grid WHERE pm25 IS NULL"

#: Runs of consecutive empty grid hours.
OUTAGE_RUNS_SQL = "WITH " + _q.TRAINING_GRID + """,
e AS (SELECT location_id, hour_utc,
  epoch(hour_utc) / 3600 - row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS island
  FROM grid WHERE pm25 IS NULL)
SELECT location_id, min(hour_utc) AS gap_start, max(hour_utc) AS gap_end, count(*) AS hours
FROM e GROUP BY location_id, island"""

#: Grid after the fill cascade.
GAP_FILL_CASCADE_SQL = "WITH " + _q.TRAINING_CASCADE + """
SELECT location_id, hour_utc, filled_pm25 AS pm25, was_empty AND filled_pm25 IS NOT NULL AS filled FROM cascade"""

#: Empty hours before and after the cascade, and the longest gap.
GAP_FILL_SUMMARY_SQL = "WITH " + _q.TRAINING_CASCADE + """,
e AS (SELECT location_id, hour_utc,
  epoch(hour_utc) / 3600 - row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) AS island
  FROM cascade WHERE was_empty),
runs AS (SELECT location_id, count(*) AS len FROM e GROUP BY location_id, island),
longest AS (SELECT location_id, max(len) AS longest_gap FROM runs GROUP BY ALL)
SELECT c.location_id, count(*) AS grid_hours, count(*) FILTER (WHERE was_empty) AS empty_before,
  count(*) FILTER (WHERE filled_pm25 IS NULL) AS empty_after, coalesce(max(l.longest_gap), 0) AS longest_gap
FROM cascade c LEFT JOIN longest l USING (location_id) GROUP BY c.location_id"""

#: The model-ready training frame.
TRAINING_FRAME_SQL = "WITH " + _q.TRAINING_FRAME + """
SELECT location_id, hour_utc, pm25, lag1, is_missing, imputed, log_offset, ln(imputed + log_offset) AS y FROM frame"""

#: Lag scatter data.
LAG_FEATURES_SQL = "WITH " + _q.TRAINING_FRAME + "\nSELECT location_id, hour_utc, pm25, lag1 FROM frame"

#: Trailing 168-hour mean over the cascaded grid.
ROLLING_WEEK_MEAN_SQL = "WITH " + _q.TRAINING_CASCADE + """
SELECT location_id, hour_utc, filled_pm25 AS pm25,
  avg(filled_pm25) OVER (PARTITION BY location_id ORDER BY hour_utc ROWS BETWEEN 167 PRECEDING AND CURRENT ROW) AS mean_168h
FROM cascade"""

#: Half the smallest positive filled value per station.
LOG_OFFSETS_SQL = "WITH " + _q.TRAINING_FRAME + """
SELECT location_id, min(pm25) AS min_positive, min(pm25) / 2 AS log_offset FROM frame WHERE pm25 > 0 GROUP BY ALL"""

#: Fourier regressors by observed-row position.
FOURIER_TERMS_SQL = "WITH " + _q.TRAINING_FRAME + """,
o AS (SELECT location_id, hour_utc, row_number() OVER (PARTITION BY location_id ORDER BY hour_utc) - 1 AS t
      FROM frame WHERE is_missing = 0)
SELECT location_id, hour_utc, t, sin(2 * pi() * t / 24) AS sin_24, cos(2 * pi() * t / 24) AS cos_24,
  sin(2 * pi() * t / 168) AS sin_168, cos(2 * pi() * t / 168) AS cos_168 FROM o"""

#: Training readings above 150, repeats kept.
EXCEEDANCE_READINGS_SQL = "WITH " + _q.TRAINING_READINGS + """
SELECT location_id, ts, sensors_id, v AS value FROM tr WHERE v > 150"""

#: Statistics of exceedances per station.
EXCEEDANCE_SUMMARY_SQL = "WITH " + _q.TRAINING_READINGS + """
SELECT location_id, count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM tr WHERE v > 150 GROUP BY ALL"""

#: Distinct exceedance values with first instant and count.
DISTINCT_EXCEEDANCE_VALUES_SQL = "WITH " + _q.TRAINING_READINGS + """
SELECT location_id, v AS value, min(ts) AS first_ts, count(*) AS n FROM tr WHERE v > 150 GROUP BY ALL"""

#: Frequency of spacings between consecutive training readings (repeats kept).
SAMPLING_CADENCE_SQL = "WITH " + _q.TRAINING_READINGS + """,
d AS (SELECT location_id,
  (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY location_id ORDER BY ts)) // 1000 AS gap_ms FROM tr)
SELECT location_id, gap_ms, count(*) AS n FROM d WHERE gap_ms IS NOT NULL GROUP BY ALL"""
