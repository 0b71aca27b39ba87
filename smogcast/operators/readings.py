"""Validate, parse and deduplicate readings.

Archive readings arrive as text; stored readings are typed but dirty
(NULL, NaN, negatives, sentinel values).  These operators turn both into
clean ``(location_id, ts, value)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions.parse import parse_decimal, parse_instant
from smogcast.functions.timeutil import hour_floor
from smogcast.operators.tasks import bounded_tasks

#: Plausible PM2.5 range in µg/m³; readings outside it are sensor faults.
PM25_MAX = 500.0
PM25_PARAMETER = "pm25"

SERVING = "serving"
TRAINING = "training"


def plausible(value, mode: str = SERVING, upper: float = PM25_MAX) -> Column:
    """Range check: serving keeps zero (0 <= v), training drops it (0 < v); v <= upper.

    NULL and NaN fail (NaN compares above every number in Spark, so it is
    excluded explicitly rather than by accident).
    """
    if mode not in (SERVING, TRAINING):
        raise ValueError(f"mode must be {SERVING!r} or {TRAINING!r}, not {mode!r}")
    v = F.col(value) if isinstance(value, str) else value
    lower = v >= F.lit(0.0) if mode == SERVING else v > F.lit(0.0)
    return F.coalesce(v.isNotNull() & ~F.isnan(v) & lower & (v <= F.lit(upper)), F.lit(False))


def valid_readings(readings: DataFrame, mode: str = SERVING, value: str = "pm25_value") -> DataFrame:
    """Rows of a readings table whose value is plausible; all columns unchanged."""
    return readings.where(plausible(value, mode))


def parse_archive(archive: DataFrame) -> DataFrame:
    """Add ``ts`` (the instant of ``datetime``) and ``num`` (the parsed value)."""
    return archive.withColumn("ts", parse_instant("datetime")).withColumn("num", parse_decimal("value"))


def archive_parameter(archive: DataFrame, parameter: str = PM25_PARAMETER) -> DataFrame:
    """Archive rows of one parameter, compared exactly (case and spaces matter)."""
    return archive.where(F.col("parameter") == F.lit(parameter))


def keep_first(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Implemented as ``min(struct(order..., payload...))`` so Spark combines
    partially on the map side and shuffles at most one row per key and
    partition, instead of sorting every row in a window.
    """
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)] + [F.col(p).alias(p) for p in payload]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best, F.count(F.lit(1)).alias("n_rows"))
    return out.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload], "n_rows")


def keep_smallest_sensor(df: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per ``keys``: the smallest sensors_id, then its smallest value (NULL last).

    Two hash aggregates on the same partitioning (no sort): the smallest
    non-null value and the row count per (keys, sensor), then per key the
    value of the smallest sensor.  Columns: keys, sensors_id, value, n_rows.
    """
    per_sensor = df.groupBy(*keys, "sensors_id").agg(F.min(value).alias("_v"), F.count(F.lit(1)).alias("_c"))
    return per_sensor.groupBy(*keys).agg(
        F.min("sensors_id").alias("sensors_id"), F.min_by("_v", "sensors_id").alias(value),
        F.sum("_c").alias("n_rows"))


def training_readings(archive: DataFrame, parameter: str = PM25_PARAMETER) -> DataFrame:
    """Training readings of the archive, one per station and instant.

    Keeps rows of ``parameter`` with a valid instant and a finite value in
    (0, 500]; per (location_id, instant) keeps the smallest sensors_id,
    then the smallest value.  The rows are hash-partitioned on
    (location_id, hour_utc) *before* deduplication, so the dedupe and the
    hourly mean that usually follows share one shuffle, and a station
    with a third of all rows still spreads over its hours.

    Columns: location_id, hour_utc, ts, sensors_id, value.
    """
    parsed = parse_archive(archive_parameter(archive.select(
        "location_id", "sensors_id", "datetime", "value", "parameter"), parameter))
    valid = (parsed.where(F.col("ts").isNotNull() & plausible("num", TRAINING))
             .select("location_id", "sensors_id", "ts", F.col("num").alias("value"))
             .withColumn("hour_utc", hour_floor("ts")))
    clustered = bounded_tasks(valid, archive_parameter(archive, parameter), "location_id", "hour_utc")
    return keep_smallest_sensor(clustered, ["location_id", "hour_utc", "ts"]).drop("n_rows")


def hourly_mean(readings: DataFrame, keys: list[str], hour: str = "hour_utc", value: str = "value",
                mean_name: str = "pm25", count_name: str = "n_readings") -> DataFrame:
    """Mean and count of non-null values per key and UTC hour ``[h, h + 1h)``."""
    v = F.col(value)
    return (readings.where(v.isNotNull())
            .groupBy(*keys, hour)
            .agg(F.avg(v).alias(mean_name), F.count(v).alias(count_name)))


def training_hourly(archive: DataFrame, parameter: str = PM25_PARAMETER) -> DataFrame:
    """Hourly mean of the training readings: location_id, hour_utc, pm25, n_readings."""
    return hourly_mean(training_readings(archive, parameter), ["location_id"])


def serving_hourly(stored: DataFrame, value: str = "pm25_value") -> DataFrame:
    """Hourly mean of the valid (serving-range) readings of a readings table."""
    valid = (valid_readings(stored.select("location_id", "captured_at_utc", value), SERVING, value)
             .withColumn("hour_utc", hour_floor("captured_at_utc")))
    return hourly_mean(valid, ["location_id"], value=value)


def archive_pm25_candidates(archive: DataFrame, parameter: str = PM25_PARAMETER) -> DataFrame:
    """Archive rows ready to merge into the readings table.

    Parameter matches exactly, the instant is valid, the value is parsed
    (junk becomes NULL, no range filter) and repeats of (location_id,
    instant) collapse to the smallest sensors_id, then the smallest value
    with NULL last.  Columns: location_id, captured_at_utc, pm25_value.
    """
    parsed = parse_archive(archive_parameter(archive.select(
        "location_id", "sensors_id", "datetime", "value", "parameter"), parameter))
    rows = (parsed.where(F.col("ts").isNotNull())
            .select("location_id", "sensors_id", F.col("ts").alias("captured_at_utc"),
                    F.col("num").alias("pm25_value")))
    dealt = bounded_tasks(rows, archive_parameter(archive, parameter), "location_id", "captured_at_utc")
    best = keep_smallest_sensor(dealt, ["location_id", "captured_at_utc"], "pm25_value")
    return best.drop("n_rows", "sensors_id")
