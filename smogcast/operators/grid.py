"""Dense hourly grids and gap filling.

A grid is built in one pass over each station's observed hours: a
window gives every observed hour the next observed hour and its value,
and ``explode(sequence(...))`` emits the empty hours in between.  Every
empty slot then knows its gap (``a`` before, ``b`` after, ``g`` empty
hours, position ``k``), so linear interpolation and the ffill → time
interpolation → bfill cascade are closed-form column expressions with no
further windows or self-joins.

The window is partitioned by station over *hourly* rows, so a task holds
at most one row per hour of a station's history however dense the raw
readings are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.functions.timeutil import add_hours, whole_hours_between

#: Fill cascade of the training clean-up: forward-fill 2 slots, then
#: time-interpolate 5 more, then back-fill the last 2.
FFILL_LIMIT = 2
INTERP_LIMIT = 5
BFILL_LIMIT = 2


def hourly_grid(hourly: DataFrame, keys: list[str], hour: str = "hour_utc", value: str = "pm25",
                carry: list[str] | None = None) -> DataFrame:
    """Every hour from each key's first to last observed hour.

    ``hourly`` holds only observed hours (``value`` not NULL).  Output has
    ``keys``, ``hour``, ``value`` (NULL in empty hours), ``carry`` columns
    (NULL in empty hours), and the gap descriptors ``_a`` (value before),
    ``_b`` (value after), ``_g`` (empty hours in the gap) and ``_k``
    (position in the gap, 0 on the observed hour itself).
    """
    carry = carry or []
    w = Window.partitionBy(*keys).orderBy(hour)
    seg = hourly.select(
        *keys, hour, value, *carry,
        F.lead(hour).over(w).alias("_next_hour"),
        F.lead(value).over(w).alias("_b"),
    )
    seg = seg.withColumn("_g", F.coalesce(whole_hours_between("_next_hour", hour) - 1, F.lit(0)))
    exploded = seg.select(*keys, F.col(hour).alias("_obs_hour"), F.col(value).alias("_a"), "_b", "_g",
                          *carry, F.explode(F.sequence(F.lit(0), F.col("_g").cast("int"))).alias("_k"))
    observed = F.col("_k") == 0
    return exploded.select(
        *keys,
        add_hours("_obs_hour", F.col("_k")).alias(hour),
        F.when(observed, F.col("_a")).alias(value),
        *[F.when(observed, F.col(c)).alias(c) for c in carry],
        "_a", "_b", "_g", "_k",
    )


def linear_fill() -> Column:
    """Linear interpolation by position across a whole gap (any length)."""
    a, b, g, k = F.col("_a"), F.col("_b"), F.col("_g"), F.col("_k")
    return F.when(k == 0, a).otherwise(a + (b - a) * k / (g + 1))


def cascade_fill(ffill: int = FFILL_LIMIT, interp: int = INTERP_LIMIT, bfill: int = BFILL_LIMIT) -> Column:
    """The ffill → time interpolation → bfill cascade on one gap.

    Slot k of g: k <= ffill gives a; k <= ffill + interp interpolates from
    the last forward-filled slot to b; k > g - bfill gives b; anything
    else (the middle of a long gap) stays NULL.
    """
    a, b, g, k = F.col("_a"), F.col("_b"), F.col("_g"), F.col("_k")
    return (F.when(k == 0, a)
            .when(k <= ffill, a)
            .when(k <= ffill + interp, a + (b - a) * (k - ffill) / (g + 1 - ffill))
            .when(k > g - bfill, b))


def drop_gap_columns(df: DataFrame) -> DataFrame:
    return df.drop("_a", "_b", "_g", "_k")
