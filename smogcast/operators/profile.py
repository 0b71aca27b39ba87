"""Profiles of columns and series: describe, nulls, box plots, histograms, densities.

Quartiles are exact (linear interpolation at q (n - 1), see ``quantiles``),
and each aggregate is keyed, so one job profiles every station at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.operators.quantiles import quantiles_of, value_counts
from smogcast.operators.tasks import per_key_tasks

QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """n, mean, sample std (NULL when n < 2), min, quartiles and max per key.

    All statistics come from the counts of distinct values.  Deviations are
    taken from the median, so that they keep their digits.
    """
    counts = value_counts(df, keys, value)
    rows = counts.join(quantiles_of(counts, keys, QUARTILES, ["p25", "p50", "p75"]), keys)
    gap, n = F.col("_v") - F.col("p50"), F.first("n")
    mean_gap = F.sum(F.col("_c") * gap) / n
    spread = F.sum(F.col("_c") * gap * gap) - n * mean_gap * mean_gap
    std = F.when(F.min("_v") == F.max("_v"), F.lit(0.0)).otherwise(F.sqrt(F.greatest(spread, F.lit(0.0)) / (n - 1)))
    return rows.groupBy(*keys).agg(
        n.alias("n"), (F.first("p50") + mean_gap).alias("mean"), F.when(n >= 2, std).alias("std"), F.min("_v").alias("min"),
        *[F.first(q).alias(q) for q in ("p25", "p50", "p75")], F.max("_v").alias("max"))


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value and its count.

    The columns are unpivoted into (column_name, value) rows and counted
    per value with partial aggregation; ties for the top value go to the
    smallest value in code-point order (Spark compares UTF-8 bytes, which
    orders like code points).
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in columns
    ])).alias("_cv")).select("_cv.column_name", "_cv.v")
    counts = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    per_col = counts.groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("v").alias("v"))).alias("_top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(per_col, "column_name", "left")
    return out.select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                      F.col("_top.v").alias("top"), (-F.col("_top.neg")).cast("long").alias("freq"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Type, non-null and null count of every top-level column, in one aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null")) for i, f in enumerate(fields)]))
    return counts.select("_rows", rows.alias("_c")).select(
        F.lit(table_name).alias("table_name"), "_c.column_name", "_c.data_type", "_c.non_null",
        (F.col("_rows") - F.col("_c.non_null")).alias("nulls"))


def box_stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the most extreme values within 1.5 IQR, outlier count.

    A value lies outside a whisker exactly when it lies outside the fence at
    1.5 IQR, so the counts of distinct values tell both.
    """
    counts = value_counts(df, keys, value)
    q = quantiles_of(counts, keys, QUARTILES, ["q1", "median", "q3"]).withColumn("iqr", F.col("q3") - F.col("q1"))
    inside = F.col("_v").between(F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr"))
    columns = ["n", "q1", "median", "q3", "iqr"]
    return counts.join(q, keys).groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in columns], F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"), F.sum(F.when(inside, 0).otherwise(F.col("_c"))).alias("n_outliers"))


def density_histogram(df: DataFrame, keys: list[str], value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram per key with density = count / (n * width).

    Bin i covers [lo + i w, lo + (i + 1) w) and the last bin also holds
    the maximum.  All bins are emitted (empty ones with count 0); a key
    whose values are all equal gets a single bin with NULL density.
    """
    v = F.col(value)
    vals = df.where(v.isNotNull()).select(*keys, v.alias("v"))
    rng = vals.groupBy(*keys).agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    idx = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("int")
    counted = (vals.join(rng.where(F.col("hi") > F.col("lo")), keys)
               .groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("count")))
    spread = rng.where(F.col("hi") > F.col("lo"))
    all_bins = spread.select(*keys, "n", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = all_bins.join(counted, keys + ["bin"], "left")
    w = (F.col("hi") - F.col("lo")) / bins
    varied = full.select(
        *keys, "bin", (F.col("lo") + F.col("bin") * w).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * w)).alias("density"))
    flat = rng.where(F.col("hi") == F.col("lo")).select(
        *keys, F.lit(0).alias("bin"), F.col("lo").alias("lower"), F.col("lo").alias("upper"),
        F.col("n").alias("count"), F.lit(None).cast("double").alias("density"))
    return varied.unionByName(flat)


def kernel_density(df: DataFrame, key: str, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per key on an even grid, Scott bandwidth s n^(-1/5).

    A key's values are taken in one vectorised pass, a block at a time.  Keys
    with fewer than two values, or only equal ones, give no rows.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf[value].to_numpy(dtype=float)
        n = len(v)
        if n < 2 or v.min() == v.max():
            return pd.DataFrame({key: [], "point": [], "x": [], "density": []})
        h = v.std(ddof=1) * n ** -0.2
        x = np.linspace(v.min() - 3 * h, v.max() + 3 * h, points)
        kernels = sum(np.exp(-((x[:, None] - v[i:i + 4096]) / h) ** 2 / 2).sum(axis=1) for i in range(0, n, 4096))
        return pd.DataFrame({key: pdf[key].iloc[0], "point": np.arange(points), "x": x, "density": kernels / (n * h * math.sqrt(2 * math.pi))})

    rows = per_key_tasks(df.where(F.col(value).isNotNull()).select(key, value), key)
    return rows.groupBy(key).applyInPandas(run, f"{key} {df.schema[key].dataType.simpleString()}, point int, x double, density double")
