"""Correlations and autocorrelation functions per key.

Correlations of a series with itself take one vectorised pass over the key's
series.  Pearson correlation of two columns is computed from pairwise-complete sums with a
guarded division, so a constant column yields NULL instead of failing
the whole job (ANSI mode raises on division by zero).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.operators.tasks import per_key_tasks

BARTLETT_Z = 1.959964


def pairwise_corr(df: DataFrame, keys: list[str], x: str, y: str, name: str = "corr",
                  count_name: str = "n_pairs") -> DataFrame:
    """Pearson correlation per key over rows where both x and y are non-null.

    NULL when fewer than 2 pairs or either side has zero variance.  Uses
    Spark's numerically stable covariance/variance aggregates.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    agg = df.groupBy(*keys).agg(
        F.count(F.when(both, 1)).alias(count_name),
        F.covar_samp(xs, ys).alias("_cov"),
        F.var_samp(xs).alias("_vx"), F.var_samp(ys).alias("_vy"))
    ok = (F.col(count_name) >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    corr = F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return agg.select(*keys, corr.alias(name), F.col(count_name))


def acf(series: DataFrame, key: str, order: str, value: str, max_lag: int) -> DataFrame:
    """Sample autocorrelation per key for lags 0..K, K = min(max_lag, n - 1).

    r_k = sum_{t>k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2 with one
    overall mean m.  All lags of a key come from one Fourier transform of its
    series, padded so that its ends do not meet.  Keys with fewer than two
    values, or only equal ones, give no rows.  Columns: key, lag, acf, n.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(order)[value].to_numpy(dtype=float)
        n = len(x)
        sums = np.zeros(0)
        if n > 1 and x.min() < x.max():
            power = np.abs(np.fft.rfft(x - x.mean(), 1 << (2 * n - 1).bit_length())) ** 2
            sums = np.fft.irfft(power)[:min(max_lag, n - 1) + 1]
        return pd.DataFrame({key: pdf[key].iloc[0], "lag": np.arange(len(sums)), "acf": sums / sums[:1], "n": n})

    rows = per_key_tasks(series.where(F.col(value).isNotNull()).select(key, order, value), key)
    return rows.groupBy(key).applyInPandas(run, f"{key} {series.schema[key].dataType.simpleString()}, lag int, acf double, n bigint")


def lagged_corr(grid: DataFrame, key: str, order: str, value: str, max_lag: int) -> DataFrame:
    """Pearson correlation per key of a gap-free grid's values with those 1..max_lag rows earlier.

    Only pairs without a null count; corr is null for fewer than two of them or
    where one side never varies.  Columns: key, lag, corr, n_pairs.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(order)[value].to_numpy(dtype=float)
        rows = []
        for lag in range(1, max_lag + 1):
            pairs = np.stack([x[lag:], x[:max(len(x) - lag, 0)]])
            pairs = pairs[:, ~np.isnan(pairs).any(axis=0)]
            varied = pairs.shape[1] > 1 and (pairs.min(axis=1) < pairs.max(axis=1)).all()
            rows.append((pdf[key].iloc[0], lag, np.corrcoef(pairs)[0, 1] if varied else None, pairs.shape[1]))
        return pd.DataFrame(rows, columns=[key, "lag", "corr", "n_pairs"])

    return per_key_tasks(grid.select(key, order, value), key).groupBy(key).applyInPandas(
        run, f"{key} {grid.schema[key].dataType.simpleString()}, lag int, corr double, n_pairs bigint")


def bartlett_band(acf_df: DataFrame, key: str) -> DataFrame:
    """95% Bartlett band: z sqrt((1 + 2 sum_{0<j<k} r_j^2) / n), 0 at lag 0."""
    w = Window.partitionBy(key).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("acf") ** 2)).over(w), F.lit(0.0))
    band = F.when(F.col("lag") == 0, F.lit(0.0)).otherwise(
        F.lit(BARTLETT_Z) * F.sqrt((1 + 2 * prior) / F.col("n")))
    return acf_df.withColumn("band", band)


def ljung_box_p_value(q, h: int):
    """Upper tail of chi-square with even ``h`` degrees of freedom at ``q`` (closed form)."""
    half = F.col(q) / 2 if isinstance(q, str) else q / 2
    terms = None
    for j in range(h // 2):
        term = F.pow(half, F.lit(float(j))) / F.lit(float(math.factorial(j)))
        terms = term if terms is None else terms + term
    return F.exp(-half) * terms
