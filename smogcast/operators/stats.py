"""Time-series statistics per series: decomposition, unit-root test, partial autocorrelation.

The additive decomposition is pure window and aggregate work.  The
augmented Dickey-Fuller test and the Durbin-Levinson recursion need
small sequential solves, so they run per series in ``applyInPandas``
with NumPy: the grouped input is one series' hourly rows (or its ACF),
bounded by the length of its history, never by raw reading volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.operators.tasks import per_key_tasks

PERIOD = 24

#: MacKinnon (1994) approximate p-value polynomials for the constant-only
#: Dickey-Fuller tau statistic: small-tau and large-tau branches, their
#: switch point, and the bounds beyond which the p-value is 0 or 1.
ADF_TAU_SMALL = (2.1659, 1.4412, 0.038269)
ADF_TAU_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR = -1.61
ADF_TAU_MIN = -18.83
ADF_TAU_MAX = 2.74


def decompose(series: DataFrame, key: str, order: str, value: str, period: int = PERIOD) -> DataFrame:
    """Additive decomposition with a centred 2 x period moving-average trend.

    trend_t averages x_{t-h}/2, x_{t-h+1}..x_{t+h-1}, x_{t+h}/2 (h = period/2)
    and is NULL for the first and last h rows; the seasonal term is the
    mean detrended value of each phase (t mod period) minus the mean of
    those phase means.  Series shorter than 2 periods give no rows.
    Columns: key, order, observed, trend, seasonal, resid, phase.
    """
    half = period // 2
    w = Window.partitionBy(key).orderBy(order)
    whole = Window.partitionBy(key)
    centred = w.rowsBetween(-half, half)
    base = series.select(
        key, order, F.col(value).alias("observed"),
        (F.row_number().over(w) - 1).alias("_t"), F.count(F.lit(1)).over(whole).alias("_n"),
        F.sum(value).over(centred).alias("_s"), F.lag(value, half).over(w).alias("_lo"),
        F.lead(value, half).over(w).alias("_hi"))
    base = base.where(F.col("_n") >= 2 * period)
    inside = (F.col("_t") >= half) & (F.col("_t") <= F.col("_n") - half - 1)
    base = base.withColumn("trend", F.when(inside, (F.col("_s") - 0.5 * F.col("_lo") - 0.5 * F.col("_hi")) / period)) \
        .withColumn("phase", F.pmod(F.col("_t"), F.lit(period)))
    phase_means = base.groupBy(key, "phase").agg(F.avg(F.col("observed") - F.col("trend")).alias("_pm"))
    seasonal = phase_means.withColumn("seasonal", F.col("_pm") - F.avg("_pm").over(Window.partitionBy(key)))
    out = base.join(seasonal.select(key, "phase", "seasonal"), [key, "phase"])
    return out.select(key, order, "observed", "trend", "seasonal",
                      (F.col("observed") - F.col("trend") - F.col("seasonal")).alias("resid"), "phase")


def _normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def adf_p_value(tau: float) -> float:
    """Approximate p-value of the constant-only Dickey-Fuller statistic."""
    if tau < ADF_TAU_MIN:
        return 0.0
    if tau > ADF_TAU_MAX:
        return 1.0
    coef = ADF_TAU_SMALL if tau <= ADF_TAU_STAR else ADF_TAU_LARGE
    return _normal_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def _ols(X: np.ndarray, y: np.ndarray):
    """Least squares: coefficients, SSR and the standard error of each coefficient (None if singular)."""
    xtx = X.T @ X
    if np.linalg.matrix_rank(X) < X.shape[1]:
        return None
    beta = np.linalg.solve(xtx, X.T @ y)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    dof = X.shape[0] - X.shape[1]
    if dof <= 0:
        return None
    cov = np.linalg.inv(xtx) * (ssr / dof)
    return beta, ssr, np.sqrt(np.clip(np.diag(cov), 0, None))


def adf_test(y: np.ndarray) -> tuple:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC.

    Returns (used_lag, adf_stat, p_value); all None when the series is
    shorter than 8 or a regression is singular.
    """
    n = len(y)
    if n < 8 or np.min(y) == np.max(y):
        return None, None, None
    y = y - np.mean(y)  # the constant absorbs the level, which would drown small changes
    max_lag = min(math.ceil(12 * (n / 100.0) ** 0.25), n // 2 - 2)
    dy = np.diff(y)

    def design(p: int, start: int):
        # rows t = start..n-1 (0-based index into y); dy index t-1 is dy_t
        rows = np.arange(start, n)
        cols = [np.ones(len(rows)), y[rows - 1]] + [dy[rows - 1 - j] for j in range(1, p + 1)]
        return np.column_stack(cols), dy[rows - 1]

    best_p, best_ic = None, None
    for p in range(0, max_lag + 1):
        X, target = design(p, max_lag + 1)
        fit = _ols(X, target)
        if fit is None:
            return None, None, None
        m = X.shape[0]
        if fit[1] <= 0:
            ic = -math.inf
        else:
            ic = m * math.log(fit[1] / m) + 2 * (p + 2)
        if best_ic is None or ic < best_ic:
            best_p, best_ic = p, ic
    X, target = design(best_p, best_p + 1)
    fit = _ols(X, target)
    if fit is None or fit[2][1] == 0:
        return best_p, None, None
    tau = float(fit[0][1] / fit[2][1])
    return best_p, tau, adf_p_value(tau)


def adf_by_key(series: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """ADF test of each key's series: key, n, used_lag, adf_stat, p_value, stationary."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        y = pdf[value].to_numpy(dtype=float)
        used, tau, p = adf_test(y)
        return pd.DataFrame({key: [pdf[key].iloc[0]], "n": [len(y)], "used_lag": [used], "adf_stat": [tau],
                             "p_value": [p], "stationary": [None if p is None else bool(p < 0.05)]})
    schema = f"{key} bigint, n bigint, used_lag int, adf_stat double, p_value double, stationary boolean"
    return per_key_tasks(series.select(key, order, value), key).groupBy(key).applyInPandas(run, schema)


def durbin_levinson(acf: np.ndarray) -> np.ndarray:
    """Partial autocorrelations 0..K from autocorrelations 0..K (Yule-Walker)."""
    k_max = len(acf) - 1
    pacf = np.zeros(k_max + 1)
    pacf[0] = 1.0
    phi = np.zeros(0)
    v = 1.0
    for k in range(1, k_max + 1):
        if v <= 0:
            pacf[k:] = np.nan
            break
        num = acf[k] - (phi @ acf[1:k][::-1] if k > 1 else 0.0)
        a = num / v
        phi = np.concatenate([phi - a * phi[::-1], [a]])
        v = v * (1 - a * a)
        pacf[k] = a
    return pacf


def pacf_by_key(acf_df: DataFrame, key: str) -> DataFrame:
    """Partial autocorrelation per key from an ACF table (key, lag, acf, n)."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        p = durbin_levinson(pdf["acf"].to_numpy(dtype=float))
        n = int(pdf["n"].iloc[0])
        band = np.where(pdf["lag"].to_numpy() == 0, 0.0, 1.959964 / math.sqrt(n))
        return pd.DataFrame({key: pdf[key].to_numpy(), "lag": pdf["lag"].to_numpy(), "pacf": p, "band": band})
    return acf_df.select(key, "lag", "acf", "n").groupBy(key).applyInPandas(
        run, f"{key} bigint, lag int, pacf double, band double")
