"""Student-t quantiles for whole columns (no SciPy needed).

The distribution function uses the regularised incomplete beta function (Lentz
continued fraction).  Quantiles invert it by safeguarded Newton steps, for all
values of an Arrow batch at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

TINY = 1e-300
log_gamma = np.vectorize(math.lgamma, otypes=[float])


def continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The continued fraction of the incomplete beta function; it converges fast for x below (a + 1) / (a + b + 2)."""
    away = lambda v: np.where(np.abs(v) < TINY, TINY, v)
    c = np.ones_like(x)
    d = 1 / away(1 - (a + b) * x / (a + 1))
    h = d
    for m in range(1, 300):
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / away(1 + term * d), away(1 + term / c)
            h = h * d * c
        if np.all(np.abs(d * c - 1) < 1e-14):
            break
    return h


def log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def beta_share(a: np.ndarray, b: np.ndarray, x: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Regularised incomplete beta function I_x(a, b) for 0 < x < 1; ``scale`` is ``log_beta(a, b)``."""
    front = np.exp(a * np.log(x) + b * np.log1p(-x) - scale)
    swap = x >= (a + 1) / (a + b + 2)
    a, b, x = np.where(swap, b, a), np.where(swap, a, b), np.where(swap, 1 - x, x)
    share = front * continued_fraction(a, b, x) / a
    return np.where(swap, 1 - share, share)


def upper_tail(t: np.ndarray, nu: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Probability of more than ``t`` > 0; ``scale`` is ``log_beta(nu / 2, 1 / 2)``."""
    x = np.clip(nu / (nu + t * t), TINY, 1 - 1e-16)
    return beta_share(nu / 2, np.full_like(nu, 0.5), x, scale) / 2


def quantiles(p: np.ndarray, nu: np.ndarray) -> np.ndarray:
    """Quantiles of the Student-t distribution with ``nu`` degrees of freedom; NaN unless 0 < p < 1 and nu > 0."""
    p, nu = np.broadcast_arrays(np.asarray(p, dtype=float), np.asarray(nu, dtype=float))
    out = np.where(p == 0.5, 0.0, np.nan)
    rows = np.flatnonzero((p > 0) & (p < 1) & (p != 0.5) & (nu > 0))
    if not len(rows):
        return out
    tail, v = np.minimum(p[rows], 1 - p[rows]), nu[rows]
    scale = log_beta(v / 2, np.full_like(v, 0.5))
    low, high = np.zeros(len(rows)), np.ones(len(rows))
    while (short := (upper_tail(high, v, scale) > tail) & (high < 1e150)).any():
        low, high = np.where(short, high, low), np.where(short, 2 * high, high)
    x = (low + high) / 2
    for _ in range(200):
        above = upper_tail(x, v, scale) - tail
        low, high = np.where(above > 0, x, low), np.where(above > 0, high, x)
        density = np.exp(-scale - np.log(v) / 2 - (v + 1) / 2 * np.log1p(x * x / v))
        step = x + above / np.maximum(density, TINY)
        step = np.where((step > low) & (step < high), step, (low + high) / 2)
        done = np.abs(step - x) <= 1e-12 * np.maximum(1, x)
        x = step
        if done.all():
            break
    out[rows] = np.where(p[rows] < 0.5, -x, x)
    return out


@F.pandas_udf(T.DoubleType())
def t_quantile(p: pd.Series, nu: pd.Series) -> pd.Series:
    """Column of Student-t quantiles."""
    return pd.Series(quantiles(p.to_numpy(dtype=float), nu.to_numpy(dtype=float)))
