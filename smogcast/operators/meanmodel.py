"""Seasonally differenced AR(2) mean models fitted by conditional least squares.

Both models share one shape.  With six lagged columns v = (v0..v5) per
row, the residual is  e = v0 - a1 v1 - a2 v2 - g (v3 - a1 v4 - a2 v5),
i.e. c' v with c = (1, -a1, -a2, -g, g a1, g a2):

* mean model: v = (D_t, D_{t-1}, D_{t-2}, X_t, X_{t-1}, X_{t-2}) with
  D_t = y_t - y_{t-24}, X_t = x_t - x_{t-24}; (a1, a2, g) = (phi1, phi2, b);
* seasonal AR: v = (s_t, s_{t-1}, s_{t-2}, s_{t-24}, s_{t-25}, s_{t-26})
  with s_t = y_t - y_{t-24}; (a1, a2, g) = (p1, p2, P).

The sum of squares is c' G c, where G = sum v v' is a 6 x 6 Gram
matrix.  Spark builds G per series with lag windows and one keyed
aggregate (21 sums), so the data pass is fully parallel; the
three-parameter minimisation then runs on G alone, per series, in a
tiny NumPy helper.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAIRS = [(i, j) for i in range(6) for j in range(i, 6)]


def gram_columns(vs: list[Column]) -> list[Column]:
    """The 21 distinct sums of products of six columns, named g{i}{j}."""
    return [F.sum(vs[i] * vs[j]).alias(f"g{i}{j}") for i, j in PAIRS]


def gram_from_row(row) -> np.ndarray:
    g = np.zeros((6, 6))
    for i, j in PAIRS:
        g[i, j] = g[j, i] = float(row[f"g{i}{j}"])
    return g


def _coef(a1: float, a2: float, g: float) -> np.ndarray:
    return np.array([1.0, -a1, -a2, -g, g * a1, g * a2])


def ssr(G: np.ndarray, a1: float, a2: float, g: float) -> float:
    c = _coef(a1, a2, g)
    return float(c @ G @ c)


def _solve_a(G: np.ndarray, g: float):
    """Least-squares (a1, a2) for fixed g: regress z0 on z1, z2 with z_j = v_j - g v_{j+3}."""
    A = np.zeros((3, 6))
    for j in range(3):
        A[j, j] = 1.0
        A[j, j + 3] = -g
    gz = A @ G @ A.T
    m = gz[1:, 1:]
    if abs(np.linalg.det(m)) < 1e-300:
        return None
    return np.linalg.solve(m, gz[1:, 0])


def _solve_g(G: np.ndarray, a1: float, a2: float) -> float:
    """Least-squares g for fixed (a1, a2): regress w on q (0 when q never varies)."""
    a = np.array([1.0, -a1, -a2])
    num = a @ G[0:3, 3:6] @ a
    den = a @ G[3:6, 3:6] @ a
    return float(num / den) if den > 1e-12 * max(1.0, abs(G[0, 0])) else 0.0


def fit_bilinear(G: np.ndarray, g_fixed_zero: bool = False, max_iter: int = 5000, tol: float = 1e-14):
    """Minimise c' G c over (a1, a2, g) by alternating exact least-squares steps.

    Each step solves its block exactly, so the sum of squares never
    rises; several starting values of g guard against a poor local
    stationary point.  Returns (a1, a2, g, ssr) or None when singular.
    """
    best = None
    starts = [0.0] if g_fixed_zero else [0.0, 0.5, -0.5, 0.9]
    for g0 in starts:
        g = g0
        prev = math.inf
        a = None
        for _ in range(max_iter):
            a = _solve_a(G, g)
            if a is None:
                break
            if not g_fixed_zero:
                g = _solve_g(G, a[0], a[1])
            cur = ssr(G, a[0], a[1], g)
            if prev - cur <= tol * max(1.0, abs(cur)):
                break
            prev = cur
        if a is None:
            continue
        cur = ssr(G, a[0], a[1], g)
        if best is None or cur < best[3]:
            best = (float(a[0]), float(a[1]), float(g), cur)
    return best


def gaussian_loglik(ssr_value: float, n: int) -> float:
    sigma2 = ssr_value / n
    return -n / 2.0 * (math.log(2 * math.pi * sigma2) + 1.0)


def _lagged(col: str, w, k: int) -> Column:
    return F.lag(col, k).over(w) if k else F.col(col)


def mean_model_gram(frame: DataFrame, key: str = "location_id", order: str = "hour_utc",
                    y: str = "y", x: str = "is_missing") -> DataFrame:
    """Per key: n (rows with 26 earlier rows), Gram sums g{i}{j}, and whether x varies."""
    w = Window.partitionBy(key).orderBy(order)
    D = [_lagged(y, w, j) - F.lag(y, j + 24).over(w) for j in range(3)]
    X = [_lagged(x, w, j).cast("double") - F.lag(x, j + 24).over(w).cast("double") for j in range(3)]
    rows = frame.select(key, F.row_number().over(w).alias("_rn"), *[c.alias(f"v{i}") for i, c in enumerate(D + X)],
                        F.col(x).cast("double").alias("_x"))
    used = rows.where(F.col("_rn") > 26)
    vs = [F.col(f"v{i}") for i in range(6)]
    return (used.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *gram_columns(vs))
            .join(rows.groupBy(key).agg((F.max("_x") > F.min("_x")).alias("x_varies")), key))


def seasonal_ar_gram(frame: DataFrame, key: str = "location_id", order: str = "hour_utc",
                     y: str = "ly") -> DataFrame:
    """Per key: n (rows where every term is non-null) and Gram sums of the seasonal AR columns."""
    w = Window.partitionBy(key).orderBy(order)
    s = [_lagged(y, w, k) - F.lag(y, k + 24).over(w) for k in (0, 1, 2, 24, 25, 26)]
    rows = frame.select(key, *[c.alias(f"v{i}") for i, c in enumerate(s)])
    vs = [F.col(f"v{i}") for i in range(6)]
    complete = rows.where(reduce(lambda a, b: a & b, [v.isNotNull() for v in vs]))
    return complete.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *gram_columns(vs))


def solve_grams(grams: DataFrame, key: str, names: tuple[str, str, str], min_rows: int = 100,
                zero_g_column: str | None = None, k_params: int = 4) -> DataFrame:
    """Fit every key's model from its Gram row (one small NumPy solve per key, no shuffle).

    Columns: key, the three parameter names, sigma2, n, loglik, aic.
    """
    a1n, a2n, gn = names

    def run(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                n = int(row["n"])
                if n < min_rows:
                    continue
                G = gram_from_row(row)
                zero = zero_g_column is not None and not bool(row[zero_g_column])
                fit = fit_bilinear(G, g_fixed_zero=zero)
                if fit is None or fit[3] <= 0:
                    continue
                ll = gaussian_loglik(fit[3], n)
                out.append({key: row[key], a1n: fit[0], a2n: fit[1], gn: fit[2], "sigma2": fit[3] / n,
                            "n": n, "loglik": ll, "aic": 2 * k_params - 2 * ll})
            yield pd.DataFrame(out, columns=[key, a1n, a2n, gn, "sigma2", "n", "loglik", "aic"])

    schema = f"{key} bigint, {a1n} double, {a2n} double, {gn} double, sigma2 double, n bigint, loglik double, aic double"
    return grams.mapInPandas(run, schema)


def forecast_path(state: Column, phi1: Column, phi2: Column, h) -> Column:
    """Extend a state of the last 26 (adjusted) log values by h steps.

    d_t = u_t - u_{t-24}; d_{T+j} = phi1 d_{T+j-1} + phi2 d_{T+j-2};
    u_{T+j} = u_{T+j-24} + d_{T+j}.  Returns the h forecasts in order,
    computed with a higher-order ``aggregate`` inside the JVM.
    """
    hcol = F.lit(h) if isinstance(h, int) else h

    def step(acc, _j):
        n = F.size(acc)
        d1 = F.element_at(acc, n) - F.element_at(acc, n - 24)
        d2 = F.element_at(acc, n - 1) - F.element_at(acc, n - 25)
        nxt = F.element_at(acc, n - 23) + phi1 * d1 + phi2 * d2
        return F.concat(acc, F.array(nxt))

    grown = F.aggregate(F.sequence(F.lit(1), hcol), state, step)
    return F.slice(grown, F.size(state) + 1, hcol)


def coefficient_errors(G: np.ndarray, a1: float, a2: float, g: float, n: int) -> np.ndarray:
    """Gauss-Newton standard errors of (a1, a2, g) from the Gram matrix.

    The residual is c(theta)' v, so its Jacobian is dc/dtheta' v and
    J'J = dc' G dc; the covariance is sigma2 (J'J)^-1 with sigma2 = SSR / n.
    """
    dc = np.array([
        [0.0, -1.0, 0.0, 0.0, g, 0.0],
        [0.0, 0.0, -1.0, 0.0, 0.0, g],
        [0.0, 0.0, 0.0, -1.0, a1, a2],
    ]).T
    jtj = dc.T @ G @ dc
    sigma2 = ssr(G, a1, a2, g) / n
    try:
        cov = np.linalg.inv(jtj) * sigma2
    except np.linalg.LinAlgError:
        return np.full(3, np.nan)
    return np.sqrt(np.clip(np.diag(cov), 0, None))
