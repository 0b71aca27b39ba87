"""EGARCH(1,1,1) volatility with Student-t innovations: filter, fit, simulate.

ln s2_t = omega + alpha (|z_{t-1}| - sqrt(2/pi)) + gamma z_{t-1} + beta ln s2_{t-1},
z_t = r_t / s_t, with unit-variance Student-t(nu) innovations (nu > 2).

The recursion is sequential within a series, so it runs per series in
``applyInPandas`` / ``mapInPandas``: the grouped input is one station's
residual series (bounded by its hours of history) or one parameter row.
The likelihood's sequential part is a minimal Python loop; the density
terms are vectorised in NumPy.  The optimiser is a bounded Nelder-Mead on
transformed parameters (SciPy is not required).
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np

SQRT_2_OVER_PI = math.sqrt(2.0 / math.pi)
#: Log variance before the first change of a series that starts without any.
STILL = -60.0
INIT_WEIGHT_DECAY = 0.94
INIT_WINDOW = 75
PARAM_NAMES = ("omega", "alpha", "gamma", "beta", "nu")


def initial_log_var(r: np.ndarray) -> float:
    """ln of the 0.94-weighted mean of the first 75 squared values (weights sum to 1)."""
    m = min(INIT_WINDOW, len(r))
    w = INIT_WEIGHT_DECAY ** np.arange(m)
    w = w / w.sum()
    v = float(w @ (r[:m] ** 2))
    return math.log(v) if v > 0 else STILL


def filter_log_var(r: np.ndarray, omega: float, alpha: float, gamma: float, beta: float,
                   offsets: np.ndarray | None = None, lns2_start: float | None = None) -> np.ndarray:
    """ln s2_t for t = 1..n (``offsets`` adds a per-row term to the log-variance equation).

    From where the variance leaves the range of numbers the result is NaN.
    """
    beta, exp = float(beta), math.exp
    # in x = -ln s2 / 2 the recursion is x' = constant + shock exp(x) + beta x, as alpha |z| + gamma z = -2 shock exp(x)
    shock = (-0.5 * r[:-1] * (gamma + alpha * np.sign(r[:-1]))).tolist()
    constant = -0.5 * (float(omega) - float(alpha) * SQRT_2_OVER_PI)
    constants = repeat(constant, len(shock)) if offsets is None else (constant - 0.5 * offsets[1:]).tolist()
    first = x = -0.5 * (initial_log_var(r) if lns2_start is None else float(lns2_start))
    try:
        path = [first, *[x := c + u * exp(x) + beta * x for u, c in zip(shock, constants)]]
    except OverflowError:
        path, x = [first], first
        constants = repeat(constant, len(shock)) if offsets is None else constants
        for u, c in zip(shock, constants):
            if not -700 < x < 700:
                break
            x = c + u * exp(x) + beta * x
            path.append(x)
    out = np.full(len(r), np.nan)
    out[:len(path)] = np.fromiter(path, float, len(path)) * -2.0
    gone = ~(np.abs(out) < 1400)
    if gone.any():
        out[gone.argmax():] = np.nan
    return out


def t_loglik(r: np.ndarray, lns2: np.ndarray, nu: float) -> float:
    """Student-t log-likelihood of r given ln s2 (unit-variance parameterisation)."""
    s2 = np.exp(lns2)
    const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2))
    return float(len(r) * const - 0.5 * np.sum(lns2) - (nu + 1) / 2 * np.sum(np.log1p(r * r / ((nu - 2) * s2))))


def loglik(r: np.ndarray, params, offsets_design: np.ndarray | None = None) -> float:
    omega, alpha, gamma, beta, nu = params[:5]
    offsets = None
    if offsets_design is not None:
        offsets = offsets_design @ np.asarray(params[5:], dtype=float)
    lns2 = filter_log_var(r, omega, alpha, gamma, beta, offsets)
    return t_loglik(r, lns2, nu)


# -- parameter transforms: unconstrained theta <-> (omega, alpha, gamma, beta, nu, deltas...)

NU_FLOOR = 2.0 + 1e-6


def to_params(theta: np.ndarray) -> np.ndarray:
    p = np.array(theta, dtype=float)
    p[3] = 1.0 / (1.0 + math.exp(-theta[3])) * 0.999999  # beta in [0, 1)
    p[4] = NU_FLOOR + math.exp(min(theta[4], 8.0))       # nu > 2
    return p


def to_theta(params) -> np.ndarray:
    p = np.array(params, dtype=float)
    b = min(max(p[3] / 0.999999, 1e-9), 1 - 1e-9)
    p[3] = math.log(b / (1 - b))
    p[4] = math.log(max(p[4] - NU_FLOOR, 1e-9))
    return p


def nelder_mead(f, x0: np.ndarray, step: np.ndarray, max_evals: int = 4000, ftol: float = 1e-9, xtol: float = 1e-7):
    """Minimise f from x0; returns (x, fx, converged)."""
    n = len(x0)
    pts = [np.array(x0, dtype=float)]
    for i in range(n):
        p = np.array(x0, dtype=float)
        p[i] += step[i]
        pts.append(p)
    vals = [f(p) for p in pts]
    evals = n + 1
    converged = False
    while evals < max_evals:
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        spread_f = abs(vals[-1] - vals[0])
        spread_x = max(np.max(np.abs(p - pts[0])) for p in pts[1:])
        if spread_f <= ftol * max(1.0, abs(vals[0])) and spread_x <= xtol * max(1.0, np.max(np.abs(pts[0]))):
            converged = True
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        evals += 1
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            evals += 1
            if fe < fr:
                pts[-1], vals[-1] = xe, fe
            else:
                pts[-1], vals[-1] = xr, fr
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            if fr < vals[-1]:
                xc = centroid + 0.5 * (xr - centroid)
            else:
                xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            evals += 1
            if fc < min(fr, vals[-1]):
                pts[-1], vals[-1] = xc, fc
            else:
                for i in range(1, n + 1):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
                    evals += 1
    best = int(np.argmin(vals))
    return pts[best], vals[best], converged


def loglik_and_gradient(r: np.ndarray, theta: np.ndarray, design: np.ndarray | None = None):
    """Log-likelihood and its exact gradient with respect to the unconstrained ``theta``."""
    value, gradient = loglik_then_gradient(r, theta, design)
    return value, gradient()


def loglik_then_gradient(r: np.ndarray, theta: np.ndarray, design: np.ndarray | None = None):
    """Log-likelihood and a function that computes its gradient, which a search needs only at the points it accepts.

    The gradient takes a second pass backwards through the recursion, which
    gives how the likelihood changes with each ln s2_t, later ones included
    (e_t = dl/dh_t + k_t e_{t+1} with k_t = beta - (alpha |z_t| + gamma z_t) / 2),
    so its cost does not depend on the number of parameters.
    """
    p = to_params(theta)
    omega, alpha, gamma, beta, nu = (float(x) for x in p[:5])
    h = filter_log_var(r, omega, alpha, gamma, beta, None if design is None else design @ p[5:])
    if np.isnan(h[-1]):
        return math.nan, lambda: np.zeros(len(theta))
    with np.errstate(all="ignore"):
        z = r * np.exp(-0.5 * h)
        z2 = z * z

    def density(nu):
        const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2))
        with np.errstate(all="ignore"):
            return float(len(r) * const - (nu + 1) / 2 * np.sum(np.log1p(z2 / (nu - 2))))

    def gradient() -> np.ndarray:
        grad = np.zeros(len(theta))
        with np.errstate(all="ignore"):
            q = z2 / (nu - 2)
            dl_dh = -0.5 + 0.5 * (nu + 1) * q / (1 + q)
            az = np.abs(z)
            k = beta - 0.5 * (alpha * az + gamma * z)
            eps = 1e-6 * max(1.0, nu)
            dnu = (density(nu + eps) - density(nu - eps)) / (2 * eps)
            e = 0.0
            effect = [e := d + kt * e for d, kt in zip(dl_dh[:0:-1].tolist(), k[:0:-1].tolist())]
            effect = np.fromiter(effect, float, len(effect))[::-1]  # of ln s2_2 .. ln s2_n; the first one is fixed
            sig = beta / 0.999999
            grad[0] = effect.sum()
            grad[1] = effect @ (az[:-1] - SQRT_2_OVER_PI)
            grad[2] = effect @ z[:-1]
            grad[3] = effect @ h[:-1] * beta * (1 - sig)
            grad[4] = dnu * (nu - NU_FLOOR)
            if design is not None:
                grad[5:] = effect @ design[1:]
        return grad

    return density(nu) - 0.5 * float(np.sum(h)), gradient


def bfgs(fg, x0: np.ndarray, max_iter: int = 300, gtol: float = 1e-6):
    """Minimise with BFGS and a backtracking line search; returns (x, fx, converged).

    ``fg`` gives the value at a point and a function for the gradient there,
    which is None where there is none; such points are not accepted.
    """
    x = np.array(x0, dtype=float)
    f, gradient = fg(x)
    g = gradient() if math.isfinite(f) else None
    if g is None:
        return x, math.inf, False
    n = len(x)
    H = np.eye(n) / max(1.0, float(np.max(np.abs(g))))
    for _ in range(max_iter):
        p = -H @ g
        slope = float(g @ p)
        if slope >= 0:
            H = np.eye(n) / max(1.0, float(np.max(np.abs(g))))
            p = -H @ g
            slope = float(g @ p)
        step = 1.0
        while True:
            xn = x + step * p
            fn, gradient = fg(xn)
            if math.isfinite(fn) and fn <= f + 1e-4 * step * slope and (gn := gradient()) is not None:
                break
            step *= 0.5
            if step < 1e-12:
                return x, f, False
        s = xn - x
        y = gn - g
        x, f, g = xn, fn, gn
        if float(np.max(np.abs(g))) <= gtol * max(1.0, abs(f)):
            return x, f, True
        sy = float(s @ y)
        if sy > 1e-12:
            rho = 1.0 / sy
            I = np.eye(n)
            H = (I - rho * np.outer(s, y)) @ H @ (I - rho * np.outer(y, s)) + rho * np.outer(s, s)
    return x, f, False


def fit(r: np.ndarray, design: np.ndarray | None = None, restarts=None, nested: dict | None = None):
    """Maximum-likelihood EGARCH(1,1,1)-t fit of a residual series.

    ``design`` (n x m) adds m regressors to the log-variance equation.
    BFGS with the exact gradient runs from a few starting points; a short
    Nelder-Mead polish from the best point guards against a stall where
    the surface is flat (nu near 2).  ``nested`` is a fit of the same series
    without ``design``; the search also starts from there, and the result is
    never worse.  Returns dict(params, loglik, converged).
    """
    m = 0 if design is None else design.shape[1]
    lv = float(np.log(np.mean(r * r))) if np.any(r != 0) else 0.0

    def fg(theta):
        try:
            ll, gradient = loglik_then_gradient(r, theta, design)
        except (OverflowError, ValueError, ZeroDivisionError):
            return math.inf, lambda: None

        def downhill():
            try:
                g = gradient()
            except (OverflowError, ValueError, ZeroDivisionError):
                return None
            return -g if np.all(np.isfinite(g)) else None

        return (-ll if math.isfinite(ll) else math.inf), downhill

    def negll(theta):
        try:
            v = loglik(r, to_params(theta), design)
        except (OverflowError, ValueError, ZeroDivisionError):
            return 1e300
        return -v if math.isfinite(v) else 1e300

    starts = restarts or [(0.1, -0.05, 0.9, 6.0), (0.2, 0.0, 0.6, 3.0), (0.05, 0.0, 0.99, 6.0)]
    points = [[lv * (1 - b0), a0, g0, b0, nu0] for a0, g0, b0, nu0 in starts] + ([nested["params"]] if nested else [])
    best = None
    for point in points:
        x, fx, conv = bfgs(fg, to_theta(np.concatenate([point, np.zeros(m)])))
        if best is None or fx < best[1]:
            best = (x, fx, conv)
    gain = math.inf
    while not best[2] and gain > 1e-6 * abs(best[1]):
        # stuck at a cliff: search on from there, without the curvature learnt so far
        x, fx, conv = bfgs(fg, best[0])
        gain, best = best[1] - fx, (x, fx, conv)
    if not best[2]:
        step = np.concatenate([[0.02, 0.02, 0.02, 0.1, 0.1], np.full(m, 0.02)])
        x, fx, conv = nelder_mead(negll, best[0], step, max_evals=1500 + 500 * m, ftol=1e-10, xtol=1e-7)
        if fx < best[1]:
            best = (x, fx, conv)
    params = to_params(best[0])
    if nested and -best[1] < nested["loglik"]:
        return {"params": np.concatenate([nested["params"], np.zeros(m)]), "loglik": nested["loglik"], "converged": nested["converged"]}
    return {"params": params, "loglik": -best[1], "converged": bool(best[2])}


def standardise(r: np.ndarray, omega: float, alpha: float, gamma: float, beta: float):
    """Conditional sigma, z and z^2 of r under fixed parameters."""
    lns2 = filter_log_var(r, omega, alpha, gamma, beta)
    sigma = np.exp(0.5 * lns2)
    z = r / sigma
    return sigma, z, z * z, lns2


def unit_t(rng: np.random.Generator, nu: float, size) -> np.ndarray:
    """Unit-variance Student-t draws."""
    return rng.standard_t(nu, size=size) * math.sqrt((nu - 2.0) / nu)


def simulate_log_var(rng: np.random.Generator, omega: float, alpha: float, gamma: float, beta: float, nu: float,
                     last_log_var: float, last_resid: float, h: int, sims: int):
    """Simulated ln s2 (sims x h) for steps T+1..T+h and the unit-t draws z (sims x h).

    Step 1 is exact (it depends only on the stored state); later steps
    feed each path's own draws back through the recursion.  A state beyond
    the range of numbers gives infinite or NaN variances.
    """
    lns2_prev = np.full(sims, last_log_var, dtype=float)
    lns2 = np.empty((sims, h))
    z = unit_t(rng, nu, (sims, h))
    with np.errstate(all="ignore"):
        z_prev = last_resid / np.exp(0.5 * lns2_prev)
        for j in range(h):
            cur = omega + alpha * (np.abs(z_prev) - SQRT_2_OVER_PI) + gamma * z_prev + beta * lns2_prev
            lns2[:, j] = cur
            z_prev = z[:, j]
            lns2_prev = cur
    return lns2, z


def seed_for(seed: int, key: int) -> np.random.Generator:
    """A generator determined by (seed, key) alone, never by partitioning."""
    return np.random.default_rng(np.random.SeedSequence([int(seed) & 0xFFFFFFFF, int(key) & 0xFFFFFFFFFFFF]))
