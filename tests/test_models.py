"""Statistics and models on seeded synthetic series with planted answers."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.operators import correlation as C
from smogcast.operators import egarch as EG
from smogcast.operators import meanmodel as MM
from smogcast.operators import stats as S
from smogcast.operators.student_t import quantiles
from smogcast.plans import forecasting as FC
from smogcast.plans import models as MD

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def frame_df(spark, series: dict, extra=None):
    """A training-frame-like DataFrame: location_id, hour_utc, y, is_missing, imputed, log_offset."""
    rows = []
    for key, (y, x) in series.items():
        for t in range(len(y)):
            rows.append((key, T0 + dt.timedelta(hours=t), float(y[t]), int(x[t]), float(math.exp(y[t]) - 0.5), 0.5))
    return spark.createDataFrame(rows, "location_id long, hour_utc timestamp, y double, is_missing int, "
                                       "imputed double, log_offset double")


def simulate_mean_model(rng, n, phi1, phi2, b, outage_every=97):
    x = np.zeros(n, dtype=int)
    x[::outage_every] = 1
    d = np.zeros(n)
    u = np.zeros(n)
    e = rng.normal(0, 0.1, n)
    for t in range(26, n):
        d[t] = phi1 * d[t - 1] + phi2 * d[t - 2] + e[t]
        u[t] = u[t - 24] + d[t]
    return u + b * x, x


def raw_ssr(y, x, a1, a2, g):
    u = y - g * x
    d = u[24:] - u[:-24]
    e = d[2:] - a1 * d[1:-1] - a2 * d[:-2]
    return float(e @ e)


def test_mean_model_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(7)
    y, x = simulate_mean_model(rng, 3000, 0.6, 0.2, 0.8)
    flat, fx = simulate_mean_model(rng, 1000, 0.5, 0.1, 0.0)
    fx[:] = 0
    fits = {r.location_id: r for r in MD.fit_mean_model(frame_df(spark, {1: (y, x), 2: (flat, fx)})).collect()}
    f = fits[1]
    assert f.phi1 == pytest.approx(0.6, abs=0.05) and f.phi2 == pytest.approx(0.2, abs=0.05)
    assert f.b == pytest.approx(0.8, abs=0.05)
    assert f.n == 3000 - 26 and len(f.tail) == 26 and f.tail[-1] == pytest.approx(y[-1])
    best = raw_ssr(y, x, f.phi1, f.phi2, f.b)
    assert f.sigma2 == pytest.approx(best / f.n, rel=1e-6)
    for da in [(1e-3, 0, 0), (0, 1e-3, 0), (0, 0, 1e-3), (-1e-3, 0, 0), (0, -1e-3, 0), (0, 0, -1e-3)]:
        assert raw_ssr(y, x, f.phi1 + da[0], f.phi2 + da[1], f.b + da[2]) >= best
    assert fits[2].b == 0.0
    assert f.aic == pytest.approx(8 - 2 * f.loglik)


def test_seasonal_ar_minimises_its_sum_of_squares(spark):
    rng = np.random.default_rng(3)
    n = 2500
    s = np.zeros(n)
    e = np.zeros(n)
    w = rng.normal(0, 0.1, n)
    for t in range(26, n):
        e[t] = 0.5 * e[t - 24] + w[t]
        s[t] = 0.6 * s[t - 1] + 0.1 * s[t - 2] + e[t]
    y = np.zeros(n)
    for t in range(24, n):
        y[t] = y[t - 24] + s[t]
    rows = [(1, T0 + dt.timedelta(hours=t), float(y[t])) for t in range(n)]
    df = spark.createDataFrame(rows, "location_id long, hour_utc timestamp, ly double")
    g = MM.seasonal_ar_gram(df, y="ly")
    fit = MM.solve_grams(g, "location_id", ("phi1", "phi2", "seasonal_phi"), 100).first()
    assert fit.phi1 == pytest.approx(0.6, abs=0.06) and fit.seasonal_phi == pytest.approx(0.5, abs=0.06)
    ss = y[24:] - y[:-24]

    def ssr(p1, p2, P):
        ee = ss[2:] - p1 * ss[1:-1] - p2 * ss[:-2]
        ww = ee[24:] - P * ee[:-24]
        return float(ww @ ww)
    best = ssr(fit.phi1, fit.phi2, fit.seasonal_phi)
    assert fit.sigma2 == pytest.approx(best / fit.n, rel=1e-6)
    for d in np.eye(3) * 1e-3:
        assert ssr(fit.phi1 + d[0], fit.phi2 + d[1], fit.seasonal_phi + d[2]) >= best
        assert ssr(fit.phi1 - d[0], fit.phi2 - d[1], fit.seasonal_phi - d[2]) >= best


def test_adf_separates_noise_from_random_walk():
    rng = np.random.default_rng(11)
    noise = rng.normal(size=800)
    walk = np.cumsum(rng.normal(size=800))
    _, tau_noise, p_noise = S.adf_test(noise)
    _, _, p_walk = S.adf_test(walk)
    assert p_noise < 0.05 and p_walk > 0.05 and tau_noise < -3.43
    assert S.adf_test(np.ones(5)) == (None, None, None)


def test_adf_statistic_matches_direct_regression():
    rng = np.random.default_rng(5)
    y = np.cumsum(rng.normal(size=300)) * 0.1 + rng.normal(size=300)
    used, tau, _ = S.adf_test(y)
    dy = np.diff(y)
    rows = np.arange(used + 1, len(y))
    X = np.column_stack([np.ones(len(rows)), y[rows - 1]] + [dy[rows - 1 - j] for j in range(1, used + 1)])
    target = dy[rows - 1]
    beta, res, *_ = np.linalg.lstsq(X, target, rcond=None)
    sigma2 = float(res[0]) / (len(rows) - X.shape[1])
    se = math.sqrt(sigma2 * np.linalg.inv(X.T @ X)[1, 1])
    assert tau == pytest.approx(beta[1] / se, rel=1e-8)


def test_adf_p_value_branches():
    assert S.adf_p_value(-3.43) == pytest.approx(0.01, abs=0.001)
    assert S.adf_p_value(-2.86) == pytest.approx(0.05, abs=0.001)
    assert S.adf_p_value(-2.57) == pytest.approx(0.10, abs=0.001)
    assert S.adf_p_value(-20) == 0.0 and S.adf_p_value(3) == 1.0


def test_decomposition_recovers_daily_sine(spark):
    n = 24 * 20
    t = np.arange(n)
    x = 0.05 * t + 5 * np.sin(2 * np.pi * t / 24)
    rows = [(1, T0 + dt.timedelta(hours=int(i)), float(v)) for i, v in enumerate(x)]
    rows += [(2, T0 + dt.timedelta(hours=i), 1.0) for i in range(47)]
    df = spark.createDataFrame(rows, "location_id long, hour_utc timestamp, pm25 double")
    d = S.decompose(df, "location_id", "hour_utc", "pm25")
    strength = d.groupBy("location_id").agg(F.stddev_pop("seasonal").alias("s")).collect()
    assert [r.location_id for r in strength] == [1]
    assert strength[0].s == pytest.approx(5 / math.sqrt(2), rel=1e-3)


def test_acf_and_pacf_of_ar1(spark):
    rng = np.random.default_rng(2)
    n = 5000
    x = np.zeros(n)
    for t in range(1, n):
        x[t] = 0.7 * x[t - 1] + rng.normal()
    rows = [(1, T0 + dt.timedelta(hours=i), float(v)) for i, v in enumerate(x)]
    rows += [(2, T0 + dt.timedelta(hours=i), 3.0) for i in range(50)] + [(3, T0, 1.0)]
    df = spark.createDataFrame(rows, "location_id long, hour_utc timestamp, v double")
    a = C.acf(df, "location_id", "hour_utc", "v", 10)
    got = {r.lag: r.acf for r in a.where("location_id = 1").collect()}
    assert {r.location_id for r in a.collect()} == {1}
    c = x - x.mean()
    for k in range(11):
        assert got[k] == pytest.approx(float(c[k:] @ c[:n - k] / (c @ c)), rel=1e-9)
    assert got[1] == pytest.approx(0.7, abs=0.03)
    p = {r.lag: r.pacf for r in S.pacf_by_key(a, "location_id").collect()}
    assert p[1] == pytest.approx(got[1])
    assert all(abs(p[k]) < 0.05 for k in range(2, 11))
    # direct Yule-Walker solve of order 3
    r = np.array([got[k] for k in range(4)])
    R = np.array([[r[abs(i - j)] for j in range(3)] for i in range(3)])
    assert p[3] == pytest.approx(np.linalg.solve(R, r[1:4])[-1], rel=1e-9)


def test_egarch_recovers_parameters():
    rng = np.random.default_rng(4)
    n = 6000
    om, al, ga, be, nu = 0.02, 0.2, -0.05, 0.9, 6.0
    r = np.empty(n)
    lns2 = om / (1 - be)
    z = EG.unit_t(rng, nu, n)
    for t in range(n):
        r[t] = math.exp(lns2 / 2) * z[t]
        lns2 = om + al * (abs(z[t]) - EG.SQRT_2_OVER_PI) + ga * z[t] + be * lns2
    res = EG.fit(r)
    p = res["params"]
    assert p[1] == pytest.approx(al, abs=0.06) and p[2] == pytest.approx(ga, abs=0.04)
    assert p[3] == pytest.approx(be, abs=0.06) and p[4] == pytest.approx(nu, abs=2.0)
    assert res["loglik"] == pytest.approx(EG.loglik(r, p))
    assert res["loglik"] >= EG.loglik(r, (om, al, ga, be, nu)) - 1e-6 * abs(res["loglik"])


@pytest.mark.parametrize("m", [0, 2])
def test_egarch_gradient_matches_differences(m):
    rng = np.random.default_rng(5)
    r, design = rng.standard_normal(300), rng.standard_normal((300, m)) if m else None
    theta = EG.to_theta([0.05, 0.2, -0.05, 0.9, 6.0] + [0.1, -0.1][:m])
    value, gradient = EG.loglik_and_gradient(r, theta, design)
    assert value == pytest.approx(EG.loglik(r, EG.to_params(theta), design))
    for i, step in enumerate(1e-5 * np.eye(len(theta))):
        up, down = (EG.loglik(r, EG.to_params(theta + d), design) for d in (step, -step))
        assert gradient[i] == pytest.approx((up - down) / 2e-5, rel=1e-4, abs=1e-4)


def test_search_computes_gradients_only_where_it_goes():
    scale, values, gradients = np.array([1.0, 300.0]), [], []

    def parabola(x):
        values.append(x)
        return float(scale @ x ** 2), lambda: gradients.append(x) or 2 * scale * x

    x, fx, converged = EG.bfgs(parabola, np.array([0.03, 0.02]))
    assert converged and np.allclose(x, 0, atol=1e-5)
    assert len(gradients) < len(values)


def test_egarch_search_goes_on_when_it_stops_early(monkeypatch):
    r = np.random.default_rng(6).standard_normal(400) * np.repeat([1.0, 3.0, 1.0, 2.0], 100)
    best, search = EG.fit(r), EG.bfgs
    monkeypatch.setattr(EG, "bfgs", lambda fg, x0: search(fg, x0, max_iter=8))
    monkeypatch.setattr(EG, "nelder_mead", lambda f, x0, *args, **options: (x0, f(x0), False))
    assert EG.fit(r)["loglik"] == pytest.approx(best["loglik"], rel=1e-5)


def test_egarch_gradient_outside_the_range_of_numbers():
    value, gradient = EG.loglik_and_gradient(np.tile([1.0, -1.0], 50), EG.to_theta([-900.0, 0.1, -0.5, 0.9, 6.0]))
    assert np.isnan(value) and not gradient.any()


def test_student_t_quantiles():
    got = quantiles([0.975, 0.95, 0.5, 0.01, 0.99, 0.9, 0.0, 1.0], [10, 3, 4, 2.3, 2.3, 2, 5, 5])
    closed_form = 0.8 / (0.9 * 0.1 * 2) ** 0.5  # two degrees of freedom
    assert got[:6] == pytest.approx([2.2281388519649385, 2.3533634348018264, 0.0, -got[4], got[4], closed_form], rel=1e-9)
    assert np.isnan(got[6:]).all()


def test_periodic_series_forecast_repeats_last_day(spark):
    day = [math.log(10 + 5 * math.sin(2 * math.pi * h / 24) + 0.005) for h in range(24)]
    state = (day * 2)[-26:]
    df = spark.createDataFrame([(1, T0, 0.7, 0.2, state)],
                               "location_id long, last_ts timestamp, phi1 double, phi2 double, state array<double>")
    fc = FC.explode_forecast(df, 30, []).orderBy("step").collect()
    assert [r.mean_log for r in fc] == pytest.approx([state[-24 + (j % 24)] for j in range(30)])
    assert fc[0].ts.replace(tzinfo=dt.timezone.utc) == T0 + dt.timedelta(hours=1)


def test_simulation_is_repeatable_and_partition_free(spark):
    rows = [(k, 0.05, 0.2, -0.05, 0.9, 5.0, 0.5, 0.3, [math.log(20.0)] * 24, 0.005) for k in range(1, 6)]
    schema = ("location_id long, omega double, alpha double, gamma double, beta double, nu double, "
              "last_log_var double, last_resid double, mean_log array<double>, offset double")
    df = spark.createDataFrame(rows, schema)
    a = sorted(FC.simulate(df, 24, 500, 42).collect())
    b = sorted(FC.simulate(df.repartition(3), 24, 500, 42).collect())
    c = sorted(FC.simulate(df, 24, 500, 43).collect())
    assert a == b and a != c
    first = [r for r in a if r.step == 1][0]
    z = 0.3 / math.exp(0.25)
    exact = 0.05 + 0.2 * (abs(z) - EG.SQRT_2_OVER_PI) - 0.05 * z + 0.9 * 0.5
    assert first.vol == pytest.approx(math.exp(exact / 2) / 10)
