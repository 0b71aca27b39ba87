"""Model jobs on the shipped tables, checked against independent NumPy computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.operators import egarch as EG
from smogcast.plans import forecasting as FC
from smogcast.plans import models as MD
from smogcast.sources import registry as R
from smogcast.sources import tables


def independent_loglik(r, omega, alpha, gamma, beta, nu):
    w = 0.94 ** np.arange(min(75, len(r)))
    lns2 = math.log(float((w / w.sum()) @ (r[:len(w)] ** 2)))
    total = 0.0
    for x in r:
        s2 = math.exp(lns2)
        total += (math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(math.pi * (nu - 2) * s2)
                  - (nu + 1) / 2 * math.log(1 + x * x / ((nu - 2) * s2)))
        z = x / math.sqrt(s2)
        lns2 = omega + alpha * (abs(z) - math.sqrt(2 / math.pi)) + gamma * z + beta * lns2
    return total


def test_volatility_fit_is_a_local_maximum(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    fits = MD.volatility_model_fit(spark, tables_dir).collect()
    assert fits
    resid = MD.scaled_residuals(MD.fitted_residuals(spark, tables_dir))
    for f in fits:
        r = np.array([x.r for x in resid.where(F.col("location_id") == f.location_id).orderBy("hour_utc").collect()])
        assert f.n == len(r) and f.nu > 2 and 0 <= f.beta < 1
        ll = independent_loglik(r, f.omega, f.alpha, f.gamma, f.beta, f.nu)
        assert f.loglik == pytest.approx(ll, rel=1e-9)
        assert f.aic == pytest.approx(10 - 2 * f.loglik)
        p = np.array([f.omega, f.alpha, f.gamma, f.beta, f.nu])
        for j in range(5):
            for sgn in (-1, 1):
                q = p.copy()
                q[j] += sgn * 0.02 * max(abs(q[j]), 0.05)
                if q[4] <= 2 or not 0 <= q[3] < 1:
                    continue
                assert independent_loglik(r, *q) <= f.loglik + 1e-3 * abs(f.loglik)


def test_quantile_forecast_within_allowed_error(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    q = FC.quantile_of(tables.archive_records(spark, tables_dir), tables.model_registry(spark, tables_dir),
                       24, 5000, 90.0, seed=7).collect()
    assert q
    models = {m.location_id: m for m in R.latest_models(tables.model_registry(spark, tables_dir), True).collect()}
    rng = np.random.default_rng(12345)
    by_station = {}
    for row in q:
        by_station.setdefault(row.location_id, []).append(row)
    for key, rows in by_station.items():
        rows.sort(key=lambda x: x.step)
        v = models[key].vol
        mean_log = np.array([x.mean_log for x in rows])
        lns2, z = EG.simulate_log_var(rng, v.omega, v.alpha, v.gamma, v.beta, v.nu, v.last_log_var, v.last_resid,
                                      24, 200_000)
        with np.errstate(over="ignore"):
            paths = np.exp(mean_log[None, :] + np.exp(0.5 * lns2) * z / 10) - rows[0].offset
        for j, row in enumerate(rows):
            col = paths[:, j]
            for value, level, clip in ((row.median, 0.5, False), (row.lower, 0.05, True), (row.upper, 0.95, True)):
                lo, hi = np.quantile(col, [level - 0.02, level + 0.02])
                if clip:
                    lo, hi = min(max(lo, 0.0), 1500.0), min(max(hi, 0.0), 1500.0)
                assert lo - 1e-9 <= value <= hi + 1e-9


def test_quantile_forecast_repeats_with_a_seed(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    a = sorted(tuple(r) for r in FC.quantile_forecast(spark, tables_dir, seed=3).collect())
    b = sorted(tuple(r) for r in FC.quantile_forecast(spark, tables_dir, seed=3).collect())
    assert a == b


def test_evaluation_pairings(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    by_time = {r.location_id: r for r in FC.forecast_evaluation(spark, tables_dir, sims=500).collect()}
    by_pos = {r.location_id: r for r in FC.forecast_evaluation(spark, tables_dir, sims=500, pairing="position").collect()}
    assert by_time and set(by_pos) == set(by_time)
    assert all(0 < r.n <= 24 and r.rmse >= r.mae >= abs(r.bias) - 1e-9 and 0 <= r.coverage <= 100
               for r in list(by_time.values()) + list(by_pos.values()))
    with pytest.raises(ValueError):
        FC.forecast_evaluation(spark, tables_dir, pairing="other")


def test_trained_models_round_trip_and_serve(spark, data_root, scratch):
    import datetime as dt
    tables_dir = f"{data_root}/sf0.01"
    stamp = dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)
    trained = MD.model_training(spark, tables_dir, target_dir=f"{scratch}/train", trained_at=stamp)
    rows = trained.collect()
    assert rows and all(r.mean is not None and r.mean.n >= 100 for r in rows)
    reloaded = R.load_models(spark, f"{scratch}/train/models").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, reloaded))
    with_vol = [r for r in rows if r.vol is not None]
    assert with_vol and all(r.vol.nu > 2 and 0 <= r.vol.beta < 1 and r.vol.scale == 10.0 for r in with_vol)
    fc = FC.hybrid_of(tables.stored_readings(spark, tables_dir), trained, h=6, sims=200).collect()
    served = {r.location_id for r in fc}
    assert served and served <= {r.location_id for r in rows}
    assert all(r.step in range(1, 7) and (r.vol is None or r.lower <= r.mean <= r.upper) for r in fc)
