"""Choosing models: volatility with or without cycles, and a newly fitted mean model against the saved one."""

import datetime as dt
import math

import numpy as np
import pytest
from smogcast.plans.models import fit_mean_model, model_summary, normality

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def at(hour):
    return T0 + dt.timedelta(hours=hour)


def forecast_errors(hours, phi1, phi2, b, offset):
    """Absolute errors of the last week, forecast day by day with a plain loop; hours are (pm25 or None)."""
    u = [math.log((v or 0) + offset) - b * (v is None) for v in hours]
    errors = []
    for origin in range(len(hours) - 168, len(hours), 24):
        path = u[:origin]
        for step in range(24):
            path.append(path[-24] + phi1 * (path[-1] - path[-25]) + phi2 * (path[-2] - path[-26]))
            own, before = hours[origin + step], hours[origin + step - 24]
            if own is not None and before is not None:
                errors.append((abs(math.exp(path[-1]) - offset - own), abs(before - own)))
    return errors


def test_normality_ignores_scale_and_skips_constant_series(spark):
    x = [0.1, -0.4, 0.3, 1.9, -0.2, 0.05]
    rows = [(1, v) for v in x] + [(2, 10 * v) for v in x] + [(3, 0.1)] * 7 + [(4, 1.0)] + [(1, None)]
    one, two = sorted(normality(spark.createDataFrame(rows, "location_id long, resid double")).collect())
    c = np.array(x) - np.mean(x)
    skew, kurt = np.mean(c ** 3) / np.mean(c ** 2) ** 1.5, np.mean(c ** 4) / np.mean(c ** 2) ** 2
    jb = len(x) / 6 * (skew ** 2 + (kurt - 3) ** 2 / 4)
    assert tuple(one)[1:] == pytest.approx((6, skew, kurt, jb, math.exp(-jb / 2))) == tuple(two)[1:]


def test_summary_shows_one_volatility_model_and_tests_the_mean_model(spark, data_root):
    rows = model_summary(spark, f"{data_root}/sf0.001").collect()
    assert rows
    for station in {r.location_id for r in rows}:
        own = [r for r in rows if r.location_id == station]
        assert len({r.model for r in own} - {"mean"}) <= 1
        assert all(r.jb_stat is not None and 0 <= r.jb_p_value <= 1 for r in own)
        assert all(r.aic < r.bic for r in own)
