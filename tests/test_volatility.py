"""The volatility state after new readings, and the forecasts that start from it."""

import datetime as dt
import json
import math

import pytest

from smogcast import schemas
from smogcast.operators.egarch import seed_for, simulate_log_var
from smogcast.plans.forecasting import current_forecast, forecast_outlook, forecast_timeline, normal_band, volatility_forecast
from smogcast.plans.live import live_forecast
from smogcast.plans.volatility import refreshed_volatility, volatility_state_refresh

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
PHI1, PHI2 = 0.6, -0.2
VOL = dict(omega=0.1, alpha=0.3, gamma=-0.05, beta=0.9, nu=5.0, scale=10.0, loglik=0.0, aic=0.0, last_log_var=0.4, last_resid=-1.5, converged=True)
READINGS = "id long, location_id long, captured_at_utc timestamp, pm25_value double, raw_json string"


def values(n):
    return [20 + 9 * math.sin(h / 3.7) + h % 5 for h in range(n)]


@pytest.fixture(scope="module")
def models(spark):
    mean = dict(phi1=PHI1, phi2=PHI2, b=0.0, sigma2=1.0, log_offset=0.1, loglik=0.0, aic=0.0, n=30)
    end = T0 + dt.timedelta(hours=29)
    return spark.createDataFrame([(1, 7, end, end, mean, VOL), (2, 8, end, end, mean, None)], schemas.MODEL_REGISTRY)


def stored(spark, series, station=7):
    rows = [(h, station, T0 + dt.timedelta(hours=h, minutes=5), v, None) for h, v in enumerate(series) if v is not None]
    return spark.createDataFrame(rows, READINGS)


def by_hand(series):
    """Apply the recursion hour by hour to a gap-free series whose training ended at hour 29."""
    y = [math.log(v + 0.005) for v in series]
    d = [None] * 24 + [y[t] - y[t - 24] for t in range(24, len(y))]
    log_var, resid, n = VOL["last_log_var"], VOL["last_resid"], 0

    def step():
        z = resid / math.exp(log_var / 2)
        return VOL["omega"] + VOL["alpha"] * (abs(z) - math.sqrt(2 / math.pi)) + VOL["gamma"] * z + VOL["beta"] * log_var

    for t in range(30, len(y)):
        log_var = step()
        resid, n = 10 * (d[t] - PHI1 * d[t - 1] - PHI2 * d[t - 2]), n + 1
    return n, log_var, resid, math.exp(step() / 2) / 10


@pytest.mark.parametrize("hours", [30, 31, 45, 200])
def test_state_equals_the_recursion_by_hand(spark, models, hours):
    row = refreshed_volatility(stored(spark, values(hours)), models).first()
    assert (row.n_new, row.log_var, row.resid, row.next_vol) == pytest.approx(by_hand(values(hours)))
    assert row.state_ts.timestamp() == (T0 + dt.timedelta(hours=hours - 1)).timestamp()


def test_gaps_are_interpolated_across_the_end_of_training(spark, models):
    series = values(60)
    gappy = [None if 2 <= h <= 8 or 27 <= h <= 33 else v for h, v in enumerate(series)]
    for lo, hi in ((1, 9), (26, 34)):
        for h in range(lo + 1, hi):
            series[h] = series[lo] + (series[hi] - series[lo]) * (h - lo) / (hi - lo)
    row = refreshed_volatility(stored(spark, gappy), models).first()
    assert (row.n_new, row.log_var, row.resid, row.next_vol) == pytest.approx(by_hand(series))


def test_forecast_band_starts_from_the_current_state(spark, models):
    readings = stored(spark, values(80)).unionByName(stored(spark, values(80), station=8))
    rows = {(r.location_id, r.step): r for r in current_forecast(readings, models).collect()}
    first = rows[7, 1]
    assert len(rows) == 24 and first.vol == pytest.approx(by_hand(values(80))[3])
    assert first.upper - first.mean == pytest.approx(1.96 * first.vol) == first.mean - first.lower
    assert rows[8, 1].mean == pytest.approx(first.mean) and rows[8, 1].vol is rows[8, 1].lower is None


@pytest.fixture()
def folder(spark, models, scratch):
    stored(spark, values(80)).write.parquet(f"{scratch}/stored_readings.parquet")
    models.write.parquet(f"{scratch}/model_registry.parquet")
    return scratch


def test_volatility_and_band_jobs_use_new_readings(spark, folder):
    vol = {r.step: r.vol for r in volatility_forecast(spark, folder, h=3).collect()}
    band = {r.step: r for r in normal_band(spark, folder, h=3).collect()}
    assert vol[1] == pytest.approx(by_hand(values(80))[3]) and vol == {s: r.vol for s, r in band.items()}
    assert all(r.upper - r.lower == pytest.approx(2 * 1.96 * r.vol) for r in band.values())


def mean_path(series, steps):
    """The point forecast, one hour after another."""
    y = [math.log(v + 0.005) for v in series]
    for _ in range(steps):
        y.append(y[-24] + PHI1 * (y[-1] - y[-25]) + PHI2 * (y[-2] - y[-26]))
    return [math.exp(v) - 0.005 for v in y[-steps:]]


def test_timeline_joins_history_and_forecast(spark, folder):
    rows = {r.ts.timestamp(): r for r in forecast_timeline(spark, folder).collect()}
    assert sorted(rows) == [T0.timestamp() + 3600 * h for h in range(32, 92)]
    series = values(80) + mean_path(values(80), 12)
    for h in range(32, 92):
        row = rows[T0.timestamp() + 3600 * h]
        assert (row.kind, row.value) == ("history" if h < 80 else "forecast", pytest.approx(series[h]))
        assert (row.lower is None) == (h < 80)


def test_outlook_sums_up_the_forecast(spark, folder):
    row, path = forecast_outlook(spark, folder).first(), mean_path(values(80), 12)
    peak = max(range(12), key=path.__getitem__)
    assert (row.peak, row.average) == pytest.approx((round(max(path), 1), round(sum(path) / 12, 1)))
    assert row.peak_ts.timestamp() == (T0 + dt.timedelta(hours=80 + peak)).timestamp()
    assert row.peak_label == f"{(80 + peak) % 24:02}:00"
    assert row.outlook == ("Health Advisory" if max(path) > 35 else "Clear Air Outlook")
    assert row.current_status == ("Good" if values(80)[-1] <= 12 else "Moderate" if values(80)[-1] <= 35 else "Unhealthy")


@pytest.fixture()
def wild_folder(spark, models, scratch):
    """Two stations with the same readings; the model of station 9 is beyond the range of numbers."""
    end = T0 + dt.timedelta(hours=29)
    mean = dict(phi1=PHI1, phi2=PHI2, b=0.0, sigma2=1.0, log_offset=0.1, loglik=0.0, aic=0.0, n=30)
    wild = VOL | dict(alpha=0.05, gamma=-0.1, last_log_var=-3000.0, last_resid=1.5)
    models.unionByName(spark.createDataFrame([(3, 9, end, end, mean, wild)], schemas.MODEL_REGISTRY)).write.parquet(f"{scratch}/model_registry.parquet")
    stored(spark, values(80)).unionByName(stored(spark, values(80), station=9)).write.parquet(f"{scratch}/stored_readings.parquet")
    return scratch


def test_a_variance_out_of_range_leaves_other_stations_alone(spark, wild_folder):
    state = {r.location_id: r for r in volatility_state_refresh(spark, wild_folder).collect()}
    assert state[7].next_vol == pytest.approx(by_hand(values(80))[3])
    assert state[9].n_new == 50 and math.isnan(state[9].next_vol)


def test_a_variance_out_of_range_is_forecast_as_no_number(spark, wild_folder):
    vol = {(r.location_id, r.step): r.vol for r in volatility_forecast(spark, wild_folder, h=3).collect()}
    assert len(vol) == 6 and vol[7, 1] == pytest.approx(by_hand(values(80))[3])
    assert all(math.isnan(vol[9, step]) for step in (1, 2, 3))


@pytest.mark.parametrize("log_var", [-3000.0, 3000.0])
def test_simulation_starts_from_any_state(log_var):
    log_vars, _ = simulate_log_var(seed_for(1, 1), 0.1, 0.3, -0.05, 0.9, 5.0, log_var, -1.5, 3, 10)
    assert log_vars[0, 0] == (math.inf if log_var < 0 else pytest.approx(0.1 - 0.3 * math.sqrt(2 / math.pi) + 0.9 * log_var))


def test_band_keeps_every_hour_of_a_station_whose_variance_is_out_of_range(spark, wild_folder):
    band = {(r.location_id, r.step): r for r in normal_band(spark, wild_folder, h=3).collect()}
    assert len(band) == 6 and band[9, 1].mean == pytest.approx(band[7, 1].mean)
    assert math.isnan(band[9, 1].upper) and band[7, 1].upper > band[7, 1].mean


def test_live_forecast_outlasts_a_variance_out_of_range(spark, wild_folder):
    record = {"datetime": {"utc": "2025-03-04T08:05:00Z"}, "value": 30.0, "parameter": {"name": "pm25"}, "sensorsId": 1}  # a made-up poll
    polls = [(1, 9, T0 + dt.timedelta(hours=81), json.dumps({"results": [record]}))]
    spark.createDataFrame(polls, schemas.LIVE_PAYLOADS).write.parquet(f"{wild_folder}/live_payloads.parquet")
    rows = {(r.location_id, r.step): r for r in live_forecast(spark, wild_folder).collect()}
    assert len(rows) == 24 and rows[7, 1].vol == pytest.approx(by_hand(values(80))[3])
    assert rows[9, 1].ts.timestamp() == (T0 + dt.timedelta(hours=81)).timestamp() and math.isnan(rows[9, 1].vol)
