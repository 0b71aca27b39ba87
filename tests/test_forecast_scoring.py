"""Forecast scoring and the horizon check."""

import pytest

from smogcast.plans import forecasting


def test_scoring_formulas(spark):
    pairs = spark.createDataFrame([(1, 10.0, 12.0, 10.0, 15.0), (1, 200.0, 190.0, 150.0, 195.0)],
                                  "location_id long, actual double, point double, lower double, upper double")
    row = forecasting.score(pairs).first()
    assert (row.n, row.mae, row.bias, row.coverage, row.tail_mae) == (2, 6.0, -4.0, 50.0, 10.0)
    assert row.rmse == pytest.approx(52 ** 0.5)


def test_tail_mae_is_null_without_high_actuals(spark):
    pairs = spark.createDataFrame([(1, 10.0, 12.0, 10.0, 15.0)],
                                  "location_id long, actual double, point double, lower double, upper double")
    assert forecasting.score(pairs).first().tail_mae is None


@pytest.mark.parametrize("h", [0, 73, -1, 2.5])
def test_horizon_outside_range_is_rejected(h):
    with pytest.raises(ValueError):
        forecasting.check_horizon(h)
