"""The live sync gives the batch result however polls land: in any order, in any batches, twice, or after a stop."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from smogcast.operators.readings import keep_first
from smogcast.plans.diagnostics import audit_report
from smogcast.plans.forecasting import current_forecast
from smogcast.plans.payloads import latest_per_poll
from smogcast.streaming import live as L

from compare import close, rows_of

VIEWS = tuple(L.VIEWS)


def land(payloads, folder, name):
    """Write landed polls into a new sub-folder of the landing folder (the way a poller lands them)."""
    payloads.coalesce(1).write.parquet(f"{folder}/landing/{name}")


def batch_inserted(stored, payloads):
    best = keep_first(latest_per_poll(payloads), L.KEY, [F.col("fetched_at"), F.col("poll_id")], ["pm25_value", "raw_json"]).drop("n_rows")
    return best.join(stored.select(*L.KEY), L.KEY, "left_anti").select(*L.READINGS_COLUMNS)


def same(a, b):
    ra, rb = rows_of([tuple(r) for r in a.collect()]), rows_of([tuple(r) for r in b.select(*a.columns).collect()])
    return len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb))


@pytest.fixture(scope="module")
def source(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    return read("stored_readings"), read("live_payloads"), read("model_registry")


@pytest.mark.parametrize("early_first", [True, False])
def test_polls_landing_in_either_order_around_a_stop_equal_the_batch(spark, source, scratch, early_first):
    stored, payloads, models = source
    cut = payloads.agg(F.percentile(F.unix_micros("fetched_at"), 0.5)).first()[0]
    early = F.unix_micros("fetched_at") <= F.lit(cut)
    first, second = (payloads.where(early), payloads.where(~early))[::1 if early_first else -1]
    land(first, scratch, "part1")
    t = L.LiveTables(f"{scratch}/live", VIEWS, models, merge_every=2)
    L.seed(spark, t, stored)
    L.run_live_sync(spark, t, f"{scratch}/landing", recursive=True)
    # the job stops; more polls land, including a replay of polls already processed
    land(second, scratch, "part2")
    land(first.limit(40), scratch, "replay")
    L.run_live_sync(spark, t, f"{scratch}/landing", recursive=True, max_files_per_trigger=1)
    inserted = batch_inserted(stored, payloads)
    assert same(L.inserted_rows(spark, t), inserted)
    final = stored.select(*L.READINGS_COLUMNS).unionByName(inserted)
    assert same(L.current_view(spark, t, "hourly"), L.hourly_means(final))
    assert same(L.current_view(spark, t, "status"), L.station_status(final, t.as_of))
    assert same(L.current_view(spark, t, "audit"), audit_report(final))
    assert same(L.current_view(spark, t, "forecast"), current_forecast(final, models))


@pytest.fixture()
def poll(spark):
    """A made-up poll response with one PM2.5 record."""
    def make(poll_id, fetched_minute, value, hour=0):
        record = {"datetime": {"utc": f"2025-12-01T{hour:02}:00:00Z"}, "value": value, "parameter": {"name": "pm25"}, "sensorsId": 1}
        fetched = dt.datetime(2025, 12, 1, 1, fetched_minute, tzinfo=dt.timezone.utc)
        return spark.createDataFrame([(poll_id, 7, fetched, json.dumps({"results": [record]}))],
                                     "poll_id long, location_id long, fetched_at timestamp, body string")
    return make


@pytest.fixture()
def empty_tables(spark, scratch):
    t = L.LiveTables(f"{scratch}/live", ("hourly", "status"), merge_every=2)
    L.seed(spark, t, spark.createDataFrame([], "location_id long, captured_at_utc timestamp, pm25_value double, raw_json string"))
    return t


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_the_poll_fetched_first_counts_in_any_landing_order(spark, poll, empty_tables, order):
    polls = [poll(1, 10, 5.0), poll(2, 20, 9.0), poll(3, 30, 700.0)]
    for batch, i in enumerate(order):
        L.sync_batch(spark, empty_tables, polls[i], batch)
    assert [r.pm25_value for r in L.inserted_rows(spark, empty_tables).collect()] == [5.0]
    assert [(r.mean, r.n) for r in L.current_view(spark, empty_tables, "hourly").collect()] == [(5.0, 1)]


def test_an_earlier_fetch_without_a_valid_value_empties_the_views(spark, poll, empty_tables):
    L.sync_batch(spark, empty_tables, poll(2, 20, 9.0), 0)
    assert L.current_view(spark, empty_tables, "status").count() == 1
    L.sync_batch(spark, empty_tables, poll(1, 10, None), 1)
    assert [r.pm25_value for r in L.inserted_rows(spark, empty_tables).collect()] == [None]
    assert L.current_view(spark, empty_tables, "hourly").count() == L.current_view(spark, empty_tables, "status").count() == 0


def test_merged_batches_are_read_instead_of_single_ones(spark, poll, empty_tables):
    t = empty_tables
    for batch in range(5):
        L.sync_batch(spark, t, poll(batch, batch, float(batch), hour=batch), batch)
        L.sync_batch(spark, t, poll(batch, batch, float(batch), hour=batch), batch)  # the same batch once more
    from smogcast.streaming.parts import folders
    assert [f.rsplit("/", 1)[1] for f in folders(spark, t.live)] == ["merged-1", "merged-3", "batch-4"]
    assert sorted(r.pm25_value for r in L.inserted_rows(spark, t).collect()) == [0, 1, 2, 3, 4]
    assert L.current_view(spark, t, "hourly").count() == 5
