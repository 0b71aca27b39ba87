"""Properties: merges are idempotent, fills never alter observations, results ignore partitioning."""

import datetime as dt

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from smogcast.operators import grid as G
from smogcast.plans import archive, training
from smogcast.plans.serving import serving_series

from compare import close, rows_of

T0 = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def test_backfill_twice_adds_nothing(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    first = archive.archive_backfill(spark, tables)
    n = first.count()
    assert n > 0
    # run again against the readings table the first run wrote into
    readings_dir = first.inputFiles()[0].rsplit("/inserted/", 1)[0] + "/readings"
    again = archive.archive_backfill(spark, tables, readings_dir=readings_dir)
    assert again.count() == 0


def test_raw_load_twice_keeps_every_row_twice(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    once = archive.raw_archive_load(spark, tables, table="raw_load_test.archive")
    n = once.count()
    twice = archive.raw_archive_load(spark, tables, table="raw_load_test.archive")
    assert twice.count() == 2 * n
    months = {r.month for r in twice.select("month").distinct().collect()}
    assert all(len(m) == 2 for m in months)


def test_results_ignore_partition_count(spark, data_root):
    tables = f"{data_root}/odd"
    a = training.training_frame(spark, tables)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = training.training_frame(spark, tables)
        rb = rows_of([tuple(r) for r in b.collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    ra = rows_of([tuple(r) for r in a.collect()])
    assert len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 60), st.floats(0.5, 400)), min_size=1, max_size=25, unique_by=lambda t: t[0]))
def test_fills_never_alter_observed_hours(spark, obs):
    rows = [(1, T0 + dt.timedelta(hours=h), v) for h, v in obs]
    hourly = spark.createDataFrame(rows, "location_id long, hour_utc timestamp, pm25 double")
    g = G.hourly_grid(hourly, ["location_id"])
    got = g.select("hour_utc", "_k", G.linear_fill().alias("lin"), G.cascade_fill().alias("cas")).collect()
    observed = {T0 + dt.timedelta(hours=h): v for h, v in obs}
    lo, hi = min(h for h, _ in obs), max(h for h, _ in obs)
    assert len(got) == hi - lo + 1
    for r in got:
        ts = r.hour_utc.replace(tzinfo=dt.timezone.utc)
        if ts in observed:
            assert r._k == 0 and r.lin == observed[ts] and r.cas == observed[ts]
        else:
            assert r.lin is not None


def test_one_station_never_affects_another(spark, data_root):
    tables = f"{data_root}/sf0.001"
    stored = spark.read.parquet(f"{tables}/stored_readings.parquet")
    some = stored.select("location_id").distinct().orderBy("location_id").first()[0]
    alone = serving_series(stored.where(F.col("location_id") == some))
    together = serving_series(stored).where(F.col("location_id") == some)
    ra = rows_of([tuple(r) for r in alone.collect()])
    rb = rows_of([tuple(r) for r in together.collect()])
    assert ra == rb


def test_global_rank_is_dense_and_ordered(spark):
    from smogcast.operators.ranking import global_row_number
    rows = [(i, float((i * 7919) % 1000) if i % 11 else None) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, v double").repartition(7)
    ranked = global_row_number(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "r")
    got = [(r.id, r.r) for r in ranked.collect()]
    want = sorted(rows, key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert sorted(got, key=lambda t: t[1]) == [(t[0], i + 1) for i, t in enumerate(want)]


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    from smogcast.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(0)
    keys = rng.choice([1, 2, 3], 6000, p=[0.9, 0.08, 0.02])
    vals = np.round(rng.gamma(2, 10, 6000), 1)
    rows = [(int(k), float(v)) for k, v in zip(keys, vals)] + [(4, 5.0), (5, 1.0), (5, 2.0), (6, None)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 0.975, 1.0]
    got = {r.k: r for r in exact_quantiles(df, ["k"], "v", probs).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for k, r in got.items():
        want = np.quantile(np.array([v for kk, v in rows if kk == k and v is not None]), probs)
        assert np.allclose([r.q0, r.q1, r.q2, r.q3, r.q4, r.q5], want)


def test_name_export_is_one_object_in_id_order(spark, data_root, scratch):
    import json
    import glob
    from smogcast.plans import catalog
    rows = catalog.station_name_export(spark, f"{data_root}/sf0.01", target_dir=scratch).collect()
    parts = [p for p in glob.glob(f"{scratch}/names.json/part-*")]
    text = "".join(open(p, encoding="utf-8").read() for p in parts).strip()
    obj = json.loads(text)
    assert list(obj) == [str(r.id) for r in rows]
    assert [int(k) for k in obj] == sorted(int(k) for k in obj)
    assert all(obj[str(r.id)] == r.name for r in rows)


def test_results_ignore_session_time_zone(spark, data_root):
    from pyspark.sql import types as T
    from smogcast.plans import forecasting, localtime
    tables = f"{data_root}/sf0.001"

    def snapshot():
        out = []
        for df in (training.training_frame(spark, tables), localtime.readings_local_time(spark, tables),
                   forecasting.forecast_outlook(spark, tables, sims=200)):
            cols = [F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType)
                    else F.col(f.name).cast("string").alias(f.name) for f in df.schema.fields]
            out.append(sorted(tuple(r) for r in df.select(*cols).collect()))
        return out

    old = spark.conf.get("spark.sql.session.timeZone")
    base = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert base == shifted


def test_raw_scan_prunes_partitions(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    loaded = archive.raw_archive_load(spark, tables, table="raw_scan_test.archive")
    some = loaded.where("parameter = 'pm25'").select("year", "month", "location_id").first()
    got = archive.scan_raw(spark, "raw_scan_test.archive", "pm25", some.location_id, some.year, some.month)
    want = loaded.where((F.col("parameter") == "pm25") & (F.col("location_id") == some.location_id)
                        & (F.col("year") == some.year) & (F.col("month") == some.month))
    assert got.count() == want.count() > 0
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [", 1)[1]


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_training_plan_shuffles_raw_rows_once(spark, data_root):
    import re
    plan = _plan(training.training_frame(spark, f"{data_root}/sf0.01"))
    raw_exchanges = re.findall(r"Exchange hashpartitioning\(location_id#\d+L?, hour_utc#\d+", plan)
    assert len(raw_exchanges) == 1
    assert "PushedFilters: [IsNotNull(parameter), EqualTo(parameter,pm25)]" in plan
    assert "ReadSchema: struct<location_id:bigint,sensors_id:bigint,datetime:string,parameter:string,value:string>" in plan
