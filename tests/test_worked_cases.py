"""Worked boundary cases of the cleaning, labelling and merge operators, on rows the tests build."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from smogcast.functions import labels
from smogcast.functions.parse import parse_decimal, parse_instant
from smogcast.operators import grid as G
from smogcast.operators import merge as M
from smogcast.operators.correlation import acf
from smogcast.operators.readings import SERVING, TRAINING, plausible
from smogcast.operators.stats import adf_test
from smogcast.plans.catalog import write_name_json
from smogcast.plans.live import live_sync
from smogcast.plans.payloads import latest_per_poll
from smogcast.plans.serving import serving_series
from smogcast.sources import payloads as PL

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)


def hours(k):
    return T0 + dt.timedelta(hours=k)


@pytest.mark.parametrize("gap,expected", [
    (2, [10, 10]),
    (3, [10, 10, 65]),
    (5, [10, 10, 37.5, 65, 92.5]),
    (8, [10, 10, 25.71, 41.43, 57.14, 72.86, 88.57, 120]),
    (9, [10, 10, 23.75, 37.5, 51.25, 65, 78.75, 120, 120]),
    (12, [10, 10, 20, 30, 40, 50, 60, None, None, None, 120, 120]),
])
def test_fill_cascade_on_one_gap(spark, gap, expected):
    hourly = spark.createDataFrame([(1, hours(0), 10.0), (1, hours(gap + 1), 120.0)],
                                   "location_id long, hour_utc timestamp, pm25 double")
    g = G.hourly_grid(hourly, ["location_id"])
    rows = g.select("hour_utc", G.cascade_fill().alias("v")).orderBy("hour_utc").collect()
    filled = [None if r.v is None else round(r.v, 2) for r in rows][1:-1]
    assert filled == expected
    assert rows[0].v == 10.0 and rows[-1].v == 120.0


def test_linear_interpolation_keeps_observed_values(spark):
    stored = spark.createDataFrame(
        [(1, 7, hours(0), 1.0, None), (2, 7, hours(2), 3.0, None), (3, 7, hours(5), 9.0, None)],
        "id long, location_id long, captured_at_utc timestamp, pm25_value double, raw_json string")
    got = [r.pm25 for r in serving_series(stored).orderBy("hour_utc").collect()]
    assert got == [1.0, 2.0, 3.0, 5.0, 7.0, 9.0]


def test_range_filter_bounds(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (500.0,), (500.01,), (None,), (float("nan"),)], "v double")
    serving = sorted(r.v for r in df.where(plausible("v", SERVING)).collect())
    training = sorted(r.v for r in df.where(plausible("v", TRAINING)).collect())
    assert serving == [0.0, 500.0]
    assert training == [500.0]
    with pytest.raises(ValueError):
        plausible("v", "other")


def test_decimal_parsing(spark):
    texts = ["3.5", "abc", "", "NaN", " 58.01 ", "1.25e3", "inf", "-999", "1d", None, "1e999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_decimal("t").alias("v")).collect()]
    assert got == [3.5, None, None, None, 58.01, 1250.0, None, -999.0, None, None, None]


def test_instant_parsing_ignores_session_zone(spark):
    texts = ["2025-03-01T10:00:00+03:00", "2025-03-01T07:00:00Z", "2025-03-01T07:00:00",
             "2025-03-01T12:30:00.250+05:30", "2025-02-30T10:00:00+03:00", "2025-13-01 25:00", "N/A", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = [r.v for r in df.select(F.unix_micros(parse_instant("t")).alias("v")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = int(dt.datetime(2025, 3, 1, 7, tzinfo=UTC).timestamp() * 1_000_000)
    assert got == [base, base, base, base + 250_000, None, None, None, None]


def test_status_labels(spark):
    df = spark.createDataFrame([(12.0,), (12.004,), (12.01,), (35.0,), (35.01,)], "v double")
    got = [r.s for r in df.select(labels.aqi_status(F.bround("v", 2)).alias("s")).collect()]
    assert got == ["Good", "Good", "Moderate", "Moderate", "Unhealthy"]


def test_freshness_labels(spark):
    df = spark.createDataFrame([(1.49,), (1.5,), (2.99,), (3.0,), (-2.0,)], "a double")
    got = [r.s for r in df.select(labels.freshness("a").alias("s")).collect()]
    assert got == ["Active", "Delayed", "Delayed", "Offline", "Active"]


def test_advisory_uses_rounded_peak(spark):
    df = spark.createDataFrame([(35.04,), (35.1,)], "p double")
    got = [r.s for r in df.select(labels.advisory(F.bround("p", 1)).alias("s")).collect()]
    assert got == ["Clear Air Outlook", "Health Advisory"]


def test_six_band_scale(spark):
    df = spark.createDataFrame([(50.0,), (50.5,), (200.0,), (300.1,), (400.0,), (401.0,)], "p double")
    got = [r.s for r in df.select(labels.six_band("p").alias("s")).collect()]
    assert got == ["Good", "Satisfactory", "Moderately polluted", "Very Poor", "Very Poor", "Severe"]


def _payload(spark, rows):
    return spark.createDataFrame(rows, "poll_id long, location_id long, fetched_at timestamp, body string")


def _record(utc, value, name="pm25", sensor=1):
    rec = {"datetime": {"utc": utc}, "value": value, "sensorsId": sensor}
    if name is not None:
        rec["parameter"] = {"name": name}
    return rec


def test_latest_record_ties_go_to_earlier_element(spark):
    # made-up feed responses for the test
    body = json.dumps({"results": [_record("2025-12-01T00:00:00Z", 5.0, sensor=1),
                                   _record("2025-12-01T00:00:00+00:00", 9.0, sensor=2),
                                   _record("2025-11-30T23:00:00Z", 7.0, sensor=3)]})
    got = latest_per_poll(_payload(spark, [(1, 7, T0, body)])).collect()
    assert [(r.pm25_value, r.sensors_id) for r in got] == [(5.0, 1)]


def test_bodies_without_results_or_parameter_give_nothing(spark):
    # made-up feed responses for the test, including a truncated body
    bodies = [json.dumps({"detail": "Too many requests"}),
              json.dumps({"results": [_record("2025-12-01T00:00:00Z", 5.0, name=None)]}),
              json.dumps({"results": [_record("2025-12-01T00:00:00Z", 5.0, name="PM25")]}),
              json.dumps({"results": []}),
              '{"results": [{"datetime": {"utc": "2025-12-01T00:00:00Z"}, "val']
    rows = [(i, 7, T0, b) for i, b in enumerate(bodies)]
    assert latest_per_poll(_payload(spark, rows)).count() == 0
    parsed = PL.with_parsed(_payload(spark, rows)).orderBy("poll_id").collect()
    assert [r.valid_json for r in parsed] == [True, True, True, True, False]


def test_odd_types_do_not_discard_a_poll(spark):
    # made-up feed responses: an unexpected type costs its own field only, text after the body makes it invalid
    other = {"datetime": {"utc": "2025-12-01T02:00:00Z"}, "value": "n/a", "parameter": {"name": "um003"}, "sensorsId": "x"}
    body = json.dumps({"results": [other, _record("2025-12-01T00:00:00Z", 5.0), 3, None]})
    bodies = [body, "[]", body + " tail", body + "]", body + "}", "null", json.dumps({"results": {"value": 1}})]
    frame = _payload(spark, [(i, 7, T0, b) for i, b in enumerate(bodies)])
    assert [(r.poll_id, r.pm25_value) for r in latest_per_poll(frame).collect()] == [(0, 5.0)]
    parsed = PL.with_parsed(frame).orderBy("poll_id")
    assert [r.valid_json for r in parsed.collect()] == [True, True, False, False, False, True, True]
    assert [(r.pos, r.parameter, r.value) for r in PL.records(parsed).collect()] == [(0, "um003", None), (1, "pm25", 5.0), (2, None, None), (3, None, None)]


def test_insert_if_absent_first_write_wins(spark, scratch):
    stored = spark.createDataFrame([(7, hours(0), 5.0, None)],
                                   "location_id long, captured_at_utc timestamp, pm25_value double, raw_json string")
    M.seed_readings(stored, f"{scratch}/readings")
    incoming = spark.createDataFrame([(7, hours(0), 9.0), (7, hours(1), 4.0)],
                                     "location_id long, captured_at_utc timestamp, pm25_value double")
    first = M.insert_if_absent(spark, incoming, f"{scratch}/readings", f"{scratch}/run1")
    assert [(r.pm25_value) for r in first.collect()] == [4.0]
    again = M.insert_if_absent(spark, incoming, f"{scratch}/readings", f"{scratch}/run2")
    assert again.count() == 0
    table = sorted((r.captured_at_utc, r.pm25_value) for r in M.read_readings(spark, f"{scratch}/readings").collect())
    assert [v for _, v in table] == [5.0, 4.0]


def test_chart_bands(spark):
    df = spark.createDataFrame([(12.0,), (12.1,), (35.4,), (150.0,), (151.0,)], "v double")
    got = [r.b for r in df.select(labels.chart_band("v").alias("b")).collect()]
    assert got == ["Healthy", "Moderate", "Moderate", "Unhealthy", None]


def test_back_transforms(spark):
    from smogcast.functions.transforms import back_transform, clip, log_shift
    df = spark.createDataFrame([(10.0,), (0.0,)], "x double").withColumn("y", log_shift("x", 0.5))
    rows = df.select(back_transform("y", 0.5).alias("a"), back_transform("y", 0.5, "expm1").alias("b"),
                     back_transform("y", 0.5, "exp_only").alias("c"), clip(F.col("x") * 200, 0, 1500).alias("d")).collect()
    assert rows[0].a == pytest.approx(10.0) and rows[0].b == pytest.approx(9.0) and rows[0].c == pytest.approx(10.5)
    assert rows[0].d == 1500 and rows[1].d == 0.0
    with pytest.raises(ValueError):
        back_transform("y", 0.5, "log")


def test_archive_csv_round_trip(spark, data_root, scratch):
    """Archive lines landed as gzipped CSV files per station-day read back unchanged."""
    from smogcast.sources.archive import read_archive_csv, typed_archive
    arch = spark.read.parquet(f"{data_root}/sf0.001/archive_records.parquet")
    with_parts = (arch.withColumn("locationid", F.col("location_id"))
                  .withColumn("year", F.regexp_extract("source_file", r"year=(\d+)", 1))
                  .withColumn("month", F.regexp_extract("source_file", r"month=(\d+)", 1)))
    (with_parts.drop("source_file").write.option("header", True).option("compression", "gzip")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .partitionBy("locationid", "year", "month").csv(f"{scratch}/archive"))
    back = typed_archive(read_archive_csv(spark, f"{scratch}/archive"))
    cols = ["location_id", "sensors_id", "location", "datetime", "lat", "lon", "parameter", "units", "value"]
    def norm(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())
    assert norm(back) == norm(arch)
    one = read_archive_csv(spark, f"{scratch}/archive", location_id=1203577)
    assert one.select("location_id").distinct().count() <= 1
    assert all(f.startswith("locationid=") for f in [r.source_file for r in back.select("source_file").limit(5).collect()])


def test_backfill_from_landed_csv_equals_backfill_from_table(spark, data_root, scratch):
    from smogcast.plans import archive
    tables_dir = f"{data_root}/sf0.001"
    arch = spark.read.parquet(f"{tables_dir}/archive_records.parquet")
    parts = (arch.withColumn("locationid", F.col("location_id"))
             .withColumn("year", F.regexp_extract("source_file", r"year=(\d+)", 1))
             .withColumn("month", F.regexp_extract("source_file", r"month=(\d+)", 1)).drop("source_file"))
    (parts.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).partitionBy("locationid", "year", "month").csv(f"{scratch}/landed"))
    from_csv = sorted(tuple(r) for r in archive.archive_backfill(spark, tables_dir,
                                                                 archive_csv_root=f"{scratch}/landed").collect())
    from_table = sorted(tuple(r) for r in archive.archive_backfill(spark, tables_dir).collect())
    assert from_csv == from_table and len(from_table) > 0


def test_quarantine_reasons_and_repeats(spark):
    from smogcast.plans.archive import quarantine
    from smogcast.schemas import ARCHIVE_RECORDS
    good = (7, 1, None, "2025-03-01T10:00:00+03:00", None, None, "pm25", "µg/m³", " 12.5 ", "f")
    rows = [good, good, good,                                            # three copies: two repeats
            (7, 1, "x", "2025-02-30T10:00:00Z", 1.0, 2.0, "pm25", "u", "n/a", "f"),   # bad time wins
            (7, 1, "x", "2025-03-01T10:00:00", 1.0, 2.0, "pm25", "u", "NaN", "f"),     # bad value
            (7, 1, "x", "2025-03-01T10:00:00", 1.0, 2.0, "pm25", "u", "-999", "f")]   # passes
    got = quarantine(spark.createDataFrame(rows, ARCHIVE_RECORDS)).collect()
    reasons = sorted(r.reason for r in got)
    assert reasons == ["bad_datetime", "bad_value", "repeat", "repeat"]
    assert all(r.value == " 12.5 " for r in got if r.reason == "repeat")


def test_times_ending_in_a_line_break_are_invalid(spark):
    df = spark.createDataFrame([("2024-05-01T00:00:00Z",), ("2024-05-01T00:00:00Z\n",)], "t string")
    assert [r.ok for r in df.select(parse_instant("t").isNotNull().alias("ok")).collect()] == [True, False]


def test_name_export_is_in_numeric_id_order(spark, scratch):
    lookup = spark.createDataFrame([(1203577, "c"), (20, "a"), (999, "b")], "id long, name string")
    write_name_json(lookup, f"{scratch}/names.json")
    assert spark.read.text(f"{scratch}/names.json").first().value == '{"20":"a","999":"b","1203577":"c"}'


def test_constant_series_have_no_autocorrelation(spark):
    df = spark.createDataFrame([(k, i, 0.1 if k == 1 else float(i % 3)) for k in (1, 2) for i in range(50)], "k int, t int, v double")
    assert {r.k for r in acf(df, "k", "t", "v", 5).collect()} == {2}


def test_stationarity_of_small_changes_around_a_high_level():
    noise = np.random.default_rng(0).normal(450, 0.1, 8760)
    lag, stat, p = adf_test(noise)
    assert lag is not None and stat < -10 and p < 0.01
    assert adf_test(np.full(50, 0.1)) == (None, None, None)


def test_live_payloads_stored_as_a_folder_give_the_same_rows(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/live_payloads.parquet").repartition(3).write.parquet(f"{scratch}/live_payloads.parquet")
    spark.read.parquet(f"{source}/stored_readings.parquet").write.parquet(f"{scratch}/stored_readings.parquet")
    one, many = (sorted(map(str, live_sync(spark, d).collect())) for d in (source, scratch))
    assert one and one == many
