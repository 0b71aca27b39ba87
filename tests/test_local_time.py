"""Local times: stations without an explicit offset, and days in named time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogcast.plans.localtime import OFFSET_TEXT, archive_misfiled_rows, daily_summary, readings_local_time
from smogcast.plans.serving import valid_readings_job


def test_stations_without_an_offset_are_at_utc(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    spark.read.parquet(f"{source}/stored_readings.parquet").write.parquet(f"{scratch}/stored_readings.parquet")
    (spark.read.parquet(f"{source}/archive_records.parquet")
     .withColumn("datetime", F.regexp_replace("datetime", OFFSET_TEXT, "Z")).withColumn("source_file", F.lit("elsewhere.csv.gz"))
     .write.parquet(f"{scratch}/archive_records.parquet"))
    got = readings_local_time(spark, scratch)
    assert got.count() == valid_readings_job(spark, source).count() > 0
    assert got.where("offset_minutes <> 0").count() == 0
    assert archive_misfiled_rows(spark, scratch).count() > 0


@pytest.mark.parametrize("session_zone", ["UTC", "Europe/Berlin"])
def test_days_follow_both_clock_changes(spark, session_zone):
    """In Berlin, 30 March 2025 has 23 hours and 26 October 25; the hour at 02:00 is skipped in one and comes twice in the other."""
    def hours(first, n):
        start = dt.datetime.fromisoformat(first)
        return [(1, start + dt.timedelta(hours=h), 100.0 + h) for h in range(n)]

    old = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.createDataFrame(hours("2025-03-29T23:00+00:00", 23) + hours("2025-10-25T22:00+00:00", 25) + [(1, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), 0.0)],
                                 "location_id long, captured_at_utc timestamp, pm25_value double")
    try:
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        got = sorted((str(r.local_date), r.hours, r.max, r.peak_local) for r in daily_summary(rows, "Europe/Berlin").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2025-03-30", 23, 122.0, "23:00"), ("2025-10-26", 25, 124.0, "23:00")]
    again = daily_summary(rows.where("pm25_value between 103 and 104"), "Europe/Berlin").collect()
    assert sorted((str(r.local_date), r.peak_local) for r in again) == [("2025-03-30", "05:00"), ("2025-10-26", "03:00")]


def test_half_hour_zones_and_ties(spark):
    at = lambda h: dt.datetime(2025, 1, 1, h, 10, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, at(0), 160.0), (1, at(1), 160.0), (1, at(20), 5.0)], "location_id long, captured_at_utc timestamp, pm25_value double")
    got = sorted((str(r.local_date), r.hours, r.peak_local, r.hours_above) for r in daily_summary(rows, "Asia/Kolkata").collect())
    assert got == [("2025-01-01", 2, "05:30", 2), ("2025-01-02", 1, "01:30", 0)]
