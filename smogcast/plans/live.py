"""Live-feed jobs: stream landed polls into the readings table and serve its views.

Each job seeds a readings table from the deployment's stored readings in
a fresh folder under the shared root, streams the deployment's landed
payloads through it to completion (``availableNow``), and returns the
requested view.  In production the same ``run_live_sync`` runs on a
processing-time trigger against the live landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogcast.plans import sqlparts as _q
from smogcast.plans.payloads import _RECORDS
from smogcast.session import fresh_dir
from smogcast.sources import tables
from smogcast.streaming import live as L


def _run(spark: SparkSession, tables_dir: str, job: str, views: tuple[str, ...], models: DataFrame | None = None) -> L.LiveTables:
    t = L.LiveTables(fresh_dir(spark, job), views, models)
    L.seed(spark, t, tables.stored_readings(spark, tables_dir))
    # a pattern, as a stream accepts a single file only through one; it matches a folder of files too
    L.run_live_sync(spark, t, tables.table_path(tables_dir, "live_payload[s]"))
    return t


def live_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the live stream inserted into the readings table (the first fetch of a station's time counts)."""
    return L.inserted_rows(spark, _run(spark, tables_dir, "live_sync", ()))


def stream_hourly_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PM2.5 mean per station over the readings table, maintained as polls merge in."""
    return L.current_view(spark, _run(spark, tables_dir, "stream_hourly_mean", ("hourly",)), "hourly")


def stream_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-station audit, refreshed for the stations each live batch touched."""
    return L.current_view(spark, _run(spark, tables_dir, "stream_audit", ("serving", "audit")), "audit")


def stream_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live board of each station's current level, class and freshness."""
    return L.current_view(spark, _run(spark, tables_dir, "stream_latest_status", ("status",)), "status")


def live_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's 12-hour forecast and band, recomputed as polls bring new readings."""
    t = _run(spark, tables_dir, "live_forecast", ("forecast",), tables.model_registry(spark, tables_dir))
    return L.current_view(spark, t, "forecast")


# ---------------------------------------------------------------- reference SQL (DuckDB)

#: Rows the sync inserts, computed as one batch, as CTE ``ins``.
_INSERTED = _RECORDS + """,
cand AS (SELECT rec.poll_id, rec.location_id, rec.fetched_at, utc AS captured_at_utc, value AS pm25_value,
           json_extract(p.body, '$.results') AS raw_json
         FROM rec JOIN p USING (poll_id)
         WHERE parameter = 'pm25' AND utc IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY rec.poll_id ORDER BY utc DESC, pos) = 1),
best AS (SELECT * FROM cand
         QUALIFY row_number() OVER (PARTITION BY location_id, captured_at_utc ORDER BY fetched_at, poll_id) = 1),
ins AS (SELECT location_id, captured_at_utc, pm25_value, CAST(raw_json AS VARCHAR) AS raw_json FROM best
        WHERE NOT EXISTS (SELECT 1 FROM stored_readings s
                          WHERE s.location_id = best.location_id AND s.captured_at_utc = best.captured_at_utc)),
allr AS (SELECT location_id, captured_at_utc, pm25_value FROM stored_readings
         UNION ALL SELECT location_id, captured_at_utc, pm25_value FROM ins)"""

#: Rows inserted by syncing every landed poll.
LIVE_SYNC_SQL = "WITH " + _INSERTED + "\nSELECT * FROM ins"

#: Hourly means over stored plus inserted valid readings.
STREAM_HOURLY_MEAN_SQL = "WITH " + _INSERTED + f""",
v AS (SELECT location_id, {_q.hour('captured_at_utc')} AS hour_utc, pm25_value AS v FROM allr
      WHERE pm25_value IS NOT NULL AND NOT isnan(pm25_value) AND pm25_value >= 0 AND pm25_value <= 500)
SELECT location_id, hour_utc, avg(v) AS mean, count(*) AS n FROM v GROUP BY ALL"""

#: Current level, class and freshness over stored plus inserted readings.
STREAM_LATEST_STATUS_SQL = "WITH " + _INSERTED + f""",
v AS (SELECT location_id, {_q.hour('captured_at_utc')} AS hour_utc, pm25_value AS v FROM allr
      WHERE pm25_value IS NOT NULL AND NOT isnan(pm25_value) AND pm25_value >= 0 AND pm25_value <= 500),
last AS (SELECT location_id, max(hour_utc) AS hour_utc FROM v GROUP BY ALL),
m AS (SELECT location_id, hour_utc,
        CAST(round_even(avg(CAST(CAST(v AS VARCHAR) AS DECIMAL(38, 20))), 2) AS DOUBLE) AS pm25
      FROM v JOIN last USING (location_id, hour_utc) GROUP BY ALL)
SELECT location_id, hour_utc, pm25,
  CASE WHEN pm25 <= 12 THEN 'Good' WHEN pm25 <= 35 THEN 'Moderate' ELSE 'Unhealthy' END AS status,
  CASE WHEN (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(hour_utc)) / 3600.0 < 1.5 THEN 'Active'
       WHEN (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch(hour_utc)) / 3600.0 < 3 THEN 'Delayed'
       ELSE 'Offline' END AS freshness
FROM m"""
