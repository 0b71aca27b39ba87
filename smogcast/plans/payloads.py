"""Jobs over landed live-feed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.plans import sqlparts as _q
from smogcast.sources import payloads as S
from smogcast.sources import tables


def latest_per_poll(payloads: DataFrame) -> DataFrame:
    """Per unique poll: its newest PM2.5 record (poll_id, location_id, fetched_at, captured_at_utc,
    pm25_value, sensors_id, raw_json)."""
    return newest_of_parsed(S.with_parsed(payloads))


def newest_of_parsed(parsed: DataFrame) -> DataFrame:
    """``latest_per_poll`` on polls parsed with ``with_parsed``.

    The record is chosen before copies of a poll are dropped, so bodies are not
    shuffled, and what follows does not parse them again.
    """
    chosen = parsed.select("poll_id", "location_id", "fetched_at", S.newest_matching(F.col("results")).alias("_best"),
                           F.get_json_object("body", "$.results").alias("raw_json"))
    return S.unique_polls(chosen).where(F.col("_best").isNotNull()).select(
        "poll_id", "location_id", "fetched_at", F.col("_best.utc").alias("captured_at_utc"), F.col("_best.value").alias("pm25_value"),
        F.col("_best.sensors_id").alias("sensors_id"), "raw_json")


def payload_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sensor record of each unique landed response."""
    p = tables.live_payloads(spark, tables_dir)
    return S.records(S.unique_polls(S.with_parsed(p).drop("body")))


def latest_payload_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each poll, the newest PM2.5 record it reported."""
    return latest_per_poll(tables.live_payloads(spark, tables_dir)).drop("raw_json")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECORDS = f"""
p AS (SELECT DISTINCT ON (poll_id) * FROM live_payloads),
ok AS (SELECT poll_id, location_id, fetched_at, json_extract(body, '$.results') AS res FROM p
       WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
e AS (SELECT poll_id, location_id, fetched_at, res, unnest(range(CAST(json_array_length(res) AS BIGINT))) AS pos FROM ok),
rec AS (SELECT poll_id, location_id, fetched_at, CAST(pos AS INTEGER) AS pos,
          json_extract_string(res, '$[' || pos || '].parameter.name') AS parameter,
          CAST(json_extract(res, '$[' || pos || '].sensorsId') AS BIGINT) AS sensors_id,
          {_q.instant("json_extract_string(res, '$[' || pos || '].datetime.utc')")} AS utc,
          CAST(json_extract(res, '$[' || pos || '].value') AS DOUBLE) AS value
        FROM e)"""

#: One row per record of each unique landed response.
PAYLOAD_RECORDS_SQL = "WITH " + _RECORDS + "\nSELECT * FROM rec"

#: Newest PM2.5 record of each poll.
LATEST_PAYLOAD_READING_SQL = "WITH " + _RECORDS + """
SELECT poll_id, location_id, fetched_at, utc AS captured_at_utc, value AS pm25_value, sensors_id FROM rec
WHERE parameter = 'pm25' AND utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY utc DESC, pos) = 1"""
