"""Landed live-feed responses: JSON bodies holding a ``results`` array of records.

Whether a body is valid JSON is judged apart from the types in it.  Invalid
bodies can then be quarantined, and a field of an unexpected type is null in its
record and costs nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.functions.parse import parse_instant

#: The fields of a record that the jobs use: name, place in the record, type.
FIELDS = [("parameter", "$.parameter.name", "string"), ("sensors_id", "$.sensorsId", "bigint"), ("utc", "$.datetime.utc", "string"),
          ("value", "$.value", "double")]

PM25_NAME = "pm25"


def with_parsed(payloads: DataFrame) -> DataFrame:
    """Add ``valid_json`` and ``results`` (an array of the used fields; null without a results array) to landed payload rows.

    The parser ignores text after the first value.  Wrapped both as a list and
    as an object, a body passes only if no such text follows.  An object that
    repeats a name is not valid.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")))
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    fields = lambda record: F.struct(*[F.try_variant_get(record, path, kind).alias(name) for name, path, kind in FIELDS])
    results = lambda json: F.transform(F.try_variant_get(json, "$.body.results", "array<variant>"), fields)
    # a one-element array, so that each body is parsed once however often the result is used
    parsed = F.transform(F.array(F.when(listed.isNotNull(), wrapped)), lambda json: F.struct(json.isNotNull().alias("valid"), results(json).alias("results")))[0]
    return (payloads.withColumn("_parsed", parsed)
            .withColumns({"valid_json": F.col("_parsed.valid"), "results": F.col("_parsed.results")}).drop("_parsed"))


def unique_polls(payloads: DataFrame) -> DataFrame:
    """One row per poll_id: rows sharing a poll_id are copies of one landing."""
    return payloads.dropDuplicates(["poll_id"])


def records(parsed: DataFrame) -> DataFrame:
    """One row per element of ``results`` with its 0-based position ``pos``."""
    return parsed.select("poll_id", "location_id", "fetched_at", F.posexplode("results").alias("pos", "_r")).select(
        "poll_id", "location_id", "fetched_at", F.col("pos").cast("int").alias("pos"), "_r.parameter", "_r.sensors_id",
        parse_instant(F.col("_r.utc")).alias("utc"), "_r.value")


def newest_matching(results: Column, parameter: str = PM25_NAME) -> Column:
    """Within one results array: the record of ``parameter`` with the latest valid instant.

    Ties go to the earlier array element.  Returns a struct (utc, value,
    sensors_id) or NULL when no record matches; evaluated per row, with no
    shuffle.
    """
    own = lambda r: F.when(r["parameter"] == F.lit(parameter), r["utc"])
    indexed = F.transform(results, lambda r, i: F.struct(
        parse_instant(own(r)).alias("utc"), (-i).alias("neg_pos"), r["value"].alias("value"), r["sensors_id"].alias("sensors_id")))
    return F.array_max(F.filter(indexed, lambda s: s["utc"].isNotNull()))
