"""Declared schemas of every source and of the tables smogcast writes.

Nothing is inferred: sources are read with these types so a malformed
file fails loudly instead of silently changing a column's type.
"""

from pyspark.sql import types as T

ARCHIVE_RECORDS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("sensors_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

#: An archive CSV file as landed: every column is text until validated.
ARCHIVE_CSV_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in ARCHIVE_RECORDS.fields
                                 if f.name != "source_file"])

#: Landed archive files: a landing id, the path in the archive and the uncompressed text.
ARCHIVE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("path", T.StringType()), T.StructField("content", T.StringType())])

STORED_READINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("captured_at_utc", T.TimestampType()),
    T.StructField("pm25_value", T.DoubleType()),
    T.StructField("raw_json", T.StringType()),
])

LIVE_PAYLOADS = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STATION_CATALOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("coordinates", T.StructType([
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ])),
    T.StructField("provider", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("is_monitor", T.BooleanType()),
    T.StructField("sensors", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
    ]))),
    T.StructField("datetime_first", T.StructType([T.StructField("local", T.StringType())])),
    T.StructField("datetime_last", T.StructType([T.StructField("local", T.StringType())])),
    T.StructField("seen_at", T.TimestampType()),
])

MEAN_MODEL = T.StructType([
    T.StructField(n, T.DoubleType()) for n in ("phi1", "phi2", "b", "sigma2", "log_offset", "loglik", "aic")
] + [T.StructField("n", T.LongType())])

VOL_MODEL = T.StructType([
    T.StructField(n, T.DoubleType()) for n in (
        "omega", "alpha", "gamma", "beta", "nu", "scale", "loglik", "aic", "last_log_var", "last_resid")
] + [T.StructField("converged", T.BooleanType())])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("trained_at", T.TimestampType()),
    T.StructField("train_end", T.TimestampType()),
    T.StructField("mean", MEAN_MODEL),
    T.StructField("vol", VOL_MODEL),
])

#: The readings table that merges and live syncs write into.
READINGS_TABLE = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("captured_at_utc", T.TimestampType()),
    T.StructField("pm25_value", T.DoubleType()),
    T.StructField("raw_json", T.StringType()),
])

#: The raw table holding every archive line with typed time.
RAW_TABLE = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("sensors_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("parameter", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("year", T.LongType()),
    T.StructField("ingestion_datetime", T.TimestampType()),
])

SOURCES = {
    "archive_records": ARCHIVE_RECORDS,
    "stored_readings": STORED_READINGS,
    "live_payloads": LIVE_PAYLOADS,
    "station_catalog": STATION_CATALOG,
    "model_registry": MODEL_REGISTRY,
}
