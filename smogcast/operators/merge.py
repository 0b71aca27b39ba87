"""Idempotent writes into a Parquet readings table.

The readings table is keyed on (location_id, captured_at_utc).  Plain
files have no unique index, so inserts are anti-joins against the table:
safe for one writer at a time (concurrent writers need a transactional
table format).  New rows are staged first and then appended, so the
staged copy is the exact record of what one run inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast import schemas

KEY = ["location_id", "captured_at_utc"]
READINGS_COLUMNS = [f.name for f in schemas.READINGS_TABLE.fields]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty Parquet table at ``path`` if none exists (CREATE TABLE IF NOT EXISTS)."""
    if _exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.READINGS_TABLE).parquet(path).select(*READINGS_COLUMNS)


def seed_readings(stored: DataFrame, path: str) -> None:
    """Create a readings table at ``path`` holding a stored-readings table's rows."""
    stored.select(*READINGS_COLUMNS).write.mode("errorifexists").parquet(path)


def insert_if_absent(spark: SparkSession, candidates: DataFrame, readings_dir: str, staging_dir: str) -> DataFrame:
    """Append candidates whose key the readings table lacks; first write wins.

    ``candidates`` must already be unique on the key.  Returns the rows
    inserted by this call (read back from the staging copy).
    """
    ensure_table(spark, readings_dir, schemas.READINGS_TABLE)
    existing = read_readings(spark, readings_dir).select(*KEY)
    rows = candidates
    for c in READINGS_COLUMNS:
        if c not in rows.columns:
            rows = rows.withColumn(c, F.lit(None).cast(schemas.READINGS_TABLE[c].dataType))
    new = rows.select(*READINGS_COLUMNS).join(existing, KEY, "left_anti")
    new.write.mode("errorifexists").parquet(staging_dir)
    staged = read_readings(spark, staging_dir)
    staged.write.mode("append").parquet(readings_dir)
    return staged
