"""Tables that a stream writes batch by batch, each batch in a folder of its own.

A batch that is repeated after a failure replaces its own folder, so it never
counts twice.  After every ``merge_every`` batches their rows are written once
more in one folder, without those that later batches replaced.  Readers then
open that folder and only the batches after it, so the number of files a query
opens does not grow with every poll.  The single batches stay in place, unread,
until the storage's own retention removes them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH, MERGED = "batch-", "merged-"


def path_of(table: str, batch: int) -> str:
    return f"{table}/{BATCH}{batch}"


def write_batch(rows: DataFrame, table: str, batch: int) -> None:
    """Write one batch's rows with their batch number."""
    rows.withColumn("batch", F.lit(batch).cast("int")).write.mode("overwrite").parquet(path_of(table, batch))


def folders(spark: SparkSession, table: str, before: int | None = None) -> list[str]:
    """The folders that together hold a table: merged ones, and the batches after them (``before``: only earlier batches)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    complete = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS"))
    number = lambda kind: sorted(int(n[len(kind):]) for n in names if n.startswith(kind))
    wanted = lambda n: before is None or n < before
    merged = [n for n in number(MERGED) if wanted(n) and complete(f"{MERGED}{n}")]
    single = [n for n in number(BATCH) if wanted(n) and (n < 0 or n > max(merged, default=-1))]
    return [f"{table}/{MERGED}{n}" for n in merged] + [path_of(table, n) for n in single]


def read_batches(spark: SparkSession, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All rows of a table with their batch number, replaced ones included."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    paths = folders(spark, table, before)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_batches(spark: SparkSession, table: str, schema: T.StructType, batch: int, merge_every: int,
                  valid: Callable[[DataFrame], DataFrame]) -> None:
    """After the last of every ``merge_every`` batches, write the rows of these batches that are still ``valid`` in one folder."""
    if (batch + 1) % merge_every:
        return
    paths = [p for p in folders(spark, table, batch + 1) if f"/{BATCH}" in p and not p.endswith(f"{BATCH}-1")]
    schema = T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])
    if paths:
        valid(spark.read.schema(schema).parquet(*paths)).write.mode("overwrite").parquet(f"{table}/{MERGED}{batch}")


def latest_batch(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that the latest batch wrote for each combination of ``keys``."""
    last = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("_last")
