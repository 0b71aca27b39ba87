"""Read the source tables of a deployment folder with their declared schemas.

A deployment folder holds one Parquet dataset per source, named
``<table>.parquet``.  Reads go through ``spark.read.schema(...)`` so
column pruning and predicate pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, where=None) -> DataFrame:
    """Read one source table by name with its declared schema.

    ``where`` is a cheap predicate applied at the scan (pushed into the
    Parquet reader).
    """
    schema = schemas.SOURCES[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    if where is not None:
        df = df.where(where)
    return df


def archive_records(spark: SparkSession, tables_dir: str, parameter: str | None = None) -> DataFrame:
    """The archive; with ``parameter``, only that parameter's lines (exact match, pushed to the scan)."""
    where = None if parameter is None else F.col("parameter") == F.lit(parameter)
    return read_table(spark, tables_dir, "archive_records", where)


def archive_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.ARCHIVE_FILES).parquet(table_path(tables_dir, "archive_files"))


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_readings")


def live_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "live_payloads")


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_catalog")


def model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_registry")


def readings_from_jdbc(spark: SparkSession, url: str, table: str, properties: dict, lower: str, upper: str,
                       partitions: int) -> DataFrame:
    """Read a relational readings table in parallel, split on the reading time.

    ``lower`` and ``upper`` bound captured_at_utc (ISO text) and
    ``partitions`` sets how many concurrent range queries Spark issues;
    rows outside the bounds still land in the first or last range.
    """
    return spark.read.jdbc(url, table, column="captured_at_utc", lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORED_READINGS.fields])
