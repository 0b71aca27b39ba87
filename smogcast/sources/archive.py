"""The landed archive: one gzipped CSV file per station-day under locationid=/year=/month=.

``land_files`` writes such files where they belong.  ``read_archive_csv`` reads
them with every column as text (nothing is inferred, so a stray word never turns
a column's type), and opens only the folders that a station or year asks for.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogcast.schemas import ARCHIVE_CSV_TEXT

#: The folders of the archive; a month keeps its leading zero.
FOLDERS = [T.StructField("locationid", T.LongType()), T.StructField("year", T.LongType()), T.StructField("month", T.StringType())]


def newest_files(files: DataFrame) -> DataFrame:
    """Of landed files (file_id, path, content) with the same path, the one that landed last."""
    return files.groupBy("path").agg(F.max_by("content", "file_id").alias("content"))


def land_files(files: DataFrame, root: str) -> int:
    """Write the newest version of every landed file gzipped to its path under ``root``; returns how many.

    Each task writes its own files, and one that is repeated writes the same
    files again.
    """
    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pa.fs.FileSystem.from_uri(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                fs.create_dir(f"{base}/{path}".rsplit("/", 1)[0])
                with fs.open_output_stream(f"{base}/{path}", compression=None) as out:
                    out.write(gzip.compress((content or "").encode(), mtime=0))
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)])], names=["n"])

    return newest_files(files).mapInArrow(land, "n long").agg(F.sum("n")).first()[0] or 0


def read_archive_csv(spark: SparkSession, root: str, location_id: int | None = None,
                     year: int | None = None) -> DataFrame:
    """Read landed archive CSV files with a declared all-text schema.

    Fields stay as written, without their outer quotes; empty ones are null.
    ``location_id`` and ``year`` select folders, so other files are not opened.
    Beside the archive's columns there are year and month of the folder, and
    source_file, the path under ``root``.
    """
    files = (spark.read.schema(T.StructType([*ARCHIVE_CSV_TEXT.fields, *FOLDERS])).option("header", True).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(root))
    for folder, wanted in (("locationid", location_id), ("year", year)):
        if wanted is not None:
            files = files.where(F.col(folder) == wanted)
    path = F.regexp_extract("_metadata.file_path", r"(locationid=[^/]+/year=[^/]+/month=[^/]+/[^/]+)$", 1)
    return files.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in ARCHIVE_CSV_TEXT.names], "year", "month", path.alias("source_file"))


def typed_archive(text: DataFrame) -> DataFrame:
    """Cast the id and coordinate columns of an all-text archive read; junk becomes NULL."""
    return text.select(
        F.col("location_id").try_cast("bigint").alias("location_id"),
        F.col("sensors_id").try_cast("bigint").alias("sensors_id"),
        "location", "datetime",
        F.col("lat").try_cast("double").alias("lat"), F.col("lon").try_cast("double").alias("lon"),
        "parameter", "units", "value", "source_file")


def path_year(source_file="source_file") -> Column:
    """Year partition of an archive path, as a number."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"year=(\d+)", 1).try_cast("bigint")


def path_month(source_file="source_file") -> Column:
    """Month partition of an archive path, as its two-digit text."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    m = F.regexp_extract(c, r"month=(\d+)", 1)
    return F.when(m != "", m)
