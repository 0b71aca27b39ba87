"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents.

Each stage takes the rows its predecessor kept and returns a DataFrame, which
is written to shared storage before the next stage reads it, so a lost executor
never repeats more than one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import decontamination, mixing, near_duplicates, repeated_text, toxicity
from smogcast.llm.tables import read_table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a nearest-example classifier calls toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that already stand in an earlier document, and count the characters left."""
    return repeated_text.with_first_occurrences(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the documents for training so that the sources meet their weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result is the mixed corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
