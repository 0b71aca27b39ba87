"""Dealing work out to tasks: heavy Python work to every core, many rows to tasks of bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task groups in memory, on average.
ROWS_PER_TASK = 500_000


def per_key_tasks(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` on ``key`` into one partition per core.

    Per-key NumPy work (a model fit, a recursion, path simulation) costs
    far more than its input's bytes suggest, so adaptive execution would
    coalesce its small input into a handful of tasks and run the keys one
    after another.  An explicit partition count keeps every core busy;
    the grouped operator that follows reuses this partitioning.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def bounded_tasks(df: DataFrame, counted: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` into tasks of about ``ROWS_PER_TASK`` rows, as many as ``counted`` needs.

    Grouping by keys that hardly repeat holds nearly every row of a task in
    memory.  Readings compress so well that adaptive execution, which goes by
    bytes, would give a task millions of them.  ``counted`` is the source of
    ``df`` with at least as many rows; of a Parquet table only the footers
    are read to count it.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, 1 + counted.count() // ROWS_PER_TASK)
    return df.repartition(tasks, *keys)
