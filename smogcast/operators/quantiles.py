"""Exact quantiles that stay distributed when one key holds most of the rows.

The distinct (key, value) pairs are counted with partial aggregation,
range-partitioned on (key, value) and checkpointed once, so a hot key is spread
over many sorted partitions.  Each partition knows the running count of its
chunk of every key; a small per-(key, partition) table turns chunks into
offsets; the handful of target ranks per key are joined on (key, partition),
never on the key alone.  Quantiles use linear interpolation at position
q (n - 1), as ``percentile`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogcast.session import ensure_checkpoint_dir


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often each distinct value (NULLs ignored) occurs per key: keys, _v, _c and the partition _part, in order of keys and values."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = (df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    return counts.repartitionByRange(*keys, "_v").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float], names: list[str] | None = None) -> DataFrame:
    """One row per key: n and the exact quantiles of ``value`` (NULLs ignored).

    Columns: keys, n, then one column per probability (named by ``names``
    or q0, q1, ...).
    """
    return quantiles_of(value_counts(df, keys, value), keys, probs, names or [f"q{i}" for i in range(len(probs))])


def quantiles_of(ranged: DataFrame, keys: list[str], probs: list[float], names: list[str]) -> DataFrame:
    """``exact_quantiles`` from the result of ``value_counts``."""
    chunk = ranged.groupBy(*keys, "_part").agg(F.sum("_c").alias("_chunk"))
    by_key = Window.partitionBy(*keys)
    chunk = chunk.withColumn("_before", F.coalesce(F.sum("_chunk").over(
        by_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) \
        .withColumn("_n", F.sum("_chunk").over(by_key))
    # target ranks (0-based) per key: floor and ceiling of q (n - 1) for every probability
    targets = chunk.select(*keys, "_n").distinct().select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("_i"), (F.lit(p) * (F.col("_n") - 1)).alias("_pos")) for i, p in enumerate(probs)
    ])).alias("_t")).select(*keys, "_n", "_t._i", "_t._pos")
    ranks = targets.select(*keys, "_n", "_i", "_pos", F.explode(F.array(
        F.floor("_pos").cast("long"), F.ceil("_pos").cast("long"))).alias("_rank")).dropDuplicates(
        keys + ["_i", "_rank"])
    located = ranks.join(chunk, keys).where(
        (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_chunk"))).select(
        *keys, "_part", "_before", "_i", "_pos", "_rank")
    run = Window.partitionBy(*keys, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.withColumn("_end", F.sum("_c").over(run))
    hit = rows.join(located, keys + ["_part"]).where(
        (F.col("_rank") >= F.col("_before") + F.col("_end") - F.col("_c"))
        & (F.col("_rank") < F.col("_before") + F.col("_end")))
    per_prob = hit.groupBy(*keys, "_i").agg(
        F.first("_pos").alias("_pos"),
        F.min_by("_v", "_rank").alias("_lo"), F.max_by("_v", "_rank").alias("_hi"))
    interp = F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))
    wide = per_prob.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_i") == i, interp)).alias(name) for i, name in enumerate(names)])
    n = chunk.groupBy(*keys).agg(F.first("_n").alias("n"))
    return n.join(wide, keys).select(*keys, "n", *names)
