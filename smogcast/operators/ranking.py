"""Global ranking without funnelling every row through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogcast.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based position of each row in a total order, computed in parallel.

    The rows are range-partitioned and sorted by ``order`` and written
    once with a reliable checkpoint (in the shared checkpoint folder), so
    every later use sees the same partition boundaries.  Each partition
    numbers its rows locally and adds the number of rows in the partitions
    before it; only one count per partition reaches the small window that
    turns counts into offsets, and that table (one row per partition) is
    the only thing broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_part", F.spark_partition_id())
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int")).drop("_part", "_local", "_offset")
