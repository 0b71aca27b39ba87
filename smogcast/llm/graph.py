"""Connected components of a link table, computed with joins and sums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node: root is the smallest node it is connected with.

    ``links`` has columns a and b of one orderable type; roots themselves are
    not listed.  Each round lets every node pass the smallest node it knows to
    its larger neighbours, then to its smaller ones, until all point at their
    roots; the number of rounds grows with the logarithm of a group's size.
    Nodes with very many links are handled by partial minima and plain joins.
    """
    edges = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))  # a < b
        passed = larger.join(lowest, "a").select(F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        lowest = passed.groupBy("a").agg(F.min("b").alias("low"))
        edges = written(passed.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "component-links")
        now = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
