"""Exact top-k search by inner product with M-trees.

The vectors are dealt into blocks of bounded size.  Each block becomes an
M-tree: a node covers its vectors with a ball around a centre and stores its
radius, its distance from the parent's centre and the largest norm inside; a
leaf page stores how far each vector lies from the centre.  As
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, a ball gives an upper bound for every
inner product in it.  A query visits nodes in the order of their bounds and
stops when no node can reach its k-th best.  The stored distances and the
triangle inequality rule out children and vectors whose own distance then need
not be computed.

Every block answers every query with its own best k, and the best of those are
the result.  Queries are dealt into groups of bounded size too, so a task holds
one block and one group whatever the size of the table.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.tables import read_table

PAGE, FANOUT = 256, 16
BLOCK_ROWS, QUERY_ROWS = 32_768, 32_768
#: Slack for rounding in distances; inner products themselves are exact integers.
SLACK = 1e-6


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    top_norm: float                 # largest squared norm inside
    parent_distance: float
    rows: np.ndarray | None = None  # a leaf's vectors, and their distances from the centre
    distances: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.child_distance = np.zeros(0)


class MTree:
    """An M-tree over integer vectors, loaded at once."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.ids = vectors, ids
        self.norms = np.einsum("ij,ij->i", vectors, vectors)
        self.root = self.build(np.arange(len(ids)), vectors.mean(axis=0), 0.0)

    def build(self, rows: np.ndarray, centre: np.ndarray, parent_distance: float) -> Node:
        distance = np.sqrt(((self.vectors[rows] - centre) ** 2).sum(axis=1))
        node = Node(centre, float(distance.max()), float(self.norms[rows].max()), parent_distance)
        if len(rows) <= PAGE or node.radius == 0:
            order = np.argsort(distance, kind="stable")
            node.rows, node.distances = rows[order], distance[order]
            return node
        pivots = self.vectors[rows[np.linspace(0, len(rows) - 1, min(FANOUT, -(-len(rows) // PAGE) + 1)).astype(int)]]
        to_pivot = (pivots ** 2).sum(axis=1) - 2 * self.vectors[rows] @ pivots.T
        nearest = to_pivot.argmin(axis=1)
        groups = [rows[nearest == p] for p in range(len(pivots))]
        if max(map(len, groups)) == len(rows):  # all pivots are alike: part the rows by distance instead
            groups = np.array_split(rows[np.argsort(distance, kind="stable")], 2)
        for own in groups:
            if len(own):
                middle = self.vectors[own].mean(axis=0)
                node.children.append(self.build(own, middle, float(np.linalg.norm(middle - centre))))
        node.child_distance = np.array([c.parent_distance for c in node.children])
        node.child_radius = np.array([c.radius for c in node.children])
        node.child_norm = np.array([c.top_norm for c in node.children])
        return node

    def search(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the query's k best vectors but itself; ties go to smaller ids."""
        own = float(query @ query)

        def bound(near: np.ndarray | float, norm: np.ndarray | float) -> np.ndarray:
            return (own + norm - np.maximum(near - SLACK, 0) ** 2) / 2 + SLACK

        best_ids, best = np.zeros(0, dtype=np.int64), np.zeros(0)
        floor = -np.inf
        heap = [(-np.inf, 0, self.root, float(np.linalg.norm(query - self.root.centre)))]
        count = 0
        while heap and -heap[0][0] >= floor:
            _, _, node, to_centre = heapq.heappop(heap)
            if node.rows is None:
                near = np.abs(to_centre - node.child_distance) - node.child_radius
                for c in np.flatnonzero(bound(near, node.child_norm) >= floor):
                    child = node.children[c]
                    gap = query - child.centre
                    distance = float(np.sqrt(gap @ gap))
                    limit = float(bound(distance - child.radius, child.top_norm))
                    if limit >= floor:
                        count += 1
                        heapq.heappush(heap, (-limit, count, child, distance))
                continue
            rows = node.rows[bound(np.abs(to_centre - node.distances), self.norms[node.rows]) >= floor]
            scores = self.vectors[rows] @ query
            good = (scores >= floor) & (self.ids[rows] != query_id)
            if good.any():
                best_ids, best = np.concatenate([best_ids, self.ids[rows[good]]]), np.concatenate([best, scores[good]])
                keep = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[keep], best[keep]
                floor = best[-1] if len(best) == k else -np.inf
        return best_ids, best


def quantised(vector: Column) -> Column:
    """``floor(256 x)`` for every component; null if the vector or a component is null or not finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * 256)
    finite = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(scaled, lambda x: F.floor(x).cast("double")))


def nearest_by_product(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k highest inner products of every query among all candidates with another id.

    Both frames have vec_id and vector (whole numbers as doubles).  Only
    vectors of equal length are compared; rows without an id or vector, and
    empty vectors, take no part.
    """
    usable = F.col("vec_id").isNotNull() & (F.size("vector") > 0)
    candidates, queries = candidates.where(usable), queries.where(usable)
    blocks = max(1, -(-candidates.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return df.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table["vec_id"].to_numpy(), flat.reshape(len(table), -1)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if len(left) and len(right):
            ids, vectors = matrix(left)
            tree = MTree(vectors, ids)
            found = [(q, *tree.search(v, q, k)) for q, v in zip(*matrix(right))]
        sizes = [len(f[1]) for f in found]
        column = lambda i, kind: np.concatenate([f[i] for f in found]).astype(kind) if found else np.zeros(0, kind)
        return pa.table({"query_id": np.repeat(np.array([f[0] for f in found], dtype=np.int64), np.array(sizes, dtype=int)),
                         "vec_id": column(1, np.int64), "score": column(2, np.int64)})

    keys = ["length", "block", "part"]
    best = (dealt(candidates, "block", blocks, "part", groups).groupBy(*keys)
            .cogroup(dealt(queries, "part", groups, "block", blocks).groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k nearest of all embeddings for each whose id is divisible by ``every``."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long"), quantised(F.col("embedding")).alias("vector"))
    return nearest_by_product(vectors, vectors.where(F.col("vec_id") % every == 0), k)
