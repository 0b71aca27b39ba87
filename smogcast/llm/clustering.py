"""Exact k-means over whole-number vectors, with Ptolemaic lower bounds.

For four points Ptolemy's inequality gives

    d(x, c) >= |d(x, p) d(c, q) - d(x, q) d(c, p)| / d(p, q).

The pivots p and q stay the same in all rounds, so each vector's distances from
them are computed once and stored beside it.  In a round only the few centroids
are measured against the pivots; the bounds of all pairs then rule out most
centroids for a vector without touching its components.  Bounds are rounded down
by more than any rounding error, and the centroids that are left are compared by
exact integer distances.

A round sums the vectors of each cluster inside the tasks, so a task sends one
row per cluster and component, however large a cluster is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import read_table, written

#: Components beyond this are set to it, so that squared distances of up to 64 components fit into 63 bits.
LIMIT = 1 << 27
#: Relative slack for rounding in pivot distances and bounds.
SLACK = 1e-9
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def whole_numbers(vector: Column, size: int, scale: int = 1024) -> Column:
    """``floor(scale x)`` for every component; null unless there are ``size`` of them, all finite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    finite = (F.size(vector) == size) & F.forall(scaled, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(finite, F.transform(scaled, lambda x: F.least(F.greatest(F.floor(x), F.lit(-LIMIT)), F.lit(LIMIT))))


def matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances from one point."""
    gap = vectors - point
    return np.einsum("ij,ij->i", gap, gap)


class Assignment:
    """Nearest centroids of vectors whose distances from the pivots are known."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray) -> None:
        self.centroids = centroids
        between = np.sqrt(np.array([distances(pivots, p) for p in pivots], dtype=float))
        pairs = [(p, q) for p, q in combinations(range(len(pivots)), 2) if between[p, q] > 0]
        self.p, self.q = (np.array([pair[i] for pair in pairs], dtype=int) for i in (0, 1))
        self.apart = between[self.p, self.q]
        self.to_pivots = np.sqrt(np.array([distances(pivots, c) for c in centroids], dtype=float))

    def lower_bounds(self, cached: np.ndarray) -> np.ndarray:
        """For each vector and centroid a squared distance that the true one isn't below."""
        low = np.zeros((len(cached), len(self.centroids)))
        for j, own in enumerate(self.to_pivots):
            for p, q, apart in zip(self.p, self.q, self.apart):
                one, two = cached[:, p] * own[q], cached[:, q] * own[p]
                np.maximum(low[:, j], (np.abs(one - two) - SLACK * (one + two)) / apart, out=low[:, j])
        return low ** 2 * (1 - SLACK)

    def nearest(self, vectors: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and exact squared distance of each vector's nearest centroid; the smaller number wins ties."""
        low = self.lower_bounds(cached)
        cluster, best = np.full(len(vectors), len(self.centroids)), np.full(len(vectors), np.iinfo(np.int64).max)
        order, rows = np.argsort(low, axis=1, kind="stable"), np.arange(len(vectors))
        for turn in order.T:
            open_rows = rows[low[rows, turn[rows]] <= best[rows]]  # bounds only grow, so a vector left out stays out
            for c in range(len(self.centroids)):
                own = open_rows[turn[open_rows] == c]
                distance = distances(vectors[own], self.centroids[c])
                closer = (distance < best[own]) | ((distance == best[own]) & (c < cluster[own]))
                cluster[own[closer]], best[own[closer]] = c, distance[closer]
            rows = open_rows
        return cluster, best


def with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(vec_id, vector) with each vector's distance from every pivot, stored in the shared storage."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch["vector"], pivots.shape[1], np.int64)
            cached = np.sqrt(np.stack([distances(rows, p) for p in pivots], axis=1).astype(float))
            starts = pa.array(np.arange(len(rows) + 1) * len(pivots), pa.int32())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["vector"], pa.ListArray.from_arrays(starts, pa.array(cached.ravel()))],
                                             names=["vec_id", "vector", "cached"])

    return written(vectors.mapInArrow(measure, "vec_id long, vector array<long>, cached array<double>"), "pivot-distances")


def cluster_sums(stored: DataFrame, assignment: Assignment) -> list[tuple[int, int, list[int]]]:
    """Per centroid: its vectors' number, summed squared distance and componentwise sum, all exact."""
    k, width = assignment.centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, width + 2), dtype=np.int64)
        for batch in batches:
            rows = matrix(batch["vector"], width, np.int64)
            cluster, distance = assignment.nearest(rows, matrix(batch["cached"], assignment.to_pivots.shape[1], float))
            for c in np.unique(cluster):
                own = cluster == c
                sums[c] += np.concatenate([[own.sum(), distance[own].sum()], rows[own].sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], names=["cell", "value"])

    cells = stored.select("vector", "cached").mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    sums = np.zeros(k * (width + 2), dtype=object)
    for cell, value in cells.collect():  # one row per centroid and component
        sums[cell] = int(value)
    return [(row[0], row[1], row[2:]) for row in sums.reshape(k, -1).tolist()]


def cluster_vectors(vectors: DataFrame, start: Callable[[DataFrame], list[list[int]]], rounds: int = 10) -> DataFrame:
    """Assign each vector (vec_id, vector of whole numbers, all of one length) to one of the centroids after ``rounds`` rounds.

    ``start`` returns the first centroids, which also serve as pivots.  A round
    assigns every vector to its nearest centroid (ties: the smaller number) and
    moves each centroid to the floor of its vectors' mean; a centroid without
    vectors stays.  Repeated rows count as often as they occur; a table without
    vectors gives no rows.
    """
    first = start(vectors)
    if not first:
        return vectors.sparkSession.createDataFrame([], RESULT)
    centroids = pivots = np.array(first, dtype=np.int64)
    stored = with_pivot_distances(vectors, pivots)
    for _ in range(rounds):
        sums = cluster_sums(stored, Assignment(centroids, pivots))
        centroids = np.array([[s // n for s in total] if n else old for (n, _, total), old in zip(sums, centroids.tolist())], dtype=np.int64)
    last = Assignment(centroids, pivots)
    inertia = [distance for _, distance, _ in cluster_sums(stored, last)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cluster, distance = last.nearest(matrix(batch["vector"], pivots.shape[1], np.int64), matrix(batch["cached"], len(pivots), float))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance), pa.array(inertia, pa.int64()).take(pa.array(cluster)),
                     pa.array([sum(inertia)] * len(cluster), pa.int64()), pa.array(digests).take(pa.array(cluster))],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return stored.mapInArrow(assign, RESULT)


def chosen_by_hash(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 together with ``seed``; a null id counts as empty text."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [row.vector for row in vectors.orderBy(key, "vector").limit(k).collect()]


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 8, size: int = 64, seed: int = 3) -> DataFrame:
    """Cluster all complete embeddings around ``k`` centroids; others are left out."""
    vectors = (read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").cast("long"), whole_numbers(F.col("embedding"), size).alias("vector"))
               .where(F.col("vector").isNotNull()))
    return cluster_vectors(vectors, lambda rows: chosen_by_hash(rows, k, seed))
