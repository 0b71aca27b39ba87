import random
from hashlib import sha256
from math import floor, isfinite

import numpy as np

from smogcast.llm.clustering import Assignment, distances, embedding_clusters

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, rounds=10):
    """Compare every vector with every centroid in each round."""
    kept = [(i, [floor(1024 * x) for x in v]) for i, v, _ in rows if v and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:8]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = [sum(d for _, d, c in found if c == own) for own in range(8)]
    return [(i, c, d, inertia[c], sum(inertia), sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found]


def test_equals_comparing_with_every_centroid(spark, save):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(i % 5 / 9, 0.2) for _ in range(64)], "x") for i in range(300)]
    rows += [(300 + i, rows[8][1], None) for i in range(120)]  # a large group of equal vectors
    rows += [(8, rows[8][1], "x"), (500, None, "x"), (501, [float("nan")] * 64, "x"), (502, [None] * 64, "x"), (503, [0.5] * 63, "x"), (504, [], "x")]
    got = embedding_clusters(spark, save("embeddings", rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(plain_clusters(rows))


def test_few_and_no_vectors(spark, save):
    rows = [(1, [0.25] * 64, ""), (2, [0.25] * 64, ""), (3, [1e300] + [0.0] * 63, "")]
    got = embedding_clusters(spark, save("embeddings", rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.distance, r.inertia) for r in got) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]


def test_empty_table_gives_no_rows(spark, save):
    assert embedding_clusters(spark, save("embeddings", [], SCHEMA)).count() == 0


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-900, 900, (500, 16)), rng.integers(-900, 900, (8, 16))
    pivots = vectors[:6]
    cached = np.sqrt(np.stack([distances(vectors, p) for p in pivots], axis=1).astype(float))
    low = Assignment(centroids, pivots).lower_bounds(cached)
    exact = np.stack([distances(vectors, c) for c in centroids], axis=1)
    assert (low <= exact).all() and (low > 0.1 * exact).mean() > 0.5
