import random
from math import floor, isfinite

from smogcast.llm.vector_search import embedding_neighbours


def test_equals_comparing_all_vectors(spark, save):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[50][1]) for i in range(300, 310)]  # ties
    rows += [(350, None), (400, [float("nan")] * 8), (450, [None] * 8)]
    got = embedding_neighbours(spark, save("embeddings", rows, "vec_id long, embedding array<double>")).select("query_id", "rank", "vec_id", "score")
    whole = [(i, [floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and isfinite(x) for x in v)]
    want = []
    for q, a in whole:
        if q % 50 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:5]
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
