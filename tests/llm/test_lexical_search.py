import random
from math import floor, log

from smogcast.llm.lexical_search import search_documents


def plain_ranking(docs, items, split, k):
    """Score every document for every item, one after another."""
    bags = [(d, split(t, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")) for d, t in docs if d is not None]
    n_docs, total = sum(1 for _, b in bags if b), sum(len(b) for _, b in bags)
    queries: dict = {}
    for item, text in items:
        queries.setdefault(item, set()).update(split(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"))
    holders = {t: sum(t in b for _, b in bags) for terms in queries.values() for t in terms}
    rows = []
    for item, terms in queries.items():
        scored = []
        for doc, bag in bags:
            m = 50 + (50 * len(bag) * n_docs // total if total else 0)
            score = sum(floor(1000 * log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * bag.count(t) // (1000 * bag.count(t) + 20 * m)) for t in terms)
            if score:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_equals_scoring_every_document(spark, words):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(120)]
    text = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.05)), 119)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(400)]
    docs += [(500 + i, docs[7][1]) for i in range(80)]  # ties
    docs += [(600, None), (601, ""), (602, "... --"), (None, "w1 w2"), (603, "w1 " * 40_000 + "É w2"), (7, docs[7][1])]
    items = [(1, text(8)), (2, text(100)), (3, " ".join(vocabulary)), (4, None), (5, "unknown"), (6, "W1, w1; é"), (6, "w3"), (None, "w5 w6"), (1, docs[7][1])]
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, score int").repartition(5)
    got = search_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 50)
    order = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got.collect()), key=order) == sorted(plain_ranking(docs, items, words, 50), key=order)


def test_tables_without_terms_give_no_rows(spark):
    some, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert search_documents(none, item).count() == 0
    assert search_documents(some, item.where("false")).count() == 0
    assert search_documents(some, item).columns == ["item_id", "rank", "doc_id", "score"]
