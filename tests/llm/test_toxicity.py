import tracemalloc
from zlib import crc32

import numpy as np
import pyarrow as pa

from smogcast.llm.text_arrays import hash_words
from smogcast.llm.toxicity import Index, by_term, toxicity_scores, without_toxic


def test_held_out_rows_are_told_apart(spark, save):
    # insults and praise made up for the test
    insults, praise = ["stupid idiot go away", "you worthless idiot", "shut up stupid fool"], ["what a lovely garden", "thanks for your kind help", "the garden is in bloom"]
    docs = [(i, f"{(insults if i % 2 else praise)[i // 2 % 3]} number {i}") for i in range(400)] + [(900, None), (901, "")]
    save("labels", [(i, i % 2) for i in range(400)] + [(900, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity_scores(spark, save("documents", docs, "doc_id long, text string")).collect()
    held = [r for r in got if r.held_out and r.doc_id < 400]
    assert len(got) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert held and sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)


def test_few_labels_teach_rare_insults(spark, save):
    # prose and insults made up for the test
    prose = ["the garden is in bloom", "a train left the old station", "we cooked soup for the guests", "rain fell on the hills all day"]
    taught, held = [i for i in range(60) if crc32(str(i).encode()) % 5], [i for i in range(60) if not crc32(str(i).encode()) % 5]
    toxic = {*taught[:4], held[0]}
    docs = [(i, f"{prose[i % 4]} and {prose[i // 4 % 4]}" + " you moron, disgusting scum" * (i in toxic)) for i in range(60)]
    save("labels", [(i, int(i in toxic)) for i in range(60)], "doc_id long, toxic int")
    got = toxicity_scores(spark, save("documents", docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.predicted} == toxic


def test_evidence_null_labels_and_clashing_names(spark, save):
    # insults made up for the test
    docs = [(i, "you worthless idiot" if i % 3 == 0 else f"the garden number {i} is in bloom", "a") for i in range(90)] + [(90, None, "b"), (None, "", "b")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)] + [(1, None)], "doc_id long, toxic int")
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    kept = without_toxic(frame, labels)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {i for i in range(91) if i % 3 or i == 90} | {None}
    folder = save("documents", docs, "doc_id long, text string, toxicity string")
    labels.write.parquet(f"{folder}/labels.parquet")
    got = {r.doc_id: r for r in toxicity_scores(spark, folder).collect()}
    assert all(got[i].nearest_example % 3 == 0 for i in range(0, 90, 3)) and got[90].nearest_example is None


def test_pruned_search_equals_all_cosines():
    rng = np.random.default_rng(0)
    n, vocabulary = 300, np.sort(rng.integers(1, 1 << 60, 400).astype(np.uint64))
    held = rng.random((400, n)) < np.linspace(0.01, 0.9, 400)[:, None]
    weights = np.where(held, rng.random((400, n)) ** 4, 0)
    weights = (weights / np.linalg.norm(weights, axis=0)).astype(np.float32)
    terms, examples = np.nonzero(held)
    index = Index(vocabulary, np.ones(400), np.searchsorted(terms, np.arange(401)), examples, weights[terms, examples], rng.integers(0, 2, n), np.arange(n), 0.5)
    texts = np.where(rng.random((20, 400)) < 0.3, rng.random((20, 400)), 0).astype(np.float32)
    texts /= np.linalg.norm(texts, axis=1, keepdims=True)
    rows, slots = np.nonzero(texts)
    scores, nearest = index.votes(index.cosines(rows, slots, texts[rows, slots], 20))
    want, first = index.votes(texts @ weights)
    assert np.allclose(scores, want, atol=1e-5) and (nearest == first).all()


def test_postings_are_sorted_in_little_memory():
    rng = np.random.default_rng(1)
    terms = rng.integers(0, 1 << 64, 40_000, dtype=np.uint64)[rng.integers(0, 40_000, 400_000)]
    examples, weights = np.arange(400_000, dtype=np.int32), rng.random(400_000).astype(np.float32)
    order = np.argsort(terms, kind="stable")
    size = terms.nbytes + examples.nbytes + weights.nbytes
    tracemalloc.start()
    found, starts, sorted_examples, sorted_weights = by_term(terms, examples, weights)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (np.repeat(found, np.diff(starts)) == terms[order]).all() and (np.diff(found.astype(float)) >= 0).all()
    assert (sorted_examples == examples[order]).all() and (sorted_weights == weights[order]).all()
    assert peak < size


def test_long_texts_are_compared_many_at_once(monkeypatch):
    index = Index(hash_words(["garden"]), np.ones(1, dtype=np.float32), np.array([0, 2]), np.arange(2, dtype=np.int32), np.ones(2, dtype=np.float32), np.array([0.0, 1.0]), np.arange(2), 0.5)
    sizes, cosines = [], Index.cosines
    monkeypatch.setattr(Index, "cosines", lambda self, rows, slots, weights, n: sizes.append(n) or cosines(self, rows, slots, weights, n))
    scores, nearest = index.scores(pa.array(["garden " * 300] * 300 + ["", None]))
    assert sizes == [150, 150]
    assert np.allclose(scores, 0.5) and nearest.null_count == 2


def test_common_terms_take_less_memory_than_a_matrix():
    rng = np.random.default_rng(2)
    n, held = 4000, rng.random((1500, 4000)) < 0.06
    terms, examples = np.nonzero(held)
    weights = np.where(terms < 20, 1, 0.01).astype(np.float32)
    index = Index(np.arange(1500, dtype=np.uint64), np.ones(1500), np.searchsorted(terms, np.arange(1501)), examples.astype(np.uint16), weights, np.zeros(n), np.arange(n), 0.5)
    tracemalloc.start()
    index.common
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1500 * n * 4


def test_rare_terms_are_added_up_in_little_memory():
    rng = np.random.default_rng(3)
    n, held = 40_000, 1000
    examples = np.concatenate([np.sort(rng.choice(n, held, replace=False)) for _ in range(600)]).astype(np.uint16)
    weights = rng.random(len(examples)).astype(np.float32)
    index = Index(np.arange(600, dtype=np.uint64), np.ones(600), np.arange(601) * held, examples, weights, np.zeros(n), np.arange(n), 0.5)
    text = rng.random(600).astype(np.float32)
    index.common
    tracemalloc.start()
    cosines = index.cosines(np.zeros(600, dtype=int), np.arange(600), text, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.allclose(cosines[0], np.bincount(examples, weights=np.repeat(text, held) * weights, minlength=n), atol=1e-4)
    assert peak < 26 * len(examples)
