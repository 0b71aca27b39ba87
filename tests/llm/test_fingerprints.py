import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from smogcast.llm.fingerprints import compare_with_edits, containment, distinct_shingles, merged, resemblance, sketch

SCHEMA = "doc_id long, text string, mark string"


@pytest.fixture()
def shingles(words):
    def split(text):
        w = words(text)
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    return split


def share(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edits_and_likeness_equal_whole_shingle_sets(spark, shingles):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice("abcdefghij") for _ in range(rng.randrange(40))), "x") for i in range(0, 120, 3)]
    docs += [(-5, None, "x"), (-4, "", "x"), (-3, "Über 𝒳 naïve\ttext ünd more", "x"), (-2, "   ", "x"), (500, docs[4][1], "x"), (499, docs[4][1], "x")]
    got = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(docs, SCHEMA).repartition(4)).collect()}
    assert len(got) == len(docs)
    order = sorted(((i, t or "") for i, t, _ in docs), reverse=True)
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[doc]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(share(shingles(text), shingles(edited)))
        assert row.near_next == pytest.approx(share(shingles(text), shingles(after)))
        assert (row.fingerprint == row.edited_fingerprint) == (shingles(text) == shingles(edited))


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b", ""), (1, "a b", ""), (1, "c d", ""), (None, "e f", ""), (None, None, "")]
    got = compare_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5
    assert len({(r.doc_id, r.fingerprint, r.edited_sha256) for r in got}) == 4
    assert [r.near_next for r in compare_with_edits(spark.createDataFrame(rows[:1], SCHEMA)).collect()] == [1.0]
    assert compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimates_of_long_texts(spark):
    text = lambda *parts: " ".join(f"w{i}" for a, b in parts for i in range(a, b))
    pairs = [(text((0, 9000)), text((0, 6000), (20_000, 23_000)), 0.5, 2 / 3), (text((0, 3000)), text((0, 9000)), 1 / 3, 1.0)]
    rows = spark.createDataFrame(pairs, "a string, b string, same double, part double").select("*", sketch(F.col("a")).alias("x"), sketch(F.col("b")).alias("y"))
    for r in rows.select("same", "part", resemblance(F.col("x"), F.col("y")).alias("r"), containment(F.col("x"), F.col("y")).alias("c"),
                         distinct_shingles(F.col("y")).alias("n")).collect():
        assert r.r == pytest.approx(r.same, abs=0.15) and r.c == pytest.approx(r.part, abs=0.15) and r.n == pytest.approx(9000, rel=0.3)


def test_merged_parts_equal_the_whole(spark):
    parts = [("s", " ".join(f"w{i}" for i in range(a, a + 204))) for a in range(0, 2000, 200)] + [("t", "one two"), ("t", "one two"), ("u", None)]
    rows = spark.createDataFrame(parts, "source string, text string").select("source", sketch(F.col("text")).alias("sketch"))
    got = {r.source: r.sketch for r in merged(rows, ["source"]).collect()}
    whole = spark.createDataFrame([(" ".join(f"w{i}" for i in range(2004)),)], "text string").select(sketch(F.col("text")).alias("s")).first().s
    assert got["s"] == whole and len(got["t"]) == 1 and "u" not in got
