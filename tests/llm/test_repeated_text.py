import random
from hashlib import sha256

from smogcast.llm.repeated_text import repeated_spans, with_first_occurrences


def plain_removal(docs):
    """Compare every 100-byte string with all earlier ones."""
    texts, first, out = [(i, (t or "").encode()) for i, t in sorted(docs, key=lambda d: d[0])], {}, []
    for i, text in texts:
        for s in range(len(text) - 99):
            first.setdefault(text[s:s + 100], (i, s))
    for i, text in texts:
        gone = bytearray(len(text))
        for s in range(len(text) - 99):
            if first[text[s:s + 100]] < (i, s):
                gone[s:s + 100] = b"\1" * 100
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), sum(gone), sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone)), sha256(kept).hexdigest()))
    return out


def test_equals_plain_removal(spark, save):
    rng = random.Random(3)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(60, 260))) for _ in range(12)]
    docs = [(900, None), (901, ""), (902, passages[0] * 40)]
    for i in range(150):
        odd = ["x" * rng.randint(1, 250), "ab" * rng.randint(1, 90), "".join(rng.choice("abc") for _ in range(rng.randint(1, 50)))]
        docs.append((i, "".join(rng.choice(passages + odd) for _ in range(rng.randint(0, 6)))))
    got = repeated_spans(spark, save("documents", docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_removal(docs)


def test_cut_texts_keep_columns_and_odd_rows(spark):
    passage = " ".join(str(i * i) for i in range(40))
    docs = spark.createDataFrame([(1, passage, 7), (2, f"é{passage}é", 8), (None, passage, 9), (3, None, 1)], "doc_id long, text string, row_no int")
    got = {(r.doc_id, r.row_no): r.text for r in with_first_occurrences(docs).collect()}
    assert got == {(1, 7): passage, (2, 8): "éé", (None, 9): "", (3, 1): ""}
    assert with_first_occurrences(docs.limit(0)).count() == 0
