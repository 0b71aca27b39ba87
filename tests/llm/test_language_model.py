from collections import Counter
from math import log10
from zlib import crc32

import pytest

from smogcast.llm.language_model import document_scores, score_texts

LINES = ["the cat sat on the mat", "The dog sat on the rug\n", "a cat and a dog", "", None, "unheard words only here", "x " * 3000]


def test_base_scores_equal_plain_counting_and_pairs_help(spark, save, words):
    docs = [(i, LINES[i % len(LINES)]) for i in range(120)] + [(None, "the cat"), (3, "the cat sat")]
    got = document_scores(spark, save("documents", docs, "doc_id long, text string")).collect()
    token = {k: words(t) + [0] for k, (_, t) in enumerate(docs)}
    remainder = [crc32(("" if i is None else str(i)).encode()) % 10 for i, _ in docs]
    seen = Counter(w for k, ws in token.items() if remainder[k] for w in ws)
    total = sum(seen.values())
    want = sorted((-1 if i is None else i, remainder[k] == 0, len(token[k]), sum(seen[w] > 0 for w in token[k]), total,
                   sum(log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in token[k])) for k, (i, _) in enumerate(docs))
    rows = sorted((-1 if r.doc_id is None else r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got)
    assert [r[:5] for r in rows] == [w[:5] for w in want]
    assert [r[5] for r in rows] == pytest.approx([w[5] for w in want])
    held = [r for r in got if r.held_out]
    assert held and sum(r.score for r in held) > sum(r.base_score for r in held)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
