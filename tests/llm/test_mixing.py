from collections import Counter

import pytest

from smogcast.llm.mixing import mix_sources


def test_sources_meet_their_weights(spark):
    rows = [(i, "large" if i % 10 else "small", "some words in a row", 1) for i in range(4000)] + [(None, None, None, 1), (9001, None, "a b", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, weight int")
    got = mix_sources(docs, block_tokens=500).collect()
    tokens, target = Counter(), {}
    for row in got:
        tokens[row.source] += row["_n_tokens"] if "_n_tokens" in row else row.n_tokens
        target[row.source] = row["_weight"]
    assert sum(target.values()) == pytest.approx(1)
    for source in ("large", "small"):
        assert tokens[source] / 20_002 == pytest.approx(target[source], abs=0.001)
    assert target["small"] > 0.1 > target["small"] / 10
    assert mix_sources(docs.limit(0)).count() == 0
