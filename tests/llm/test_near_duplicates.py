import random

from smogcast.llm.near_duplicates import document_groups, one_of_each


def plain_groups(docs, words):
    """Compare all pairs of shingle sets."""
    sets = []
    for _, text in docs:
        w = words(text)
        sets.append({tuple(w[j:j + 5]) for j in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(docs[k][0] for k in range(len(docs)) if group[k] == g) for g in set(group)}
    return sorted((i, len(sets[k]), smallest[group[k]]) for k, (i, _) in enumerate(docs))


def test_equals_comparing_all_pairs(spark, save, words):
    rng = random.Random(5)
    bases = [[f"w{rng.randint(0, 400)}" for _ in range(rng.randint(3, 90))] for _ in range(25)]
    docs = [(1000, None), (1001, " "), (1002, "Two words"), (1003, "two WORDS")]
    for i in range(260):
        text = list(bases[i % 3 if i % 2 else i % len(bases)])
        for _ in range(rng.randint(0, 4)):
            text[rng.randrange(len(text))] = f"n{rng.randint(0, 50)}"
        docs.append((i, " ".join(text)))
    got = document_groups(spark, save("documents", docs, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect())) == plain_groups(docs, words)


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(5, text, "a"), (2, text + " more", "b"), (2, text + " more", "b"), (9, None, "c"), (8, "", "d"), (None, "alone in here", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string")
    assert sorted(r.node for r in one_of_each(docs).collect()) == ["b", "c", "d", "e"]
    assert one_of_each(docs.limit(0)).count() == 0
