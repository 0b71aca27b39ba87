from hashlib import sha256

from smogcast.llm.decontamination import benchmark_overlap, without_benchmark

COUNT = "one two three four five six seven eight nine ten eleven"
DOCS = [(1, "a " * 13 + "b"), (2, "The cat sat. on the mat"), (3, None), (4, ""), (5, COUNT), (6, f"zz {COUNT[:-7]}"), (7, "a " * 10), (8, "clean text")]
ITEMS = [(1, "a " * 10), (2, "the cat"), (3, f"{COUNT.upper()} twelve"), (4, "mat"), (7, None), (8, "a " * 6)]


def test_equals_looking_up_every_window(spark, save, words):
    split = lambda t: words(t, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for item, text in ITEMS:
        w = split(text)
        for s in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(str(item))
    want = []
    for doc, text in DOCS:
        w, hit, items = split(text), set(), set()
        for size in range(1, 11):
            for s in range(len(w) - size + 1):
                if found := windows.get(tuple(w[s:s + size])):
                    hit |= set(range(s, s + size))
                    items |= found
        want.append((doc, len(w), len(hit), len(items), sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    save("documents", DOCS, "doc_id long, text string")
    got = benchmark_overlap(spark, save("benchmark", ITEMS, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == want
    kept = without_benchmark(spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if not w[5]]
