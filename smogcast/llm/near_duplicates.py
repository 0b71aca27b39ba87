"""Groups of near duplicates: an exact Jaccard join on five-word shingles with count-vector R-trees.

Two texts are linked if their shingle sets share at least three quarters of
their union.  Texts with equal sets form a class and are handled once.

*Candidates.*  A class is filed under its ``SKETCH`` smallest shingle hashes.
Two sets with three quarters in common share none of these with a probability
of at most 0.25**SKETCH, about 2e-10, because each of the smallest hashes of
their union belongs to both with at least that share.

*R-tree join.*  Shingles are hashed into groups, about one for each shingle,
and a class is the point of its group counts.  The points under a hash are
packed into an R-tree; the sum of coordinate minima of a point and a box bounds
the overlap with everything in the box, so whole boxes are skipped.

*Stars first.*  The first join compares every class only with the few leaders
of some of its hashes, and keeps one pair for each.  That connects groups of many
copies with a number of pairs that grows with their members and not its square.  The second
join compares all classes under a hash that are not connected yet.  A hash with
very many classes is dealt into blocks, and separate tasks join pairs of blocks.

Surviving pairs are verified on their whole sets, and the links make the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import text_arrays as T
from smogcast.llm.graph import components
from smogcast.llm.tables import free_name, read_table, written

SHINGLE_WORDS = 5
SKETCH = 16
LEAF = 16
#: Classes under one hash that a task joins at once.
CELL_ROWS = 4_096
#: Leaders of each hash in the first join, and how many of a class's hashes take part in it.
LEADERS, STAR_HASHES = 4, 5


def linked(overlap, size_a, size_b):
    """Whether two sets share three quarters of their union (100 * intersection >= 75 * union)."""
    return 175 * overlap >= 75 * (size_a + size_b)


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, sorted distinct shingle hashes); texts of fewer words have one shingle, empty ones none."""
    for row, data, offsets in T.text_chunks(column):
        words, first = T.word_hashes(data, offsets, T.NOT_SPACE)
        grams = T.ngram_hashes(words, SHINGLE_WORDS)
        for i, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if end - start >= SHINGLE_WORDS:
                yield row + i, np.unique(grams[start:end - SHINGLE_WORDS + 1])
            else:
                yield row + i, T.ngram_hashes(words[start:end], end - start) if end > start else words[:0]


def group_counts(shingles: np.ndarray) -> bytes:
    """How many shingles fall into each group; the number of groups is the power of two nearest to their number."""
    groups = 1 << round(np.log2(max(len(shingles), 8)))
    return np.bincount((shingles % np.uint64(groups)).astype(np.int64), minlength=groups).astype(np.uint8).tobytes()


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, number of shingles, class (digest of the set), smallest hashes and group counts."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, node, keys, counts = [], [], [], []
            for _, own in shingle_sets(batch["text"]):
                n.append(len(own))
                node.append(blake2b(own.tobytes(), digest_size=16).digest())
                keys.append(own[:SKETCH].view(np.int64))
                counts.append(group_counts(own))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(node, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                names=["doc_id", "text_key", "n", "node", "keys", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text")
    return rows.mapInArrow(sketch, "doc_id long, text_key string, n long, node binary, keys array<long>, counts binary")


def whole_sets(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """(node, set) of the classes in ``chosen``, computed from one text of each."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [own.tobytes() for _, own in shingle_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(sets, pa.large_binary()).cast(pa.binary())], names=["node", "set"])

    texts = docs.select(F.md5(F.coalesce("text", F.lit(""))).alias("text_key"), "text").join(chosen, "text_key")
    return texts.select("node", "text").mapInArrow(build, "node binary, set binary").dropDuplicates(["node"])


def verified(pairs: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = written(whole_sets(docs, nodes.join(classes.select("node", "text_key"), "node")), "shingle-sets")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"]):
                left, right = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (left, right))
                both = np.concatenate([left, right])
                both.sort()
                keep.append(bool(linked(int(np.count_nonzero(both[1:] == both[:-1])), len(left), len(right))))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    rows = pairs.join(sets.select(F.col("node").alias("a"), F.col("set").alias("left")), "a")
    rows = rows.join(sets.select(F.col("node").alias("b"), F.col("set").alias("right")), "b")
    return rows.select("a", "b", "left", "right").mapInArrow(check, "a binary, b binary")


class CountTree:
    """An R-tree of group-count points, packed by size; boxes keep the largest corner and the smallest size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            corners, smallest = self.levels[-1]
            edges = np.arange(0, len(smallest), LEAF)
            self.levels.append((np.maximum.reduceat(corners, edges), smallest[edges]))

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Rows whose overlap with ``point`` could make a link, by the sum of coordinate minima."""
        boxes = np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, smallest = self.levels[level]
            boxes = boxes[linked(size, size, smallest[boxes])]  # nothing larger than the point's size can overlap
            boxes = boxes[linked(np.minimum(corners[boxes], point).sum(axis=1, dtype=np.int64), size, smallest[boxes])]
            if level:
                boxes = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
                boxes = boxes[boxes < len(self.levels[level - 1][1])]
        return self.order[boxes]


def possible_links(counts: list[bytes], sizes: np.ndarray, root: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row in ``left`` and one in ``right`` with different roots that the group counts let pass.

    Points of unlike numbers of groups are compared after folding the finer
    one; linked sets differ by a third in size, so by one fold at most.
    """
    width = np.array([len(c) for c in counts])
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]

    def points(rows: np.ndarray, groups: int) -> np.ndarray:
        return np.stack([np.frombuffer(counts[r], np.uint8).reshape(-1, groups).sum(axis=0, dtype=np.uint16) for r in rows])

    for groups in np.unique(width).tolist():
        for mine, other in ((groups, (groups, 2 * groups)), (2 * groups, (groups,))):
            queries, rows = left[width[left] == mine], right[np.isin(width[right], other)]
            if not len(queries) or not len(rows):
                continue
            tree = CountTree(points(rows, groups), sizes[rows])
            for i, point in zip(queries.tolist(), points(queries, groups)):
                near = rows[tree.search(point, int(sizes[i]))]
                near = near[root[near] != root[i]]
                a.append(np.full(len(near), i))
                b.append(near)
    return np.concatenate(a), np.concatenate(b)


def join_cells(rows: DataFrame, stars: bool = False) -> DataFrame:
    """Pairs (a, b) of unconnected classes in one cell that the group counts let pass.

    A cell is a hash with a pair of blocks (key, low, high); ``rows`` also has
    the row's own block, node, root, n and counts, whether it leads, and its
    keys.  With ``stars`` every class is paired with one leader at most; without,
    a pair is found only under the smallest hash that both have.
    """

    def cell(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) < 2:
            return
        root = np.unique(np.array(table["root"].to_pylist(), dtype=object), return_inverse=True)[1]
        if root.max() == 0:
            return
        block, sizes, counts = table["block"].to_numpy(), table["n"].to_numpy(), table["counts"].to_pylist()
        low, high = (np.flatnonzero(block == table[c][0].as_py()) for c in ("low", "high"))
        main = np.bincount(root).argmax()  # its rows need not ask: the others find them
        if stars:
            a, b = possible_links(counts, sizes, root, np.flatnonzero(table["leads"].to_numpy(zero_copy_only=False)), low)
            once = np.unique(b, return_index=True)[1]
            found = [(a[once], b[once])]
        else:
            found = [possible_links(counts, sizes, root, low[root[low] != main], high)]
            if table["low"][0] != table["high"][0]:
                found.append(possible_links(counts, sizes, root, high[root[high] != main], low[root[low] == main]))
            key, keys = table["key"][0].as_py(), table["keys"]
            below = {i: {k for k in keys[i].as_py() if k < key} for i in np.unique(np.concatenate([x for pair in found for x in pair])).tolist()}
            apart = [np.array([below[i].isdisjoint(below[j]) for i, j in zip(a.tolist(), b.tolist())], dtype=bool) for a, b in found]
            found = [(a[x], b[x]) for (a, b), x in zip(found, apart)]
        node = table["node"].combine_chunks()
        for a, b in found:
            if len(a):
                yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], names=["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            change = np.zeros(max(len(table) - 1, 0), dtype=bool)
            for c in ("key", "low", "high"):
                change |= np.diff(table[c].to_numpy()) != 0
            cut = [0, *(np.flatnonzero(change) + 1).tolist()]
            for start, end in zip(cut[:-1], cut[1:]):
                yield from cell(table.slice(start, end - start))
            rest = table.slice(cut[-1])
        if rest is not None:
            yield from cell(rest)

    return (rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(join, "a binary, b binary").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def rooted(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, text_key, n_shingles and component_id of every row.

    component_id is the smallest doc_id that links reach, its own included.
    Rows with equal ids are told apart by text.  A null text has no shingles
    and no links; a null doc_id reaches the smallest other one, if any.
    """
    rows = written(sketches(docs), "shingle-sketches")
    classes = written(rows.where(F.col("n") > 0).groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.min("doc_id").alias("first_id"), F.first("n").alias("n"),
        F.first("keys").alias("keys"), F.first("counts").alias("counts")), "shingle-classes")
    filed = classes.select("node", F.posexplode("keys").alias("place", "key"))
    ranks = [F.xxhash64("key", "node", F.lit(i)) for i in range(LEADERS)]  # other leaders under every hash
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("size"), *[F.min(r).alias(f"lead_{i}") for i, r in enumerate(ranks)]).where(F.col("size") > 1)
    leads = reduce(or_, [r == F.col(f"lead_{i}") for i, r in enumerate(ranks)])
    shared = written(filed.join(sizes, "key").select("node", "place", "key", "size", leads.alias("leads")), "shared-hashes")
    points = classes.select("node", "n", "counts")
    cells = F.ceil(F.col("size") / CELL_ROWS).cast("int")
    shared = shared.withColumns({"cells": cells, "block": F.pmod(F.xxhash64("node"), cells).cast("int")})

    everywhere = F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), F.col("cells") - 1)).otherwise(F.array("block")))
    stars = shared.where(F.col("leads") | (F.col("place") < STAR_HASHES)).withColumn("block", everywhere).join(points, "node").select(
        "key", F.col("block").alias("low"), F.col("block").alias("high"), "block", "node", F.col("node").alias("root"), "n", "counts", "leads",
        F.lit(None).cast("array<long>").alias("keys"))
    links = written(verified(written(join_cells(stars, stars=True), "star-pairs"), docs, classes), "star-links")
    roots = components(links)

    rooted_rows = rooted(shared, roots)
    unconnected = rooted_rows.groupBy("key").agg(F.min("root").alias("a"), F.max("root").alias("b")).where(F.col("a") != F.col("b")).select("key")
    rest = rooted_rows.join(unconnected, "key").join(classes.select("node", "n", "counts", "keys"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    pairs = written(join_cells(rest.select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                                           "block", "node", "root", "n", "counts", "leads", "keys")), "shingle-pairs")
    more = written(verified(pairs, docs, classes), "shingle-links")
    if not more.isEmpty():
        roots = components(more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    known = rooted(classes.select("node", "first_id"), roots)
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = known.join(smallest, "root").select("node", "component_id")
    return rows.select("doc_id", "text_key", "node", F.col("n").alias("n_shingles")).join(labels, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return duplicate_groups(read_table(spark, tables_dir, "documents")).drop("text_key")


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id; empty texts all stay."""
    groups = written(duplicate_groups(docs).where(F.col("n_shingles") > 0), "duplicate-groups")
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    best = groups.groupBy("component_id").agg(F.min(row).alias("best"), F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    members = written(groups.join(best, F.col("best.doc_id").isNotNull() & groups["component_id"].eqNullSafe(best["component_id"])).select(
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"), "text_key", (row == F.col("best")).alias("kept")), "duplicates")
    id_key, text_key, spare = (free_name(docs, c) for c in ("id_key", "text_key", "kept_copies"))
    marked = docs.withColumns({id_key: F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text_key: F.md5(F.coalesce("text", F.lit("")))})
    members = members.groupBy(F.col("id_key").alias(id_key), F.col("text_key").alias(text_key)).agg(
        F.when(F.max("kept"), F.count(F.lit(1))).otherwise(0).alias(spare))
    joined = marked.join(members, [id_key, text_key], "left")
    once = joined.where(F.col(spare).isNull() | (F.col(spare) == 1))
    repeated = members.where(F.col(spare) > 1)
    if repeated.isEmpty():
        return once.select(*docs.columns)
    again = marked.join(repeated, [id_key, text_key]).dropDuplicates([id_key, text_key])
    return once.select(*docs.columns).unionByName(again.select(*docs.columns))
