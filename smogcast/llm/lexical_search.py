"""Exact ranked word search for a table of queries, with documents grouped by presence mask.

One pass over the documents notes which query terms each holds and how often.
The tasks of a second pass take these notes block by block.  For a query, a
document's presence mask has one bit for each query term that it holds.  The
term's highest effect in the block, added up over the bits of a mask, limits the
score of all documents with that mask.  Distinct masks are taken in the order of
that limit, and the rest are left as soon as none can reach the k-th best score
that the task has found so far.

Queries are read in blocks of bounded size.  Each block is a search over all
documents, so neither table needs to fit anywhere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from smogcast.llm.tables import read_table, written
from smogcast.llm.text_arrays import WORD_CHARS, text_chunks, word_hashes

#: Query text searched for at once.
QUERY_BYTES = 8 << 20
#: Partial results of one query are merged in so many parts first.
MERGE_PARTS = 64
NOTES = "doc_id long, n_terms long, terms array<int>, counts array<int>"


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start .. start + size - 1 of every pair, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def query_terms(texts: list[str | None]) -> np.ndarray:
    """Sorted distinct hashes of the terms in ``texts``."""
    found = [word_hashes(data, offsets, WORD_CHARS)[0] for _, data, offsets in text_chunks(pa.array(texts, pa.string()))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def noted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: how many terms it has, and place in ``vocabulary`` and count of those that are in it."""

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_chunks(batch["text"]):
                words, first = word_hashes(data, offsets, WORD_CHARS)
                sizes = np.diff(first)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                cells, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(vocabulary) + at[known], return_counts=True)
                starts = pa.array(np.searchsorted(cells, np.arange(len(sizes) + 1) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (cells % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()), *lists],
                                                 names=["doc_id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(note, NOTES)


class Block:
    """The notes of some documents, with the effect of every term on a document's score."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, n_docs: int, all_terms: int) -> None:
        self.ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        self.starts = batch["terms"].offsets.to_numpy().astype(np.int64)
        self.starts -= self.starts[0]
        self.terms = batch["terms"].flatten().to_numpy()
        count = batch["counts"].flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        # half of a text's length counts, in hundredths of the average length; repeats of a term add ever less
        length = 50 + 50 * batch["n_terms"].to_numpy() * n_docs // all_terms
        self.effect = 1_000_000_000 * count // (1000 * count + 20 * length[doc])
        order = np.argsort(self.terms, kind="stable")
        self.holders = doc[order]
        self.first = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms)
        some = np.flatnonzero(np.diff(self.first))
        if len(some):
            self.highest[some] = np.maximum.reduceat(self.effect[order], self.first[some])

    def masks(self, terms: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group documents by the terms they hold: each group's limit, and where its documents start in the list that follows."""
        words = np.zeros((-(-len(terms) // 64), len(self.ids)), dtype=np.uint64)
        for j, t in enumerate(terms):
            words[j // 64, self.holders[self.first[t]:self.first[t + 1]]] |= np.uint64(1 << j % 64)
        distinct, group = np.unique(words[0], return_inverse=True) if len(words) == 1 else np.unique(words, axis=1, return_inverse=True)
        bits = np.atleast_2d(distinct)[:, :, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
        padded = np.zeros(64 * len(words))
        padded[:len(limits)] = limits
        limit = sum(b.astype(float) @ p for b, p in zip(bits, padded.reshape(-1, 64)))
        order = np.argsort(-limit, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        group = place[group.ravel()]
        docs = np.argsort(group, kind="stable")
        return limit[order], np.searchsorted(group[docs], np.arange(len(order) + 1)), docs

    def improve(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The query's k best ids and scores among those in ``best`` and this block."""
        here = self.first[terms + 1] > self.first[terms]
        if not here.any():
            return best
        limit, starts, docs = self.masks(terms[here], (weights * self.highest[terms])[here])
        weight = np.zeros(len(self.highest), dtype=np.int64)
        weight[terms] = weights
        ids, scores = best
        at, wanted = 0, k
        while at < len(limit) and limit[at] > 0 and (len(ids) < k or limit[at] >= scores[-1]):
            upto = max(at + 1, int(np.searchsorted(starts, starts[at] + wanted)))
            if len(ids) == k:
                upto = min(upto, int(np.searchsorted(-limit, -scores[-1], side="right")))
            upto = min(upto, len(limit))
            own = docs[starts[at]:starts[upto]]
            sizes = self.starts[own + 1] - self.starts[own]
            cells = ranges(self.starts[own], sizes)
            sums = np.concatenate([[0], np.cumsum(self.effect[cells] * weight[self.terms[cells]])])
            ends = np.cumsum(sizes)
            score = sums[ends] - sums[ends - sizes]
            ids, scores = np.concatenate([ids, self.ids[own[score > 0]]]), np.concatenate([scores, score[score > 0]])
            keep = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[keep], scores[keep]
            at, wanted = upto, 2 * wanted
        return ids, scores


def search_block(docs: DataFrame, queries: dict[object, list[str]], item_type: StructField, k: int) -> DataFrame | None:
    """The k best documents of each of the given queries; None if no document or no query has a term."""
    terms = {item: query_terms(texts) for item, texts in queries.items()}
    vocabulary = np.unique(np.concatenate(list(terms.values()))) if terms else np.zeros(0, np.uint64)
    if not len(vocabulary):
        return None
    notes = written(noted(docs, vocabulary), "query-terms")
    n_docs, all_terms = notes.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    if not n_docs:
        return None
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in notes.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # terms of the queries only
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
    places = [np.searchsorted(vocabulary, own) for own in terms.values()]
    items = pa.array(list(terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(places)
        for batch in batches:
            if len(batch):
                block = Block(batch, len(vocabulary), n_docs, all_terms)
                best = [block.improve(own, weights[own], found, k) for own, found in zip(places, best)]
        item = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays([items.take(pa.array(item)), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))],
                                         names=["item_id", "doc_id", "score"])

    return notes.where(F.size("terms") > 0).mapInArrow(search, StructType([item_type, StructField("doc_id", LongType()), StructField("score", LongType())]))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The k documents (doc_id, text) that score highest for each query (item_id, text): item_id, rank, doc_id, score.

    Equal scores go by ascending doc_id; documents with score 0 are left out.
    Query rows with the same item_id, null included, form one query with the
    terms of all their texts.  Documents without an id are ignored, and repeated
    ones rank one by one.  Null and empty texts have no terms.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    queries = queries.select("item_id", "text")
    blocks = max(1, -(-(queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    parts = []
    for block in range(blocks):
        texts: dict[object, list[str]] = {}
        for item, text in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect():
            texts.setdefault(item, []).append(text)
        part = search_block(docs, texts, queries.schema["item_id"], k)
        parts += [part] if part is not None else []
    if not parts:
        return docs.sparkSession.createDataFrame([], StructType([
            queries.schema["item_id"], StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]))
    found = reduce(DataFrame.unionByName, parts)
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents closest to each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
