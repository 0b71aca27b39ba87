"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

A text's terms are its lower-case words and the first four and six bytes of
longer words, which catch inflected insults.  Every term of a bounded sample of
labelled rows is indexed.  Its weight is its TF-IDF times what it tells about
the label (information gain), so a few insults count in a long text although
most of its words are about something else; no term's weight is zero.  The
cosine with every example is computed: terms that many examples hold by a
matrix product, the others through an inverted index.  The score is the share
of toxic examples among the nearest ``NEIGHBOURS``, weighted by cosine and drawn
a little towards the share in the whole sample.

The index is bounded by ``MAX_EXAMPLES`` whatever the size of the corpus, so
shipping it to the executors is safe; every row is then scored in one pass
without a shuffle.
"""

from __future__ import annotations

import ctypes
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import text_arrays as T
from smogcast.llm.tables import fold, free_name, read_table, written

#: Labelled rows the index is built from: those with the smallest key hashes, whatever their number.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 25
#: Texts compared at once, and the bytes of text that are split into terms for them.
BATCH, BATCH_BYTES = 256, 768 << 10
#: Terms in more than this share of the examples are compared by a matrix product.
COMMON = 1 / 32
#: Share of the common terms' squared weights that the matrix product covers.
BULK = 0.95
#: Other common terms whose effect is limited together.
BLOCK = 32
#: Slack for rounding when bounds are compared with cosines.
SLACK = 5e-5
PREFIXES = (4, 6)
#: Postings whose weights are normalised at once.
PIECE = 1 << 20


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, row of each term relative to it, term hash) for runs of texts."""
    for row, data, offsets in T.text_chunks(column, BATCH_BYTES):
        data = T.LOWER[data]
        start, end, first = T.word_spans(data, offsets, T.WORD_CHARS)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        sums = T.running_hash(data)
        found = [(owner, T.span_hashes(sums, start, end))]
        for n in PREFIXES:
            long = end - start > n
            stems = T.span_hashes(sums, start[long], start[long] + n)
            found.append((owner[long], T.mix(stems + np.uint64(n))))
        yield row, *(np.concatenate(x) for x in zip(*found))


def term_counts(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, distinct terms and damped counts (1 + log n), by row and term."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return rows[at], terms[at], (1 + np.log(np.diff(at, append=len(terms)))).astype(np.float32)


def normalised(weights: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """``weights`` divided by the length of their row's vector."""
    return (weights / np.sqrt(np.bincount(rows, weights=weights.astype(float) ** 2, minlength=n))[rows]).astype(np.float32)


def entropy(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-12, 1 - 1e-12)
    return -share * np.log(share) - (1 - share) * np.log(1 - share)


def spans(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each span of ``size`` positions, one span after another."""
    at = np.arange(size.sum())
    at += np.repeat(start - np.cumsum(size) + size, size)
    return at


def joined(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``values[start:end]`` of each pair, one after another; copying whole runs is much faster than looking up their positions."""
    return np.concatenate([values[:0], *[values[i:j] for i, j in zip(start.tolist(), end.tolist())]])


class Postings(NamedTuple):
    """Terms and weights by example."""

    starts: np.ndarray      # where each example's terms start; one more than examples
    terms: np.ndarray
    weights: np.ndarray

    def products(self, examples: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Inner product of each of ``examples`` with ``text``, which has a weight for every term."""
        start, end = self.starts[examples], self.starts[examples + 1]
        owner = np.repeat(np.arange(len(examples)), end - start)
        return np.bincount(owner, weights=text[joined(self.terms, start, end)] * joined(self.weights, start, end), minlength=len(examples))


@dataclass
class Index:
    """Vectors of the examples as an inverted index."""

    terms: np.ndarray       # sorted term hashes
    worth: np.ndarray       # weight of each term: IDF times information gain
    starts: np.ndarray      # where each term's postings start; one more than terms
    examples: np.ndarray    # postings: example number
    weights: np.ndarray     # postings: weight in the normalised example vector
    toxic: np.ndarray       # label of each example
    keys: np.ndarray        # doc_id of each example
    prior: float            # share of toxic examples

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, Postings, np.ndarray]:
        """Each common term's row (-1: a rare term), the matrix of the weighty ones, the others by example, and the lengths of each example's blocks of others."""
        n, held = len(self.toxic), np.diff(self.starts)
        often = np.flatnonzero(held > COMMON * n)
        energy = np.array([float(self.weights[self.starts[t]:self.starts[t + 1]] @ self.weights[self.starts[t]:self.starts[t + 1]]) for t in often])
        order = np.argsort(-energy, kind="stable")
        often = often[order]
        place = np.full(len(self.terms), -1, dtype=np.int32)
        place[often] = np.arange(len(often))
        bulk = int(np.searchsorted(np.cumsum(energy[order]), BULK * energy.sum())) + 1
        heavy = np.zeros((min(bulk, len(often)), n), dtype=np.float32)
        for row, t in enumerate(often[:bulk]):
            i, j = self.starts[t], self.starts[t + 1]
            heavy[row, self.examples[i:j]] = self.weights[i:j]
        # most examples hold few of the other terms, so that lists take far less memory than a matrix
        others = often[bulk:]
        at = spans(self.starts[others], held[others])
        owner, term = self.examples[at], np.repeat(np.arange(len(others), dtype=np.int32), held[others])
        order = np.argsort(owner, kind="stable")
        light = Postings(np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]), term[order], self.weights[at[order]])
        blocks = max(1, math.ceil(len(others) / BLOCK))
        squares = np.bincount(term // BLOCK * n + owner, weights=np.square(self.weights[at], dtype=float), minlength=blocks * n)
        return place, heavy, light, np.sqrt(squares).reshape(blocks, n).astype(np.float32)

    def cosines(self, rows: np.ndarray, slots: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
        """Cosine of ``n`` normalised texts with every example; of examples too far to be among the nearest only a part of it."""
        place, heavy, light, lengths = self.common
        row = place[slots]
        bulk, left = (row >= 0) & (row < len(heavy)), row >= len(heavy)
        texts, others = np.zeros((n, len(heavy)), dtype=np.float32), np.zeros((n, len(lengths) * BLOCK), dtype=np.float32)
        texts[rows[bulk], row[bulk]] = weights[bulk]
        others[rows[left], row[left] - len(heavy)] = weights[left]
        out = texts @ heavy
        rare = row < 0
        rows, slots, weights = rows[rare], slots[rare], weights[rare]
        start, end = self.starts[slots], self.starts[slots + 1]
        ends = np.searchsorted(rows, np.arange(n + 1)).tolist()
        # text by text, so that the sums stay in the processor's cache
        for text, (i, j) in enumerate(zip(ends, ends[1:])):
            products = np.repeat(weights[i:j], end[i:j] - start[i:j]) * joined(self.weights, start[i:j], end[i:j])
            out[text] += np.bincount(joined(self.examples, start[i:j], end[i:j]), weights=products, minlength=len(self.toxic))
        k = min(NEIGHBOURS, len(self.toxic))
        bounds = np.linalg.norm(others.reshape(n, -1, BLOCK), axis=2) @ lengths
        partial = np.ones(len(self.toxic), dtype=bool)
        for text in range(n):
            known = out[text]
            best = np.argpartition(known, len(known) - k)[len(known) - k:]
            near = np.flatnonzero(known + bounds[text] >= known[best].min() - SLACK)
            limit = known[near] + bounds[text, near]
            # the nearest so far in full first: their cosines rule out most others
            known[best] += light.products(best, others[text])
            partial[best] = False
            near = near[(limit >= known[best].min() - SLACK) & partial[near]]
            partial[best] = True
            known[near] += light.products(near, others[text])
        return out

    def release(self) -> None:
        """Free the matrices, which the next use builds again, so that an idle worker keeps little memory."""
        vars(self).pop("common", None)
        # freed memory goes back to the system at once where the C library offers it
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    def votes(self, cosines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic share among each text's nearest examples (ties: smaller number), and the key of the nearest."""
        k = min(NEIGHBOURS, len(self.toxic))
        out, first = np.empty(len(cosines)), np.empty(len(cosines), dtype=np.int64)
        for row, near in enumerate(cosines):
            ids = np.flatnonzero(near >= np.partition(near, len(near) - k)[len(near) - k] - 1e-5)
            ids = ids[np.argsort(-np.round(near[ids], 5), kind="stable")[:k]]
            out[row] = (near[ids] @ self.toxic[ids] + self.prior * 0.5) / (near[ids].sum() + 0.5)
            first[row] = ids[0]
        return out, self.keys[first]

    def scores(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Each text's score, and the key of its nearest example (null if it has no known term)."""
        out, nearest, found = np.full(len(column), self.prior), np.zeros(len(column), dtype=np.int64), np.zeros(len(column), dtype=bool)
        for first, rows, terms in text_terms(column) if len(self.terms) else ():
            rows, terms, weights = term_counts(rows, terms)
            slots = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
            known = self.terms[slots] == terms
            rows, slots = rows[known], slots[known]
            # texts without a known term keep the prior
            texts, rows = np.unique(rows, return_inverse=True)
            weights = normalised(weights[known] * self.worth[slots], rows, len(texts))
            step = max(1, math.ceil(len(texts) / max(1, math.ceil(len(texts) / BATCH))))
            for low in range(0, len(texts), step):
                n = min(step, len(texts) - low)
                i, j = np.searchsorted(rows, [low, low + n])
                own = first + texts[low:low + n]
                out[own], nearest[own] = self.votes(self.cosines(rows[i:j] - low, slots[i:j], weights[i:j], n))
                found[own] = True
        return np.clip(out, 0.0, 1.0), pa.array(nearest, mask=~found)


def labelled_examples(docs: DataFrame, labels: DataFrame, folds: int = 5, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """Texts and labels of at most ``max_examples`` labelled rows outside fold 0.

    A key labelled twice is toxic if one of its labels says so; null labels
    and null keys teach nothing.
    """
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id"), folds) != 0))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long"), "text", "toxic")


def numbers(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers that all values of a binary column hold, one after another."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]].view(kind) if len(column) and data is not None else np.zeros(0, dtype=kind)


def unpacked(batches: list[pa.RecordBatch], number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, example and count of every posting; ``batches`` is emptied on the way, so that its memory is free again.

    ``number`` has the example of each row.
    """
    held = [pc.binary_length(batch["terms"]).to_numpy(zero_copy_only=False) // 8 for batch in batches]
    end, row = sum(int(n.sum()) for n in held), len(number)
    terms, examples, counts = np.empty(end, dtype=np.uint64), np.empty(end, dtype=number.dtype), np.empty(end, dtype=np.float32)
    while batches:
        batch, n = batches.pop(), held.pop()
        start, first = end - int(n.sum()), row - len(n)
        terms[start:end], counts[start:end] = numbers(batch["terms"], np.uint64), numbers(batch["counts"], np.float32)
        examples[start:end] = np.repeat(number[first:row], n)
        end, row = start, first
    return terms, examples, counts


def by_term(terms: np.ndarray, examples: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms, where each one's postings start (one more than terms), and the postings' examples and weights.

    Sorted in 16 ranges of terms, so that little more memory is needed than for the result.
    """
    high = (terms >> np.uint64(60)).astype(np.uint8)
    found, held, at = [], [], 0
    out, worth = np.empty_like(examples), np.empty_like(weights)
    for part in range(16):
        own = np.flatnonzero(high == part)
        own = own[np.argsort(terms[own], kind="stable")]
        values, counts = np.unique(terms[own], return_counts=True)
        out[at:at + len(own)], worth[at:at + len(own)] = examples[own], weights[own]
        at += len(own)
        found.append(values)
        held.append(counts)
    return np.concatenate(found), np.concatenate([[0], np.cumsum(np.concatenate(held))]), out, worth


def build_index(examples: DataFrame) -> Index:
    """Index the examples' vectors over all their terms."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = [b""] * len(batch), [b""] * len(batch)
            for first, rows, found in text_terms(batch["text"]):
                rows, found, n = term_counts(rows, found)
                ends = np.flatnonzero(np.diff(rows, append=-1)) + 1
                for i, j in zip([0, *ends[:-1]], ends):
                    terms[first + rows[i]], counts[first + rows[i]] = found[i:j].tobytes(), n[i:j].tobytes()
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], batch["toxic"], pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["doc_id", "key", "toxic", "terms", "counts"])

    # numbered by content, so that ties do not depend on the order of the rows
    rows = examples.select("doc_id", F.xxhash64("text").alias("key"), (F.col("toxic") > 0).cast("int").alias("toxic"), "text").mapInArrow(
        vectors, "doc_id long, key long, toxic int, terms binary, counts binary").toArrow()
    toxic = rows["toxic"].to_numpy().astype(float)
    n, bad = len(toxic), toxic.sum()
    number = np.empty(n, dtype=np.min_scalar_type(n))
    keys = rows["doc_id"].to_numpy()
    number[np.lexsort((keys, -toxic, rows["key"].to_numpy()))] = np.arange(n)
    toxic, keys = toxic[np.argsort(number)], keys[np.argsort(number)]
    batches = rows.to_batches()
    del rows
    terms, example, weights = unpacked(batches, number)
    terms, starts, example, weights = by_term(terms, example, weights)
    held = np.diff(starts)
    held_bad = np.add.reduceat((toxic > 0)[example], starts[:-1], dtype=np.int64)
    rest = np.maximum(n - held, 1)
    gain = entropy(bad / max(n, 1)) - (held * entropy(held_bad / held) + (n - held) * entropy((bad - held_bad) / rest)) / max(n, 1)
    worth = (np.log((n + 1) / held) * (np.maximum(gain, 0) + 0.01 / max(n, 1))).astype(np.float32)
    weights *= np.repeat(worth, held)
    # in pieces, as wider numbers for all postings at once would take most of the memory
    pieces = [slice(i, i + PIECE) for i in range(0, len(weights), PIECE)]
    lengths = np.sqrt(sum((np.bincount(example[i], weights=np.square(weights[i], dtype=float), minlength=n) for i in pieces), np.zeros(n)))
    for i in pieces:
        weights[i] /= lengths[example[i]]
    return Index(terms, worth, starts, example, weights, toxic, keys, (bad + 0.5) / (n + 2.0))


def score_texts(docs: DataFrame, index: Index, columns: list[str], score: str, evidence: str, keep: str = "true") -> DataFrame:
    """``columns`` of the rows of ``docs`` for which ``keep`` holds, with score (0 to 1) and the nearest example's doc_id.

    Null texts score as empty ones.  The result is written, and the executors
    then give up their copies of the index.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, nearest = shipped.value.scores(batch["text"])
            yield batch.select(columns).append_column(score, pa.array(scores, pa.float64())).append_column(evidence, nearest)
        shipped.value.release()

    schema = docs.select(*columns, F.lit(0.0).cast("double").alias(score), F.lit(None).cast("long").alias(evidence)).schema
    scored = written(docs.mapInArrow(run, schema).where(keep), "toxicity")
    shipped.destroy()
    return scored


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; learn only from labelled rows outside fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    index = build_index(labelled_examples(docs, read_table(spark, tables_dir, "labels")))
    return score_texts(docs, index, ["doc_id"], "score", "nearest_example").select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest_example")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored 0.5 or more."""
    score, evidence = free_name(docs, "toxicity"), free_name(docs, "nearest_example")
    index = build_index(labelled_examples(docs, labels))
    return score_texts(docs, index, docs.columns, score, evidence, f"`{score}` < 0.5").select(*docs.columns)
