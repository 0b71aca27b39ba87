"""Score texts with an interpolated word model (deleted interpolation).

The probability of a word after another mixes three estimates: how often the
pair followed its first word, how often the word occurs at all, and a uniform
share for words never seen.  How far pairs can be trusted depends on how often
the first word was seen, so the mixing weights are learned for each bucket of
that frequency, by expectation-maximisation on held-out counts: every tenth
text is scored with its own counts taken out of the totals.

Counts cover every training text.  They are held in shards and asked for by
groups of texts (see ``key_exchange``), so no task or driver holds the model.
The events for the weights are summed in cells of frequency bucket and rounded
probabilities; their number is fixed by the rounding and not by the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import key_exchange as K
from smogcast.llm import text_arrays as T
from smogcast.llm.tables import fold, read_table, written

FOLDS, HELD_OUT, TUNING = 10, 0, 1
END = np.uint64(0xD6E8FEB86659FD93)
ONE = np.uint64(1)
#: Buckets of the first word's frequency, by powers of two.
BUCKETS = 32
#: Steps in which a probability is rounded for the weights: eighths of a power of two, down to 2**-48.
STEPS, DEPTH = 8, 48
EM_ROUNDS = 200
LEAST_UNIFORM = 1e-6
SUMS = (np.add, np.add)


def text_tokens(column: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (first row, word keys, pair keys, index of each text's first token); every text ends with an end token."""
    for row, data, offsets in T.text_chunks(column):
        words, first = T.word_hashes(data, offsets, T.NOT_SPACE)
        tokens = np.insert(words, first[1:], END)
        before = np.concatenate([[END], tokens[:-1]])  # the end of one text opens the next
        pairs = T.mix(before * np.uint64(0x2545F4914F6CDD1D) + tokens)
        yield row, tokens & ~ONE, pairs | ONE, first + np.arange(len(first))


class GroupTokens:
    """All tokens of a group of texts, and its distinct keys of words and pairs in order."""

    def __init__(self, table: pa.Table) -> None:
        parts = list(text_tokens(table["text"]))
        self.words, self.pairs = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
        size = np.concatenate([np.diff(p[3]) for p in parts])
        self.first = np.concatenate([[0], np.cumsum(size)])
        self.keys, self.place = np.unique(np.concatenate([self.words, self.pairs]), return_inverse=True)

    def events(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """From the counts of ``keys``: those of each token, of the token before it, and of the pair."""
        word, pair = np.split(counts[self.place], 2)
        return word, np.concatenate([word[self.first[1] - 1:][:1], word[:-1]]), pair


def training_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a group's words and pairs with their training counts."""
    tokens = GroupTokens(table)
    training = np.repeat(table["fold"].to_numpy() != HELD_OUT, np.diff(tokens.first))
    counts = np.bincount(tokens.place[np.tile(training, 2)], minlength=len(tokens.keys))
    return tokens.keys, counts, np.zeros(len(counts), dtype=np.int64)


def vocabulary(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Distinct words and all words in training, of a shard's keys."""
    words = counts[keys & ONE == 0]
    return np.array([np.count_nonzero(words), words.sum()])


def own_counts(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((keys, text))
    new = np.concatenate([[True], (keys[order][1:] != keys[order][:-1]) | (text[order][1:] != text[order][:-1])])
    group = np.cumsum(new) - 1
    out = np.empty(len(keys), dtype=np.int64)
    out[order] = np.bincount(group)[group]
    return out


def bucket(frequency: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(frequency + 1).astype(np.int64), BUCKETS - 1)


def estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, total: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates of the token after the one before it, and on its own."""
    return pair / np.maximum(before, 1), word / total


def tuning_cells(table: pa.Table, answers: pa.Table, total: int) -> pa.Table:
    """Events of held-out texts in cells of bucket and rounded probabilities, with their number."""
    if not len(table):
        return pa.table({"cell": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})

    def rounded(p: np.ndarray) -> np.ndarray:  # 0 stays apart from the smallest step
        return np.where(p > 0, 1 + np.minimum(np.round(-STEPS * np.log2(np.maximum(p, 1e-300))), STEPS * DEPTH), 0).astype(np.int64)

    tokens = GroupTokens(table)
    word, before, pair = tokens.events(K.answered_in_order(answers))
    own = own_counts(tokens.words, tokens.first)
    own_before = np.concatenate([[1], own[:-1]])
    own_before[tokens.first[:-1]] = 1
    before = np.maximum(before - own_before, 0)
    length = np.repeat(np.diff(tokens.first), np.diff(tokens.first))
    p2, p1 = estimates(word - own, before, pair - own_counts(tokens.pairs, tokens.first), np.maximum(total - length, 1))
    cell, n = np.unique((bucket(before) << 32) + (rounded(np.minimum(p2, 1)) << 16) + rounded(p1), return_counts=True)
    return pa.table({"cell": cell, "n": n.astype(np.int64)})


def mixing_weights(cells: list, uniform: float) -> np.ndarray:
    """Weights of pair, word and uniform estimates for every bucket, by expectation-maximisation."""
    cell = np.array([r.cell for r in cells], dtype=np.int64)
    n = np.array([r.n for r in cells], dtype=float)
    real = lambda step: np.where(step > 0, 2.0 ** (-(step - 1) / STEPS), 0.0)
    p = np.stack([real(cell >> 16 & 0xFFFF), real(cell & 0xFFFF), np.full(len(cell), uniform)], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for b in range(BUCKETS):
        own = cell >> 32 == b
        if not own.any():  # no event: as the bucket of the next smaller frequency
            weights[b] = weights[b - 1] if b else (0.0, 0.5, 0.5)
            continue
        for _ in range(EM_ROUNDS):
            share = p[own] * weights[b]
            share *= (n[own] / share.sum(axis=1))[:, None]
            weights[b] = share.sum(axis=0) / share.sum()
            weights[b][2] = max(weights[b][2], LEAST_UNIFORM)
            weights[b] /= weights[b].sum()
    return weights


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text), learning from those outside fold 0 of 10.

    Adds held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by word counts with 0.1 added) and score (by
    the interpolated model).  A null text is an empty one: just an end token.
    """
    n = K.group_count(docs)
    tuned = -(-n // FOLDS)  # texts for the weights have groups of their own, from n
    key, part = F.xxhash64("doc_id", "text"), fold(F.col("doc_id"), FOLDS).cast("int")
    grp = F.when(part == TUNING, n + F.pmod(key, F.lit(tuned))).otherwise(F.pmod(key, F.lit(n))).cast("int")
    texts = K.grouped(docs.select(grp.alias("grp"), F.col("doc_id").cast("long"), part.alias("fold"), F.coalesce("text", F.lit("")).alias("text")),
                      n + tuned, "grouped-texts")
    answers = written(K.ask(texts, training_counts, SUMS, n + tuned, vocabulary), "word-counts")

    sums = [K.unpack(r.first, np.int64) for r in answers.where(F.col("grp") == K.SUMMARY).select("first").toLocalIterator()]
    kinds, total = (int(sum(s[i] for s in sums)) for i in range(2))
    uniform = 1 / (kinds + 1)

    cells = (texts.where(F.col("grp") >= n).groupBy("grp").cogroup(answers.where(F.col("grp") >= n).groupBy("grp"))
             .applyInArrow(lambda table, own: tuning_cells(table, own, total), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")))
    weights = mixing_weights(cells.collect(), uniform)

    def score(table: pa.Table, own: pa.Table) -> pa.Table:
        tokens = GroupTokens(table)
        word, before, pair = tokens.events(K.answered_in_order(own))
        p2, p1 = estimates(word, before, pair, max(total, 1))
        w = weights[bucket(before)]
        model = np.log10(w[:, 0] * p2 + w[:, 1] * p1 + w[:, 2] * uniform)
        base = np.log10((word + 0.1) / (total + 0.1 * (kinds + 1)))
        known, base, model = (np.add.reduceat(x, tokens.first[:-1]) for x in ((word > 0).astype(np.int64), base, model))
        return pa.table({"doc_id": table["doc_id"], "held_out": table["fold"].to_numpy() == HELD_OUT, "n_tokens": np.diff(tokens.first), "n_known": known,
                         "train_tokens": np.full(len(table), total, dtype=np.int64), "base_score": base, "score": model})

    return texts.groupBy("grp").cogroup(answers.where(F.col("grp") != K.SUMMARY).groupBy("grp")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document."""
    return score_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
