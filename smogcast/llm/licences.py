"""Licence scan with a positional index of the templates' rare words.

Licence notices are short templates of words, each with a mandatory phrase.  A
first pass counts in how many texts each template word occurs.  The scan looks
up the rarest word of each mandatory phrase in every text; where the whole
phrase stands, the words before and after it are compared with the template's
in order, so missing, changed and added words each cost only themselves.  Fixed
phrases are found by their first word, with every word required.

The vocabulary is that of the templates, so what the scan ships to executors
does not grow with the corpus, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm import text_arrays as T
from smogcast.llm.tables import read_table

#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence notices: label, words of the notice, phrase that must be in it.
NOTICES = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    ("gpl", "licensed under the gnu general public license version", "general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
            "license as published by the free software foundation", "general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "with or without fee"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "hereby granted free of charge"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Share of a notice's words that must stand there in order; as many may be added as may be missing.
MIN_MATCH = 0.75


def vocabulary(phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str, str]] = NOTICES) -> np.ndarray:
    """Sorted hashes of all words of the templates."""
    return np.unique(T.hash_words(sorted({w for p in [*phrases, *(n[1] for n in notices)] for w in p.split()})))


def word_frequencies(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """In how many texts each of the sorted word hashes occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in T.text_chunks(batch["text"]):
                found, first = T.word_hashes(data, offsets, T.WORD_CHARS)
                slot, at = known_words(words, found)
                owner = np.searchsorted(first, at, side="right")
                total += np.bincount(np.unique(owner * len(words) + slot) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_pydict({"slot": np.arange(len(words)), "n": total})

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(len(words), dtype=np.int64)
    for r in rows:  # one row for each template word
        out[r.slot] = r.n
    return out


def known_words(words: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and places of the ``found`` hashes that are in sorted ``words``."""
    slot = np.minimum(np.searchsorted(words, found), len(words) - 1)
    at = np.flatnonzero(words[slot] == found)
    return slot[at], at


def places_of(phrase: np.ndarray, found: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The starts among ``at`` where the words of ``phrase`` stand one after another."""
    at = at[at + len(phrase) <= len(found)]
    for k, word in enumerate(phrase):
        at = at[found[at + k] == word]
    return at


def words_in_order(part: np.ndarray, found: np.ndarray, place: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """How many words of ``part`` stand in this order at the places in each row of ``place``."""
    best = np.zeros((len(place), place.shape[1] + 1), dtype=np.int64)
    words = found[np.clip(place, 0, len(found) - 1)]
    for word in part:
        best[:, 1:] = np.maximum(best[:, 1:], best[:, :-1] + ((words == word) & inside))
        best = np.maximum.accumulate(best, axis=1)
    return best[:, -1]


def scan_licences(docs: DataFrame, key: str = "doc_id", phrases: dict[str, str] = PHRASES,
                  notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Phrase places, labels and the best notice match of every text; null texts have no words.

    The score is the share of the best notice's words found in order, and 1
    where a fixed phrase stands.
    """
    words = vocabulary(phrases, notices)
    rarity = dict(zip(words.tolist(), word_frequencies(docs, words).tolist()))
    fixed = [(T.hash_words(p.split()), label) for p, label in phrases.items()]
    templates = []
    for label, text, must in notices:
        own, phrase = T.hash_words(text.split()), T.hash_words(must.split())
        rare = min(range(len(phrase)), key=lambda q: rarity[int(phrase[q])])
        q = int(places_of(phrase, own, np.arange(len(own)))[0])
        templates.append((label, phrase, rare, own[:q][::-1], own[q + len(phrase):], len(own)))

    def inside(at: np.ndarray, length: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts whose ``length`` words belong to one text, and that text."""
        owner = np.searchsorted(first, at, side="right") - 1
        ok = (at >= 0) & (at + length <= first[np.minimum(owner + 1, len(first) - 1)])
        return at[ok], owner[ok]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            n_words, n_base = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
            low, high, score = np.full(n, np.iinfo(np.int64).max), np.full(n, -1), np.zeros(n)
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[set[str]] = [set() for _ in range(n)]
            for row, data, offsets in T.text_chunks(batch["text"]):
                found, first = T.word_hashes(data, offsets, T.WORD_CHARS)
                n_words[row:row + len(first) - 1] = np.diff(first)
                slot, at = known_words(words, found)
                places = {int(words[s]): at[slot == s] for s in np.unique(slot)}
                none = np.zeros(0, dtype=np.int64)
                for phrase, label in fixed:
                    start, owner = inside(places_of(phrase, found, places.get(int(phrase[0]), none)), len(phrase), first)
                    owner = owner + row
                    np.add.at(n_base, owner, 1)
                    np.minimum.at(low, owner, start - first[owner - row])
                    np.maximum.at(high, owner, start - first[owner - row])
                    score[owner] = 1.0
                    for r in np.unique(owner).tolist():
                        base[r].add(label)
                for label, phrase, rare, before, after, size in templates:
                    start = places.get(int(phrase[rare]), none) - rare
                    start, owner = inside(places_of(phrase, found, start[start >= 0]), len(phrase), first)
                    if not len(start):
                        continue
                    added = int(size * (1 - MIN_MATCH))
                    back = start[:, None] - 1 - np.arange(len(before) + added)
                    on = start[:, None] + len(phrase) + np.arange(len(after) + added)
                    match = (len(phrase) + words_in_order(before, found, back, back >= first[owner][:, None])
                             + words_in_order(after, found, on, on < first[owner + 1][:, None])) / size
                    for r, m in zip(owner[match >= MIN_MATCH] + row, match[match >= MIN_MATCH]):
                        more[r].add(label)
                        score[r] = max(score[r], m)
            some = n_base > 0
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(n_words), pa.array(n_base), pa.array(low, mask=~some), pa.array(high, mask=~some),
                 pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)]),
                 pa.array(score)],
                names=[key, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, "text").mapInArrow(
        scan, f"`{key}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
