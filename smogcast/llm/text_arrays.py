"""Word and n-gram arithmetic on the UTF-8 bytes of an Arrow text column.

Texts are handled as one flat byte array per chunk, so splitting, lower-casing
and hashing are a handful of NumPy passes instead of a Python loop over words.
Hashes are 64 bits wide; two different words or n-grams share one with a
probability of about 2**-60, which the callers treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer single text forms a chunk of its own.
CHUNK_BYTES = 128 << 10

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to a word when words are whatever white space separates.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to a word of (lower-case) letters, digits and non-ASCII characters.
WORD_CHARS = np.zeros(256, dtype=bool)
WORD_CHARS[48:58] = WORD_CHARS[97:123] = WORD_CHARS[128:] = True

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def running_hash(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each byte span [start, end); equal bytes give equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes; null texts are empty, and binary columns are taken as they are."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    inside = np.concatenate([is_word[data], [False]])
    before = np.concatenate([[False], inside[:-1]])
    edges = offsets[:-1][offsets[:-1] < len(data)]
    opens = inside & ~before
    opens[edges] = inside[edges]
    closes = before & ~inside
    closes[edges] |= before[edges]
    closes[0] = False
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return start, end, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of lower-cased texts, and the index of each text's first word."""
    data = LOWER[data]
    start, end, first = word_spans(data, offsets, is_word)
    return span_hashes(running_hash(data), start, end), first


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of given single words, equal to those ``word_hashes`` finds in texts."""
    data = np.frombuffer("".join(words).encode(), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words], dtype=np.int64)
    return span_hashes(running_hash(data), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of each run of ``n`` consecutive values (runs across texts included)."""
    out = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
    for k in range(n):
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + words[k:k + len(out)])
    return out
