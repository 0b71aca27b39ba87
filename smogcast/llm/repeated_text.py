"""Remove text that already stands elsewhere: every 100-byte string is kept only where it starts first.

Comparing suffixes of the whole corpus would sort every byte of it.  Most text
is unique, and that shows cheaply:

*Anchors.*  Of the 32-byte strings in a 100-byte window the one with the
smallest hash is the window's anchor.  Equal windows have equal anchors at
equal places, so windows need comparing only under one anchor.  Neighbouring
windows that share an anchor form a segment.  The corpus is asked whether an
anchor always stands in the same segment, and where first.  If so, all but the
first of these segments are removed as a whole.

*Windows.*  What remains are segments at the edges of copied passages.  A shard
of texts numbers the 100-byte windows in its own by doubling: ranks by 8 bytes
become ranks by 16, 32 and 64, and two of those together tell equal windows
apart from others.  The first of each group of equal windows stands for it when
the shards' windows are compared by their hashes.  Windows are only told apart,
not put in order, and no common prefixes are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smogcast.llm import key_exchange as K
from smogcast.llm import text_arrays as T
from smogcast.llm.tables import read_table, written

#: Bytes a string must share with an earlier place to be removed.
LENGTH = 100
GRAM = 32
WIDE = LENGTH - GRAM + 1
PLACE = np.uint64(127)  # low bits that tell the places in a window apart
#: Smallest id, and bits that only equal ``prints`` leave as they are.
SAME = (np.minimum, np.bitwise_and)


def smallest_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have, total = 1, len(values) - width + 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:total], values[width - have:][:total])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first and last window start (in ``data``), anchor and segment hash.

    Windows whose anchor string occurs in them twice have no certain anchor;
    their runs have anchor 0 and are always compared.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),) * 2
    sums = T.running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = T.span_hashes(sums, at, at + GRAM)
    place = at.astype(np.uint64) & PLACE
    low = smallest_of(grams & ~PLACE | place, WIDE)
    other = smallest_of(grams & ~PLACE | (PLACE - place), WIDE)
    start = np.arange(len(low))
    anchor = start + ((low & PLACE).astype(np.int64) - start & 127)
    anchor[(low & PLACE) != PLACE - (other & PLACE)] = -1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(low)]
    inside = start + LENGTH <= offsets[text + 1]
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(new & inside)
    # a run ends before the next one, or with the last window of its text
    last = np.minimum(np.concatenate([np.flatnonzero(new)[1:], [len(low)]])[np.searchsorted(np.flatnonzero(new), first)] - 1,
                      offsets[text[first] + 1] - LENGTH)
    anchor = anchor[first]
    whole = T.mix(T.span_hashes(sums, first, last + LENGTH) + (anchor - first).astype(np.uint64))
    return text[first], first, last, np.where(anchor < 0, np.uint64(0), grams[anchor] | np.uint64(1)), whole


def corpus_segments(table: pa.Table) -> tuple[np.ndarray, ...]:
    """Segments of a group's texts: row, first and last window start within the text, anchor and segment hash."""
    found = [[np.zeros(0, dtype=np.int64)] for _ in range(3)] + [[np.zeros(0, dtype=np.uint64)] for _ in range(2)]
    for row, data, offsets in T.text_chunks(table["text"]):
        text, first, last, anchor, whole = segments(data, offsets)
        for column, values in zip(found, (text + row, first - offsets[text], last - offsets[text], anchor, whole)):
            column.append(values)
    return tuple(np.concatenate(c) for c in found)


def first_places(keys: np.ndarray, place_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Whether each element stands after the first place of its key."""
    order = np.lexsort((start, place_id, keys))
    new = np.concatenate([[True], keys[order][1:] != keys[order][:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    head = order[np.flatnonzero(new)]
    own = head[np.cumsum(new) - 1]
    later = np.zeros(len(keys), dtype=bool)
    later[order] = (place_id[order] != place_id[own]) | (start[order] != start[own])
    return later


def prints(whole: np.ndarray) -> np.ndarray:
    """32 bits of a hash beside their complement: always 32 bits set, so the AND of two different ones equals neither."""
    half = whole >> np.uint64(32)
    return (half << np.uint64(32) | half ^ np.uint64(0xFFFFFFFF)).view(np.int64)


def segment_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ask who has an anchor first, and whether its segments are all the same."""
    row, _, _, anchor, whole = corpus_segments(table)
    sure = anchor != 0
    return K.combined(T.mix(anchor[sure]), table["place_id"].to_numpy()[row[sure]], prints(whole[sure]), SAME)


def spans_column(row: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> pa.Array:
    """Lists of (start, end) numbers for ``n`` rows, as packed pairs; ``row`` is sorted."""
    cut = np.searchsorted(row, np.arange(n + 1))
    pairs = np.stack([start, end], axis=1).astype(np.int32)
    return pa.array([pairs[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:])], pa.binary())


def spans_of(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The opposite of ``spans_column``: row, start and end."""
    lists = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in column]
    flat = np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int64).reshape(-1, 2)
    return np.repeat(np.arange(len(lists)), [len(x) // 2 for x in lists]), flat[:, 0], flat[:, 1]


def settle_segments(table: pa.Table, answers: pa.Table) -> pa.Table:
    """For each row, which window starts are surely repeated, and the pieces of text whose windows are still open."""
    row, first, last, anchor, whole = corpus_segments(table)
    ids, key, own = table["place_id"].to_numpy()[row], T.mix(anchor), prints(whole)
    sure = anchor != 0
    mine, least, same = K.combined(key[sure], ids[sure], own[sure], SAME)
    known, low, alike = K.answered(answers)
    differs = K.look_up(key, known, alike, K.look_up(key, mine, same, own)) != own
    repeated = sure & ~differs & (first_places(key, ids, first) | (K.look_up(key, known, low, ids) < ids))
    open_ = ~sure | differs
    return pa.table([table["grp"], table["row_no"], table["place_id"],
                     spans_column(row[repeated], first[repeated], last[repeated] + 1, len(table)), *open_pieces(table["text"], row[open_], first[open_], last[open_] + 1)],
                    names=["grp", "row_no", "place_id", "repeated", "text", "open", "origin"])


def open_pieces(texts: pa.ChunkedArray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[pa.Array]:
    """The bytes of the given windows of each text, joined; where the windows start in them, and where in the text."""
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])) if len(row) else np.zeros(0, dtype=np.int64)
    row, start, end = row[new], start[new], end[np.concatenate([new[1:], [len(row)]]) - 1] if len(new) else end
    pieces = [[] for _ in range(len(texts))]
    place = np.zeros(len(row), dtype=np.int64)
    for i, (r, a, b) in enumerate(zip(row.tolist(), start.tolist(), end.tolist())):
        place[i] = sum(map(len, pieces[r][-1:])) + (place[i - 1] if pieces[r] else 0)
        pieces[r].append(memoryview(texts[r].as_buffer())[a:b + LENGTH - 1])
    return [pa.array([b"".join(p) for p in pieces], pa.binary()), spans_column(row, place, place + end - start, len(texts)), spans_column(row, start, end, len(texts))]


def refine(data: np.ndarray) -> np.ndarray:
    """Equal numbers for suffixes of ``data`` that agree in their first ``LENGTH`` bytes.

    ``data`` ends in LENGTH bytes of padding.  Ranks by 8 bytes are doubled;
    suffixes that are already alone keep their rank.
    """
    n = len(data) - LENGTH
    padded = np.concatenate([data, np.zeros(LENGTH, dtype=np.uint8)])
    rank = np.zeros(len(data), dtype=np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | padded[k:k + len(data)]
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    have = 8
    while have < LENGTH:
        step = min(have, LENGTH - have)
        tied = np.flatnonzero(np.bincount(rank)[rank] > 1)
        after = np.concatenate([rank[step:], np.full(step, -1)])[tied]
        order = np.lexsort((after, rank[tied]))
        tied, after = tied[order], after[order]
        group = rank[tied]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])]) if len(tied) else np.zeros(0, dtype=bool)
        rank = rank.copy()
        rank[tied] = len(data) * (have.bit_length() - 3) + np.cumsum(new)
        rank = np.unique(rank, return_inverse=True)[1]
        have += step
    return rank[:n]


def open_windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start in the whole text and key of every open window; equal keys mean equal 100 bytes."""
    row, first, end = spans_of(table["open"])
    moved = spans_of(table["origin"])[1] - first
    rows, starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for base, data, offsets in T.text_chunks(table["text"]):
        i, j = np.searchsorted(row, [base, base + len(offsets) - 1])
        if i == j:
            continue
        count = end[i:j] - first[i:j]
        owner = np.repeat(row[i:j], count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first[i:j], count)
        place = at + offsets[owner - base]
        rows.append(owner)
        starts.append(at + np.repeat(moved[i:j], count))
        keys.append(T.span_hashes(T.running_hash(data), place, place + LENGTH))
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(keys)


def shard_suffixes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct open windows of a shard by suffix sorting, each with the smallest id it occurs under."""
    row, first, end = spans_of(table["open"])
    ids = table["place_id"].to_numpy()
    keys, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for base, data, offsets in T.text_chunks(table["text"]):
        i, j = np.searchsorted(row, [base, base + len(offsets) - 1])
        if i == j:
            continue
        begin, size = first[i:j] + offsets[row[i:j] - base], end[i:j] - first[i:j] + LENGTH - 1
        shift = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(shift - begin, size)
        ranks = refine(np.concatenate([data[place], np.zeros(LENGTH, dtype=np.uint8)]))
        starts = np.arange(size.sum()) - np.repeat(shift, size) <= np.repeat(size, size) - LENGTH
        of = np.repeat(row[i:j], size)[starts]
        order = np.lexsort((ids[of], ranks[starts]))
        group = ranks[starts][order]
        head = order[np.concatenate([[True], group[1:] != group[:-1]])]
        sums, place = T.running_hash(data), place[starts][head]
        keys.append(T.span_hashes(sums, place, place + LENGTH))
        owner.append(ids[of[head]])
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    return K.combined(keys, owner, np.zeros(len(keys), dtype=np.int64), SAME)


def settle_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
    """Add the open windows that stood earlier to the repeated ones."""
    row, start, keys = open_windows(table)
    ids = table["place_id"].to_numpy()[row]
    known, low, _ = K.answered(answers)
    later = first_places(keys, ids, start) | (K.look_up(keys, known, low, ids) < ids)
    old_row, old_start, old_end = spans_of(table["repeated"])
    rows = np.concatenate([old_row, row[later]])
    order = np.argsort(rows, kind="stable")
    begin, end = np.concatenate([old_start, start[later]])[order], np.concatenate([old_end, start[later] + 1])[order]
    return pa.table([table["grp"], table["row_no"], spans_column(rows[order], begin, end, len(table))], names=["grp", "row_no", "repeated"])


def kept_bytes(text: bytes, windows: np.ndarray) -> tuple[bytes, int, int]:
    """A text without the bytes that repeated windows cover, their number and the number of runs."""
    if not len(windows):
        return text, 0, 0
    change = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(change, windows[:, 0], 1)
    np.add.at(change, windows[:, 1] - 1 + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
    return np.frombuffer(text, dtype=np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as structs: ``row`` (its columns but the text), ``text`` and ``kept`` (bytes, n_removed, n_spans).

    A place is earlier if its doc_id is smaller, or equal and the string starts
    sooner in its text.  Rows without an id come last, in an order fixed by
    their texts.
    """
    place_id = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62)))
    n = K.group_count(docs)
    texts = K.grouped(docs.select(F.pmod(F.xxhash64(place_id), F.lit(n)).cast("int").alias("grp"), F.monotonically_increasing_id().alias("row_no"),
                                  place_id.alias("place_id"), F.struct(*[c for c in docs.columns if c != "text"]).alias("row"),
                                  F.coalesce("text", F.lit("")).alias("text")), n, "grouped-texts")
    own = texts.select("grp", "row_no", "place_id", "text")
    answers = K.ask(own, segment_keys, SAME, n)
    first = written(own.groupBy("grp").cogroup(answers.groupBy("grp")).applyInArrow(
        settle_segments, "grp int, row_no long, place_id long, repeated binary, text binary, open binary, origin binary"), "text-segments")
    rest = first.where(F.length("open") > 0)
    second = rest.groupBy("grp").cogroup(K.ask(rest, shard_suffixes, SAME, n).groupBy("grp")).applyInArrow(
        settle_windows, "grp int, row_no long, repeated binary")
    windows = first.where(F.length("open") == 0).select("grp", "row_no", "repeated").unionByName(second).where(F.length("repeated") > 0)

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        found = dict(zip(spans["row_no"].to_pylist(), spans["repeated"].to_pylist()))
        kept = [dict(zip(("bytes", "n_removed", "n_spans"), kept_bytes(t.as_buffer().to_pybytes(), np.frombuffer(found.get(i, b""), np.int32).reshape(-1, 2))))
                for i, t in zip(table["row_no"].to_pylist(), table["text"])]
        kind = pa.struct([("bytes", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        return pa.table([table["row"], table["text"], pa.array(kept, kind)], names=["row", "text", "kept"])

    shape = texts.select("row", "text").schema.add("kept", StructType.fromDDL("bytes binary, n_removed long, n_spans long"))
    return texts.groupBy("grp").cogroup(windows.groupBy("grp")).applyInArrow(cut, shape)


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document already stands earlier, and a digest of the rest."""
    rows = without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return rows.select("row.doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "kept.n_removed", "kept.n_spans",
                       F.sha2("kept.bytes", 256).alias("kept_sha256"))


def with_first_occurrences(docs: DataFrame) -> DataFrame:
    """``docs`` whose texts lack what stands earlier.

    Characters that a removal cuts in two go as well, and so do replacement
    characters (U+FFFD) of changed texts.  Null texts become empty.
    """
    rows = without_repeats(docs)
    text = F.when(F.col("kept.n_removed") == 0, F.col("text")).otherwise(
        F.replace(F.make_valid_utf8(F.col("kept.bytes").cast("string")), F.lit("\ufffd"), F.lit("")))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
