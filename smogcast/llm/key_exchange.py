"""Ask the whole corpus about 64-bit keys without a row for every key.

Texts are dealt into groups of bounded size and stored by group once, so later
steps read them without another shuffle.  A group names each of its keys once,
with a first and a second number, and sends them to shards by key range, packed
into one binary row per shard.  A shard combines the numbers of equal keys of all
groups (sums, or smallest and largest) and answers every group.  A key therefore
reaches its shard once from a group however often it occurs there, so frequent
keys stay cheap, and the shuffle moves a few bytes for a key.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogcast.llm.tables import shuffle_partitions
from smogcast.session import fresh_dir

#: Text bytes in a group, about.
GROUP_BYTES = 8 << 20
ANSWER = "grp int, shard int, keys binary, first binary, second binary"
#: Group number of the rows in which shards tell sums over all their keys.
SUMMARY = -1


def group_count(docs: DataFrame, text: str = "text") -> int:
    """Groups for the texts of ``docs``: one for every ``GROUP_BYTES``, and one for each shuffle partition at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(-(-size // GROUP_BYTES), shuffle_partitions(docs.sparkSession))


def grouped(rows: DataFrame, groups: int, job: str) -> DataFrame:
    """``rows`` stored in buckets of their column grp in the shared storage.

    Grouping the result by grp needs no shuffle.  The table's name serves only
    to write buckets and is given up at once; its files stay.
    """
    spark, name = rows.sparkSession, f"grouped_{uuid4().hex}"
    (rows.repartition(groups, "grp").write.bucketBy(groups, "grp").option("path", fresh_dir(spark, job))
     .option("compression", "zstd").format("parquet").saveAsTable(name))
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def pack(values: np.ndarray) -> bytes:
    """64-bit values with equal bytes of all values side by side, which compresses sorted and small ones well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def combined(keys: np.ndarray, first: np.ndarray, second: np.ndarray, how: tuple[np.ufunc, np.ufunc]) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with the combined numbers of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    if not len(starts):
        return keys, first, second
    return keys[starts], how[0].reduceat(first[order], starts), how[1].reduceat(second[order], starts)


def ask(groups: DataFrame, describe: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]], how: tuple[np.ufunc, np.ufunc],
        shards: int, summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Answers for every group: its keys with numbers combined over all groups.

    ``groups`` has an int column grp; ``describe`` returns a group's keys,
    sorted and distinct, and two whole numbers for each.  A key is left out of
    the answer if nothing differs from what was sent.

    With ``summary`` the answer holds the first number of every key instead, in
    the order in which ``describe`` names them, and no keys.  What ``summary``
    makes of a shard's keys and first numbers is told in rows of group SUMMARY.
    """
    bounds = np.array([(i << 64) // shards for i in range(1, shards)], dtype=np.uint64)

    def send(table: pa.Table) -> pa.Table:
        keys, first, second = describe(table)
        cut = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]]).tolist()
        some = [s for s in range(shards) if cut[s + 1] > cut[s]]
        columns = [[pack(x[cut[s]:cut[s + 1]]) for s in some] for x in (keys, first.astype(np.int64), second.astype(np.int64))]
        grp = table["grp"][0].as_py()
        return pa.table([pa.array([grp] * len(some), pa.int32()), pa.array(some, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                        names=["grp", "shard", "keys", "first", "second"])

    def answer(table: pa.Table) -> pa.Table:
        sent = [[unpack(x.as_buffer(), kind) for x in table[c]] for c, kind in (("keys", np.uint64), ("first", np.int64), ("second", np.int64))]
        keys, first, second = combined(*(np.concatenate(x) for x in sent), how)
        grp, out = table["grp"].to_pylist(), []
        for own, one, two in zip(*sent):
            at = np.searchsorted(keys, own)
            if summary:
                out.append([b"", pack(first[at]), b""])
            else:
                new = (first[at] != one) | (second[at] != two)
                out.append([pack(own[new]), pack(first[at][new]), pack(second[at][new])])
        if summary:
            grp.append(SUMMARY)
            out.append([b"", pack(summary(keys, first)), b""])
        return pa.table([pa.array(grp, pa.int32()), pa.array([table["shard"][0].as_py()] * len(grp), pa.int32()), *(pa.array(c, pa.binary()) for c in zip(*out))],
                        names=["grp", "shard", "keys", "first", "second"])

    return groups.groupBy("grp").applyInArrow(send, ANSWER).groupBy("shard").applyInArrow(answer, ANSWER)


def answered_in_order(table: pa.Table) -> np.ndarray:
    """A group's first numbers from all shards, in the order of its keys."""
    parts = [unpack(first, np.int64) for _, first in sorted(zip(*(table[c].to_pylist() for c in ("shard", "first"))))]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def answered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's answers from all shards, sorted by key."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("shard", "keys", "first", "second"))))
    parts = [[unpack(r[i], kind) for r in rows] for i, kind in ((1, np.uint64), (2, np.int64), (3, np.int64))]
    return tuple(np.concatenate(p) if p else np.zeros(0, kind) for p, kind in zip(parts, (np.uint64, np.int64, np.int64)))


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    """``values`` of the keys that are in sorted ``known``; for others what ``otherwise`` holds."""
    if not len(known):
        return otherwise
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, values[at], otherwise)
