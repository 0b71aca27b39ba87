"""Benchmark decontamination by winnowed word n-grams, in DataFrame operations only.

A window is ``WINDOW`` consecutive words of a benchmark item, or the whole item
if it has fewer.  Of all k-gram hashes in a window only the smallest is its
fingerprint.  Texts are winnowed alike: of every run of window length only the
smallest hash is kept, so a text that holds a window anywhere also keeps that
window's fingerprint.  Fingerprints of both sides are joined, and a joined pair
is extended to the window's full length: its first and last k-gram, which cover
all its words, must stand in the text at the right distance.  No long enough shared span can be missed, and only
about two of every seven positions take part in the join.

The fingerprints of the benchmark are written to the shared storage first.
Spark then knows their size and broadcasts them if they are small enough for
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides.
Texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.llm.tables import free_name, read_table, written

WINDOW = 10
#: Words in a hashed k-gram (fewer in items of fewer words).
GRAM = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body's lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Lower-cased words (A-Z only) of letters, digits and non-ASCII characters; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.filter(F.split(lower, BETWEEN_WORDS), lambda w: w != "")


def upto(n: Column) -> Column:
    """The array 0 .. n-1, empty if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1)).otherwise(F.array().cast("array<int>"))


def grams_of(hashes: Column, k: int) -> Column:
    """The hash of each ``k`` consecutive elements, its last three bits replaced by its place modulo 8."""
    return F.transform(upto(F.size(hashes) - (k - 1)), lambda i: F.xxhash64(F.lit(k), *[hashes[i + j] for j in range(k)])
                       .bitwiseAND(F.lit(-8)).bitwiseOR(i.bitwiseAND(F.lit(7)).cast("long")))


def plain(gram: Column) -> Column:
    """A k-gram hash without its place."""
    return gram.bitwiseAND(F.lit(-8))


def fingerprints(words: Column, length: int) -> Column:
    """Winnow word hashes for windows of ``length`` words.

    Returns structs (fingerprint, place, first, around): the smallest k-gram
    hash of a window, where it starts, and the k-grams of all windows that hold
    it, from word ``first`` on.  A k-gram that several neighbouring windows
    choose is returned once.
    """
    k = min(GRAM, length)
    wide = length - k + 1  # k-grams in a window; below 8, so the places in a window differ modulo 8

    def smallest(grams: Column) -> Column:
        if wide == 1:
            return grams
        return F.transform(upto(F.size(grams) - (wide - 1)), lambda i: F.least(*[grams[i + j] for j in range(wide)]))

    def kept(grams: Column, lows: Column) -> Column:
        def described(low: Column, i: Column) -> Column:
            place = i + (low.bitwiseAND(F.lit(7)).cast("int") - i).bitwiseAND(F.lit(7)) if wide > 1 else i
            first = F.greatest(place - (wide - 1), F.lit(0))
            return F.struct(plain(low).alias("fingerprint"), place.alias("place"), first.alias("first"),
                            F.slice(grams, first + 1, F.lit(2 * wide - 1)).alias("around"))

        return F.filter(F.transform(lows, lambda low, i: F.when((i == 0) | (lows[F.greatest(i - 1, F.lit(0))] != low), described(low, i))),
                        lambda x: x.isNotNull())

    return let(words, lambda w: let(grams_of(w, k), lambda grams: let(smallest(grams), lambda lows: kept(grams, lows))))


def full_windows(words: Column, length: int) -> Column:
    """The k-gram hashes in every run of ``length`` word hashes."""
    k = min(GRAM, length)
    return let(words, lambda w: let(F.transform(grams_of(w, k), plain), lambda grams: F.transform(
        upto(F.size(grams) - (length - k)), lambda s: F.slice(grams, s + 1, length - k + 1))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window of the benchmark with its fingerprint, where that may stand, its first and last k-gram, and its items.

    Items without words have no windows; null ids are left out of the id list.
    """
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    items = benchmark.select(F.col("item_id"), hashes.alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    parts = [items.where(F.col("length") == n).select("item_id", "length", F.explode(full_windows(F.col("words"), n)).alias("grams"))
             for n in range(1, window + 1)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    # equal hashes in one window are all listed: texts may have kept any of them
    low = F.array_min("grams")
    offsets = F.filter(F.transform("grams", lambda g, i: F.when(g == low, i)), lambda i: i.isNotNull())
    return (rows.select("item_id", "length", low.alias("fingerprint"), F.col("grams")[0].alias("head"),
                        F.element_at("grams", -1).alias("tail"), F.explode(offsets).alias("offset"))
            .groupBy("length", "fingerprint", "offset", "head", "tail").agg(F.collect_set("item_id").alias("items")))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, key: list[str], window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold a benchmark window: ``key``, n_hit words and the sorted item ids.

    ``key`` names columns that tell texts apart; rows equal in all of them count as one.
    """
    targets = written(benchmark_windows(benchmark, window), "benchmark-windows")
    lengths = sorted(r.length for r in targets.select("length").distinct().collect())  # ``window`` values at most
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    found = None
    for length in lengths:
        rows = docs.select(*key, F.explode(fingerprints(hashes, length)).alias("f"))
        rows = rows.select(*key, "f.*").join(targets.where(F.col("length") == length).drop("length"), "fingerprint")
        start = F.col("place") - F.col("offset")
        head = start - F.col("first")  # the window's first and last k-gram cover all its words
        tail = head + (length - min(GRAM, length))
        rows = rows.where((start >= 0) & (plain(F.get("around", head)) == F.col("head")) & (plain(F.get("around", tail)) == F.col("tail"))).select(
            *key, start.alias("start"), F.lit(length).alias("length"), "items")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return docs.select(*key, F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).limit(0)
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")), lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"),
        F.greatest(a["upto"], s["end"]).alias("upto")))["n"]
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform("sets", lambda s: F.transform(s, lambda i: i.cast("string"))))))
    return (found.groupBy(*key).agg(spans.alias("spans"), F.collect_set("items").alias("sets"))
            .select(*key, covered.alias("n_hit"), ids.alias("items")))


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a digest of each text beside its id, so that repeated or null ids stay apart."""
    return docs.withColumn("text_key", F.md5(F.coalesce("text", F.lit("")))).withColumn("id_key", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many words lie in windows of the benchmark, and which items they come from."""
    docs = keyed(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    found = find_overlaps(docs, read_table(spark, tables_dir, "benchmark"), ["id_key", "text_key"])
    sizes = docs.select("doc_id", "id_key", "text_key", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(found, ["id_key", "text_key"], "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold any window of the benchmark."""
    digest = free_name(docs, "text_digest")
    rows = docs.withColumn(digest, F.md5(F.coalesce("text", F.lit(""))))
    found = find_overlaps(rows.select(digest, "text"), benchmark, [digest]).select(digest)
    return rows.join(found, digest, "left_anti").select(*docs.columns)
