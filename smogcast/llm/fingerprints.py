"""Bottom-k fingerprints of texts, in DataFrame operations only.

A text's sketch holds the ``SKETCH`` smallest hashes of its distinct shingles of
five words, in order.  Two sketches tell how much two texts have in common: up to
the smaller of their highest hashes both list all they have, and shingles below
that point are a fair sample of all.  A text with fewer shingles than the sketch
has room for is described whole, and comparisons of such texts are exact.

Sketches of parts merge into the sketch of the whole, so a fingerprint of a
source or of the whole corpus needs no second look at the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.decontamination import LOWER, UPPER, let, upto
from smogcast.llm.tables import free_name, read_table, written

SHINGLE = 5
#: Hashes in a sketch.  Estimates of resemblance then err by 0.04 or less, typically.
SKETCH = 128
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column) -> Column:
    """Hashes of each five consecutive lower-cased (A-Z) words; of the whole text if it has fewer, and none without words."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), lambda w: w != "")
    whole = lambda w: F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    return let(words, lambda w: F.when(F.size(w) < SHINGLE, whole(w)).otherwise(
        F.transform(upto(F.size(w) - (SHINGLE - 1)), lambda i: F.xxhash64(F.slice(w, i + 1, SHINGLE)))))


def sketch(text: Column, k: int = SKETCH) -> Column:
    """The k smallest distinct shingle hashes of a text, ascending; empty for null and empty texts."""
    return F.slice(F.sort_array(F.array_distinct(shingle_hashes(text))), 1, k)


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, comma-joined."""
    return F.array_join(F.transform(sketch, F.hex), ",")


def shared_and_listed(a: Column, b: Column, k: int) -> Column:
    """Hashes that both sketches hold, and how many each holds up to the point where both are complete."""
    end = lambda s: F.when(F.size(s) >= k, F.element_at(s, -1))  # null: the sketch is complete
    upto_end = lambda s, last: F.when(last.isNull(), F.size(s)).otherwise(F.size(F.filter(s, lambda h: h <= last)))
    return let(F.struct(F.least(end(a), end(b)).alias("last")), lambda x: F.struct(
        F.size(F.array_intersect(a, b)).alias("shared"), upto_end(a, x["last"]).alias("a"), upto_end(b, x["last"]).alias("b")))


def resemblance(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Estimated share of two texts' shingles that both have (0 to 1); 1 if neither has any."""
    return let(shared_and_listed(a, b, k), lambda n: F.when(n["a"] + n["b"] == 0, F.lit(1.0)).otherwise(n["shared"] / (n["a"] + n["b"] - n["shared"])))


def containment(a: Column, b: Column, k: int = SKETCH) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    return let(shared_and_listed(a, b, k), lambda n: F.when(n["a"] == 0, F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
               .otherwise(n["shared"] / n["a"]))


def distinct_shingles(sketch: Column, k: int = SKETCH) -> Column:
    """Estimated number of distinct shingles: exact below k, otherwise from how densely the hashes lie."""
    share = (F.element_at(sketch, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def merged(sketches: DataFrame, keys: list[str], k: int = SKETCH) -> DataFrame:
    """One sketch for each combination of ``keys``, from the column sketch of its parts.

    Every task keeps only its k smallest hashes of a key before they are
    shuffled, so a key may hold any share of the rows.
    """
    hashes = sketches.select(*keys, F.explode("sketch").alias("hash")).distinct()
    lowest = F.row_number().over(Window.partitionBy(*keys).orderBy("hash")) if keys else F.row_number().over(Window.orderBy("hash"))
    place = free_name(hashes, "place")
    return (hashes.withColumn(place, lowest).where(F.col(place) <= k)
            .groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias("sketch")))


def edit_requests(docs: DataFrame) -> DataFrame:
    """For each document, which one it follows in descending order of ids, and how many characters that one takes from it.

    ``docs`` has id, mark and size.  The first document follows the last.  The
    order is found in ranges of ids; only the last document of each range is
    compared with other ranges.
    """
    order = [F.col("id").desc_nulls_last(), F.col("mark").asc()]
    own = F.struct("id", "mark", "size")
    ranged = written(docs.distinct().repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "document-order")
    inside = Window.partitionBy("part").orderBy(*order)
    before = ranged.withColumn("before", F.lag(own).over(inside))
    last = (ranged.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy(F.col("id").asc_nulls_first(), F.col("mark").desc())))
            .where(F.col("place") == 1).select("part", own.alias("last")))
    parts = Window.orderBy("part")  # one row for each range
    ends = last.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(
        parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("end"))
    return before.join(ends, "part").select("id", "mark", F.coalesce("before", "end").alias("to")).select(
        "id", "mark", F.col("to.id").alias("to_id"), F.col("to.mark").alias("to_mark"), F.floor(F.col("to.size") / 2).cast("int").alias("wanted"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, whose second half is replaced by the start of the next document.

    The next document is that with the next smaller doc_id, and the first one
    after the last; texts that share a doc_id follow each other in a fixed
    order.  Rows equal in doc_id and text count as one document and all get its
    result.  Null texts are empty; a null doc_id comes last.
    """
    text = F.coalesce("text", F.lit(""))
    # both joins below read the same three columns, so the texts are shuffled once
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).alias("key"), F.xxhash64(text).alias("mark"), text.alias("text"))
    asked = edit_requests(docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("mark"), F.length(text).alias("size")))
    asked = asked.withColumns({c: F.coalesce(F.col(i).cast("string"), F.lit("")) for c, i in (("key", "id"), ("to_key", "to_id"))})
    copied = F.lag("key").over(Window.partitionBy("key", "mark").orderBy("key"))
    given = (rows.withColumn("copied", copied).where(F.col("copied").isNull())
             .join(asked.select("key", "mark", "to_key", "to_mark", "wanted"), ["key", "mark"])
             .select(F.col("to_key").alias("key"), F.col("to_mark").alias("mark"), F.substring("text", F.lit(1), F.col("wanted")).alias("start"), sketch(F.col("text")).alias("next")))
    size = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), size - F.floor(size / 2).cast("int")), F.col("start"))
    doc_id = F.when(F.col("key") != "", F.col("key").cast("long"))
    both = (rows.join(given, ["key", "mark"])
            .select(doc_id.alias("doc_id"), size.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next")
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), sketch(F.col("text")).alias("own"), sketch(F.col("edited")).alias("new"), "next"))
    return both.select("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("new")).alias("edited_fingerprint"),
                       resemblance(F.col("own"), F.col("new")).alias("near_edited"), resemblance(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))
