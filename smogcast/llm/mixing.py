"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), then normalised.  The exponent is
searched by repeated sectioning: the smallest one whose mix has no more than
the target entropy and repeats no source more than ``max_epochs`` times.

The weights turn a token budget into an allowance for each source: some whole
epochs, and part of one more.  Every epoch has its own order, a permutation of
the source's blocks and of the rows in each block.  The part epoch takes blocks
in that order while they fit, and rows of the next block while they fit, so
only single blocks are ever sorted by row, however large a source is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogcast.llm.tables import free_name, read_table, written

#: Tokens in a block of rows that is drawn together.
BLOCK_TOKENS = 4_000_000
#: Share of the largest possible entropy that the mix may have.
ENTROPY_SHARE = 0.9
MAX_EPOCHS = 4.0
SECTIONS, PASSES = 32, 6


def token_count(text: Column) -> Column:
    """Words between white space; a null text has none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def temperature(sizes: DataFrame, budget: float, target_entropy: float, max_epochs: float) -> tuple[float, float]:
    """The exponent for sources of given ``tokens``, and the sum of the shares raised to it.

    Each pass sums the mixes of ``SECTIONS`` exponents at once and keeps the
    section in which the limits are first met.  A mix as the sources are (1)
    is the last resort.
    """
    total = sizes.agg(F.sum("tokens")).first()[0]
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        log_share = F.log(F.col("tokens") / total)
        sums = sizes.agg(*[f for a in grid for f in (
            F.sum(F.exp(a * log_share)), F.sum(F.exp(a * log_share) * a * log_share), F.max((a - 1) * log_share))]).first()
        allowed = [math.log(z) - s / z <= target_entropy and budget / total * math.exp(repeats) / z <= max_epochs
                   for z, s, repeats in zip(sums[0::3], sums[1::3], sums[2::3])]
        first = allowed.index(True) if True in allowed else SECTIONS
        if first == 0:
            return grid[0], sums[0]
        low, high = grid[first - 1], grid[first]
    return high, sums[3 * first]


def mix_sources(docs: DataFrame, budget_tokens: int | None = None, entropy_share: float = ENTROPY_SHARE,
                max_epochs: float = MAX_EPOCHS, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Draw rows of ``docs`` so that sources meet their weights: one row per row and epoch.

    Adds weight (of the source), epoch (from 1), n_tokens, and block_order and
    row_order, by which an epoch is read.  A null source counts as the empty
    name.  The budget is the number of tokens there are, unless given.  Rows
    without tokens go with every whole epoch of their source; a source without
    any tokens is not drawn.
    """
    names = {c: free_name(docs, c) for c in ("weight", "epoch", "n_tokens", "block_order", "row_order", "mix_source", "mix_key", "mix_block")}
    source, key, tokens, block = (names[c] for c in ("mix_source", "mix_key", "n_tokens", "mix_block"))
    keyed = docs.withColumns({
        source: F.coalesce(F.col("source"), F.lit("")), key: F.xxhash64("doc_id", "text"), tokens: token_count(F.col("text"))})
    rows = written(keyed.select(F.col(source).alias("source"), F.col(key).alias("key"), F.col(tokens).alias("tokens")), "mix-rows")
    sizes = written(rows.groupBy("source").agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > 0), "mix-sources")
    total, n_sources = sizes.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.count(F.lit(1))).first()
    budget = total if budget_tokens is None else budget_tokens
    exponent, norm = temperature(sizes, budget, entropy_share * math.log(n_sources), max_epochs) if total else (1.0, 1.0)

    weight = F.pow(F.col("tokens") / max(total, 1), F.lit(exponent)) / norm
    allowance = F.floor(weight * budget + 1e-6)
    plan = sizes.select(
        "source", weight.alias("weight"), F.floor(allowance / F.col("tokens")).cast("int").alias("epochs"),
        (allowance % F.col("tokens")).cast("long").alias("rest"), F.ceil(F.col("tokens") / block_tokens).alias("blocks"))

    def block_of(key: str) -> Column:
        return F.pmod(F.col(key), F.col("blocks"))

    def order(*parts: str | Column) -> Column:
        return F.xxhash64(F.lit("order"), *parts)

    last = F.col("epochs") + 1
    blocked = rows.join(plan, "source").withColumn("block", block_of("key"))
    by_source = Window.partitionBy("source").orderBy(order(last, "source", "block"), "block")
    blocks = written(
        blocked.groupBy("source", "weight", "epochs", "rest", "blocks", "block").agg(F.sum("tokens").alias("tokens"))
        .withColumn("before", F.sum("tokens").over(by_source.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")), "mix-blocks")
    cut = blocks.where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("tokens") > F.col("rest")))
    in_block = Window.partitionBy("source").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    ends = (rows.join(cut.select("source", "block", "blocks", "epochs", (F.col("rest") - F.col("before")).alias("left")), "source")
            .where(block_of("key") == F.col("block")).withColumn("order", order(last, "key"))
            .withColumn("used", F.sum("tokens").over(in_block)).where(F.col("used") <= F.col("left"))
            .groupBy("source", "block").agg(F.max("order").alias("end")))
    whole = F.col("before") + F.col("tokens") <= F.col("rest")
    drawn = written(blocks.join(ends, ["source", "block"], "left").select(
        F.col("source").alias(source), F.col("block").alias(block), "blocks", F.col("weight").alias(names["weight"]), "epochs",
        F.when(whole, F.lit((1 << 63) - 1)).otherwise(F.col("end")).alias("end")), "mix-plan")

    counts = written(drawn.select(source, "blocks").distinct(), "mix-counts").withColumnRenamed("blocks", block)
    placed = keyed.join(counts, source).withColumn(block, F.pmod(F.col(key), F.col(block)))
    fits = F.coalesce(order(last, key) <= F.col("end"), F.lit(False)).cast("int")
    copies = last - 1 + fits
    epochs = F.when(copies > 0, F.sequence(F.lit(1), F.greatest(copies, F.lit(1))))
    own = [F.col(c) for c in docs.columns]
    return (placed.join(drawn, [source, block]).select(*own, source, key, block, tokens, names["weight"], F.explode(epochs).alias(names["epoch"]))
            .select(*own, names["weight"], names["epoch"], tokens, order(names["epoch"], source, block).alias(names["block_order"]),
                    order(names["epoch"], key).alias(names["row_order"])))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents a training run reads in which epoch, and in what order."""
    return mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
