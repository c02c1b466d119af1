"""Mix the documents of several sources so that each source supplies its target share of words.

A source's target follows from its weight.  No source is repeated more than
``max_repeats`` times: what it cannot supply goes to the other sources by weight.
The target over the source's own words is its repetition rate.  Each document is
taken ``floor(rate)`` times, plus one more time with a probability equal to the
fraction, decided by a hash of the document and a seed.

Long documents make such draws uneven, so every source tries a fixed number of
seeds and keeps the one whose words come nearest to its target.  All of this is
sums per source, combined before the shuffle, so a source that holds a third of
all rows costs one row per task.

Nulls: a null source is a source of its own, ranked last; a null text has no
words and is taken like any other document of its source.  Rows that repeat both
id and text share one draw.  A source without words has target 0 and is not taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.llm.shared import landed, small_side, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source, from ``sizes`` (source, source_size), one row per source.

    ``weights`` repeat over the sources in code-point order, null last.  Sources
    are sorted by the level (words per unit of weight) at which they reach their
    limit; the common level is the one that the sources below their limit share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    limits = (sizes.withColumn("weight", weight.cast("double"))
              .withColumn("limit", F.col("source_size").cast("double") * max_repeats)
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(onward)
    levels = limits.withColumn("level", level)
    shared = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    target = F.least(F.col("limit"), F.col("weight") * F.coalesce(shared, F.lit(float("inf"))))
    return levels.select("source", "source_size", target.alias("target"))


def _draw(key: Column, seed: Column | int) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(key, seed), 11).cast("double") * F.lit(2.0 ** -53)


def source_rates(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target, rate and the seed whose draws come nearest to the target.

    ``sized`` has source, size and key (a hash of the document).
    """
    sums = landed(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
    rates = landed(source_targets(sums, weights, max_repeats).withColumn("rate", F.coalesce(rate, F.lit(0.0))))
    side = small_side(rates.select(F.col("source").alias("of"), "rate"))
    part = F.col("rate") - F.floor("rate")
    extra = (sized.join(side, F.col("source").eqNullSafe(F.col("of")))
             .groupBy("source")
             .agg(*(F.sum(F.when(_draw(F.col("key"), i) < part, F.col("size")).otherwise(0)).alias(f"extra{i}")
                    for i in range(SEEDS))))
    joined = rates.join(extra.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*(F.struct(F.abs(F.col(f"extra{i}") - wanted).alias("miss"), F.lit(i).alias("seed"))
                       for i in range(SEEDS)))
    return landed(joined.select("source", "source_size", "target", "rate", F.array_min(misses)["seed"].alias("seed")))


def with_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with size, source_size, target and copies (0 to ``max_repeats``)."""
    sized = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"), F.xxhash64(id_col, text_col).alias("key"))
    rates = source_rates(sized.select("source", "size", "key"), weights, max_repeats)
    side = small_side(rates.withColumnRenamed("source", "of"))
    extra = _draw(F.col("key"), F.col("seed")) < F.col("rate") - F.floor("rate")
    return (sized.join(side, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "size", "source_size", "target",
                    (F.floor("rate") + extra.cast("int")).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document repeated as often as the mix takes it."""
    taken = with_copies(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")
