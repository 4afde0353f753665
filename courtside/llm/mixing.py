"""Mixing sources to target weights.

Each source gets a share of all words by its weight, but no more than a fixed multiple of its own
words; what exceeds that goes to the other sources. A source's rate is its target over its size: every
document is taken floor(rate) times, and once more when a hash of its id falls below the remaining
fraction. A few very long documents could push such draws off the target, so the fraction is moved to
the nearest of 4096 steps at which the drawn words meet it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.batches import read_table
from courtside.operators.numbering import global_row_number

WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
STEPS = 4096
#: Sources whose rates are broadcast; beyond that they are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add each source's target: shares by weight, none above ``most`` times its size."""
    numbered = global_row_number(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("place") - 1, len(weights)) + 1).cast("int"))
    weighted = numbered.select("source", "source_size", weight.alias("weight")).checkpoint()
    total, level = weighted.agg(F.sum("source_size")).first()[0] or 0, 0.0
    cap = F.col("source_size") * most
    while total:  # each pass caps at least one more source
        full = cap <= F.col("weight") * level
        used, free = weighted.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (used or 0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighted.select("source", "source_size", F.least(cap, F.col("weight") * level).cast("double").alias("target"))


def plan_copies(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7, into: str = "mix"
) -> DataFrame:
    """Add a struct ``into`` with size, source_size, target and copies: how often the mix takes the document.

    ``weights`` repeat over the sources in code-point order, a null source last. A null text has size
    0, a source without words has target 0, and repeated rows are drawn alike. An existing column
    named ``into`` is replaced.
    """
    docs = docs.drop(into)
    step = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(STEPS)).cast("int")
    cells = docs.groupBy("source", step.alias("step")).agg(F.sum(word_count(F.col("text"))).alias("words")).checkpoint()
    targets = _targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_repeats)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = targets.withColumn("times", F.floor(rate)).withColumn("want", (rate - F.col("times")) * F.col("source_size"))
    below = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    drawn = (
        cells.select("source", (F.col("step") + 1).alias("limit"), below.alias("below"))
        .unionByName(targets.select("source", F.lit(0).alias("limit"), F.lit(0).alias("below")))
    )
    same = F.col("s.source").eqNullSafe(F.col("d.source"))
    rates = (
        rates.alias("s").join(drawn.alias("d"), same)
        .groupBy("s.source", "s.source_size", "s.target", "s.times")
        .agg(F.min_by("d.limit", F.struct(F.abs(F.col("d.below") - F.col("s.want")), "d.limit")).alias("limit"))
        .checkpoint()
    )
    few = rates.count() <= BROADCAST_SOURCES
    rates = (F.broadcast(rates) if few else rates).alias("r")
    mix = F.struct(
        word_count(F.col("d.text")).alias("size"), F.col("r.source_size"), F.col("r.target"),
        (F.col("r.times") + F.when(step < F.col("r.limit"), 1).otherwise(0)).cast("int").alias("copies"),
    )
    return docs.alias("d").join(rates, F.col("d.source").eqNullSafe(F.col("r.source"))).select("d.*", mix.alias(into))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    planned = plan_copies(docs, weights, max_repeats, seed, into="_copies").where("_copies.copies > 0")
    return planned.withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies.copies")))).select(docs.columns)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: per document its size, its source's size and target, and the words taken."""
    planned = plan_copies(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return planned.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
