"""Mixing sources to target weights.

A mix takes a given share of all words and divides it among the sources by
weight.  No source is repeated more often than a ceiling allows: what a source
cannot take goes to the others, again by weight.

The words of each source are added up, and its target divided by its words is
its repetition rate.  Each document is taken ``floor(rate)`` times, and once
more when a hash of its id falls below the rate's fraction.  The hash is seeded
per source: of a few seeds, the one whose documents come nearest to the target
is used, so that a handful of very long documents cannot upset a small source.

Everything is a DataFrame expression.  Sources are summed before the shuffle,
so one source may hold any part of the rows.  The plan has one row per source.

Rows with a null source form a source of their own, the last in order.  A null
or empty text has size 0; a source of such rows has target 0 and is not taken.
Repeated rows are taken or left alike.  No rows give no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import stored, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SEEDS = 32


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, null last, weigh ``weights`` in turn.  The
    targets add up to ``share`` times all sizes unless every source reaches
    ``ceiling`` times its own size first.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    turn = (F.row_number().over(in_order) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
        .withColumn("most", F.col("source_size") * F.lit(float(ceiling)))
    )
    # Sources fill up in order of ceiling per weight.  The level, the words each unit of weight
    # still gets, rises while sources fill up and falls after the last one that does.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / weight_left)
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def _extra_copy(key: Column, rate: Column, seed: Column) -> Column:
    """Whether a hash of ``key``, seen as a number from 0 to 1, is below the fraction of ``rate``."""
    steps = 1 << 53
    return F.pmod(F.xxhash64(seed, key), F.lit(steps)) < (rate - F.floor(rate)) * F.lit(float(steps))


def mixing_plan(sizes: DataFrame, **how) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` from rows of ``(key, source, size)``.

    ``how`` is passed on to ``source_targets``.
    """
    rated = source_targets(sizes, **how).withColumn(
        "rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    )
    extra = [
        F.sum(F.when(_extra_copy(F.col("key"), F.col("rate"), F.lit(seed)), F.col("size")).otherwise(0))
        for seed in range(SEEDS)
    ]
    wanted = F.max((F.col("rate") - F.floor("rate")) * F.col("source_size"))
    by_source = sizes.withColumnRenamed("source", "_source").join(rated, F.col("_source").eqNullSafe(F.col("source")))
    return (
        by_source.groupBy("source", "source_size", "target", "rate")
        .agg(F.array_min(F.array(*(F.struct(F.abs(s - wanted), F.lit(i).alias("seed")) for i, s in enumerate(extra)))).alias("best"))
        .select("source", "source_size", "target", "rate", F.col("best.seed").alias("seed"))
    )


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` of ``(key, source, ...)`` with the columns of ``plan`` and the number of ``copies`` taken."""
    planned = rows.withColumnRenamed("source", "_source").join(plan, F.col("_source").eqNullSafe(F.col("source")))
    extra = _extra_copy(F.col("key"), F.col("rate"), F.col("seed")).cast("long")
    return planned.drop("_source").withColumn("copies", F.floor("rate") + extra)


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns only."""
    rows = docs.select(docs[key].alias("key"), docs[source].alias("source"), F.struct("*").alias("row"))
    sizes = stored(docs.select(docs[key].alias("key"), docs[source].alias("source"), word_count(docs[text]).alias("size")), "sizes")
    taken = with_copies(rows, mixing_plan(sizes, **how)).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
