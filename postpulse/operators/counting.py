"""Counting operators: hashtag and word occurrences, top-k and unique ranks.

Top-k per group uses ``row_number`` with a rank filter, which Spark turns
into a partial group limit before the shuffle, so a hot group sends at most
k rows per task.  A global top-k uses ``orderBy().limit()``, which Spark
runs as a per-partition top-k and a final merge.  A unique rank over a whole
result (``global_rank``) range-partitions and sorts the rows, then adds
per-partition offsets, so no single task sees all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import col_, space_words
from postpulse.session import checkpointed


def tag_uses(df: DataFrame, hashtags: str = "hashtags", keep: Sequence[str] = ()) -> DataFrame:
    """One row per hashtag use, lower-cased (full Unicode); null tags are skipped."""
    return (
        df.select(*keep, F.explode(col_(hashtags)).alias("_tag"))
        .where(F.col("_tag").isNotNull())
        .select(*keep, F.lower("_tag").alias("tag"))
    )


def word_uses(df: DataFrame, value: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word: ``value`` split on every single space, empty words kept."""
    return df.select(*keep, F.explode(space_words(F.col(value))).alias("word"))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def desc_then_asc(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc()]


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k; ``order`` must be a total order."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], k: int, order: Sequence[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with ``rank`` 1..k."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def global_rank(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Number all rows 1..n by ``order`` (a total order) without a single-partition window.

    Rows are range-partitioned and sorted, checkpointed so their positions are
    stable, and each row's rank is its partition's offset plus its position.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ordered = checkpointed(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One offset row per partition: a bounded broadcast.
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(rank, F.col("_offset") + local + 1)
        .drop("_pid", "_pos", "_offset")
    )
