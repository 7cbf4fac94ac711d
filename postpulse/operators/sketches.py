"""Approximate counting in bounded memory.

* ``count_min_sketch`` / ``sketch_estimates``: a count-min sketch built as a
  group-by over (row, bucket), so its state never exceeds depth x width
  counters however many distinct items there are.  Estimates never fall
  below the true count and exceed it by at most ``eps x total`` with
  probability ``1 - delta`` per item.
* ``heavy_hitters``: mergeable Misra-Gries summaries of at most ``capacity``
  counters per task, merged and then recounted exactly for the surviving
  candidates.  Every item whose count exceeds ``total / (capacity + 1)`` is a
  candidate, so the top-k is exact whenever the k-th count is above that.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.counting import count_by


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    """(width, depth) of a count-min sketch for additive error ``eps`` and failure ``delta``."""
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _bucket(item: F.Column, row: F.Column, width: int) -> F.Column:
    return F.pmod(F.xxhash64(row, item), F.lit(width))


def count_min_sketch(items: DataFrame, item: str, width: int, depth: int) -> DataFrame:
    """Counters ``(row, bucket, count)``: at most ``depth x width`` rows."""
    rows = items.select(F.col(item).alias("_item"), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return count_by(rows.select("row", _bucket(F.col("_item"), F.col("row"), width).alias("bucket")), ["row", "bucket"])


def sketch_estimates(keys: DataFrame, item: str, sketch: DataFrame, width: int, depth: int) -> DataFrame:
    """``(item, count)`` estimates: the minimum counter over the sketch rows.

    The sketch has at most ``depth x width`` rows, a fixed bound, so it is broadcast.
    """
    probes = keys.select(F.col(item), F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    probes = probes.withColumn("bucket", _bucket(F.col(item), F.col("row"), width))
    return (
        probes.join(F.broadcast(sketch), ["row", "bucket"])
        .groupBy(item)
        .agg(F.min("count").cast("double").alias("count"))
    )


def _misra_gries(capacity: int, column: str):
    def summarize(batches):
        counters: dict = {}
        for pdf in batches:
            for key, c in pdf[column].value_counts().items():
                counters[key] = counters.get(key, 0) + int(c)
            if len(counters) > capacity:
                cut = sorted(counters.values(), reverse=True)[capacity]
                counters = {k: v - cut for k, v in counters.items() if v > cut}
        yield pd.DataFrame({"item": list(counters.keys()), "weight": list(counters.values())}, dtype=object).astype(
            {"weight": "int64"}
        )

    return summarize


def heavy_hitters(items: DataFrame, item: str, k: int, capacity: int = 1000) -> DataFrame:
    """The ``k`` most frequent values of ``item`` as ``(item, count)`` with exact counts for candidates."""
    summaries = items.select(F.col(item).cast("string").alias(item)).where(F.col(item).isNotNull()).mapInPandas(
        _misra_gries(capacity, item), "item string, weight bigint"
    )
    candidates = (
        summaries.groupBy("item").agg(F.sum("weight").alias("weight")).orderBy(F.desc("weight"), "item").limit(capacity)
    )
    # At most ``capacity`` candidate rows: a bounded broadcast.
    exact = items.join(F.broadcast(candidates.select(F.col("item").alias(item))), item)
    return count_by(exact, [item]).orderBy(F.desc("count"), F.col(item)).limit(k)
