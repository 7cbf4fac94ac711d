"""Spread small inputs over the cluster before CPU-heavy per-row work.

A large table arrives in many scan partitions and needs nothing.  A small
file may be a single row group, hence a single task, which leaves every other
core idle during JSON parsing and scoring; such inputs are redistributed
round-robin to the cluster's default parallelism.  Only the partition count of
the planned scan is inspected; no data is read to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's default parallelism)."""
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
