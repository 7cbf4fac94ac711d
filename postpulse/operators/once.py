"""Compute an expensive expression once per row, even when later filters use it.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting their definitions; a filter on a parsed JSON struct or a
token array would then re-run the parser or the regex inside the filter, once
per reference, before any repartitioning.  A value produced by a generator
(here a one-element ``explode``) is not substituted, so filters on it stay
above and the expression runs once per row, where it is defined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df.withColumn(name, expr)``, with ``expr`` evaluated exactly once per row."""
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(expr)).alias(name))
