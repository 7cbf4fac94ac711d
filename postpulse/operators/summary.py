"""Sentiment summaries: posts, mean and population deviation per group.

The aggregation is a plain hash aggregate with a partial phase, so a hot
group (most posts have no country) is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentiment_summary(
    df: DataFrame, keys: list[str], polarity: str = "polarity", subjectivity: str = "subjectivity"
) -> DataFrame:
    """One row per group: ``tweets_by_country`` and mean/population deviation of both scores."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tweets_by_country"),
        F.avg(polarity).alias("avg_polarity"),
        F.stddev_pop(polarity).alias("std_polarity"),
        F.avg(subjectivity).alias("avg_subjectivity"),
        F.stddev_pop(subjectivity).alias("std_subjectivity"),
    )
