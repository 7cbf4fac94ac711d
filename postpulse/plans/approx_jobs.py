"""Approximate jobs: distinct reach, quantiles, heavy hitters and sketched word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.counting import tag_uses, word_uses
from postpulse.operators.sketches import count_min_sketch, heavy_hitters, sketch_estimates, sketch_shape
from postpulse.plans import inputs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
WORD_EPS = 0.0005
WORD_DELTA = 0.005


def approx_distinct_users_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Posts (exact) and distinct authors (HyperLogLog++) per country."""
    return inputs.posts(spark, root).groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("authors"),
    )


def approx_polarity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of post polarity per country (Greenwald-Khanna)."""
    scored = inputs.score_posts(inputs.posts(spark, root), inputs.lexicon(spark, root))
    q = F.percentile_approx("polarity", [0.5, 0.9], QUANTILE_ACCURACY)
    return scored.groupBy("country").agg(F.count(F.lit(1)).alias("posts"), q.alias("_q")).select(
        "country", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags from bounded per-task summaries."""
    top = heavy_hitters(tag_uses(inputs.posts(spark, root)), "tag", k)
    return top.select("tag", F.col("count").cast("double").alias("count"))


def approx_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word frequencies of the lines estimated from a count-min sketch."""
    words = word_uses(inputs.lines(spark, root))
    width, depth = sketch_shape(WORD_EPS, WORD_DELTA)
    sketch = count_min_sketch(words, "word", width, depth)
    return sketch_estimates(words.distinct(), "word", sketch, width, depth)
