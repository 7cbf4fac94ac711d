"""Graph jobs: hashtag topics by co-occurrence and account influence by retweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.graph import connected_components, pagerank
from postpulse.plans import inputs

# A retweet starts (after leading white space) with "RT @name:".
RETWEET_PATTERN = r"^\s*RT @([A-Za-z0-9_]+):"


def post_tag_sets(posts_df: DataFrame) -> DataFrame:
    """Distinct lower-cased tags of each post that has any."""
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda t: F.lower(t)), lambda t: t.isNotNull()))
    return posts_df.select(tags.alias("tags")).where(F.size("tags") > 0)


def hashtag_cooccurrence_components(spark: SparkSession, root: str) -> DataFrame:
    """Each tag with its topic: the smallest tag of its co-occurrence component, and the component size.

    Tags of one post are linked through the post's smallest tag (a star), which
    keeps the same components as linking every pair while emitting one edge per tag.
    """
    sets = post_tag_sets(inputs.posts(spark, root))
    nodes = sets.select(F.explode("tags").alias("node")).distinct()
    edges = sets.where(F.size("tags") > 1).select(
        F.array_min("tags").alias("u"), F.explode("tags").alias("v")
    ).where(F.col("u") != F.col("v"))
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")


def retweet_links(posts_df: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)``: lower-cased retweeter and retweeted account names."""
    target = F.regexp_extract(F.col("post_text"), RETWEET_PATTERN, 1)
    return (
        posts_df.where(F.col("screen_name").isNotNull())
        .select(F.lower("screen_name").alias("src"), F.lower(target).alias("dst"))
        .where(F.col("dst") != "")
        .distinct()
    )


def retweet_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of accounts over who retweets whom."""
    ranks = pagerank(retweet_links(inputs.posts(spark, root)))
    return ranks.select(F.col("node").alias("name"), "rank")
