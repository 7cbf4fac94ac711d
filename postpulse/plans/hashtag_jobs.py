"""Hashtag jobs over feed posts: counts, headline stats and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timeparse import hour_start
from postpulse.operators.counting import count_by, desc_then_asc, tag_uses, top_k, top_k_per_group
from postpulse.operators.filters import has_hashtags
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each lower-cased hashtag across all posts."""
    return count_by(tag_uses(inputs.posts(spark, root)), ["tag"])


def top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags, ranked by count then tag."""
    counts = count_by(tag_uses(inputs.posts(spark, root)), ["tag"])
    return top_k(counts, k, desc_then_asc("count", "tag")).select("rank", "tag", "count")


def country_top_hashtags(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most used hashtags of each country."""
    counts = count_by(tag_uses(inputs.posts(spark, root), keep=["country"]), ["country", "tag"])
    return top_k_per_group(counts, ["country"], k, desc_then_asc("count", "tag")).select(
        "country", "rank", "tag", "count"
    )


def trending_hashtags_hourly(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags in each hour of post time."""
    dated = inputs.posts(spark, root).where(F.col("created_at").isNotNull())
    uses = tag_uses(dated.withColumn("window_start", hour_start("created_at")), keep=["window_start"])
    counts = count_by(uses, ["window_start", "tag"])
    return top_k_per_group(counts, ["window_start"], k, desc_then_asc("count", "tag")).select(
        "window_start", "rank", "tag", "count"
    )


def feed_post_stats(spark: SparkSession, root: str) -> DataFrame:
    """Posts, posts with a hashtag entity and distinct lower-cased tags, in one pass."""
    exploded = inputs.posts(spark, root).select(F.posexplode_outer("hashtags").alias("pos", "tag"))
    return exploded.agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("posts"),
        F.count_if(F.col("pos") == 0).alias("tagged_posts"),
        F.count_distinct(F.lower("tag")).alias("distinct_tags"),
    )


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

_TAG_USES = f"""
tag_uses AS (
  SELECT msg_seq, country, created_at, {_r.full_lower('tag')} AS tag
  FROM (SELECT msg_seq, country, created_at, unnest(hashtags) AS tag FROM dated_posts)
  WHERE tag IS NOT NULL
),
tag_counts AS (SELECT tag, count(*) AS count FROM tag_uses GROUP BY tag)"""

_DATED = f"""
dated_posts AS (
  SELECT p.*, timezone('UTC', try_strptime(s.j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y')) AS created_at
  FROM feed_posts p JOIN feed_status s ON p.msg_seq = s.msg_seq
)"""

HASHTAG_COUNTS_SQL = f"""
WITH {_r.FEED_POSTS}, {_DATED}, {_TAG_USES}
SELECT tag, count FROM tag_counts
"""

TOP_HASHTAGS_SQL = f"""
WITH {_r.FEED_POSTS}, {_DATED}, {_TAG_USES}
SELECT rank, tag, count FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count FROM tag_counts
) WHERE rank <= 10
"""

COUNTRY_TOP_HASHTAGS_SQL = f"""
WITH {_r.FEED_POSTS}, {_DATED}, {_TAG_USES},
c AS (SELECT country, tag, count(*) AS count FROM tag_uses GROUP BY country, tag)
SELECT country, rank, tag, count FROM (
  SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count FROM c
) WHERE rank <= 3
"""

TRENDING_HASHTAGS_HOURLY_SQL = f"""
WITH {_r.FEED_POSTS}, {_DATED}, {_TAG_USES},
c AS (
  SELECT date_trunc('hour', created_at) AS window_start, tag, count(*) AS count
  FROM tag_uses WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT window_start, rank, tag, count FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, tag) AS INTEGER) AS rank, tag, count FROM c
) WHERE rank <= 5
"""

FEED_POST_STATS_SQL = f"""
WITH {_r.FEED_POSTS}, {_DATED}, {_TAG_USES}
SELECT (SELECT count(*) FROM feed_posts) AS posts,
       (SELECT count(*) FROM feed_posts WHERE len(hashtags) > 0) AS tagged_posts,
       (SELECT count(DISTINCT tag) FROM tag_uses) AS distinct_tags
"""


def tagged_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts that carry at least one hashtag, with their tags in order."""
    return has_hashtags(inputs.posts(spark, root)).select("msg_seq", "id", "hashtags")
