"""Sentiment jobs: per-post scores and country summaries of feed posts and tagged lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.sentiment import with_intensity, with_polarity
from postpulse.functions.text import clean_text, line_country
from postpulse.functions.timeparse import hour_start
from postpulse.operators.filters import keyword_filter, language_filter
from postpulse.operators.subscriptions import match_subscriptions
from postpulse.operators.summary import sentiment_summary
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r
from postpulse.sources.tables import read_table

SUMMARY = ["tweets_by_country", "avg_polarity", "std_polarity", "avg_subjectivity", "std_subjectivity"]


def polarity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Polarity and subjectivity of every post's cleaned text."""
    lex = inputs.lexicon(spark, root)
    return inputs.score_posts(inputs.posts(spark, root), lex).select("msg_seq", "polarity", "subjectivity")


def intensity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Intensity (neg, neu, pos, compound) of the raw short text of every parsed object with an id."""
    lex = inputs.lexicon(spark, root)
    parsed = inputs.parsed_feed(spark, root).where(F.col("id").isNotNull())
    return with_intensity(parsed, "text", lex, key="msg_seq").select("msg_seq", "neg", "neu", "pos", "compound")


def country_sentiment_of(posts_df: DataFrame, lex, phrases: Sequence[str], languages: Sequence[str] | None) -> DataFrame:
    """Filter posts by phrase and language, score them and summarise by country."""
    kept = language_filter(keyword_filter(posts_df, phrases), languages)
    return sentiment_summary(inputs.score_posts(kept, lex), ["country"]).select("country", *SUMMARY)


def country_sentiment(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("prince",), languages: Sequence[str] | None = ("en",)
) -> DataFrame:
    """How each country feels about the tracked phrases: the flagship summary."""
    return country_sentiment_of(inputs.posts(spark, root), inputs.lexicon(spark, root), phrases, languages)


def country_sentiment_shift(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("prince",), languages: Sequence[str] | None = ("en",)
) -> DataFrame:
    """Mean polarity of the flagship's posts per UTC day and country, and its change since the day before.

    The change is null when the country had no post on that day: gaps are not bridged.
    """
    posts = language_filter(keyword_filter(inputs.posts(spark, root), phrases), languages).where(F.col("created_at").isNotNull())
    number = F.floor(F.unix_seconds("created_at") / 86_400).cast("int")
    daily = inputs.score_posts(posts, inputs.lexicon(spark, root)).groupBy(number.alias("_day"), "country").agg(
        F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity")
    )
    day_before = Window.partitionBy("country").orderBy("_day").rangeBetween(-1, -1)
    change = F.col("avg_polarity") - F.max("avg_polarity").over(day_before)
    return daily.select(F.date_from_unix_date("_day").alias("day"), "country", "posts", "avg_polarity", change.alias("change"))


def keyword_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """The country summary for every subscription at once, by ``sub_id`` and country."""
    lex = inputs.lexicon(spark, root)
    subs = read_table(spark, root, "subscriptions")
    matched = match_subscriptions(inputs.posts(spark, root), subs)
    scored = inputs.score_posts(matched, lex).withColumn("sub_id", F.explode("sub_ids"))
    return sentiment_summary(scored, ["sub_id", "country"]).select(
        "sub_id", "country", *SUMMARY
    )


def keyword_hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean scores per subscription and hour of post time, to follow a phrase's reception."""
    lex = inputs.lexicon(spark, root)
    subs = read_table(spark, root, "subscriptions")
    dated = inputs.posts(spark, root).where(F.col("created_at").isNotNull())
    matched = match_subscriptions(dated, subs)
    scored = inputs.score_posts(matched, lex).withColumn("sub_id", F.explode("sub_ids"))
    return scored.groupBy("sub_id", hour_start("created_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg("subjectivity").alias("avg_subjectivity"),
    )


def language_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment of all posts by declared language (null is a group) and country."""
    lex = inputs.lexicon(spark, root)
    scored = inputs.score_posts(inputs.posts(spark, root), lex)
    return sentiment_summary(scored, ["lang", "country"]).select("lang", "country", *SUMMARY)


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts and mean scores per hashtag; a post counts once per distinct lower-cased tag."""
    lex = inputs.lexicon(spark, root)
    scored = inputs.score_posts(inputs.posts(spark, root), lex)
    tags = F.array_distinct(F.filter(F.transform("hashtags", lambda t: F.lower(t)), lambda t: t.isNotNull()))
    return (
        scored.select(F.explode(tags).alias("tag"), "polarity", "subjectivity")
        .groupBy("tag")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.avg("polarity").alias("avg_polarity"),
            F.avg("subjectivity").alias("avg_subjectivity"),
        )
    )


def scored_lines(lines_df: DataFrame, lex) -> DataFrame:
    """Tagged lines split into cleaned ``text`` and ``country``, with polarity scores."""
    split = lines_df.select("*", clean_text(F.col("value")).alias("text"), line_country(F.col("value")).alias("country"))
    return with_polarity(split, "text", lex, key="line_seq")


def line_country_sentiment_of(lines_df: DataFrame, lex) -> DataFrame:
    return sentiment_summary(scored_lines(lines_df, lex), ["country"]).select("country", *SUMMARY)


def line_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Summary by the country marker ending each tagged line; every line counts."""
    return line_country_sentiment_of(inputs.lines(spark, root), inputs.lexicon(spark, root))


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

POLARITY_SCORES_SQL = f"""
WITH {_r.FEED_POSTS},
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM feed_posts),
{_r.SCORES}
SELECT k AS msg_seq, polarity, subjectivity FROM scores
"""

COUNTRY_SENTIMENT_SQL = f"""
WITH {_r.FEED_POSTS},
kept AS (SELECT * FROM feed_posts WHERE list_contains({_r.MATCH_TOKENS}, 'prince') AND lang IN ('en')),
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM kept),
{_r.SCORES}
SELECT country, {_r.SUMMARY_SELECT}
FROM kept JOIN scores ON kept.msg_seq = scores.k
GROUP BY country
"""

LANGUAGE_COUNTRY_SENTIMENT_SQL = f"""
WITH {_r.FEED_POSTS},
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM feed_posts),
{_r.SCORES}
SELECT lang, country, {_r.SUMMARY_SELECT}
FROM feed_posts JOIN scores ON feed_posts.msg_seq = scores.k
GROUP BY lang, country
"""

KEYWORD_COUNTRY_SENTIMENT_SQL = f"""
WITH {_r.FEED_POSTS},
terms AS (SELECT sub_id, langs, list_filter(string_split(lower(keyword), ' '), lambda t: t <> '') AS terms FROM subscriptions),
matched AS (
  SELECT p.*, s.sub_id FROM feed_posts p, terms s
  WHERE len(s.terms) > 0
    AND list_has_all({_r.MATCH_TOKENS}, s.terms)
    AND (s.langs IS NULL OR list_contains(s.langs, p.lang))
),
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM feed_posts),
{_r.SCORES}
SELECT sub_id, country, {_r.SUMMARY_SELECT}
FROM matched JOIN scores ON matched.msg_seq = scores.k
GROUP BY sub_id, country
"""

HASHTAG_SENTIMENT_SQL = f"""
WITH {_r.FEED_POSTS},
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM feed_posts),
{_r.SCORES},
tagged AS (
  SELECT DISTINCT msg_seq, {_r.full_lower('unnest(hashtags)')} AS tag FROM feed_posts
)
SELECT tag, count(*) AS posts, avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM tagged JOIN scores ON tagged.msg_seq = scores.k
WHERE tag IS NOT NULL
GROUP BY tag
"""

LINE_COUNTRY_SENTIMENT_SQL = _r.LINE_SUMMARY

KEYWORD_HOURLY_SENTIMENT_SQL = f"""
WITH {_r.FEED_POSTS},
dated AS (
  SELECT p.*, timezone('UTC', try_strptime(s.j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y')) AS created_at
  FROM feed_posts p JOIN feed_status s ON p.msg_seq = s.msg_seq
),
terms AS (SELECT sub_id, langs, list_filter(string_split(lower(keyword), ' '), lambda t: t <> '') AS terms FROM subscriptions),
matched AS (
  SELECT d.*, s.sub_id FROM dated d, terms s
  WHERE d.created_at IS NOT NULL AND len(s.terms) > 0
    AND list_has_all({_r.MATCH_TOKENS}, s.terms)
    AND (s.langs IS NULL OR list_contains(s.langs, d.lang))
),
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM feed_posts),
{_r.SCORES}
SELECT sub_id, date_trunc('hour', created_at) AS window_start, count(*) AS posts,
       avg(polarity) AS avg_polarity, avg(subjectivity) AS avg_subjectivity
FROM matched JOIN scores ON matched.msg_seq = scores.k
GROUP BY 1, 2
"""

COUNTRY_SENTIMENT_SHIFT_SQL = f"""
WITH {_r.FEED_POSTS},
kept AS (
  SELECT p.*, CAST(timezone('UTC', try_strptime(s.j->>'$.created_at', '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS day
  FROM feed_posts p JOIN feed_status s ON p.msg_seq = s.msg_seq
  WHERE list_contains({_r.MATCH_TOKENS}, 'prince') AND lang IN ('en')
),
scoring_input AS (SELECT msg_seq AS k, {_r.CLEAN_POST} AS clean FROM kept),
{_r.SCORES},
daily AS (
  SELECT day, country, count(*) AS posts, avg(polarity) AS avg_polarity
  FROM kept JOIN scores ON kept.msg_seq = scores.k WHERE day IS NOT NULL GROUP BY day, country
)
SELECT d.day, d.country, d.posts, d.avg_polarity, d.avg_polarity - b.avg_polarity AS change
FROM daily d LEFT JOIN daily b ON b.country = d.country AND b.day = d.day - 1
"""
