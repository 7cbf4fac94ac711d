"""Jobs that use human sentiment ratings: scorer checks, lexicon suggestions and a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import with_intensity
from postpulse.functions.text import lexicon_tokens
from postpulse.operators.classify import majority_label, train_and_predict
from postpulse.operators.joins import broadcast_if_small
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r
from postpulse.session import run_dir
from postpulse.sources.tables import read_table

MIN_POSTS = 20
FOLDS = 5


def first_deliveries(posts_df: DataFrame) -> DataFrame:
    """One row per non-null post id: the fields of its delivery with the smallest ``msg_seq``."""
    first = F.min_by(F.struct("msg_seq", "post_text", "country", "lang"), F.col("msg_seq"))
    return (
        posts_df.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(first.alias("_f"))
        .select("id", "_f.msg_seq", "_f.post_text", "_f.country", "_f.lang")
    )


def kept_ratings(ratings: DataFrame, firsts: DataFrame) -> DataFrame:
    """Ratings with exact repeats once, null labels dropped, and only for known posts."""
    return (
        ratings.distinct()
        .where(F.col("label").isNotNull())
        .join(firsts.select(F.col("id").alias("post_id")), "post_id", "left_semi")
    )


def polarity_vs_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per human label: ratings, rated posts, mean lexicon polarity and agreement of its sign."""
    firsts = first_deliveries(inputs.posts(spark, root))
    scored = inputs.score_posts(firsts, inputs.lexicon(spark, root), key="id").select(F.col("id").alias("post_id"), "polarity")
    rated = kept_ratings(read_table(spark, root, "post_ratings"), firsts).join(scored, "post_id")
    sign = F.signum("polarity").cast("int")
    return rated.groupBy("label").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("post_id").alias("posts"),
        F.avg("polarity").alias("avg_polarity"),
        F.avg((F.col("label") == sign).cast("double")).alias("agree"),
    ).select(F.col("label").cast("int"), "ratings", "posts", "avg_polarity", "agree")


def rated_word_polarity(spark: SparkSession, root: str, min_posts: int = MIN_POSTS) -> DataFrame:
    """Words of rated posts with the mean human score of the posts containing them."""
    firsts = first_deliveries(inputs.posts(spark, root))
    scores = kept_ratings(read_table(spark, root, "post_ratings"), firsts).groupBy("post_id").agg(
        F.avg("label").alias("score")
    )
    words = F.array_distinct(F.transform(lexicon_tokens("post_text"), lambda t: F.lower(t)))
    rated = firsts.join(scores, firsts["id"] == scores["post_id"]).select(F.explode(words).alias("word"), "score")
    lex_words = broadcast_if_small(
        read_table(spark, root, "lexicon").select(F.col("word").alias("_lex_word")).distinct()
    )
    return (
        rated.groupBy("word")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("avg_label"))
        .where(F.col("posts") >= min_posts)
        .join(lex_words, F.col("word") == F.col("_lex_word"), "left")
        .select("word", "posts", "avg_label", F.col("_lex_word").isNotNull().alias("in_lexicon"))
    )


def sentiment_classifier(spark: SparkSession, root: str, folds: int = FOLDS, model_path: str | None = None) -> DataFrame:
    """A label in (-1, 0, 1) and a confidence for every post id, learned from human ratings."""
    firsts = first_deliveries(inputs.posts(spark, root))
    lex = inputs.lexicon(spark, root)
    scored = with_intensity(inputs.score_posts(firsts, lex, key="id"), "post_text", lex, key="id")
    targets = majority_label(kept_ratings(read_table(spark, root, "post_ratings"), firsts))
    path = model_path or f"{run_dir(spark, 'sentiment_model')}/model"
    features = ["polarity", "subjectivity", "neg", "neu", "pos", "compound"]
    return train_and_predict(scored, targets, features, folds, path)


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

_RATED = f"""
{_r.FEED_POSTS},
firsts AS (SELECT id, arg_min(post_text, msg_seq) AS post_text FROM feed_posts WHERE id IS NOT NULL GROUP BY id),
kept AS (SELECT DISTINCT * FROM post_ratings WHERE label IS NOT NULL AND post_id IN (SELECT id FROM firsts))"""

POLARITY_VS_RATINGS_SQL = f"""
WITH {_RATED},
scoring_input AS (SELECT id AS k, {_r.CLEAN_POST} AS clean FROM firsts),
{_r.SCORES}
SELECT CAST(label AS INTEGER) AS label, count(*) AS ratings, count(DISTINCT post_id) AS posts,
       avg(polarity) AS avg_polarity, avg(CASE WHEN label = sign(polarity) THEN 1.0 ELSE 0.0 END) AS agree
FROM kept JOIN scores ON kept.post_id = scores.k
GROUP BY label
"""

RATED_WORD_POLARITY_SQL = f"""
WITH {_RATED},
scores AS (SELECT post_id, avg(label) AS score FROM kept GROUP BY post_id),
words AS (
  SELECT DISTINCT f.id, {_r.full_lower("unnest(regexp_extract_all(f.post_text, '[\\p{L}'']+'))")} AS word, s.score
  FROM firsts f JOIN scores s ON f.id = s.post_id
)
SELECT word, count(*) AS posts, avg(score) AS avg_label, word IN (SELECT word FROM lexicon) AS in_lexicon
FROM words GROUP BY word HAVING count(*) >= 20
"""
