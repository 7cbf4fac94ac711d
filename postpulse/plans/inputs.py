"""Shared inputs of the jobs: feed posts, lines, the lexicon and scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.lexicon import Lexicon, lexicon_for_scoring, load_lexicon
from postpulse.functions.sentiment import with_polarity
from postpulse.functions.text import clean_text, flatten_newlines
from postpulse.operators.parallelism import spread
from postpulse.sources.feed import feed_posts, parse_feed
from postpulse.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "feed_messages"))


def parsed_feed(spark: SparkSession, root: str) -> DataFrame:
    return parse_feed(feed(spark, root))


def posts(spark: SparkSession, root: str) -> DataFrame:
    return feed_posts(feed(spark, root))


def lines(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "feed_lines"))


def lexicon(spark: SparkSession, root: str) -> Lexicon | DataFrame:
    """The lexicon, inlined when small enough (checked), else the table for the join form."""
    return lexicon_for_scoring(read_table(spark, root, "lexicon"))


def inline_lexicon(spark: SparkSession, root: str) -> Lexicon:
    """The lexicon collected for inlining (required by streams); fails when it is too large."""
    return load_lexicon(read_table(spark, root, "lexicon"))


def cleaned_post_text(text: str = "post_text"):
    """Post text with line feeds flattened, then cleaned: what the polarity scorer reads."""
    return clean_text(flatten_newlines(F.col(text)))


def score_posts(posts_df: DataFrame, lex: Lexicon | DataFrame, text: str = "post_text", key: str = "msg_seq") -> DataFrame:
    """Add ``clean`` text and its ``polarity`` and ``subjectivity`` (``key`` identifies a post)."""
    return with_polarity(posts_df.withColumn("clean", cleaned_post_text(text)), "clean", lex, key=key)
