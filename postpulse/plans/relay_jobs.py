"""Relay jobs: turn matching feed posts into text lines for downstream line jobs.

Lines are written as UTF-8 text files, one post per line; line feeds inside a
post are flattened to spaces so a post never spans two lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import flatten_newlines, tagged_line
from postpulse.operators.filters import keyword_filter, language_filter
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r
from postpulse.session import run_dir


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text files, one row per line."""
    lines.select("line").write.mode("errorifexists").option("lineSep", "\n").text(path)


def relay_tagged_lines(
    spark: SparkSession,
    root: str,
    phrases: Sequence[str] = ("prince",),
    languages: Sequence[str] | None = ("en",),
    out: str | None = None,
) -> DataFrame:
    """Matching posts as ``<text> p_<country>`` lines, written to text files; returns ``msg_seq, line``."""
    kept = language_filter(keyword_filter(inputs.posts(spark, root), phrases), languages)
    lines = kept.select("msg_seq", tagged_line(F.col("post_text"), F.col("country")).alias("line"))
    write_lines(lines, out or run_dir(spark, "tagged_lines"))
    return lines


def relay_short_text(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("corona",), out: str | None = None
) -> DataFrame:
    """The short text of posts matching ``phrases`` (any language), one per line; returns ``msg_seq, line``."""
    kept = keyword_filter(inputs.posts(spark, root), phrases).where(F.col("text").isNotNull())
    lines = kept.select("msg_seq", flatten_newlines(F.col("text")).alias("line"))
    write_lines(lines, out or run_dir(spark, "short_text_lines"))
    return lines


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

RELAY_TAGGED_LINES_SQL = f"""
WITH {_r.FEED_POSTS}
SELECT msg_seq, replace(post_text, chr(10), ' ') || ' p_' || country AS line
FROM feed_posts WHERE list_contains({_r.MATCH_TOKENS}, 'prince') AND lang IN ('en')
"""

RELAY_SHORT_TEXT_SQL = f"""
WITH {_r.FEED_POSTS}
SELECT msg_seq, replace(text, chr(10), ' ') AS line
FROM feed_posts WHERE list_contains({_r.MATCH_TOKENS}, 'corona') AND text IS NOT NULL
"""
