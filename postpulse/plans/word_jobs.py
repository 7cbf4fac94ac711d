"""Word-count jobs over tagged lines (split on single spaces, case-sensitive)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timeparse import second_start, utc_instant
from postpulse.operators.counting import count_by, desc_then_asc, global_rank, top_k_per_group, word_uses
from postpulse.plans import inputs

PREVIEW_WORDS = 10


def word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return count_by(word_uses(inputs.lines(spark, root)), ["word"])


def words_by_frequency(spark: SparkSession, root: str) -> DataFrame:
    """All word counts with a unique rank: count descending, then word."""
    counts = count_by(word_uses(inputs.lines(spark, root)), ["word"])
    return global_rank(counts, desc_then_asc("count", "word")).select("rank", "word", "count")


def windowed_word_counts(lines_df: DataFrame) -> DataFrame:
    """Word counts per one-second window of arrival time."""
    stamped = lines_df.withColumn("window_start", second_start(utc_instant("received_at")))
    return count_by(word_uses(stamped, keep=["window_start"]), ["window_start", "word"])


def batch_preview(spark: SparkSession, root: str, n: int = PREVIEW_WORDS) -> DataFrame:
    """Per one-second window, its first ``n`` words in code-point order with their counts."""
    counts = windowed_word_counts(inputs.lines(spark, root))
    return top_k_per_group(counts, ["window_start"], n, [F.col("word").asc()]).select(
        "window_start", "rank", "word", "count"
    )


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM feed_lines) GROUP BY word
"""

WORDS_BY_FREQUENCY_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM ({WORD_COUNTS_SQL})
"""

BATCH_PREVIEW_SQL = """
WITH c AS (
  SELECT window_start, word, count(*) AS count
  FROM (SELECT date_trunc('second', received_at) AS window_start, unnest(string_split(value, ' ')) AS word FROM feed_lines)
  GROUP BY 1, 2
)
SELECT window_start, rank, word, count FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY word) AS INTEGER) AS rank, word, count FROM c
) WHERE rank <= 10
"""

WINDOWED_WORD_COUNTS_SQL = """
SELECT date_trunc('second', received_at) AS window_start, word, count(*) AS count
FROM (SELECT received_at, unnest(string_split(value, ' ')) AS word FROM feed_lines)
GROUP BY 1, 2
"""
