"""Jobs that take user code: a Python scorer as a UDF, and SQL over a view of scored posts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.udf import POLARITY_TYPE, polarity_scorer, with_scorer
from postpulse.plans import inputs

POSTS_VIEW = "tweets"

#: How many posts are negative (-1), neutral (0) and positive (1), and from how many places.
MOODS_SQL = """
SELECT CAST(sign(sentiment.polarity) AS int) AS mood,
       count(*) AS posts,
       count(DISTINCT nullif(country, '??')) AS countries
FROM {view}
GROUP BY ALL
"""


def score_with_udf(
    spark: SparkSession,
    root: str,
    scorer: Callable[[str], tuple] | None = None,
    schema: T.StructType = POLARITY_TYPE,
) -> DataFrame:
    """Every post with ``sentiment`` from a Python scorer (default: the polarity rules in Python)."""
    fn = scorer or polarity_scorer(inputs.lexicon(spark, root).as_dict())
    posts = inputs.posts(spark, root).select("msg_seq", inputs.cleaned_post_text().alias("clean"))
    return with_scorer(posts, fn, schema, "clean").select("msg_seq", "sentiment")


def scored_post_view(df: DataFrame, lex) -> DataFrame:
    """Scored posts shaped for SQL: ``text``, ``country`` and ``sentiment{polarity, subjectivity}``."""
    scored = inputs.score_posts(df, lex)
    return scored.select(
        F.col("clean").alias("text"),
        "country",
        F.struct("polarity", "subjectivity").alias("sentiment"),
    )


def query_posts(view_df: DataFrame, sql: str, view: str = POSTS_VIEW) -> DataFrame:
    """Register ``view_df`` as ``view`` and run ``sql`` (``{view}`` is replaced by the view name)."""
    view_df.createOrReplaceTempView(view)
    return view_df.sparkSession.sql(sql.format(view=view))


def sql_over_posts(spark: SparkSession, root: str, sql: str = MOODS_SQL) -> DataFrame:
    """Run ``sql`` over a view of all scored posts; by default the number of posts by mood."""
    view = scored_post_view(inputs.posts(spark, root), inputs.lexicon(spark, root))
    return query_posts(view, sql)
