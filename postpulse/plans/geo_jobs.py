"""Geography jobs: the country dimension, geo reports, map markers and saved summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators import geo
from postpulse.plans import inputs
from postpulse.plans import reference_sql as _r
from postpulse.plans.sentiment_jobs import COUNTRY_SENTIMENT_SQL
from postpulse.plans.sentiment_jobs import SUMMARY, country_sentiment
from postpulse.session import run_dir
from postpulse.sources.snapshots import parse_summary_lines, read_summary_csv, write_summary_csv
from postpulse.sources.tables import read_table

MAX_SUMMARY_ROWS = 100_000


def dimension(spark: SparkSession, root: str) -> DataFrame:
    return geo.country_dimension(read_table(spark, root, "countries"))


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per alpha-2 code, the first in file order winning."""
    return dimension(spark, root)


def country_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Code, latitude and longitude of every dimension row."""
    return geo.country_coordinates(read_table(spark, root, "countries"))


def post_geography(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its country's name, alpha-3 code and coordinates."""
    posts = inputs.posts(spark, root).select("msg_seq", "country")
    return geo.with_geography(posts, dimension(spark, root)).select(
        "msg_seq", "country", "country_name", "alpha3", "latitude", "longitude"
    )


def geo_sentiment_report(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("prince",), languages: Sequence[str] | None = ("en",)
) -> DataFrame:
    """The flagship country summary with map geography."""
    summary = country_sentiment(spark, root, phrases, languages)
    return geo.with_geography(summary, dimension(spark, root)).select("country", *SUMMARY, "country_name", "alpha3", "latitude", "longitude")


def map_markers(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("prince",), languages: Sequence[str] | None = ("en",)
) -> DataFrame:
    """Per-country marker data for a map of the flagship summary."""
    return geo.map_markers(geo_sentiment_report(spark, root, phrases, languages))


def read_summary_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every saved summary file stored as CSV lines."""
    return parse_summary_lines(read_table(spark, root, "summary_snapshots"))


def snapshot_geo_report(spark: SparkSession, root: str) -> DataFrame:
    """Every saved summary row with map geography."""
    return geo.with_geography(read_summary_snapshot(spark, root), dimension(spark, root)).select(
        "snapshot", "country", *SUMMARY, "country_name", "alpha3", "latitude", "longitude"
    )


def indexed_summary(summary: DataFrame) -> DataFrame:
    """Number a country summary 0..n-1 by country (a summary holds one row per country)."""
    return summary.withColumn("idx", (F.row_number().over(Window.orderBy("country")) - 1).cast("int"))


def summary_csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Save the flagship summary as one CSV file with an index column and return it read back."""
    path = out or run_dir(spark, "summary_csv")
    summary = country_sentiment(spark, root)
    if summary.limit(MAX_SUMMARY_ROWS + 1).count() > MAX_SUMMARY_ROWS:
        raise ValueError("summary too large for a single CSV file")
    write_summary_csv(indexed_summary(summary), path)
    idx = spark.read.option("header", "true").csv(path).select(
        F.col("country"), F.col("_c0").cast("int").alias("idx")
    )
    back = read_summary_csv(spark, path).drop("snapshot")
    return back.join(idx, "country").select("idx", "country", *SUMMARY)


# Reference statements of the jobs above, in DuckDB SQL (used by the tests).

COUNTRY_DIMENSION_SQL = f"""
WITH {_r.DIMENSION}
SELECT alpha2, row_no, country_name, alpha3, numeric_code, latitude, longitude FROM dim
"""

COUNTRY_COORDINATES_SQL = "SELECT row_no, alpha2, latitude, longitude FROM countries"

POST_GEOGRAPHY_SQL = f"""
WITH {_r.FEED_POSTS}, {_r.DIMENSION}
SELECT x.msg_seq, x.country, {_r.GEO_SELECT}
FROM feed_posts x LEFT JOIN dim ON x.country = dim.alpha2
"""

GEO_SENTIMENT_REPORT_SQL = f"""
WITH {_r.DIMENSION}, x AS ({COUNTRY_SENTIMENT_SQL})
SELECT x.*, {_r.GEO_SELECT}
FROM x LEFT JOIN dim ON x.country = dim.alpha2
"""

MAP_MARKERS_SQL = f"""
SELECT country, alpha3 AS location, country_name AS name, least(greatest(avg_polarity, -1.0), 1.0) AS colour,
       avg_subjectivity AS size, tweets_by_country AS label, latitude, longitude
FROM ({GEO_SENTIMENT_REPORT_SQL})
"""

LINE_GEO_REPORT_SQL = f"""
WITH {_r.DIMENSION}, x AS ({_r.LINE_SUMMARY})
SELECT x.*, {_r.GEO_SELECT}
FROM x LEFT JOIN dim ON x.country = dim.alpha2
"""
