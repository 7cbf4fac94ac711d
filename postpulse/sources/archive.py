"""The post archive: whole posts stored as Parquet, partitioned by database and keyword.

Each delivered post is appended to its subscription's collection, with no
de-duplication, keeping the raw JSON beside the parsed columns so unknown
fields survive.  Reading one collection filters on the partition columns, so
Spark lists and reads only that collection's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.joins import broadcast_if_small
from postpulse.sources.feed import UNPARSABLE, parse_feed

ARCHIVE_COLUMNS = [
    "db",
    "keyword",
    "msg_seq",
    "id",
    "created_at",
    "lang",
    "user_id",
    "text",
    "full_text",
    "country_code",
    "hashtags",
    "raw",
]


def archive_records(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Rows to store: messages with a JSON object and non-null ``text``, one per matching subscription.

    The delivering ``track`` is matched exactly to ``subscriptions.keyword``.
    """
    subs = broadcast_if_small(subscriptions.select("db", F.col("keyword").alias("_sub_keyword")))
    stored = parse_feed(messages).where((F.col("status") != UNPARSABLE) & F.col("text").isNotNull())
    return stored.join(subs, F.col("track") == F.col("_sub_keyword")).select(
        "db",
        F.col("_sub_keyword").alias("keyword"),
        "msg_seq",
        "id",
        "created_at",
        "lang",
        "user_id",
        "text",
        "full_text",
        "country_code",
        "hashtags",
        F.col("value").alias("raw"),
    )


def write_archive(records: DataFrame, root: str) -> None:
    """Append records to the archive at ``root``, partitioned by ``db`` and ``keyword``.

    Records are first brought together by collection, so that a task does not write a small
    file for each; Spark splits what is large.
    """
    records.hint("rebalance", "db", "keyword").write.mode("append").partitionBy("db", "keyword").parquet(root)


def read_archive(spark: SparkSession, root: str, records: DataFrame) -> DataFrame:
    """What was written of ``records``: with their schema, so that it may be nothing, and keywords stay text."""
    return spark.read.schema(records.schema).parquet(root)


def scan_collection(spark: SparkSession, root: str, db: str, keyword: str) -> DataFrame:
    """Every document of one collection; only that partition is read."""
    return spark.read.parquet(root).where((F.col("db") == db) & (F.col("keyword") == keyword))


def catalog(archive: DataFrame) -> DataFrame:
    """Per database: collections, documents and stored bytes of raw JSON."""
    return archive.groupBy("db").agg(
        F.count_distinct("keyword").alias("collections"),
        F.count(F.lit(1)).alias("posts"),
        F.sum(F.octet_length("raw")).cast("bigint").alias("raw_bytes"),
    )
