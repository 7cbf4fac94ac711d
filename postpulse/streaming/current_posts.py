"""The posts as they stand now: a table that follows new deliveries and delete notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.plans import reference_sql as _r
from postpulse.sources.feed import POST, parse_feed
from postpulse.streaming import sinks
from postpulse.streaming.jobs import DRAIN, StreamPaths, finish, run_sink, start_with_disk_state, trigger_of
from postpulse.streaming.sources import feed_stream, table_glob

FIELDS = ("msg_seq", "user_id", "lang", "text")


def post_events(messages: DataFrame) -> DataFrame:
    """Deliveries and delete notices, by the ``id`` of the post they are about."""
    parsed = parse_feed(messages).withColumn("text", F.col("post_text"))
    delivery = F.struct("id", F.struct(*FIELDS).alias("post"), F.lit(False).alias("deleted"))
    notice = F.struct(F.col("deleted_id").alias("id"), F.lit(None).alias("post"), F.lit(True).alias("deleted"))
    events = F.array(
        F.when((F.col("status") == POST) & F.col("id").isNotNull(), delivery),
        F.when(F.col("deleted_id").isNotNull(), notice),
    )
    return parsed.select(F.inline(F.array_compact(events)))


def start_current_posts(
    spark: SparkSession,
    feed: str | DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the feed; ``current_posts`` reads the table from ``paths.out``.

    State holds each post's newest delivery and whether a notice named it, so messages may
    come in any order, and a batch reads nothing that earlier ones wrote.  A batch writes the
    posts that it changed, without the content of deleted ones.
    """
    newest = F.max_by("post", F.col("post.msg_seq"))
    state = post_events(feed_stream(spark, feed, max_files_per_trigger)).groupBy("id").agg(
        newest.alias("post"), F.bool_or("deleted").alias("deleted")
    )
    content = [F.when(~F.col("deleted"), F.col(f"post.{field}")).alias(field) for field in FIELDS]
    sink = sinks.versioned_sink(paths.out, keys=["id"])
    changes = state.select("id", *content, "deleted")
    return start_with_disk_state(spark, lambda: run_sink(changes, "update", paths, trigger_of(None, trigger), sink))


def current_posts(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``msg_seq``, ``user_id``, ``lang`` and ``text`` of every delivered post that no notice named."""
    return sinks.latest_per_key(spark, path, ["id"]).where("NOT deleted").select("id", *FIELDS)


def stream_current_posts(spark: SparkSession, root: str) -> DataFrame:
    """The table after the whole feed under ``root``."""
    paths = StreamPaths.fresh(spark, "stream_current_posts")
    finish(start_current_posts(spark, table_glob(root, "feed_messages"), paths, trigger=DRAIN))
    return current_posts(spark, paths.out)


#: The current posts in DuckDB SQL (used by the tests).
CURRENT_POSTS_SQL = f"""
WITH {_r.FEED_POSTS},
deleted AS (
  SELECT CAST(j->>'$.delete.status.id' AS BIGINT) AS id FROM feed_status WHERE j->>'$.delete.status.id' IS NOT NULL
)
SELECT id, max(msg_seq) AS msg_seq, arg_max(user_id, msg_seq) AS user_id,
       arg_max(struct_pack(v := lang), msg_seq).v AS lang, arg_max(post_text, msg_seq) AS text
FROM feed_posts WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM deleted)
GROUP BY id
"""
