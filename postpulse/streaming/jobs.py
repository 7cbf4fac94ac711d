"""Streaming jobs.

Each job has a ``start_*`` function that starts the continuous query (source
path, output folder, checkpoint folder and trigger are arguments) and a
``(spark, root)`` runner that streams the tables under ``root`` to the end,
stops, and returns the final result read from the sink.  The source may also be
any streaming DataFrame with the columns that the job reads, such as lines from
a socket.  Without a trigger, a query runs until it is stopped.  Restarting a
``start_*`` function with the same checkpoint resumes where it stopped; the
sinks replace a retried batch instead of writing it twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.lexicon import Lexicon
from postpulse.functions.timeparse import hour_start, utc_instant
from postpulse.operators import geo
from postpulse.operators.counting import count_by, tag_uses, word_uses
from postpulse.plans import inputs
from postpulse.plans.sentiment_jobs import SUMMARY, country_sentiment_of, line_country_sentiment_of
from postpulse.session import run_dir
from postpulse.sources import archive
from postpulse.sources.feed import NO_TEXT, POST, UNPARSABLE, feed_posts, parse_feed
from postpulse.sources.tables import read_table
from postpulse.streaming import sinks
from postpulse.streaming.sources import feed_stream, line_stream, table_glob

SUMMARY_TRIGGER = "5 seconds"
DASHBOARD_TRIGGER = "40 seconds"
#: Size of a sketch of distinct tags as a power of two; 14 keeps estimates within 2% or so.
SKETCH_BITS = 14
DRAIN = {"availableNow": True}
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its checkpoint."""

    out: str
    checkpoint: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        base = run_dir(spark, name)
        return StreamPaths(f"{base}/out", f"{base}/checkpoint")


def trigger_of(every: str | None, override: dict | None) -> dict:
    """The trigger asked for, else one ``every`` so often, else a micro-batch as soon as there is data."""
    return override or {"processingTime": every or "0 seconds"}


def finish(query: StreamingQuery, expected_rows: int | None = None) -> None:
    """Process everything available, then stop; re-raise a failure of the query.

    With ``expected_rows`` (the rows a finite source holds) the query stops as
    soon as its progress reports have covered them, instead of waiting for a
    further trigger to find no new data.
    """
    if query.isActive and not expected_rows:
        query.processAllAvailable()
    elif query.isActive:
        seen: dict[int, int] = {}
        while query.isActive and sum(seen.values()) < expected_rows:
            for p in query.recentProgress:
                seen[p["batchId"]] = p["numInputRows"]
            time.sleep(0.05)
    query.stop()
    err = query.exception()
    if err is not None:
        raise err


def _rows_in(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def run_sink(df: DataFrame, mode: str, paths: StreamPaths, trigger: dict, sink, name: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", paths.checkpoint).trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(sink).start()


# Flagship summary of the feed --------------------------------------------------------------


def start_country_sentiment(
    spark: SparkSession,
    feed: str | DataFrame,
    lexicon: Lexicon,
    paths: StreamPaths,
    phrases: Sequence[str] = ("prince",),
    languages: Sequence[str] | None = ("en",),
    trigger: dict | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Country sentiment since start-up, re-emitted whole every 5 seconds (complete mode)."""
    posts = feed_posts(feed_stream(spark, feed, partitions=partitions))
    summary = country_sentiment_of(posts, lexicon, phrases, languages)
    return run_sink(summary, "complete", paths, trigger_of(SUMMARY_TRIGGER, trigger), sinks.versioned_sink(paths.out))


def stream_country_sentiment(
    spark: SparkSession, root: str, phrases: Sequence[str] = ("prince",), languages: Sequence[str] | None = ("en",)
) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_country_sentiment")
    source = table_glob(root, "feed_messages")
    query = start_country_sentiment(
        spark, source, inputs.inline_lexicon(spark, root), paths, phrases, languages,
        partitions=spark.sparkContext.defaultParallelism,
    )
    finish(query, expected_rows=_rows_in(spark, source))
    return sinks.latest_batch(spark, paths.out).select("country", *SUMMARY)


# Line summary, printed, and the live dashboard ---------------------------------------------


def start_line_country_sentiment(
    spark: SparkSession,
    lines: str | DataFrame,
    lexicon: Lexicon,
    paths: StreamPaths,
    trigger: dict | None = None,
    show: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """The line summary in complete mode every 5 seconds, printing each trigger's whole result."""
    summary = line_country_sentiment_of(line_stream(spark, lines, partitions=partitions), lexicon)
    sink = sinks.versioned_sink(paths.out, show=show)
    return run_sink(summary, "complete", paths, trigger_of(SUMMARY_TRIGGER, trigger), sink)


def stream_line_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_line_country_sentiment")
    source = table_glob(root, "feed_lines")
    query = start_line_country_sentiment(
        spark, source, inputs.inline_lexicon(spark, root), paths, partitions=spark.sparkContext.defaultParallelism
    )
    finish(query, expected_rows=_rows_in(spark, source))
    return sinks.latest_batch(spark, paths.out).select("country", *SUMMARY)


class LiveGeoDashboard:
    """Keeps the streamed line summary as a named in-memory table and serves it with geography.

    The summary holds one row per country, so it fits on the driver; each
    refresh copies the table once, which gives a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, lines: str | DataFrame, lexicon: Lexicon, dimension: DataFrame,
                 name: str = "alltweets", trigger: dict | None = None, checkpoint: str | None = None,
                 max_files_per_trigger: int | None = None):
        self.spark, self.name, self.dimension = spark, name, dimension
        summary = line_country_sentiment_of(line_stream(spark, lines, max_files_per_trigger), lexicon)
        self.query = (
            summary.writeStream.format("memory")
            .queryName(name)
            .outputMode("complete")
            .option("checkpointLocation", checkpoint or run_dir(spark, "dashboard_checkpoint"))
            .trigger(**trigger_of(DASHBOARD_TRIGGER, trigger))
            .start()
        )

    def refresh(self) -> DataFrame:
        table = self.spark.table(self.name)
        snapshot = self.spark.createDataFrame(table.collect(), table.schema)
        return geo.with_geography(snapshot, self.dimension).select(
            "country", *SUMMARY, "country_name", "alpha3", "latitude", "longitude"
        )

    def await_batches(self, n: int = 1) -> None:
        """Block until ``n`` micro-batches have completed."""
        while len(self.query.recentProgress) < n:
            if not self.query.isActive:
                raise self.query.exception() or RuntimeError("dashboard stream stopped")
            time.sleep(0.2)

    def stop(self) -> None:
        self.query.stop()
        err = self.query.exception()
        if err is not None:
            raise err


def live_geo_dashboard(spark: SparkSession, root: str) -> DataFrame:
    dim = geo.country_dimension(read_table(spark, root, "countries"))
    # The first micro-batch takes every file already present, so one batch covers the table.
    board = LiveGeoDashboard(spark, table_glob(root, "feed_lines"), inputs.inline_lexicon(spark, root), dim,
                             name=f"alltweets_{uuid.uuid4().hex[:8]}")
    board.await_batches(1)
    view = board.refresh()
    board.stop()
    return view


# Word and hashtag counts -------------------------------------------------------------------


def start_running_word_count(spark: SparkSession, lines: str | DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Word counts since start-up, emitting changed words each trigger (update mode)."""
    counts = count_by(word_uses(line_stream(spark, lines)), ["word"])
    return run_sink(counts, "update", paths, trigger_of(None, trigger), sinks.versioned_sink(paths.out, keys=["word"]))


def stream_running_word_count(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_running_word_count")
    finish(start_running_word_count(spark, table_glob(root, "feed_lines"), paths, trigger=DRAIN))
    return sinks.latest_per_key(spark, paths.out, ["word"])


def start_batch_word_count(
    spark: SparkSession,
    lines: str | DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Word counts per one-second window of arrival time.

    Each micro-batch writes the counts of its own lines, so the stream keeps no state and a
    line counts however late its file comes.  ``windowed_word_counts`` adds them up.
    """

    def count(lines: DataFrame) -> DataFrame:
        second = F.date_trunc("second", utc_instant("received_at")).alias("window_start")
        return count_by(word_uses(lines.select("value", second), keep=["window_start"]), ["window_start", "word"])

    sink = sinks.versioned_sink(paths.out, of_batch=count)
    return run_sink(line_stream(spark, lines, max_files_per_trigger), "append", paths, trigger_of(None, trigger), sink)


def windowed_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """The word counts of each window over all micro-batches."""
    return sinks.all_batches(spark, path).groupBy("window_start", "word").agg(F.sum("count").alias("count"))


def stream_batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_batch_word_count")
    finish(start_batch_word_count(spark, table_glob(root, "feed_lines"), paths, trigger=DRAIN))
    return windowed_word_counts(spark, paths.out)


def start_hashtag_counts(spark: SparkSession, feed: str | DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Running hashtag uses over the feed (update mode)."""
    counts = count_by(tag_uses(feed_posts(feed_stream(spark, feed))), ["tag"])
    return run_sink(counts, "update", paths, trigger_of(None, trigger), sinks.versioned_sink(paths.out, keys=["tag"]))


def stream_hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_hashtag_counts")
    finish(start_hashtag_counts(spark, table_glob(root, "feed_messages"), paths, trigger=DRAIN))
    return sinks.latest_per_key(spark, paths.out, ["tag"])


def start_distinct_hashtags_hourly(
    spark: SparkSession,
    feed: str | DataFrame,
    paths: StreamPaths,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """HyperLogLog sketches of the tags of each arrival hour.

    Each micro-batch writes a sketch of fixed size for each hour it has posts of, and
    ``distinct_hashtags_hourly`` merges them: no state, and no post comes too late.
    """

    def sketch(messages: DataFrame) -> DataFrame:
        hour = hour_start(utc_instant("received_at")).alias("window_start")
        tags = tag_uses(feed_posts(messages).select("hashtags", hour), keep=["window_start"])
        return tags.groupBy("window_start").agg(F.hll_sketch_agg("tag", SKETCH_BITS).alias("tags"))

    sink = sinks.versioned_sink(paths.out, of_batch=sketch)
    return run_sink(feed_stream(spark, feed, max_files_per_trigger), "append", paths, trigger_of(None, trigger), sink)


def distinct_hashtags_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Estimated number of distinct tags of each hour over all micro-batches."""
    merged = sinks.all_batches(spark, path).groupBy("window_start").agg(F.hll_union_agg("tags").alias("tags"))
    return merged.select("window_start", F.hll_sketch_estimate("tags").cast("double").alias("distinct_tags"))


def approx_distinct_hashtags_hourly(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "approx_distinct_hashtags_hourly")
    finish(start_distinct_hashtags_hourly(spark, table_glob(root, "feed_messages"), paths, trigger=DRAIN))
    return distinct_hashtags_hourly(spark, paths.out)


def start_windowed_country_sentiment(
    spark: SparkSession, feed: str | DataFrame, lexicon: Lexicon, paths: StreamPaths, trigger: dict | None = None
):
    """Posts and mean polarity per post-time hour and country; late posts still count in their hour."""
    posts = feed_posts(feed_stream(spark, feed)).where(F.col("created_at").isNotNull())
    scored = inputs.score_posts(posts, lexicon)
    agg = (
        scored.groupBy(F.window("created_at", "1 hour").alias("_w"), "country")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("polarity").alias("avg_polarity"))
        .select(F.col("_w.start").alias("window_start"), "country", "posts", "avg_polarity")
    )
    sink = sinks.versioned_sink(paths.out, keys=["window_start", "country"])
    return run_sink(agg, "update", paths, trigger_of(None, trigger), sink)


def windowed_country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "windowed_country_sentiment")
    finish(start_windowed_country_sentiment(spark, table_glob(root, "feed_messages"), inputs.inline_lexicon(spark, root), paths, trigger=DRAIN))
    return sinks.latest_per_key(spark, paths.out, ["window_start", "country"])


# Echo, de-duplication, landing and archiving -----------------------------------------------


def start_echo_lines(spark: SparkSession, lines: str | DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Stateless echo of arriving lines, printing each micro-batch."""
    echoed = line_stream(spark, lines).select("line_seq", "value")
    return run_sink(echoed, "append", paths, trigger_of(None, trigger), sinks.versioned_sink(paths.out, show=True))


def stream_echo_lines(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_echo_lines")
    finish(start_echo_lines(spark, table_glob(root, "feed_lines"), paths, trigger=DRAIN))
    return sinks.all_batches(spark, paths.out)


def start_with_disk_state(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query that keeps a row of state for each post on the executors' disks instead of in memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def start_dedup_posts(
    spark: SparkSession, feed: str | DataFrame, paths: StreamPaths, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Each post id once, from its delivery with the smallest ``msg_seq``, in whatever order the feed is read.

    State holds each id's first delivery so far; a batch writes the ids for which it changed.
    """
    posts = feed_posts(feed_stream(spark, feed, max_files_per_trigger)).where(F.col("id").isNotNull())
    first = F.min_by(F.struct("msg_seq", "track", "received_at"), F.col("msg_seq"))
    firsts = posts.groupBy("id").agg(first.alias("_f")).select(
        "id", "_f.msg_seq", "_f.track", utc_instant("_f.received_at").alias("received_at")
    )
    sink = sinks.versioned_sink(paths.out, keys=["id"])
    return start_with_disk_state(spark, lambda: run_sink(firsts, "update", paths, trigger_of(None, trigger), sink))


def stream_dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_dedup_posts")
    finish(start_dedup_posts(spark, table_glob(root, "feed_messages"), paths, trigger=DRAIN))
    return sinks.latest_per_key(spark, paths.out, ["id"])


def _landing_sink(posts_path: str, quarantine_path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        # Parsed messages are many times larger than the files they come from, so they are parsed for each table.
        parsed = parse_feed(batch)
        posts = parsed.where(F.col("status") == POST).select(
            "msg_seq", "id", "created_at", "user_id", "lang", "text", "full_text", "country_code", "hashtags"
        )
        bad = parsed.where(F.col("status").isin(UNPARSABLE, NO_TEXT)).select(
            "msg_seq", F.col("status").alias("reason"), "value"
        )
        sinks.write_version(posts, posts_path, batch_id)
        sinks.write_version(bad, quarantine_path, batch_id)

    return sink


def start_post_landing(spark: SparkSession, feed: str | DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Land the feed into a typed post table (``out/posts``) and a quarantine (``out/quarantine``)."""
    sink = _landing_sink(f"{paths.out}/posts", f"{paths.out}/quarantine")
    return run_sink(feed_stream(spark, feed), "append", paths, trigger_of(None, trigger), sink)


def stream_post_landing(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_post_landing")
    finish(start_post_landing(spark, table_glob(root, "feed_messages"), paths, trigger=DRAIN))
    return sinks.all_batches(spark, f"{paths.out}/posts")


def start_archive_ingest(
    spark: SparkSession, feed: str | DataFrame, subscriptions: DataFrame, paths: StreamPaths, trigger: dict | None = None
):
    """Append posts to the archive as they arrive; the file sink's log makes output exactly-once."""
    records = archive.archive_records(feed_stream(spark, feed), subscriptions)
    return (
        records.writeStream.format("parquet")
        .partitionBy("db", "keyword")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger_of(None, trigger))
        .start(paths.out)
    )


def stream_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    paths = StreamPaths.fresh(spark, "stream_archive_ingest")
    feed, subscriptions = table_glob(root, "feed_messages"), read_table(spark, root, "subscriptions")
    finish(start_archive_ingest(spark, feed, subscriptions, paths, trigger=DRAIN))
    records = archive.archive_records(feed_stream(spark, feed), subscriptions)
    return archive.read_archive(spark, paths.out, records).select("db", "keyword", "msg_seq", "id", "raw")
