"""From message files to a country summary, by two streams that meet in text files.

The relay reads JSON Lines files, one message a line, and writes a tagged line
(``<text> p_<country>``) for each matching post.  The line job reads these files
and keeps the summary.  Each stream has its own checkpoint and may be stopped and
started again by itself: the relay's files list what was written to the end, and
the line job reads only that, once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.lexicon import Lexicon, load_lexicon
from postpulse.functions.text import tagged_line
from postpulse.operators.filters import keyword_filter, language_filter
from postpulse.plans.sentiment_jobs import SUMMARY
from postpulse.session import run_dir
from postpulse.sources.feed import feed_posts
from postpulse.streaming import sinks
from postpulse.streaming.jobs import DRAIN, StreamPaths, finish, start_line_country_sentiment, trigger_of
from postpulse.streaming.sources import text_line_stream


def start_relay(
    spark: SparkSession,
    feed: str | DataFrame,
    paths: StreamPaths,
    phrases: Sequence[str] = ("prince",),
    languages: Sequence[str] | None = ("en",),
    trigger: dict | None = None,
    max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Write tagged lines of matching posts to text files under ``paths.out``.

    ``feed`` is a folder of JSON Lines files, or a stream with the messages in ``value``.
    Messages that are not posts are skipped.
    """
    if isinstance(feed, str):
        feed = text_line_stream(spark, path=feed, maxFilesPerTrigger=max_files_per_trigger)
    kept = language_filter(keyword_filter(feed_posts(feed), phrases), languages)
    writer = kept.select(tagged_line("post_text", "country").alias("line")).writeStream.format("text")
    return (
        writer.option("lineSep", "\n")
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**trigger_of(None, trigger))
        .start(paths.out)
    )


def start_file_feed(
    spark: SparkSession,
    feed: str | DataFrame,
    lexicon: Lexicon,
    relay: StreamPaths,
    summary: StreamPaths,
    phrases: Sequence[str] = ("prince",),
    languages: Sequence[str] | None = ("en",),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Run both streams until they are stopped; the summary is written and printed every five seconds."""
    first = start_relay(spark, feed, relay, phrases, languages)
    return first, start_line_country_sentiment(spark, text_line_stream(spark, path=relay.out), lexicon, summary)


def file_feed_country_sentiment(
    spark: SparkSession,
    feed: str,
    lexicon: DataFrame,
    phrases: Sequence[str] = ("prince",),
    languages: Sequence[str] | None = ("en",),
) -> DataFrame:
    """The country summary of all message files in the folder ``feed``."""
    base = run_dir(spark, "file_feed")
    relay, summary = (StreamPaths(f"{base}/{name}", f"{base}/{name}-checkpoint") for name in ("lines", "summary"))
    finish(start_relay(spark, feed, relay, phrases, languages, trigger=DRAIN))
    lines = text_line_stream(spark, path=relay.out)
    finish(start_line_country_sentiment(spark, lines, load_lexicon(lexicon), summary, trigger=DRAIN, show=False))
    return sinks.latest_batch(spark, summary.out).select("country", *SUMMARY)
