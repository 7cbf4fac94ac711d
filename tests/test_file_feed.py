"""Message files to a country summary, by two streams that are stopped and started again."""

import json
import time

from postpulse.functions.lexicon import load_lexicon
from postpulse.plans.relay_jobs import relay_tagged_lines
from postpulse.plans.sentiment_jobs import line_country_sentiment_of
from postpulse.sources.tables import read_table
from postpulse.streaming import file_feed, sinks
from postpulse.streaming.jobs import DRAIN, StreamPaths, finish, start_line_country_sentiment
from postpulse.streaming.sources import text_line_stream
from tests.compare import assert_rows_match


def _write(folder, values, name):
    (folder / name).write_bytes("".join(f"{v}\n" for v in values).encode())


def test_each_stream_may_stop_and_go_on(spark, sf0001, tmp_path):
    values = [r.value for r in read_table(spark, sf0001, "feed_messages").select("value").collect()]
    feed, lexicon = tmp_path / "feed", load_lexicon(read_table(spark, sf0001, "lexicon"))
    feed.mkdir()
    relay, summary = (StreamPaths(str(tmp_path / n), str(tmp_path / f"{n}-checkpoint")) for n in ("lines", "summary"))

    def run_relay():
        finish(file_feed.start_relay(spark, str(feed), relay, trigger=DRAIN, max_files_per_trigger=1))

    def run_summary():
        finish(start_line_country_sentiment(spark, text_line_stream(spark, path=relay.out), lexicon, summary, trigger=DRAIN, show=False))

    for i in range(2):
        _write(feed, values[i::4], f"{i}.jsonl")
    run_relay()
    run_summary()
    _write(feed, values[2::4], "2.jsonl")
    run_relay()
    run_relay()
    _write(feed, values[3::4], "3.jsonl")
    run_relay()
    run_summary()
    run_summary()
    expected = relay_tagged_lines(spark, sf0001, out=str(tmp_path / "batch")).withColumnRenamed("line", "value")
    written = spark.read.option("lineSep", "\n").text(relay.out)
    assert sorted(r.value for r in written.collect()) == sorted(r.value for r in expected.collect())
    assert_rows_match(sinks.latest_batch(spark, summary.out).collect(), line_country_sentiment_of(expected, lexicon).collect())


def test_both_streams_run_until_they_are_stopped(spark, sf0001, tmp_path):
    # Posts made up for the test.
    post = lambda text, code: json.dumps({"text": text, "lang": "en", "place": {"country_code": code}})
    feed = tmp_path / "feed"
    feed.mkdir()
    _write(feed, [post("a good prince", "NL"), "junk", post("a good\nprince", "NL")], "0.jsonl")
    relay, summary = (StreamPaths(str(tmp_path / n), str(tmp_path / f"{n}-checkpoint")) for n in ("lines", "summary"))
    queries = file_feed.start_file_feed(spark, str(feed), load_lexicon(read_table(spark, sf0001, "lexicon")), relay, summary)

    def counts_become(expected):
        end = time.monotonic() + 90
        while time.monotonic() < end:
            assert all(q.isActive for q in queries), [q.exception() for q in queries]
            if sinks.completed(spark, summary.out):
                rows = sinks.latest_batch(spark, summary.out).collect()
                if {r.country: r.tweets_by_country for r in rows} == expected:
                    return True
            time.sleep(0.5)
        return False

    try:
        assert counts_become({"NL": 2})
        _write(feed, [post("prince!", "GB")], "1.jsonl")
        assert counts_become({"NL": 2, "GB": 1})
    finally:
        for query in queries:
            query.stop()
