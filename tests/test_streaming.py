"""Streams replayed from files, stopped half way and restarted, equal the batch jobs."""

import os

import pyarrow.parquet as pq
import pytest

from postpulse.plans import hashtag_jobs, inputs, sentiment_jobs, word_jobs
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs, sinks
from tests.compare import assert_matches_sql, assert_rows_match

DRAIN = {"availableNow": True}


def _split(src: str, dest: str, parts: int = 4) -> list[str]:
    """Write ``src`` as ``parts`` ordered files with increasing modification times."""
    table = pq.read_table(src)
    os.makedirs(dest)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture()
def replay(tmp_path, sf0001):
    """Two folders fed in two halves: call ``more()`` to add the second half."""
    staged = {}
    for name in ("feed_messages", "feed_lines"):
        files = _split(f"{sf0001}/{name}.parquet", str(tmp_path / f"all_{name}"))
        live = tmp_path / name
        live.mkdir()
        for f in files[:2]:
            os.link(f, live / os.path.basename(f))
        staged[name] = (str(live), files[2:])

    def more():
        for live, rest in staged.values():
            for f in rest:
                target = os.path.join(live, os.path.basename(f))
                if not os.path.exists(target):
                    os.link(f, target)

    return staged["feed_messages"][0], staged["feed_lines"][0], more


def _twice(start, more):
    jobs.finish(start())
    more()
    jobs.finish(start())


def test_country_sentiment_survives_restart(spark, sf0001, replay, tmp_path):
    feed, _, more = replay
    lex = inputs.lexicon(spark, sf0001)
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _twice(lambda: jobs.start_country_sentiment(spark, feed, lex, paths, trigger=DRAIN), more)
    assert_rows_match(sinks.latest_batch(spark, paths.out).collect(), sentiment_jobs.country_sentiment(spark, sf0001).collect())


def test_line_summary_survives_restart(spark, sf0001, replay, tmp_path):
    _, lines, more = replay
    lex = inputs.lexicon(spark, sf0001)
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _twice(lambda: jobs.start_line_country_sentiment(spark, lines, lex, paths, trigger=DRAIN, show=False), more)
    assert_rows_match(sinks.latest_batch(spark, paths.out).collect(), sentiment_jobs.line_country_sentiment(spark, sf0001).collect())


def test_word_counts_survive_restart(spark, sf0001, replay, tmp_path):
    _, lines, more = replay
    run = jobs.StreamPaths(str(tmp_path / "run"), str(tmp_path / "ck1"))
    win = jobs.StreamPaths(str(tmp_path / "win"), str(tmp_path / "ck2"))
    _twice(lambda: jobs.start_running_word_count(spark, lines, run, trigger=DRAIN), more)
    assert_rows_match(sinks.latest_per_key(spark, run.out, ["word"]).collect(), word_jobs.word_counts(spark, sf0001).collect())
    _twice(lambda: jobs.start_batch_word_count(spark, lines, win, trigger=DRAIN), more)
    batch = word_jobs.windowed_word_counts(inputs.lines(spark, sf0001))
    assert_rows_match(sinks.latest_per_key(spark, win.out, ["window_start", "word"]).collect(), batch.collect())


def test_hashtag_counts_survive_restart(spark, sf0001, replay, tmp_path):
    feed, _, more = replay
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _twice(lambda: jobs.start_hashtag_counts(spark, feed, paths, trigger=DRAIN), more)
    assert_rows_match(sinks.latest_per_key(spark, paths.out, ["tag"]).collect(), hashtag_jobs.hashtag_counts(spark, sf0001).collect())


def test_dedup_keeps_first_arrival_once(spark, sf0001, replay, tmp_path):
    feed, _, more = replay
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    _twice(lambda: jobs.start_dedup_posts(spark, feed, paths, trigger=DRAIN), more)
    got = sinks.latest_per_key(spark, paths.out, ["id"]).select("id", "msg_seq").collect()
    posts = inputs.posts(spark, sf0001).where("id is not null")
    want = posts.groupBy("id").agg({"msg_seq": "min"}).collect()
    assert_rows_match(got, want)


def test_retried_batch_is_replaced_not_duplicated(spark, tmp_path):
    sink = sinks.versioned_sink(str(tmp_path / "out"))
    df = spark.createDataFrame([("a", 1)], "word string, count bigint")
    sink(df, 0)
    sink(df, 0)
    assert sinks.all_batches(spark, str(tmp_path / "out")).count() == 1


def test_text_line_source_keeps_carriage_returns(spark, tmp_path):
    from postpulse.streaming.sources import text_line_stream

    src = tmp_path / "lines"
    src.mkdir()
    # Made-up relay lines for the test.
    (src / "a.txt").write_bytes("good show p_NL\r\nbad day p_??\n\nRT @x: hi p_GB\n".encode("utf-8"))
    lines = text_line_stream(spark, path=str(src))
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    query = lines.writeStream.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).foreachBatch(
        sinks.versioned_sink(paths.out)
    ).start()
    jobs.finish(query)
    got = sorted(r.value for r in sinks.all_batches(spark, paths.out).collect())
    assert got == sorted(["good show p_NL\r", "bad day p_??", "", "RT @x: hi p_GB"])


def test_console_sink_runs_to_the_end(spark, replay, tmp_path):
    _, lines, _ = replay
    from postpulse.streaming.sources import line_stream

    query = sinks.start_console(line_stream(spark, lines).select("line_seq"), trigger=DRAIN, rows=2,
                                checkpoint=str(tmp_path / "ck"))
    query.awaitTermination()
    assert query.exception() is None


def _newest_first(spark, root, name, folder, parts=6):
    """``name`` as ``parts`` files that arrive in the opposite order of ``received_at``."""
    files = _split(f"{root}/{name}.parquet", str(folder), parts)
    for age, path in enumerate(files):
        os.utime(path, (2_000_000_000 - age, 2_000_000_000 - age))
    return str(folder)


def test_windowed_counts_do_not_depend_on_the_order_of_files(spark, sf0001, tmp_path):
    path = _newest_first(spark, sf0001, "feed_lines", tmp_path / "lines")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    jobs.finish(jobs.start_batch_word_count(spark, path, paths, max_files_per_trigger=1))
    assert_matches_sql(jobs.windowed_word_counts(spark, paths.out), sf0001, word_jobs.WINDOWED_WORD_COUNTS_SQL)


def test_distinct_tags_do_not_depend_on_the_order_of_files(spark, sf0001, tmp_path):
    path = _newest_first(spark, sf0001, "feed_messages", tmp_path / "feed")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    jobs.finish(jobs.start_distinct_hashtags_hourly(spark, path, paths, max_files_per_trigger=1))
    split = {r.window_start: round(r.distinct_tags) for r in jobs.distinct_hashtags_hourly(spark, paths.out).collect()}
    whole = {r.window_start: round(r.distinct_tags) for r in jobs.approx_distinct_hashtags_hourly(spark, sf0001).collect()}
    assert split == whole and len(whole) > 10


def test_echo_prints_every_row_once_and_a_wide_row_widens_no_other(spark, tmp_path, capsys):
    # Made-up lines for the test.
    rows = [(i, f"line {i}") for i in range(300)] + [(300, "x" * 100_000), (301, None)]
    sinks.versioned_sink(str(tmp_path / "out"), show=True)(spark.createDataFrame(rows, "line_seq long, value string"), 0)
    printed = capsys.readouterr().out
    assert len(printed) < 200_000
    assert sorted(printed.splitlines()[2:]) == sorted(f"{n} | {'NULL' if text is None else text}" for n, text in rows)


def test_landing_keeps_no_parsed_messages_in_memory(spark, sf0001, tmp_path, monkeypatch):
    plans, write = [], sinks.write_version

    def watched(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(sinks, "write_version", watched)
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "ck"))
    jobs.finish(jobs.start_post_landing(spark, f"{sf0001}/feed_messages.parque[t]", paths, trigger=DRAIN))
    assert len(plans) == 2 and not any("InMemoryTableScan" in plan for plan in plans)
