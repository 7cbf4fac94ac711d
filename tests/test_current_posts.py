"""The table of current posts: newest deliveries, delete notices in any order, and merged versions."""

import json
import os

from postpulse.streaming import current_posts as cp
from postpulse.streaming import jobs, sinks
from tests.compare import assert_matches_sql, assert_rows_match
from tests.test_streaming import _newest_first


def test_order_of_files_and_restarts_do_not_matter(spark, sf0001, tmp_path):
    feed = _newest_first(spark, sf0001, "feed_messages", tmp_path / "feed")
    late = [os.path.join(feed, name) for name in sorted(os.listdir(feed))[:3]]
    for path in late:
        os.rename(path, path + ".later")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    jobs.finish(cp.start_current_posts(spark, f"{feed}/*.parquet", paths, max_files_per_trigger=1))
    for path in late:
        os.rename(path + ".later", path)
    jobs.finish(cp.start_current_posts(spark, f"{feed}/*.parquet", paths, max_files_per_trigger=1))
    assert_matches_sql(cp.current_posts(spark, paths.out), sf0001, cp.CURRENT_POSTS_SQL)


def test_whole_feeds_equal_reference_sql(spark, sf001, data_dir):
    for root in (sf001, f"{data_dir}/odd"):
        assert_matches_sql(cp.stream_current_posts(spark, root), root, cp.CURRENT_POSTS_SQL)


def test_delete_notices_win_in_any_order(spark, tmp_path):
    # Messages made up for the test.
    post = lambda i, text: json.dumps({"id": i, "text": text, "user": {"id": 7}})
    notice = lambda i: json.dumps({"delete": {"status": {"id": i}}})
    batches = [[(5, post(1, "new")), (6, post(2, "x"))], [(4, post(1, "old")), (1, notice(3))], [(9, notice(2)), (8, post(3, "y"))], [(10, post(2, "z"))]]
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for n, batch in enumerate(batches):
        spark.createDataFrame(batch, "msg_seq long, value string").write.parquet(f"{tmp_path}/feed/{n}")
        source = spark.readStream.schema("msg_seq long, value string").parquet(f"{tmp_path}/feed/*")
        jobs.finish(cp.start_current_posts(spark, source, paths, trigger=jobs.DRAIN))
    assert [tuple(r) for r in cp.current_posts(spark, paths.out).collect()] == [(1, 5, 7, None, "new")]
    assert spark.read.parquet(paths.out).where("deleted AND text IS NOT NULL").count() == 0


def test_first_delivery_wins_across_batches(spark, sf0001, tmp_path):
    feed = _newest_first(spark, sf0001, "feed_messages", tmp_path / "feed")
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    jobs.finish(jobs.start_dedup_posts(spark, feed, paths, max_files_per_trigger=1))
    got = sinks.latest_per_key(spark, paths.out, ["id"]).collect()
    assert_rows_match(got, jobs.stream_dedup_posts(spark, sf0001).collect())


def test_merged_versions_are_read_instead_of_batches(spark, tmp_path):
    out = str(tmp_path / "out")
    sink = sinks.versioned_sink(out, keys=["word"], merge_every=3)
    for n in range(8):
        sink(spark.createDataFrame([("all", n), (f"w{n}", n)], "word string, count long"), n)
    assert sinks.completed(spark, sinks.merged_path(out)) == [2, 5]
    found = sinks.latest_per_key(spark, out, ["word"])
    assert sorted(map(tuple, found.collect())) == sorted([("all", 7), *((f"w{n}", n) for n in range(8))])
    read = {f.split("batch_id=")[1].split("/")[0] + ("m" if "-merged" in f else "") for f in found.inputFiles()}
    assert read == {"5m", "6", "7"}
    # A batch that was not written to the end is not read.
    spark.createDataFrame([("all", 99)], "word string, count long").write.parquet(f"{out}/batch_id=8")
    os.remove(f"{out}/batch_id=8/_SUCCESS")
    assert {r.word: r["count"] for r in sinks.latest_per_key(spark, out, ["word"]).collect()}["all"] == 7
