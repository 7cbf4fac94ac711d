"""Saved summaries round-trip; approximate jobs stay within their error bounds; the classifier beats the bar."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from postpulse.operators.counting import tag_uses
from postpulse.plans import approx_jobs, geo_jobs, inputs, rating_jobs
from postpulse.operators.classify import majority_label
from postpulse.sources.snapshots import LEGACY_MEAN, parse_summary_lines
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs as stream_jobs


def test_summary_lines_with_both_headers(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        (1, "a", t, 0, ",country,tweets_by_country,avg_polarity,std_polarity,avg_subjectivity,std_subjectivity"),
        (2, "a", t, 1, "0,NA,3,0.5,0.1,0.2,0.3"),
        (3, "a", t, 2, ""),
        (4, "b", t, 0, f",tweets_by_country,country,{LEGACY_MEAN},std_polarity,avg_subjectivity,std_subjectivity"),
        (5, "b", t, 1, "0,7,??,-0.25,0.0,1.0,0.0"),
        (6, "b", t, 2, "1,2,XK,0.0,0.0,0.0,0.0"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, snapshot string, saved_at timestamp, line_no int, line string")
    got = sorted(tuple(r) for r in parse_summary_lines(lines).collect())
    assert got == sorted([("a", "NA", 3, 0.5, 0.1, 0.2, 0.3), ("b", "??", 7, -0.25, 0.0, 1.0, 0.0), ("b", "XK", 2, 0.0, 0.0, 0.0, 0.0)])


def test_summary_csv_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "summary")
    back = geo_jobs.summary_csv_export(spark, sf0001, out=out).collect()
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines[0] == f",country,tweets_by_country,{LEGACY_MEAN},std_polarity,avg_subjectivity,std_subjectivity"
    want = geo_jobs.country_sentiment(spark, sf0001).collect()
    assert sorted(r.idx for r in back) == list(range(len(want)))
    by_country = {r.country: r for r in want}
    for r in back:
        w = by_country[r.country]
        assert r.tweets_by_country == w.tweets_by_country
        for c in ("avg_polarity", "std_polarity", "avg_subjectivity", "std_subjectivity"):
            assert math.isclose(r[c], w[c], rel_tol=1e-12, abs_tol=1e-12)


def test_approx_distinct_and_quantiles_within_bounds(spark, sf001):
    posts = inputs.posts(spark, sf001)
    exact = {r.country: (r.posts, r.authors) for r in posts.groupBy("country").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("authors")).collect()}
    for r in approx_jobs.approx_distinct_users_by_country(spark, sf001).collect():
        assert r.posts == exact[r.country][0]
        assert abs(r.authors - exact[r.country][1]) <= 0.05 * exact[r.country][1]
    scored = inputs.score_posts(posts, inputs.lexicon(spark, sf001)).select("country", "polarity").collect()
    by_country = {}
    for r in scored:
        by_country.setdefault(r.country, []).append(r.polarity)
    for r in approx_jobs.approx_polarity_quantiles(spark, sf001).collect():
        vals = by_country[r.country]
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in vals
            assert sum(x < v for x in vals) <= (q + 0.01) * n
            assert sum(x <= v for x in vals) >= (q - 0.01) * n


def test_approx_counts_within_bounds(spark, sf001):
    uses = Counter(r.tag for r in tag_uses(inputs.posts(spark, sf001)).collect())
    ranked = sorted(uses.items(), key=lambda kv: (-kv[1], kv[0]))
    kth = ranked[9][1]
    top = {r.tag: r["count"] for r in approx_jobs.approx_top_hashtags(spark, sf001).collect()}
    assert len(top) == 10
    for tag, c in top.items():
        assert abs(c - uses[tag]) <= 0.01 * uses[tag] and uses[tag] >= 0.99 * kth
    assert all(tag in top for tag, c in ranked if c > 1.01 * kth)
    words = Counter(w for r in inputs.lines(spark, sf001).collect() for w in r.value.split(" "))
    total = sum(words.values())
    est = {r.word: r["count"] for r in approx_jobs.approx_word_counts(spark, sf001).collect()}
    assert set(est) == set(words)
    assert all(est[w] >= c for w, c in words.items())
    assert sum(est[w] - c > 0.001 * total for w, c in words.items()) <= 0.01 * len(words)


def test_distinct_tags_per_hour_within_bounds(spark, sf001):
    posts = inputs.posts(spark, sf001).withColumn("h", F.date_trunc("hour", F.col("received_at")))
    exact = {r.h: r.n for r in tag_uses(posts, keep=["h"]).groupBy("h").agg(F.count_distinct("tag").alias("n")).collect()}
    got = {r.window_start: r.distinct_tags for r in stream_jobs.approx_distinct_hashtags_hourly(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_classifier_beats_the_majority_on_held_out_posts(spark, sf001, tmp_path):
    pred = rating_jobs.sentiment_classifier(spark, sf001, model_path=str(tmp_path / "model"))
    firsts = rating_jobs.first_deliveries(inputs.posts(spark, sf001))
    targets = majority_label(rating_jobs.kept_ratings(read_table(spark, sf001, "post_ratings"), firsts))
    rows = pred.join(targets, pred.id == targets.post_id).select("label", "target").collect()
    agree = sum(r.label == r.target for r in rows) / len(rows)
    majority = max(Counter(r.target for r in rows).values()) / len(rows)
    assert agree >= 0.5 and agree >= majority + 0.10
    assert pred.count() == firsts.count() == pred.select("id").distinct().count()
    assert all(-1 <= r.label <= 1 and 0 <= r.confidence <= 1 for r in pred.collect())
