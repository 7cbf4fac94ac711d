"""Operators checked against brute-force versions on small rows built here."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from postpulse.operators.counting import desc_then_asc, global_rank, top_k, top_k_per_group
from postpulse.operators.geo import country_dimension, with_geography
from postpulse.operators.graph import connected_components, pagerank
from postpulse.operators.sketches import count_min_sketch, heavy_hitters, sketch_estimates
from postpulse.plans import custom_jobs, hashtag_jobs, sentiment_jobs


def test_global_rank_equals_sorted_order(spark):
    rnd = random.Random(7)
    rows = [(f"w{i}", rnd.randint(1, 30)) for i in range(500)]
    df = spark.createDataFrame(rows, "word string, count bigint").repartition(7)
    got = [(r["rank"], r["word"], r["count"]) for r in global_rank(df, desc_then_asc("count", "word")).collect()]
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(got) == [(i + 1, w, c) for i, (w, c) in enumerate(want)]


def test_top_k_and_per_group(spark):
    rows = [("a", "x", 3), ("a", "y", 3), ("a", "z", 1), ("b", "x", 5), ("b", None, 9)]
    df = spark.createDataFrame(rows, "g string, tag string, count bigint").where(F.col("tag").isNotNull())
    per = top_k_per_group(df, ["g"], 2, desc_then_asc("count", "tag")).collect()
    assert sorted((r.g, r.rank, r.tag) for r in per) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]
    top = top_k(df, 2, desc_then_asc("count", "tag")).collect()
    assert [(r.rank, r.tag) for r in sorted(top, key=lambda r: r.rank)] == [(1, "x"), (2, "x")]


def test_count_min_sketch_never_underestimates(spark):
    rnd = random.Random(3)
    words = [f"w{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    width, depth = 200, 4
    est = {r.word: r["count"] for r in sketch_estimates(df.distinct(), "word", count_min_sketch(df, "word", width, depth), width, depth).collect()}
    exact = Counter(words)
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
    over = sum(1 for w in exact if est[w] - exact[w] > len(words) * 2.72 / width)
    assert over <= 0.05 * len(exact)


def test_heavy_hitters_are_exact_top_k(spark):
    rnd = random.Random(5)
    items = [f"t{min(int(rnd.expovariate(0.1)), 300)}" for _ in range(30000)]
    df = spark.createDataFrame([(t,) for t in items], "tag string").repartition(6)
    got = [(r.tag, r["count"]) for r in heavy_hitters(df, "tag", 5, capacity=50).collect()]
    want = sorted(Counter(items).items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert got == want


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40, 70)]  # a long path
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(ndf, edf).collect()}
    assert got == _union_find(nodes, edges)


def test_pagerank_equals_power_iteration(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("a", "c"), ("e", "e"), ("c", "f")]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(links, "src string, dst string"), tol=1e-13).collect()}
    names = sorted({x for link in links for x in link})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    out = Counter(s for s, _ in links)
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        for s, d in links:
            nxt[idx[d]] += r[idx[s]] / out[s]
        dangling = sum(r[idx[x]] for x in names if out[x] == 0)
        r = 0.15 / n + 0.85 * (nxt + dangling / n)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for x in names:
        assert abs(got[x] - r[idx[x]]) < 1e-9


def test_geography_first_wins_and_defaults(spark):
    dim_rows = [(1, "Russian Federation", "RU", "RUS", 643, 60.0, 100.0), (2, "Russia", "RU", "RUS", 643, 61.0, 99.0),
                (3, "Namibia", "NA", "NAM", 516, -22.0, 17.0), (4, "Portugal", "PT", "PRT", 620, 40.0, -8.0),
                (5, "Spain", "ES", "ESP", 724, 40.0, -4.0)]
    dim = country_dimension(spark.createDataFrame(
        dim_rows, "row_no bigint, country_name string, alpha2 string, alpha3 string, numeric_code int, latitude double, longitude double"))
    posts = spark.createDataFrame([(c,) for c in ["RU", "NA", "XK", "??", "PT", "ES", "PT"]], "country string")
    got = sorted(tuple(r) for r in with_geography(posts, dim).collect())
    assert got == sorted([
        ("RU", "Russian Federation", "RUS", 60.0, 100.0), ("NA", "Namibia", "NAM", -22.0, 17.0),
        ("XK", None, None, None, None), ("??", "No info", "ATA", 0.0, 0.0),
        ("PT", "Portugal", "PRT", 40.0, -8.0), ("PT", "Portugal", "PRT", 40.0, -8.0), ("ES", "Spain", "ESP", 40.0, -4.0)])


def test_subscription_forms_agree(spark):
    from postpulse.operators.subscriptions import match_subscriptions

    posts = spark.createDataFrame(
        [(1, "Prince and the ISLA de tentaciones", "en"), (2, "isla only", "es"), (3, "princess", None),
         (4, "prince", None), (5, None, "en")],
        "msg_seq bigint, post_text string, lang string",
    )
    subs = spark.createDataFrame(
        [(11, "prince", ["en"]), (21, "isla tentaciones", None), (22, "isla", ["es"]), (23, "princess", None)],
        "sub_id bigint, keyword string, langs array<string>",
    )
    inline = match_subscriptions(posts, subs).select("msg_seq", F.explode("sub_ids").alias("s")).collect()
    joined = match_subscriptions(posts, subs, max_inline=0).select("msg_seq", F.explode("sub_ids").alias("s")).collect()
    want = [(1, 11), (1, 21), (2, 22), (3, 23)]
    assert sorted(tuple(r) for r in inline) == want
    assert sorted(tuple(r) for r in joined) == want


def test_country_csv_keeps_na_and_file_order(spark, tmp_path):
    from postpulse.sources.countries import read_countries_csv

    path = tmp_path / "countries.csv"
    path.write_text(
        "Country,Alpha-2code,Alpha-3code,Numericcode,Latitude,Longitude\n"
        "Russian Federation,RU,RUS,643,61,99\nRussia,RU,RUS,643,61,99\nNamibia,NA,NAM,516,-22,18\n"
        '"Korea, Republic of",KR,KOR,410,36,128\n'
    )
    dim = country_dimension(read_countries_csv(spark, str(path)))
    got = {r.alpha2: (r.country_name, r.row_no) for r in dim.collect()}
    assert got == {"RU": ("Russian Federation", 1), "NA": ("Namibia", 3), "KR": ("Korea, Republic of", 4)}


def test_moods_count_every_post_once(spark, sf0001):
    scores = [r.polarity for r in sentiment_jobs.polarity_scores(spark, sf0001).collect()]
    found = {r.mood: r.posts for r in custom_jobs.sql_over_posts(spark, sf0001).collect()}
    assert found == Counter((x > 0) - (x < 0) for x in scores)


def test_tagged_posts_are_those_of_the_feed_statistics(spark, sf0001):
    rows = hashtag_jobs.tagged_posts(spark, sf0001).collect()
    assert len(rows) == hashtag_jobs.feed_post_stats(spark, sf0001).first().tagged_posts
    assert all(r.hashtags for r in rows)
