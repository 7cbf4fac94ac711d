"""Operators on whole tables: mixing, near duplicates, neighbours, and the pipeline."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from postpulse.llm import mixing, multi_index, shingle_join


def _targets(sizes, weights=(3, 1, 2), share=1.5, ceiling=2.0):
    """Hands out the words by weight and the excess again, until no source is above its ceiling."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while True:
        total = sum(weight[s] for s in open_)
        over = [s for s in open_ if left * weight[s] / total > ceiling * sizes[s]]
        if not over:
            return target | {s: left * weight[s] / total for s in open_}
        for s in over:
            target[s] = ceiling * sizes[s]
            left -= target[s]
            open_.remove(s)


def test_targets_and_copies(spark):
    chosen = random.Random(1)
    rows = [(i, chosen.choice(["a", "b", "c", "d", None]), "w " * chosen.randint(0, 60), "own") for i in range(900)]
    rows += [(900, "a", None, "own"), (901, "empty", "", "own"), (1, rows[1][1], rows[1][2], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size string")
    sizes = defaultdict(int)
    for _, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    taken = defaultdict(int)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    for row in mixed.collect():
        taken[row.source] += len((row.text or "").split())
    for source, target in _targets(sizes).items():
        assert abs(taken[source] - target) <= 0.02 * sizes[source] + 1
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix(docs).collect(), key=str)
    assert mixing.mix(docs.limit(0)).count() == 0


def _components(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        n = min(words, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return [min(k for k, x in enumerate(label) if x == label[i]) for i in range(len(texts))], list(map(len, sets))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    chosen = random.Random(words)
    vocabulary = [f"w{i}" for i in range(200)]
    texts = [None, "", "One", "one", "a b c", "A b C", "\t\n"]
    for size in (5, 9, 14, 40, 120, 400):
        original = chosen.choices(vocabulary, k=size)
        for _ in range(12):
            copy = list(original)
            for _ in range(chosen.randint(0, max(1, size // 20))):
                copy[chosen.randrange(len(copy))] = chosen.choice(vocabulary[:5])
            texts.append(" ".join(copy[: len(copy) - chosen.randint(0, size // 15)]))
    # One original with many copies that share edits, and so are compared through pivots.
    original = chosen.choices(vocabulary, k=60)
    for _ in range(60):
        copy = list(original)
        for _ in range(chosen.randint(0, 6)):
            copy[chosen.randrange(12) * 5] = "edit"
        texts.append(" ".join(copy))
    expected, sizes = _components(texts, words, percent)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in shingle_join.near_duplicates(docs, words=words, percent=percent).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert [found[i].component_id for i in range(len(texts))] == expected


def test_near_duplicates_of_many_short_pairs(spark):
    # 10 and 8 shingles: just at the bound.
    texts = [[f"w{i}x{j}" for j in range(14)] for i in range(3000)]
    docs = spark.createDataFrame([(2 * i + k, " ".join(t[: 14 - 2 * k])) for i, t in enumerate(texts) for k in (0, 1)], "doc_id long, text string")
    found = shingle_join.near_duplicates(docs, words=5, percent=80)
    assert found.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_near_duplicates_in_parts_equal_those_at_once_and_leave_one_table(spark, monkeypatch, tmp_path):
    # Made-up texts: copies of a few originals, with some words replaced.
    chosen = random.Random(5)
    originals = [[f"w{i}x{j}" for j in range(60)] for i in range(8)]
    texts = [" ".join("edit" if chosen.random() < 0.03 else word for word in original) for original in originals for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr("postpulse.session.shared_dir", lambda _: str(tmp_path))
    monkeypatch.setattr(shingle_join, "PART_PAIRS", 10)
    found = shingle_join.near_duplicates(docs)
    assert [path.name.split("-")[0] for path in tmp_path.iterdir() if path.is_dir()] == ["components"]
    expected, _ = _components(texts, 5, 80)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == expected


def test_pairs_that_meet_by_chance_are_left_out_and_linked_ones_are_not(spark):
    # Made-up sets: 2 is 1 with six shingles more, which doubles the length of its sketch; 3 has nothing in common with them.
    chosen = np.random.default_rng(1).integers(0, 1 << 62, 200, dtype=np.uint64)
    sets = {1: chosen[:60], 2: chosen[:66], 3: chosen[100:165]}
    rows = [(n, len(x), shingle_join.sketch_of(x).tolist()) for n, x in sets.items()]
    rows = spark.createDataFrame(rows, "node long, size long, sketch array<long>")
    pairs = [(1, 0, 2, True), (1, 0, 3, True), (2, 0, 3, False)]
    pairs = spark.createDataFrame(pairs, "pivot long, pivot_place long, node long, alone boolean")
    kept = shingle_join._may_count(pairs, rows, 80).collect()
    assert sorted((r.pivot, r.node) for r in kept) == [(1, 2), (2, 3)]


def test_sets_that_meet_others_by_chance_stay_only_where_two_may_be_linked(spark, monkeypatch):
    # Made-up sets: 2 and 3 are nearly equal; all others have nothing in common.
    chosen = np.random.default_rng(2).integers(0, 1 << 62, 500, dtype=np.uint64)
    sets = {1: chosen[:60], 2: chosen[60:120], 3: chosen[61:121], 4: chosen[200:260], 5: chosen[300:360]}
    rows = [(n, len(x), shingle_join.sketch_of(x).tolist()) for n, x in sets.items()]
    rows = spark.createDataFrame([*rows, rows[3], (None, 0, None)], "node long, size long, sketch array<long>")
    pairs = [(1, 0, n, False) for n in (2, 3, 4, 5)]
    pairs = spark.createDataFrame(pairs, "pivot long, pivot_place long, node long, alone boolean")
    kept = lambda: sorted(r.node for r in shingle_join._may_count(pairs, rows, 80).collect())
    assert kept() == [2, 3]
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    assert kept() == [2, 3, 4, 5]


def test_near_duplicates_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "A b c d e f")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in shingle_join.near_duplicates(docs).collect())
    assert found == [(0, 0), (1, 1), (1, 1), (3, 1)]
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0
    assert sorted(r.doc_id or 0 for r in shingle_join.one_of_each_group(docs).collect()) == [0, 1, 1]


def test_neighbours_have_high_recall_and_exact_scores(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(2_000, 16)).astype(np.float32)
    vectors[:300] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5_000, None), (5_001, [0.0] * 16), (5_020, [float("nan")] * 16), (5_040, [None] * 16), (1, vectors[1].tolist())]
    table = spark.createDataFrame(rows + odd, "id long, vector array<float>")
    found = defaultdict(list)
    near = multi_index.nearest_neighbours(table, F.col("id") % 20 == 0, k=8, share=0.5, least=100)
    for r in near.orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    x = vectors.astype(float)
    hits = 0
    assert set(found) == set(range(0, 2_000, 20))
    for q, answers in found.items():
        scores = x @ x[q]
        assert len(answers) == 20 and q not in dict(answers)
        assert np.allclose([s for _, s in answers], scores[[i for i, _ in answers]])
        order = sorted((i for i in range(2_000) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len(set(order) & set(dict(answers)))
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[0]] == list(range(1, 21))
    assert multi_index.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_vectors_of_another_length_change_nothing_else(spark):
    chosen = np.random.default_rng(8)
    rows = [(i, chosen.normal(size=6).tolist()) for i in range(1, 60)]
    strays = [(0, [1.0, 2.0]), (80, [3.0, 1.0]), (100, [5.0])]
    schema = "id long, vector array<double>"

    def answers(some):
        found = multi_index.nearest_neighbours(spark.createDataFrame(some, schema), F.col("id") % 20 == 0, count=3)
        return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}

    alone, mixed = answers(rows), answers(rows + strays)
    assert mixed == alone | {(0, 1): (80, 5.0), (80, 1): (0, 5.0)} and len(alone) == 6
