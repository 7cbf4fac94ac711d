"""Text quality by attention over passages: features, slopes, and quality of unseen texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from postpulse.llm import passage_attention as pa
from postpulse.llm.jobs import document_passage_quality
from postpulse.sources.tables import read_table


def test_every_word_is_in_one_passage():
    long = " ".join(f"w{i}" for i in range(200_000))
    x, passages = pa.passage_features([None, "", "  ", "one two", "a " * 65, long, "\U0001f600", "one two"])
    assert passages.tolist() == [1, 1, 1, 1, 2, pa.MOST_PASSAGES, 1, 1]
    ends = np.cumsum(passages)
    assert not x[:3, -2:].any() and np.isfinite(x).all()
    # The same text gives the same features wherever it stands.
    assert (x[ends[3] - 1] == x[ends[7] - 1]).all()
    # 64 words "a", of which 63 stand earlier in the text, and one more that does too.
    assert np.allclose(x[ends[3] : ends[4], -2], [63 / 64, 1])
    assert not x[ends[4] : ends[5], -2].any()


def test_slopes_equal_differences():
    chosen = np.random.default_rng(1)
    model, passages, label = pa.PassageModel(4), np.array([3, 1, 2]), np.array([0.0, 1.0, 1.0])
    model.weights = {name: chosen.normal(size=w.shape) for name, w in model.weights.items()}
    x = chosen.normal(size=(6, pa.FEATURES)) / 10

    def loss():
        score = model.forward(x, passages)["score"]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, slope in model.gradients(x, passages, label).items():
        w = model.weights[name]
        at = tuple(0 for _ in w.shape)
        value = w[at]
        w[at] = value + 1e-4
        above = loss()
        w[at] = value - 1e-4
        assert np.isclose((above - loss()) / 2e-4, slope[at], rtol=1e-3, atol=1e-6), name
        w[at] = value


def test_one_bad_passage_makes_a_text_bad(spark):
    chosen = random.Random(2)
    good = lambda n: " ".join(chosen.choices("the river rose and people went home.".split(), k=n))
    # Noise made up for the test.
    noise = lambda n: " ".join(f"w{i}$$$" for i in range(n))
    rows = [(i, good(200) if i % 3 else good(130) + " " + noise(40), int(i % 3 > 0)) for i in range(300)]
    texts = spark.createDataFrame(rows, "key long, text string, label int")
    model = pa.learn_quality(texts, texts)
    unseen = [good(300), good(250) + " " + noise(60), None, ""]
    scores = model.scores(unseen)
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] and 0 <= scores[2] <= 1
    weight = model.forward(*pa.passage_features([unseen[1]]))["weight"]
    assert weight.argmax() >= 3
    # Columns named like a result, repeated rows and no rows.
    docs = spark.createDataFrame([(t, "own") for t in unseen * 2], "text string, score string")
    found = docs.select("*", pa.quality_of(model)("text").alias("found")).collect()
    assert [round(r.found, 5) for r in found] == [round(float(s), 5) for s in scores] * 2
    assert docs.limit(0).select(pa.quality_of(model)("text")).collect() == []
    assert (pa.learn_quality(texts, texts.where("label = 1")).scores(unseen) == 0.5).all()


def test_quality_of_documents_held_out(spark, sf001):
    found = document_passage_quality(spark, sf001)
    labels = read_table(spark, sf001, "labels").select("doc_id", "quality")
    assert found.count() == read_table(spark, sf001, "documents").count()
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    rows = found.join(labels, "doc_id").select("*", part.alias("part")).collect()
    assert all(r.held_out == r.part and r.predicted == int(r.score >= 0.3) for r in rows)
    held = [r for r in rows if r.held_out]
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95
