"""Text cleaning, phrase matching and the lexicon scorers on small hand-made rows."""

import math
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.lexicon import lexicon_from_rows
from postpulse.functions.sentiment import with_intensity, with_polarity
from postpulse.functions.text import clean_text, line_country, space_words
from postpulse.functions.udf import POLARITY_TYPE, polarity_scorer, with_scorer
from postpulse.operators.filters import keyword_filter

# A small lexicon of our own for these tests.
TERMS = [
    ("good", 0.6, 0.5, 2.0),
    ("great", 0.8, 0.75, 3.0),
    ("love", 0.7, 0.8, 3.0),
    ("happy", 0.75, 0.9, 2.5),
    ("bad", -0.6, 0.5, -2.0),
    ("terrible", -0.9, 1.0, -3.0),
    ("awful", -0.8, 0.9, -2.5),
    ("hate", -0.7, 0.8, -3.0),
    ("sad", -0.5, 0.9, -2.0),
]
ROWS = [(w, "term", p, s, v, None, None) for w, p, s, v in TERMS]
ROWS += [(w, "modifier", None, None, None, 1.25, 0.293) for w in ("very", "really", "so")]
ROWS += [(w, "negator", None, None, None, None, None) for w in ("not", "never", "no")]
LEX = lexicon_from_rows(ROWS)


@pytest.mark.parametrize(
    "line,text,country",
    [
        ("RT @bob: good #Show https://t.co/x p_NL", "  good Show ", "NL"),
        ("START the PARTY p_US", "STA the PAY", "US"),
        ("at 10:30 :) p_GB", "at 1030 )", "GB"),
        ("R#T p_ES", "RT", "ES"),
        ("@niño hi p_ES", "ño hi", "ES"),
        ("good show p_??", "good show p_??", "??"),
        ("hello", "hello", "lo"),
        ("", "", ""),
        ("x p_FR\r", "x\r", "R\r"),
        ("a", "a", "a"),
    ],
)
def test_line_cleaning_and_country(spark, line, text, country):
    row = spark.createDataFrame([(line,)], "value string").select(
        clean_text("value").alias("t"), line_country("value").alias("c")
    ).first()
    assert (row.t, row.c) == (text, country)


def test_space_words_keep_empty_words(spark):
    row = spark.createDataFrame([("a  b",), ("",)], "value string").select(space_words("value").alias("w")).collect()
    assert [r.w for r in row] == [["a", "", "b"], [""]]


def test_keyword_filter_matches_whole_tokens(spark):
    rows = [(1, "Prince!"), (2, "#prince rocks"), (3, "princess"), (4, "#PrinceHarry2"),
            (5, "isla de las tentaciones"), (6, "isla"), (7, None)]
    df = spark.createDataFrame(rows, "k int, post_text string")
    kept = keyword_filter(df, ["prince", "isla tentaciones"]).select("k").collect()
    assert sorted(r.k for r in kept) == [1, 2, 5]


# Worked values of the rules with the lexicon above.
EXPECTED = [
    ("good show", 0.6, 0.5, 0.0, 0.25, 0.75, 0.4588),
    ("not good at all", -0.3, 0.5, 0.4526, 0.5474, 0.0, -0.3570),
    ("very good match!", 0.75, 0.625, 0.0, 0.3581, 0.6419, 0.5551),
    ("GREAT start but terrible ending", -0.05, 0.875, 0.4839, 0.2639, 0.2522, -0.5623),
    ("really awful, I hate it", -0.85, 0.9, 0.7287, 0.2713, 0.0, -0.8425),
    ("the train leaves at 10:30", 0.0, 0.0, 0.0, 1.0, 0.0, 0.0),
    ("", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
]


def test_scores_of_worked_examples(spark):
    df = spark.createDataFrame([(t,) for t, *_ in EXPECTED], "text string")
    out = with_intensity(with_polarity(df, "text", LEX), "text", LEX).collect()
    got = {r.text: r for r in out}
    for text, pol, subj, neg, neu, pos, comp in EXPECTED:
        r = got[text]
        assert math.isclose(r.polarity, pol, abs_tol=1e-9), text
        assert math.isclose(r.subjectivity, subj, abs_tol=1e-9), text
        for name, want in (("neg", neg), ("neu", neu), ("pos", pos), ("compound", comp)):
            assert math.isclose(getattr(r, name), want, abs_tol=5e-5), (text, name)


def test_null_text_scores_as_empty(spark):
    df = spark.createDataFrame([(None,)], "text string")
    r = with_intensity(with_polarity(df, "text", LEX), "text", LEX).first()
    assert (r.polarity, r.subjectivity, r.neg, r.neu, r.pos, r.compound) == (0.0, 0.0, 0.0, 0.0, 0.0, 0.0)


WORDS = [w for w, *_ in ROWS] + ["the", "Good", "NOT", "it's", "café", "x"]
texts = st.lists(st.sampled_from(WORDS + [" ", "!", ",", "  "]), max_size=12).map(" ".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_jvm_scorer_equals_python_scorer(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "k int, text string")
    jvm = {r.k: (r.polarity, r.subjectivity) for r in with_polarity(df, "text", LEX).collect()}
    py = with_scorer(df, polarity_scorer(LEX.as_dict()), POLARITY_TYPE, "text").collect()
    for r in py:
        assert math.isclose(r.sentiment.polarity, jvm[r.k][0], abs_tol=1e-12)
        assert math.isclose(r.sentiment.subjectivity, jvm[r.k][1], abs_tol=1e-12)


def test_scores_stay_in_range(spark):
    texts_ = ["very very good", "not very terrible", "so happy love great!!!!!", "BAD but GOOD", "never no hate"]
    df = spark.createDataFrame([(t,) for t in texts_], "text string")
    for r in with_intensity(with_polarity(df, "text", LEX), "text", LEX).collect():
        assert -1 <= r.polarity <= 1 and 0 <= r.subjectivity <= 1
        assert -1 < r.compound < 1
        assert math.isclose(r.neg + r.neu + r.pos, 1.0, abs_tol=1e-9)


def test_join_form_equals_inline_form(spark, sf001):
    from postpulse.plans import inputs
    from postpulse.sources.tables import read_table

    table = read_table(spark, sf001, "lexicon")
    inline = inputs.lexicon(spark, sf001)
    posts = inputs.posts(spark, sf001).select("msg_seq", "post_text", "text")
    a = with_intensity(with_polarity(posts, "post_text", inline, key="msg_seq"), "text", inline, key="msg_seq")
    b = with_intensity(with_polarity(posts, "post_text", table, key="msg_seq"), "text", table, key="msg_seq")
    cols = ["msg_seq", "polarity", "subjectivity", "neg", "neu", "pos", "compound"]
    got = {r[0]: r for r in b.select(*cols).collect()}
    want = a.select(*cols).collect()
    assert len(got) == len(want) > 0
    for r in want:
        for x, y in zip(r, got[r[0]]):
            assert math.isclose(x, y, abs_tol=1e-12)


def test_missing_lexicon_scores_count_as_neutral(spark):
    # Made-up lexicon rows with missing scores, as a damaged export might hold.
    rows = ROWS + [("crazy", "term", None, 0.9, None, None, None), ("kinda", "modifier", None, None, None, None, None)]
    lex = lexicon_from_rows(rows)
    df = spark.createDataFrame([("crazy good",), ("kinda good",)], "text string")
    got = {r.text: r for r in with_intensity(with_polarity(df, "text", lex), "text", lex).collect()}
    assert math.isclose(got["crazy good"].polarity, 0.3) and math.isclose(got["crazy good"].subjectivity, 0.7)
    assert math.isclose(got["kinda good"].polarity, 0.6) and math.isclose(got["kinda good"].subjectivity, 0.5)
    assert all(r.compound is not None for r in got.values())
    py = polarity_scorer(lex.as_dict())
    assert py("crazy good") == (got["crazy good"].polarity, got["crazy good"].subjectivity)


def _made_up_words(n):
    """A lexicon with ``n`` more terms, which no text holds."""
    return lexicon_from_rows(ROWS + [(f"{i:x}'ß".translate(DIGITS), "term", 0.5, 0.5, 1.0, None, None) for i in range(n)])


DIGITS = str.maketrans("0123456789", "ghijklmnop")


def test_cost_does_not_grow_with_the_lexicon(spark):
    texts_ = spark.range(40_000).selectExpr("concat_ws(' ', repeat('we saw a very good show and ', 6), id) AS text").cache()
    texts_.count()
    seconds, scores = {}, {}
    for n in (80, 10_000):
        scored = with_polarity(texts_, "text", _made_up_words(n)).agg(F.sum("polarity"), F.sum("subjectivity"))
        scores[n] = scored.first()
        runs = []
        for _ in range(3):
            start = time.perf_counter()
            scored.collect()
            runs.append(time.perf_counter() - start)
        seconds[n] = min(runs)
    texts_.unpersist()
    assert scores[80] == scores[10_000] and scores[80][0] > 0
    assert seconds[10_000] < 2 * seconds[80] + 0.3


def test_words_that_share_a_hash_bucket_are_told_apart(spark):
    lex = _made_up_words(3_000)
    words = [r[0] for r in lex.rows] + ["missing", ""]
    df = spark.createDataFrame([(w,) for w in words], "w string").select("w", lex.entry(F.col("w")).alias("e"))
    expected = lex.as_dict()
    for r in df.collect():
        assert (r.e and r.e.asDict()) == expected.get(r.w)
