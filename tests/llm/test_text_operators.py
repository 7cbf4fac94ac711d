"""Operators on single texts: token ids and counts, page text, languages, toxicity, quality rules."""

import os
import random
import re
import time
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm import html_text, kneser_ney, language_filters, piece_codec, quality_rules, token_counts, toxicity
from postpulse.llm.pieces import STRETCH, MarkedWords, read_model

TEXTS = [None, "", " ", "a  b ", "\x00a\t\n", "a▁ b", "ﬁ ½ 🤗", "<s> x </s>", " " * 40 + "é", "word " * 30_000, "x" * 50_000, "same", "same"]


@pytest.fixture(scope="module")
def texts(spark):
    # The extra column has the name of a result.
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "key long, text string, ids string")


def test_ids_and_counts_equal_the_library(texts):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = read_model()
    encode, decode, count = piece_codec.encoder(model), piece_codec.decoder(model), token_counts.token_counter(model)
    both = piece_codec.round_trip(model)("text")
    rows = texts.withColumn("found", encode("text")).select("text", "found", decode("found").alias("back"), count("text").alias("n"), both.alias("both"))
    for row in rows.collect():
        ids = library.encode(row.text or "")
        assert row.found == row.both.ids == ids
        assert row.back == row.both.text == library.decode(ids)
        assert row.n == len(ids)


# Pages made up for the test.
PAGES = {
    None: "",
    "": "",
    "<nav><a href=x>Menu</a></nav><footer>Foot</footer>": "",
    "<article><h1>Head</h1><p>One,  two.<p>x</article><div class='ad'>Buy it, now. It is good.</div>": "Head\nOne, two.\nx",
    "<article><p>A &amp; b&nbsp;c<br>d</p><section class=comments><p>Nice, indeed.</p></section></article>": "A & b c d",
    "<div class=side><a href=x>m</a></div><div class=text><p>Long running text, with marks.</p><p>y</p></div>": "Long running text, with marks.\ny",
    "<article><p>cut <b>off": "cut off",
    "<main><form>Name</form><script>var a='</p>'</script><ul><li>1<li>2</ul></main>": "1\n2",
}


def test_words_met_once_are_not_remembered():
    # Made-up words: each text fills a stretch with words of its own, and all share one.
    texts = [" ".join(["shared", *(f"w{n}x{i}" for i in range(STRETCH // 8))]).ljust(STRETCH, ".") for n in range(3)]
    model = read_model()
    words = MarkedWords(model, list)
    found = [[i for ids in values for i in ids] for values in words.values(texts)]
    assert found == SentencePieceProcessor(model_proto=model).encode(texts)
    assert " shared" in words.table
    assert len(words.table) < STRETCH // 8


def test_main_text_leaves_the_article(spark):
    pages = spark.createDataFrame([(i, page) for i, page in enumerate(PAGES)], "page_id long, html string")
    found = {row.page_id: row.text for row in html_text.main_texts(pages).collect()}
    assert [found[i] for i in range(len(PAGES))] == list(PAGES.values())


# Pieces of pages made up for the tests.
MENU = "<div class=top><a href=x>Home</a></div>"
LONG = "The river rose, and the town, which lies low, was warned in time. " * 4 + "It held."


def test_main_text_keeps_short_items_of_an_unmarked_article():
    items, cells = [f"item number {i}" for i in range(10)], [f"cell {i}" for i in range(10)]
    lists = "<ul><li>" + "<li>".join(items) + "</ul><table><tr><td>" + "<tr><td>".join(cells) + "</table>"
    page = f"{MENU}<div class=text><p>{LONG}<p>{LONG}</p>{lists}<p>{LONG}</div><div class=low><a href=y>Imprint</a></div>"
    assert html_text.main_text(page).split("\n") == [LONG, LONG, *items, *cells, LONG]


@pytest.mark.parametrize(
    "start",
    [
        "<article class='post category-social'>",
        "<article class='post tag-newsletter'>",
        "<article class='newsletter'>",
        "<div class='content-with-sidebar'><article>",
        "<div class='page widget'>",
        "<form id=page><div>",
        "<div class='story comments-open'><h1>Flood</h1>",
    ],
)
def test_main_text_keeps_an_article_whose_wrapper_has_another_name(start):
    other = f"<div class=sidebar><p>Read on, please.</div><div class=comments><p>{LONG}<p>{LONG}<p>{LONG}<p>{LONG}</div>"
    found = html_text.main_text(f"<body>{start}<p>{LONG}</p><p>End.</p>{other}")
    assert found.removeprefix("Flood\n") == f"{LONG}\nEnd."


def test_main_text_prefers_a_long_text_to_marked_teasers():
    teasers = "<article><h3><a href=x>Other</a></h3><p>A short one, too.</p></article>" * 3
    assert html_text.main_text(f"{MENU}<div class=story><p>{LONG}</p><p>{LONG}</p></div>{teasers}") == f"{LONG}\n{LONG}"


@pytest.mark.parametrize(
    "part",
    ["<p class='notice-period'>{}</p>", "<section id='search-results'><p>{}</p></section>", "<div class='login-howto'>{}</div>", "<math><p>{}</p></math>"],
)
def test_main_text_keeps_parts_named_after_their_topic(part):
    found = html_text.main_text(f"<article><p>{LONG}</p>{part.format(LONG)}<div class='ad-box'>{LONG}</div><p>{LONG}</p></article>")
    assert found == "\n".join([LONG] * 3)


def test_main_text_survives_bad_markup(spark):
    for bad in ("<![foo[bar]]>", "<![ 5", "<![CDATA[x]]>", "<!x", "</div>" * 9, "<![endif]-->"):
        assert html_text.main_text(f"<article><p>{LONG}</p></article>{bad}") == LONG
        assert html_text.main_text(f"{bad}> <article><p>{LONG}</p></article>").endswith(LONG)
    start = time.perf_counter()
    html_text.main_text("<div>x" * 8_000)
    html_text.main_text("<div>x" * 8_000 + "</ul>" * 8_000)
    assert time.perf_counter() - start < 10
    pages = spark.createDataFrame([(f"<article><p>{LONG}", "own", 1)], "html string, text string, n int")
    assert [tuple(r) for r in html_text.main_texts(pages).collect()] == [(1, LONG)]
    assert html_text.main_texts(pages.limit(0)).collect() == []


def _sentences(words, n, seed):
    chosen = random.Random(seed)
    return [" ".join(chosen.choices(words, k=12)) for _ in range(n)]


def test_languages_of_unseen_texts(spark):
    words = {"en": "the house and there with that other".split(), "de": "das haus und dort mit jenem anderen".split()}
    learned = [(t, lang) for lang in words for t in _sentences(words[lang], 30, 1)] + [(None, "en"), ("text", None)]
    filters = language_filters.learn_filters(spark.createDataFrame(learned, "text string, lang string"))
    for lang in words:
        assert {found for found, _ in filters.predict(_sentences(words[lang], 20, 2))} == {lang}
    assert list(filters.predict([None, "", "12 !?"])) == [("und", 0.0)] * 3
    none = language_filters.learn_filters(spark.createDataFrame([], "text string, lang string"))
    assert list(none.predict(["text"])) == [("und", 0.0)]


def test_language_filters_hold_every_ngram_of_a_language(spark):
    chosen = random.Random(3)
    words = {lang: ["".join(chosen.choices(letters, k=6)) for _ in range(40_000)] for lang, letters in (("x", "abcdefghijklm"), ("y", "nopqrstuvwxyz"))}
    learned = [(" ".join(found), lang) for lang, found in words.items()] + [("abcdef " * 5000, "x")]
    texts = spark.createDataFrame(learned, "text string, lang string")
    filters = language_filters.learn_filters(texts)
    assert language_filters.language_ngrams(texts, 0.2).where("lang = 'y'").count() > 30_000
    for lang, found in words.items():
        # Hardly a word was seen twice.
        assert {name for name, _ in filters.predict(found)} == {lang}


def test_toxicity_is_learned_from_words_and_stems(spark):
    clean = "the garden was green and we walked to the river in the evening".split()
    # Stand-ins for insults, made up for the test; the form that is scored does not occur in training.
    bad = [f"blurg{end}" for end in "face head hair hand foot neck chin back knee heel".split()]
    chosen = random.Random(3)
    rows = []
    for i in range(400):
        words = chosen.choices(clean, k=40)
        if i % 4 == 0:
            words[5:7] = chosen.choices(bad, k=2)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    texts = spark.createDataFrame(rows, "key long, text string, label int")
    model = toxicity.learn_severity(texts, texts)
    above = model.above(["we walked to the river", "we walked to the blurgnose", None, ""])
    assert (above[:, 0] > 0.5).tolist() == [False, True, False, False]
    assert (np.diff(model.thresholds) >= 0).all()
    docs = texts.withColumn("severity", F.lit("own"))
    kept = toxicity.without_toxic(docs, model)
    assert kept.columns == docs.columns and {r.label for r in kept.collect()} == {0} and kept.count() == 300
    unlabelled = toxicity.learn_severity(texts, texts.where("label = 0"))
    assert not (unlabelled.above([r[1] for r in rows])[:, 0] > 0.5).any()


def _statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_a_plain_count(spark):
    chosen = random.Random(5)
    texts = TEXTS + [" ".join(chosen.choices("ab", k=n)) for n in (7, 8, 9, 30)] + ["a\nb\na\n \n \n", "#x | y & z " * 9]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quality_rules.text_statistics(F.col("text")).alias("s"))
    for row in rows.collect():
        s = row.s
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == _statistics(row.text)


def test_rules_reject_what_was_labelled_bad(spark):
    good, bad = "plain words in a row and no marks at all {}", "much ### noise *** here {} $$$"
    rows = [(i, (bad if i % 5 == 0 else good).format(i), int(i % 5 != 0)) for i in range(300)]
    texts = spark.createDataFrame(rows, "key long, text string, label int")
    rules = quality_rules.learn_rules(texts, texts)
    verdict = quality_rules.verdict(rules, quality_rules.text_statistics(F.col("text")))
    assert rules and all(r.ok == bool(r.label) for r in texts.withColumn("ok", verdict).collect())
    assert quality_rules.learn_rules(texts, texts.where("label = 1")) == []


def test_pairs_are_summed_before_they_are_grouped(spark):
    texts = spark.createDataFrame([("a b a b",)] * 40, "text string").repartition(4)
    counts = kneser_ney.count_pairs(texts, 1)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    # The end of a text counts as a word.
    assert sorted(row.n for row in counts.collect()) == [40, 40, 40, 80]


def _plain_chances(texts):
    """A function of two words to the second one's chance after the first, by plain counting."""
    pairs = Counter()
    for text in texts:
        words = [*(text or "").lower().split(), "</s>"]
        pairs.update(zip(["<s>", *words], words, strict=False))
    follows = Counter(word for _, word in pairs)
    of_pairs, of_follows = (kneser_ney.discounts(np.array([list(c.values()).count(i) for i in range(1, 5)], float)) for c in (pairs, follows))

    def smoothed(counts, word, discounts, general):
        total = sum(counts.values())
        taken = sum(discounts[min(n, 3)] for n in counts.values())
        return (counts[word] - discounts[min(counts[word], 3)] + taken * general) / total

    def chance(before, word):
        general = smoothed(follows, word, of_follows, 1 / (len(follows) + 1))
        after = Counter({w: n for (b, w), n in pairs.items() if b == before})
        return smoothed(after, word, of_pairs, general) if after else general

    return chance, [*follows, "unseen"]


def test_bigram_chances_equal_a_plain_count_and_add_up(spark):
    chosen = random.Random(4)
    texts = [" ".join(chosen.choices("a b c d e f g h".split(), range(1, 9), k=chosen.randint(0, 9))) for _ in range(40)]
    texts += [None, "", "A  b", "a " * 300]
    model = kneser_ney.learn_bigrams(spark.createDataFrame([(text,) for text in texts], "text string"))
    chance, words = _plain_chances(texts)
    for before in ("<s>", "a", "h", "unseen"):
        assert sum(chance(before, word) for word in words) == pytest.approx(1)
    for text in ("", "a", "b a h", "unseen b", "a a unseen"):
        tokens = ["<s>", *text.split(), "</s>"]
        plain = sum(np.log10(chance(*pair)) for pair in pairwise(tokens))
        assert next(model.scores([text]))[0][3] == pytest.approx(plain)


def test_a_bigram_model_that_cannot_be_read_is_an_error(spark, tmp_path):
    model = kneser_ney.learn_bigrams(spark.createDataFrame([("a b",)], "text string"))
    model.folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        next(model.scores(["a b"]))


def test_a_toxic_passage_counts_in_a_long_text():
    words = ["w"] * 5_000
    assert [len(s) for s in toxicity.stretches(words[: toxicity.STRETCH])] == [toxicity.STRETCH]
    model = toxicity.SeverityModel(["blurg."], np.array([4.0]), np.array([2.0, 3.0, 4.0]))
    # The insult is made up for the test.
    passage = ["blurg"] * 3
    texts = [" ".join(words[:i] + passage + words[i:]) for i in (0, 99, 2_500, 4_999, 5_000)] + [" ".join(words), "blurg"]
    assert (model.above(texts)[:, 0] > 0.5).tolist() == [True] * 5 + [False, True]
