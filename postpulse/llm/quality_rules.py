"""Quality rules learned as a decision list over text statistics.

``text_statistics`` describes a text by a few numbers.  ``learn_rules`` finds
rules such as "symbols per word above 0.2 and words longer than 7" in labelled
texts, by sequential covering: a rule grows by the threshold that best parts
rejected from accepted texts, until it covers no accepted one; it is pruned on
texts that it has not seen; the texts it covers are put aside, and the next rule
is grown on the rest.  ``verdict`` turns the list into one Spark conditional
expression, which can be read, logged and edited.

All statistics are built-in column functions within a row: no shuffle, no
Python, and a text of any length is read whole.  A null text has no words.
Rules are learned from a bounded sample.  Without labels of both kinds there
are no rules, and every text is accepted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import WORD, labelled_sample

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words in the windows whose hash occurs more than once; ``hashes`` has one for each window."""

    def covered(found: Column) -> Column:
        """``found``: each window's hash and start, in order, so that equal hashes are neighbours."""
        before = lambda i: F.get(found, i - 1)["hash"]
        after = lambda i: F.get(found, i + 1)["hash"]
        same = lambda x, i: F.coalesce(x["hash"] == before(i), F.lit(False)) | F.coalesce(x["hash"] == after(i), F.lit(False))
        starts = F.sort_array(F.transform(F.filter(found, same), lambda x: x["start"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
            lambda a, start: F.struct((a["words"] + F.least(F.lit(WINDOW), start - a["last"])).alias("words"), start.alias("last")),
            lambda a: a["words"],
        )

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(placed), covered))


def _characters(text: Column, kind: str) -> Column:
    """Number of characters of ``text`` in the class ``kind``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts (``long``) that describe ``text``.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, markup and
    currency signs; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, words in windows of eight that occur more than once;
    ``n_lines`` with a word; ``n_exclaims``, ``n_capitals`` and ``n_digits``.
    """
    text = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        starts = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
        hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _let(hashes, _repeated_words).cast("long").alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    by_line = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    by_word = _let(F.array_remove(F.split(text, SPACE), ""), of)
    return _let(
        F.struct(by_word.alias("words"), by_line.alias("lines")),
        lambda x: F.struct(
            x["words"]["n_words"].alias("n_words"),
            x["words"]["word_chars"].alias("word_chars"),
            _characters(text, "#*$%&|<>").alias("n_symbols"),
            (x["lines"]["n"] - x["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            x["words"]["n_repeat_words"].alias("n_repeat_words"),
            x["lines"]["n"].cast("long").alias("n_lines"),
            _characters(text, "!").alias("n_exclaims"),
            _characters(text, r"\p{Lu}").alias("n_capitals"),
            _characters(text, "0-9").alias("n_digits"),
        ),
    )


#: What rules may test: a count of ``text_statistics`` as a share of another.
RATIOS = {
    "symbols per word": ("n_symbols", "n_words"),
    "exclamation marks per word": ("n_exclaims", "n_words"),
    "capitals per character": ("n_capitals", "word_chars"),
    "digits per character": ("n_digits", "word_chars"),
    "characters per word": ("word_chars", "n_words"),
    "share of repeated words": ("n_repeat_words", "n_words"),
    "share of repeated lines": ("n_dup_lines", "n_lines"),
}


def _ratio(statistics: Column, name: str) -> Column:
    part, whole = RATIOS[name]
    return F.when(statistics[whole] > 0, statistics[part] / statistics[whole]).otherwise(0.0)


class Condition(NamedTuple):
    """``ratio`` above ``threshold``, or below it."""

    ratio: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    tests = [(values[c.ratio] > c.threshold) == c.above for c in rule]
    return np.logical_and.reduce(tests) if tests else np.ones(len(next(iter(values.values()))), bool)


def _best_condition(values: dict[str, np.ndarray], bad: np.ndarray) -> Condition | None:
    """The condition with the largest gain in information about the bad texts that it covers."""
    best, most = None, 1e-9
    for name, x in values.items():
        order = np.argsort(x, kind="stable")
        x, y = x[order], bad[order]
        cuts = np.flatnonzero(np.diff(x) > 0)
        if not len(cuts):
            continue
        below, n_below = np.cumsum(y)[cuts], cuts + 1
        for above, p, n in ((True, y.sum() - below, len(y) - n_below), (False, below, n_below)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / n) - np.log2(y.mean()))
            if gain.max() > most:
                cut = cuts[gain.argmax()]
                best, most = Condition(name, above, float((x[cut] + x[cut + 1]) / 2)), gain.max()
    return best


def cover(values: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, most_rules: int = 12) -> list[Rule]:
    """Rules that cover ``bad`` texts, each at least ``precision`` right on texts kept for pruning."""
    rules: list[Rule] = []
    for_pruning = np.arange(len(bad)) % 3 == 2
    open_ = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grown: Rule = ()
        inside = open_ & ~for_pruning
        while bad[inside].any() and not bad[inside].all():
            condition = _best_condition({k: v[inside] for k, v in values.items()}, bad[inside])
            if condition is None:
                break
            grown += (condition,)
            inside &= _covers((condition,), values)
        unseen = open_ & for_pruning

        def worth(rule: Rule) -> tuple[float, int]:
            hit = bad[unseen & _covers(rule, values)]
            return (2 * hit.sum() - len(hit)) / max(1, len(hit)), -len(rule)

        rule = max((grown[:n] for n in range(1, len(grown) + 1)), key=worth, default=())
        covered = open_ & _covers(rule, values)
        hit = bad[covered & for_pruning]
        if not rule or not len(hit) or hit.mean() < precision or bad[covered].mean() < precision:
            break
        rules.append(rule)
        open_ &= ~covered
    return rules


def learn_rules(texts: DataFrame, labels: DataFrame, sample: int = 8_000) -> list[Rule]:
    """Rules that reject what is labelled 0, from ``(key, text)`` and ``(key, label)``.

    ``sample`` bounds the labels learned from (see ``labelled_sample``).
    """
    chosen = labelled_sample(texts, labels, sample).select("key", "label", text_statistics(F.col("text")).alias("s"))
    rows = chosen.select("key", "label", *(_ratio(F.col("s"), name).alias(name) for name in RATIOS)).collect()
    rows.sort(key=lambda row: (row.key, tuple(row)))
    if len({row.label == 0 for row in rows}) < 2:
        return []
    return cover({name: np.array([row[name] for row in rows]) for name in RATIOS}, np.array([row.label == 0 for row in rows]))


def verdict(rules: list[Rule], statistics: Column) -> Column:
    """False for the first rule that holds, true if none does."""
    chain = F.when(F.lit(False), False)
    for rule in rules:
        tests = [
            _ratio(statistics, c.ratio) > c.threshold if c.above else _ratio(statistics, c.ratio) <= c.threshold for c in rule
        ]
        chain = chain.when(F.expr("true") if not tests else _all(tests), False)
    return chain.otherwise(True)


def _all(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result
