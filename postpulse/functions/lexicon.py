"""Sentiment lexicon: load it and look words up inside Spark expressions.

The lexicon is a table of ``word, kind, polarity, subjectivity, valence,
factor, boost``; kind is ``term``, ``modifier`` or ``negator``.  It is turned
into a constant hash table so scoring needs no join and no shuffle, and runs
on streams.  Loading checks the size first: a lexicon above
``MAX_INLINE_WORDS``, more than published ones hold, is not collected, and the
scorers join the lexicon table instead (see ``with_lexicon_hits``).
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INLINE_WORDS = 200_000

LEXICON_FIELDS = ("kind", "polarity", "subjectivity", "valence", "factor", "boost")
ENTRY_FIELDS = "kind string, polarity double, subjectivity double, valence double, factor double, boost double"


class LexiconTooLarge(ValueError):
    """The lexicon is too large to inline into expressions."""


@dataclass(frozen=True)
class Lexicon:
    """A small lexicon held as rows; ``entry(word_col)`` looks a word up."""

    rows: tuple

    @property
    def words(self) -> list[str]:
        return [r[0] for r in self.rows]

    @cached_property
    def buckets_json(self) -> str:
        """The words spread over about as many maps, by the CRC-32 of the word."""
        buckets: list[dict] = [{} for _ in range(max(1, len(self.rows)))]
        for word, *fields in self.rows:
            buckets[crc32(word.encode()) % len(buckets)][word] = dict(zip(LEXICON_FIELDS, fields, strict=True))
        return json.dumps(buckets, ensure_ascii=False)

    def entry(self, word: Column) -> Column:
        """The lexicon struct for a lower-cased word, or null.

        A map is searched from its start, so each word is looked up only in the map that its
        hash names: the cost does not grow with the lexicon.  Spark parses the text once for
        each plan.
        """
        buckets = F.from_json(F.lit(self.buckets_json), f"array<map<string, struct<{ENTRY_FIELDS}>>>")
        place = F.crc32(word.cast("binary")) % F.lit(max(1, len(self.rows)))
        return F.try_element_at(F.get(buckets, place.cast("int")), word)

    def as_dict(self) -> dict:
        return {r[0]: dict(zip(LEXICON_FIELDS, r[1:])) for r in self.rows}


# A missing score of an entry counts as neutral: 0 for a term's polarity,
# subjectivity and valence and for a modifier's boost, 1 for a modifier's factor.
NEUTRAL_DEFAULTS = {"term": (0.0, 0.0, 0.0, None, None), "modifier": (None, None, None, 1.0, 0.0)}


def _neutral(kind, values):
    defaults = NEUTRAL_DEFAULTS.get(kind)
    if defaults is None:
        return tuple(values)
    return tuple(d if v is None and d is not None else v for v, d in zip(values, defaults))


def neutral_entry_columns() -> list[Column]:
    """The entry fields of a lexicon table with missing scores made neutral (see ``NEUTRAL_DEFAULTS``)."""
    cols = []
    for i, field in enumerate(LEXICON_FIELDS[1:]):
        c = F.col(field).cast("double")
        for kind, defaults in NEUTRAL_DEFAULTS.items():
            if defaults[i] is not None:
                c = F.when((F.col("kind") == kind) & c.isNull(), F.lit(defaults[i])).otherwise(c)
        cols.append(c.alias(field))
    return [F.col("kind").cast("string").alias("kind"), *cols]


def load_lexicon(lexicon: DataFrame, max_words: int = MAX_INLINE_WORDS) -> Lexicon:
    """Collect a lexicon table after checking it has at most ``max_words`` rows."""
    n = lexicon.limit(max_words + 1).count()
    if n > max_words:
        raise LexiconTooLarge(f"lexicon has more than {max_words} words; score with the table")
    rows = (
        lexicon.where(F.col("word").isNotNull() & F.col("kind").isNotNull())
        .select("word", *LEXICON_FIELDS)
        .orderBy("word")
        .collect()
    )
    seen, kept = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            kept.append((r[0], r[1], *_neutral(r[1], r[2:])))
    return Lexicon(tuple(kept))


def lexicon_from_rows(rows) -> Lexicon:
    """Build a lexicon from ``(word, kind, polarity, subjectivity, valence, factor, boost)`` tuples."""
    return Lexicon(tuple((r[0], r[1], *_neutral(r[1], r[2:])) for r in rows))


def lexicon_for_scoring(lexicon: DataFrame, max_words: int = MAX_INLINE_WORDS) -> "Lexicon | DataFrame":
    """A :class:`Lexicon` to inline when the table is small enough, else the table itself to join."""
    try:
        return load_lexicon(lexicon, max_words)
    except LexiconTooLarge:
        return lexicon
