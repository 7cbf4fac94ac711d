"""Post filters: tracked phrases, languages and hashtags.

A post matches a phrase when every space-separated term of the phrase is a
token of its lower-cased text, in any order and place; tokens are runs of
letters, digits and "_".  So "Prince!" and "#prince" match "prince" while
"princess" does not, and "isla" alone does not match "isla tentaciones".
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import col_, match_tokens
from postpulse.operators.once import with_column_once

TOKENS = "_match_tokens"


def phrase_terms(phrase: str) -> list[str]:
    return [t for t in phrase.lower().split(" ") if t]


def phrase_condition(tokens: Column, phrase: str) -> Column:
    """True when every term of ``phrase`` is among ``tokens``."""
    terms = phrase_terms(phrase)
    if not terms:
        return F.lit(False)
    cond = F.array_contains(tokens, terms[0])
    for t in terms[1:]:
        cond = cond & F.array_contains(tokens, t)
    return cond


def any_phrase(tokens: Column, phrases: Iterable[str]) -> Column:
    cond = F.lit(False)
    for ph in phrases:
        cond = cond | phrase_condition(tokens, ph)
    return cond


def with_match_tokens(df: DataFrame, text: Column | str = "post_text") -> DataFrame:
    return with_column_once(df, TOKENS, match_tokens(col_(text)))


def keyword_filter(df: DataFrame, phrases: Sequence[str], text: Column | str = "post_text") -> DataFrame:
    """Keep rows whose text matches any of ``phrases``."""
    return with_match_tokens(df, text).where(any_phrase(F.col(TOKENS), phrases)).drop(TOKENS)


def language_filter(df: DataFrame, languages: Sequence[str] | None, lang: str = "lang") -> DataFrame:
    """Keep rows whose language is one of ``languages`` exactly; ``None`` keeps all."""
    if languages is None:
        return df
    return df.where(F.col(lang).isin(list(languages)))


def has_hashtags(df: DataFrame, hashtags: str = "hashtags") -> DataFrame:
    """Keep rows carrying at least one hashtag entity."""
    return df.where(F.coalesce(F.size(hashtags) > 0, F.lit(False)))
