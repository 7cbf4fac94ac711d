"""Column functions for post and line text.

All of them are built from Spark SQL built-ins, so they run inside the JVM and
work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaner deletes, in one left-to-right case-sensitive pass: a trailing
# country marker (a space, "p_" and two capitals at the end of the text),
# every "#", every ":", every "RT", @mentions of ASCII word characters, and
# links starting with "http".  "$" also matches before a final line terminator.
CLEAN_PATTERN = r" p_[A-Z]{2}$|#|:|RT|@[A-Za-z0-9_]+|http\S+"

# Tokens used to match tracked phrases: runs of letters, digits and "_".
MATCH_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Tokens used by the lexicon scorers: runs of letters and apostrophes.
LEXICON_TOKEN_PATTERN = r"[\p{L}']+"

UNKNOWN_COUNTRY = "??"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def effective_text(full_text: Column | str, text: Column | str) -> Column:
    """The extended text when present, else the short text."""
    return F.coalesce(col_(full_text), col_(text))


def flatten_newlines(c: Column | str) -> Column:
    """Replace each line feed with one space (carriage returns stay)."""
    return F.translate(col_(c), "\n", " ")


def post_country(code: Column | str) -> Column:
    """The place's country code as given, or ``??`` when missing or empty."""
    return F.coalesce(F.nullif(col_(code), F.lit("")), F.lit(UNKNOWN_COUNTRY))


def clean_text(c: Column | str) -> Column:
    """Delete markers, '#', ':', 'RT', mentions and links in one pass."""
    return F.regexp_replace(col_(c), F.lit(CLEAN_PATTERN), F.lit(""))


def line_country(c: Column | str) -> Column:
    """The last two characters of a tagged line, unvalidated."""
    return F.right(col_(c), F.lit(2))


def tagged_line(text: Column | str, country: Column | str) -> Column:
    """``<text> p_<country>`` with line feeds flattened, the relay's line format."""
    return F.concat(flatten_newlines(text), F.lit(" p_"), col_(country))


def match_tokens(c: Column | str) -> Column:
    """Lower-cased runs of letters, digits and '_' (for phrase matching)."""
    return F.regexp_extract_all(F.lower(col_(c)), F.lit(MATCH_TOKEN_PATTERN), 0)


def lexicon_tokens(c: Column | str) -> Column:
    """Runs of letters and apostrophes, case kept (for lexicon scoring)."""
    return F.regexp_extract_all(F.coalesce(col_(c), F.lit("")), F.lit(LEXICON_TOKEN_PATTERN), 0)


def space_words(c: Column | str) -> Column:
    """Split on every single space, keeping empty words (an empty text is one empty word)."""
    return F.split(col_(c), " ", -1)


def lower_tags(hashtags: Column | str) -> Column:
    """Lower-cased hashtag texts of an array of tag strings (null stays null)."""
    return F.transform(col_(hashtags), lambda t: F.lower(t))
