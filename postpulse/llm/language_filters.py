"""Language identification by Bloom filters over character n-grams.

Learning counts the n-grams of every labelled text by language.  An n-gram
belongs to each language in which it is about as usual as in any other, and all
of a language go into its Bloom filter, however rare.  The filters share their
hash functions and are stored bit-sliced: one number per position, with one bit
per language.  And-ing the numbers at an n-gram's positions gives all languages
that contain it at once.

A text's n-grams are looked up and counted per language.  A filter also answers
yes for some n-grams that it does not hold, a known share given how full it is;
the counts are corrected by that share.  The largest count decides, and its
part of all counts is the score.

An n-gram is four bytes of lower-cased UTF-8 text, with white space, digits and
ASCII punctuation seen as one kind of gap, allowed at its ends only.  Texts are
read whole.  Null texts and those without a letter are ``und`` with score 0; so
is everything if no text has a label.  A text none of whose n-grams are known
gets the first language in code point order with score 0, and so do ties.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import stored

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Odd numbers whose products with an n-gram give its positions in a filter.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Bits of a position: filters grow with their n-grams up to 32 MB for 64 languages, and get fuller from there on.
LEAST_BITS, MOST_BITS = 10, 22
STRETCH = 1 << 20
_GAP = 32
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[i for i in range(128) if not chr(i).isalpha()]] = _GAP


def _stretches(texts: Iterable[str]) -> Iterator[list[bytes]]:
    """The texts in UTF-8, about a megabyte at a time or one longer text."""
    some, length = [], 0
    for text in texts:
        some.append(text.encode() + b" ")
        length += len(some[-1])
        if length >= STRETCH:
            yield some
            some, length = [], 0
    if some:
        yield some


def _ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte of the joined texts, and whether it counts."""
    x = _FOLD[np.frombuffer(b" " + b"".join(texts) + b"  ", np.uint8)]
    inner = x != _GAP
    return x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24, inner[1:-2] & inner[2:-1]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``(lang, ngram, n)`` over rows of ``(text, lang)`` without nulls."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(languages)):
                rows = batch["text"].take(pa.array(np.flatnonzero(languages == lang)))
                for some in _stretches(text.as_py() for text in rows):
                    ngrams, counts = _ngrams(some)
                    found, n = np.unique(ngrams[counts], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                        ["lang", "ngram", "n"],
                    )

    partial = texts.select("text", "lang").mapInArrow(count, "lang string, ngram long, n long")
    return partial.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _positions(ngrams: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for factor in FACTORS:
        yield (ngrams * np.uint64(factor)) >> np.uint64(64 - bits)


class LanguageFilters:
    """Bit-sliced Bloom filters of ``languages``; ``slices`` has 64 languages in each column."""

    def __init__(self, languages: list[str], slices: np.ndarray):
        self.languages, self.slices = languages, slices
        self.bits = len(slices).bit_length() - 1
        held = (np.count_nonzero(slices[:, i // 64] & np.uint64(1 << i % 64)) for i in range(len(languages)))
        self.false_yes = np.array([(n / len(slices)) ** len(FACTORS) for n in held])

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """For each text and language the n-grams found, corrected for false answers."""
        ngrams, counts = _ngrams(texts)
        places = np.flatnonzero(counts)
        # The text of an n-gram is the one in which its second byte lies.
        ends = np.cumsum([len(text) for text in texts])
        owner = np.searchsorted(ends, places, side="right")
        ngrams = ngrams[places].astype(np.uint64)
        total = np.bincount(owner, minlength=len(texts))
        found = np.empty((len(texts), len(self.languages)))
        for column in range(self.slices.shape[1]):
            held = np.full(len(ngrams), ~np.uint64(0))
            for at in _positions(ngrams, self.bits):
                held &= self.slices[at, column]
            for i in range(64 * column, min(len(self.languages), 64 * column + 64)):
                yes = (held >> np.uint64(i % 64)) & np.uint64(1)
                found[:, i] = np.bincount(owner, weights=yes, minlength=len(texts))
        return np.maximum(0, found - self.false_yes * total[:, None]) / np.maximum(1e-9, 1 - self.false_yes)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """The language of each text and its score."""
        texts = list(texts)
        known = [bool(self.languages and text and LETTER.search(text)) for text in texts]
        each = (row for some in _stretches(t for t, k in zip(texts, known, strict=True) if k) for row in self.counts(some))
        for k in known:
            if not k:
                yield UNKNOWN, 0.0
                continue
            row = next(each)
            yield self.languages[row.argmax()], float(row.max() / max(row.sum(), 1e-300))


def language_ngrams(texts: DataFrame, as_usual: float) -> DataFrame:
    """``(lang, ngram)``: the n-grams that belong to each language, from rows of ``(text, lang)``."""
    counts = stored(count_ngrams(texts.dropna(subset=["text", "lang"])), "ngram-counts")
    shares = counts.join(counts.groupBy("lang").agg(F.sum("n").alias("all")), "lang").withColumn("share", F.col("n") / F.col("all"))
    most = F.max("share").over(Window.partitionBy("ngram"))
    return shares.withColumn("most", most).where(F.col("share") >= as_usual * F.col("most")).select("lang", "ngram")


def learn_filters(texts: DataFrame, as_usual: float = 0.2) -> LanguageFilters:
    """Filters from rows of ``(text, lang)``; rows with a null are left out.

    An n-gram belongs to a language if its share of that language's n-grams is at
    least ``as_usual`` times its share in any other.  The filters have eight positions
    for each n-gram of the largest language, within the bounds above.  Only their
    positions come to the driver, so that its memory does not grow with the n-grams.
    """
    ngrams = stored(language_ngrams(texts, as_usual), "ngrams")
    sizes = {row.lang: row["count"] for row in ngrams.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    bits = min(MOST_BITS, max(LEAST_BITS, (8 * max(sizes.values(), default=1)).bit_length()))
    place = {lang: i for i, lang in enumerate(languages)}

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.array([place[x] for x in batch["lang"].to_pylist()], np.int64)
            bit = np.uint64(1) << (lang % 64).astype(np.uint64)
            for at in _positions(batch["ngram"].to_numpy().astype(np.uint64), bits):
                columns = at.astype(np.int64), lang // 64, bit.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["at", "part", "bits"])

    found = ngrams.mapInArrow(set_bits, "at long, part long, bits long").groupBy("at", "part").agg(F.bit_or("bits").alias("bits")).toArrow()
    slices = np.zeros((1 << bits, -(-max(1, len(languages)) // 64)), np.uint64)
    slices[found["at"].to_numpy(), found["part"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, slices)


def language_of(filters: LanguageFilters) -> Callable[[Column], Column]:
    """A column function from a text to a struct of ``lang`` and ``score``."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = list(filters.predict(text.as_py() for text in texts))
            lang, score = zip(*found, strict=True) if found else ((), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    return predict
