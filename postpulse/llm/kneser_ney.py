"""Language-model scores by an interpolated modified Kneser-Ney bigram model.

Word pairs are counted by Spark and written as arrays sorted by hash, a file for
each range of hashes, into the shared work folder.  Workers map these files into
memory, so that they share one copy and read only the pages they look up.

The chance of a word is what is left of its count after the word before it, once a
discount for counts of 1, 2 or more is taken off, plus that discount's share of the
word's general chance.  The latter comes from the number of different words it
follows, smoothed in the same way (Chen and Goodman 1999).

A text is its words, A-Z in lower case, and an end, which is a token too.  A null or
empty text is an end alone.  Texts are counted and scored whole.  A model of no text
knows no word and gives each token the chance 1.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from postpulse.session import run_dir

START, END = 1, 2
#: Bytes of text whose pairs share a file, and tokens that are counted and scored at a time.
FILE_BYTES, COUNTED, SCORED = 8_000_000, 1_000_000, 150_000
_A = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: Iterable[str | None], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the tokens of some texts at a time, about ``most``, and the number of each text's tokens."""
    some, ends = [], []
    for text in texts:
        before = len(some)
        some.extend(map(xxh64_intdigest, (text or "").encode().lower().split()))
        some.append(END)
        ends.append(len(some) - before)
        if len(some) >= most:
            yield np.array(some, np.uint64), np.array(ends)
            some, ends = [], []
    if ends:
        yield np.array(some, np.uint64), np.array(ends)


def _before(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The token before each token; a text's first follows a start."""
    before = np.concatenate([[np.uint64(START)], tokens[:-1]])
    before[np.cumsum(lengths)[:-1]] = START
    return before


def _pair(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """A hash of each pair whose first bits are those of ``before``, as both lie in the same file."""
    x = (before ^ (tokens * _A)) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) >> np.uint64(16) | before & np.uint64(0xFFFF << 48)


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct ``keys`` in order, with the sum of each of ``values``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)


def _file(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)


def _save(folder: str, name: str, file: int, **arrays: np.ndarray) -> None:
    """Write arrays so that a repeated task replaces them whole."""
    os.makedirs(folder, exist_ok=True)
    for kind, array in arrays.items():
        path = os.path.join(folder, f"{name}-{kind}-{file}.npy")
        own = f"{path}.{uuid.uuid4().hex}"
        with open(own, "wb") as out:
            np.save(out, array)
        os.replace(own, path)


def _written(folder: str, bits: int) -> dict[str, np.ndarray]:
    """For each kind of file which ranges of hashes have one; the others hold no words."""
    written = {name: np.zeros(1 << bits, bool) for name in ("pairs", "before", "words")}
    for path in os.listdir(folder) if os.path.isdir(folder) else ():
        name, kind, file = path.split(".")[0].split("-")
        if kind == "keys" and path.endswith(".npy"):
            written[name][int(file)] = True
    return written


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = np.maximum(counts_of_counts, 1e-9)
    y = n1 / (n1 + 2 * n2)
    found = np.array([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3])
    # Something is always taken off, or an unseen word would have no chance.
    return np.clip(found, [0, 0.01, 0.01, 0.01], [0, 0.99, 1.99, 2.99])


class BigramModel:
    """The files of a model and its totals."""

    def __init__(self, folder: str, bits: int, tokens: int, words: int, follows: int, of_pairs, of_words):
        self.folder, self.bits = folder, bits
        self.tokens, self.words, self.follows = tokens, words, follows
        self.pair_discounts, self.word_discounts = discounts(of_pairs), discounts(of_words[:4])
        taken = self.word_discounts[1:] @ np.array([of_words[0], of_words[1], words - of_words[0] - of_words[1]], float)
        # What the discounts leave for all words alike, with one place for unknown ones.
        self.floor = (taken / follows if follows else 1.0) / (words + 1)
        self.written = _written(folder, bits)
        self.open: dict[str, np.ndarray] = {}

    def _array(self, name: str) -> np.ndarray:
        """An array of the model; an error where this machine can't see the folder."""
        if name not in self.open:
            self.open[name] = np.load(os.path.join(self.folder, f"{name}.npy"), mmap_mode="r")
        return self.open[name]

    def find(self, name: str, keys: np.ndarray, *kinds: str) -> list[np.ndarray]:
        """The values of ``keys`` in the files ``name``, 0 where there is none."""
        distinct, place = np.unique(keys, return_inverse=True)
        found = [np.zeros((len(distinct), 4) if kind == "rest" else len(distinct)) for kind in kinds]
        edges = np.searchsorted(_file(distinct, self.bits), np.arange((1 << self.bits) + 1))
        for file in np.flatnonzero(np.diff(edges)):
            if not self.written[name][file]:
                continue
            there = self._array(f"{name}-keys-{file}")
            part = slice(edges[file], edges[file + 1])
            at = np.minimum(np.searchsorted(there, distinct[part]), len(there) - 1)
            hit = there[at] == distinct[part]
            for values, kind in zip(found, kinds, strict=True):
                values[part][hit] = self._array(f"{name}-{kind}-{file}")[at[hit]]
        return [values[place] for values in found]

    def scores(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """For some texts at a time rows of tokens, known tokens, unigram score and model score."""
        for tokens, lengths in _tokens(texts, SCORED):
            before = _before(tokens, lengths)
            count, follows = self.find("words", tokens, "counts", "follows")
            general = self.floor + (follows - self.word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, self.follows)
            (pairs,) = self.find("pairs", _pair(before, tokens), "counts")
            (rest,) = self.find("before", before, "rest")
            total = np.maximum(rest[:, 0], 1)
            left = np.where(rest[:, 0] > 0, rest[:, 1:] @ self.pair_discounts[1:] / total, 1)
            chance = (pairs - self.pair_discounts[np.minimum(pairs, 3).astype(int)]) / total + left * general
            unigram = (count + 0.5) / (self.tokens + 0.5 * (self.words + 1))
            starts = np.cumsum(lengths) - lengths
            sums = (np.add.reduceat(x, starts) for x in (count > 0, np.log10(unigram), np.log10(np.maximum(chance, 1e-300))))
            yield np.column_stack([lengths, *(x.astype(float) for x in sums)])


def count_pairs(texts: DataFrame, bits: int) -> DataFrame:
    """``(file, before, word, n)``: each distinct pair of words once, with those of a file together.

    Pairs are dealt out by file before they are summed, so that they are shuffled only once.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, lengths in _tokens((text.as_py() for text in batch["text"]), COUNTED):
                before = _before(tokens, lengths)
                _, first, n = np.unique(_pair(before, tokens), return_index=True, return_counts=True)
                columns = _file(before[first], bits), before[first].view(np.int64), tokens[first].view(np.int64), n
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["file", "before", "word", "n"])

    found = texts.select("text").mapInArrow(pairs, "file long, before long, word long, n long")
    return found.repartition("file").groupBy("file", "before", "word").agg(F.sum("n").alias("n"))


def learn_bigrams(texts: DataFrame) -> BigramModel:
    """Counts the pairs of every row of ``(text)``.

    The shared work folder has to be a path that executors can open, as a mounted one.
    """
    place = urlparse(run_dir(texts.sparkSession, "bigrams"))
    if place.scheme not in ("", "file"):
        raise ValueError(f"models are mapped into memory from a mounted folder, not from {place.scheme}:")
    folder = unquote(place.path)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(16, max(1, int(size // FILE_BYTES).bit_length()))

    def save_pairs(rows: pa.Table) -> pa.Table:
        """Writes a file's pairs and first words; returns its words with their counts and the words they follow."""
        before, word = (rows[name].to_numpy().view(np.uint64) for name in ("before", "word"))
        keys, place = np.unique(_pair(before, word), return_inverse=True)
        n = np.bincount(place, rows["n"].to_numpy(), len(keys)).astype(np.int64)
        first = np.empty(len(keys), np.int64)
        first[place] = np.arange(len(place))
        file = rows["file"][0].as_py()
        _save(folder, "pairs", file, keys=keys, counts=n.astype(np.min_scalar_type(n.max(initial=0))))
        found, *rest = _sums(before[first], n, n == 1, n == 2, n > 2) if len(n) else (keys,)
        _save(folder, "before", file, keys=found, rest=np.column_stack(rest).astype(np.float64))
        words, counts, follows = _sums(word[first], n, np.ones_like(n))
        # How many counts are 1 to 4 goes along as a file of its own.
        of_counts = [int((n == i).sum()) for i in range(1, 5)]
        return pa.table({
            "file": np.concatenate([_file(words, bits), np.full(4, -1)]),
            "word": np.concatenate([words.view(np.int64), np.arange(1, 5)]),
            "counts": np.concatenate([counts, of_counts]),
            "follows": np.concatenate([follows, np.zeros(4, np.int64)]),
        })

    def save_words(rows: pa.Table) -> pa.Table:
        """Writes a file's words; returns totals."""
        file = rows["file"][0].as_py()
        words, counts, follows = _sums(*(rows[name].to_numpy().view(kind) for name, kind in (("word", np.uint64), ("counts", np.int64), ("follows", np.int64))))
        if file < 0:
            return pa.table({"file": [file], "totals": [counts.tolist()]})
        _save(folder, "words", file, keys=words, counts=counts, follows=follows)
        of_follows = [int((follows == i).sum()) for i in range(1, 5)]
        return pa.table({"file": [file], "totals": [[int(counts.sum()), len(words), int(follows.sum()), *of_follows]]})

    totals = (
        count_pairs(texts, bits)
        .groupBy("file")
        .applyInArrow(save_pairs, "file long, word long, counts long, follows long")
        .groupBy("file")
        .applyInArrow(save_words, "file long, totals array<long>")
        .collect()
    )
    of_pairs = next((row.totals for row in totals if row.file < 0), [0] * 4)
    tokens, words, follows, *of_words = np.sum([row.totals for row in totals if row.file >= 0] or [[0] * 7], axis=0).tolist()
    model = BigramModel(folder, bits, tokens, words, follows, np.array(of_pairs, float), np.array(of_words, float))
    if not all(model.written["words"][row.file] for row in totals if row.file >= 0):
        raise FileNotFoundError(f"executors wrote a model that is not in {folder} here: the work folder has to be shared")
    return model


def score_of(model: BigramModel) -> Callable[[Column], Column]:
    """A column function from a text to its numbers of tokens and known tokens, and its log10 scores."""

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in model.scores(text.as_py() for text in texts):
                columns = rows[:, 0].astype(np.int64), rows[:, 1].astype(np.int64), rows[:, 2].copy(), rows[:, 3].copy()
                yield pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n_tokens", "n_known", "base_score", "score"])

    return score
