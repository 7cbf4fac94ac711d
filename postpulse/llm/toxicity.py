"""Toxicity as a severity grade, by cumulative-link ordinal regression.

A text's features are its words and the first letters of its words, so that an
insult is recognised in forms not seen before.  A feature's value is its share
of the text's words, up to ``FULL``.  One weight per feature places a text on a
line; ordered thresholds on that line part the grades: the chance of a grade
above ``k`` is ``sigmoid(w.x - threshold[k])``.  All thresholds share the weights,
so rare high grades gain from what the low ones teach.  The result is the
expected grade, from 0 (clean) to ``GRADES - 1``, and whether grade 0 is the less
likely side.

Labels that only say toxic or not are graded by how much of the text is made of
features found almost only in toxic texts, in equal parts of the toxic texts.

The model is fitted on a bounded sample of the labelled texts.  Texts are scored
whole and, so that a passage counts in a text of any length, in overlapping stretches;
the most severe decides.  Repeated rows are scored alike.  A null or empty text has no features; without labels of both kinds
nothing is toxic, with severity 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import labelled_sample, stored

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 9)
GRADES, FULL = 4, 0.01
#: Words of a stretch of a long text that is also graded by itself.
STRETCH = 200
MOST_WORDS = 500_000


def word_features(word: str) -> list[str]:
    """The word itself, marked by a full stop, and its first letters."""
    return [word + ".", *(word[:n] for n in STEMS if n <= len(word))]


def text_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _associated_features(labelled: DataFrame, most: int) -> list[tuple[str, bool]]:
    """The ``most`` features whose presence tells most about ``toxic``, and whether each is found almost only there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                for feature in {f for word in set(text_words(text)) for f in word_features(word)}:
                    texts.setdefault(feature, [0, 0])[toxic] += 1
            clean, toxic = zip(*texts.values(), strict=True) if texts else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())],
                ["feature", "clean", "toxic"],
            )

    counts = (
        labelled.select("text", "toxic")
        .mapInArrow(count, "feature string, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    texts = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    n_clean, n_toxic = texts.get(0, 0), texts.get(1, 0)
    if not n_clean or not n_toxic:
        return []
    # Difference of the two shares in standard deviations.
    both = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    spread = F.sqrt(both * (1 - both) * (1 / n_clean + 1 / n_toxic))
    told = F.when(spread > 0, F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / spread).otherwise(0.0)
    best = counts.where("clean + toxic >= 4").orderBy(told.desc(), "feature").limit(most)
    return [(row.feature, row.toxic >= 9 * row.clean) for row in best.collect()]


def stretches(words: list[str]) -> list[list[str]]:
    """The whole text and, of a long one, overlapping stretches of ``STRETCH`` words that cover it."""
    if len(words) <= STRETCH:
        return [words]
    return [words, *(words[i : i + STRETCH] for i in range(0, len(words) - STRETCH // 2, STRETCH // 2))]


class SeverityModel:
    """Weights of features and thresholds between grades."""

    def __init__(self, features: list[str], weights: np.ndarray, thresholds: np.ndarray):
        self.index = {feature: i for i, feature in enumerate(features)}
        self.weights, self.thresholds = weights, thresholds
        self.known: dict[str, list[int]] = {}

    def features_of(self, word: str) -> list[int]:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= MOST_WORDS:
                self.known = {}
            found = self.known[word] = [i for f in word_features(word) if (i := self.index.get(f)) is not None]
        return found

    def vector(self, words: list[str]) -> tuple[list[int], list[float]]:
        """Indices and values of the features of a text's words."""
        counts = Counter(i for word in words for i in self.features_of(word))
        return list(counts), [min(1.0, n / (FULL * len(words))) for n in counts.values()]

    def place(self, words: list[str]) -> float:
        """Where the words stand on the line that the thresholds part."""
        i, x = self.vector(words)
        return float(self.weights[i] @ np.array(x)) if i else 0.0

    def above(self, texts: Iterable[str | None]) -> np.ndarray:
        """For each text the chance of a grade above 0, 1, ...: that of its most severe stretch."""
        place = [max(map(self.place, stretches(text_words(text)))) for text in texts]
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.array(place, float).reshape(-1, 1), -500, 500)))


def fit_grades(x: np.ndarray, grade: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-4):
    """Weights and thresholds of the most likely cumulative-link model with small weights (Adam)."""
    k = grade.max()
    # Thresholds are a first one and positive gaps, which keeps them in order.
    p = np.concatenate([np.zeros(x.shape[1]), [2.0], np.zeros(k - 1)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    row = np.arange(len(x))
    for step in range(1, steps + 1):
        w, gaps = p[: x.shape[1]], np.exp(p[x.shape[1] + 1 :])
        thresholds = p[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        # Chance to be above each border of the grades, and its slope.
        above = 1 / (1 + np.exp(np.clip(thresholds - (x @ w)[:, None], -50, 50)))
        above = np.hstack([np.ones((len(x), 1)), above, np.zeros((len(x), 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[row, grade] - above[row, grade + 1], 1e-12)
        low, high = slope[row, grade] / chance, slope[row, grade + 1] / chance
        by_border = np.bincount(grade, low, k + 2) - np.bincount(grade + 1, high, k + 2)
        from_thresholds = by_border[1 : k + 1] / len(x)
        later = np.cumsum(from_thresholds[::-1])[::-1]
        gradient = np.concatenate([-(x.T @ (low - high)) / len(x) + decay * w, [later[0]], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        p = p - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return p[: x.shape[1]], p[x.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(p[x.shape[1] + 1 :]))])


def learn_severity(
    texts: DataFrame, labels: DataFrame, sample: int = 10_000, most_features: int = 1_000
) -> SeverityModel:
    """A model from ``(key, text)`` and ``(key, label)``, label 1 being toxic and 0 clean.

    ``sample`` bounds the labels learned from (see ``labelled_sample``), and
    ``most_features`` the model.
    """
    labelled = labelled_sample(texts, labels.where("label IN (0, 1)"), sample)
    rows = stored(labelled.select("key", "text", F.col("label").cast("int").alias("toxic")), "toxicity-sample")
    chosen = _associated_features(rows, most_features)
    model = SeverityModel([f for f, _ in chosen], np.zeros(len(chosen)), np.full(GRADES - 1, 1e9))

    @F.arrow_udf("places array<int>, shares array<double>")
    def vector(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.vector(text_words(text.as_py())) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([i for i, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float64()))],
                ["places", "shares"],
            )

    vectors = sorted(rows.select("key", "toxic", vector("text").alias("x")).collect(), key=lambda r: (r.key, r.toxic))
    toxic = np.array([r.toxic for r in vectors], int)
    if len(set(toxic)) < 2 or not chosen:
        return model
    x = np.zeros((len(vectors), len(chosen)), np.float32)
    for i, r in enumerate(vectors):
        x[i, r.x.places] = r.x.shares
    evidence = x[:, [only for _, only in chosen]].sum(axis=1)
    cuts = np.quantile(evidence[toxic == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(toxic == 1, 1 + np.searchsorted(cuts, evidence), 0)
    grade = np.unique(grade, return_inverse=True)[1]  # fewer grades where texts are too few or alike
    model.weights, model.thresholds = fit_grades(x, grade)
    return model


def severity_of(model: SeverityModel) -> Callable[[Column], Column]:
    """A column function from a text to a struct of expected ``severity`` and whether it is ``toxic``."""

    @F.arrow_udf("severity double, toxic boolean")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            above = model.above(text.as_py() for text in texts)
            yield pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)], ["severity", "toxic"])

    return score


def without_toxic(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that do not count as toxic, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = model.above(x.as_py() for x in batch[text])
            yield batch.filter(pa.array(above[:, 0] <= 0.5))

    return docs.mapInArrow(keep, docs.schema)
