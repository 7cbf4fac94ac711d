"""Text quality by attention over passages.

A document is labelled as a whole, but what makes it bad may stand in one part of
it.  So a text is cut into passages, each passage is encoded by itself, and a gated
attention decides how much each counts (multiple-instance learning; Ilse, Tomczak
and Welling, ICML 2018).  With ``x`` a passage's features:

    h = tanh(x.E)                     the passage's encoding
    a = softmax(w.(tanh(h.V) * sigmoid(h.U)))   its weight among the text's passages
    score = sigmoid(c.sum(a * h))     the chance of label 1

Encoding, attention and score are learned together, from document labels alone.

Features are shares of pairs of neighbouring characters by kind (small letter,
capital, digit, end of sentence, symbol ...), and how much of the passage repeats
earlier words of the text.  They describe how a text is written, not its language.

A passage has ``PASSAGE`` words.  A text of more than ``MOST_PASSAGES`` such passages
is cut into that many equal ones, so that every text is read whole and no text needs
more memory than its length.  A null or empty text is one passage without
characters.  Repeated rows count as often as they occur.  Without labels of both
kinds every text has the score 0.5.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.words import labelled_sample

PASSAGE, MOST_PASSAGES = 64, 64
#: Characters that are encoded at a time.
STRETCH = 500_000

SPACE, BREAK, SMALL, CAPITAL, LETTER, DIGIT, STOP, MARK, PUNCTUATION, SYMBOL, OTHER = range(11)
KINDS = 11
#: Kinds of Unicode categories; white space, ``.,`` and ``!?`` are set apart.
CATEGORIES = {"Ll": SMALL, "Lu": CAPITAL, "L": LETTER, "M": LETTER, "N": DIGIT, "P": PUNCTUATION, "S": SYMBOL}
FEATURES = KINDS * KINDS + 2


@cache
def character_kinds() -> np.ndarray:
    """The kind of every character of the basic plane; others are symbols."""
    kinds = np.full(0x10000, OTHER, np.uint8)
    for code in range(0x10000):
        category = unicodedata.category(chr(code))
        kinds[code] = CATEGORIES.get(category, CATEGORIES.get(category[0], OTHER))
    for characters, kind in ((" ", SPACE), ("\t\n\v\f\r", BREAK), (".,", STOP), ("!?", MARK)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def _earlier_words(codes: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word whether the same word stands earlier in its text.  ``codes`` is 0 outside words."""
    codes, starts = codes[starts[0] :], starts - starts[0]
    letter = (np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))).astype(np.uint64)
    mixed = (codes + np.uint64(1)) * (letter * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = np.where(codes > 0, (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), np.uint64(0))
    words = np.add.reduceat(mixed, starts) + text.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    first = np.zeros(len(words), bool)
    first[np.unique(words, return_index=True)[1]] = True
    return ~first


def passage_features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts' passages, in order, and the number of passages of each text."""
    # The line feed in front gives every text a character before its first.
    coded = [np.frombuffer(("\n" + (text or "")).encode("utf-32-le"), np.uint32) for text in texts]
    lengths = np.array([len(c) for c in coded])
    codes = np.concatenate(coded)
    kinds = np.full(len(codes), SYMBOL, np.uint8)
    plain = codes < 0x10000
    kinds[plain] = character_kinds()[codes[plain]]
    text = np.repeat(np.arange(len(texts)), lengths)

    inside = kinds > BREAK
    begins = inside & ~np.concatenate([[False], inside[:-1]])
    words = np.bincount(text[begins], minlength=len(texts))
    size = np.maximum(PASSAGE, -(-words // MOST_PASSAGES))
    passages = np.maximum(1, -(-words // size))
    first = np.cumsum(passages) - passages
    # Number of each character's word in its text; what stands before the first word belongs to it.
    number = np.cumsum(begins) - np.repeat(np.cumsum(words) - words, lengths)
    passage = first[text] + np.maximum(number - 1, 0) // size[text]

    total = int(passages.sum())
    pair = kinds[:-1].astype(np.int64) * KINDS + kinds[1:]
    within = np.ones(len(codes) - 1, bool)
    within[np.cumsum(lengths)[:-1] - 1] = False
    counts = np.bincount((passage[1:] * KINDS * KINDS + pair)[within], minlength=total * KINDS * KINDS)
    counts = counts.reshape(total, KINDS * KINDS).astype(np.float32)
    features = np.zeros((total, FEATURES), np.float32)
    characters = counts.sum(axis=1)
    features[:, :-2] = np.sqrt(counts / np.maximum(characters, 1)[:, None])
    if begins.any():
        starts = np.flatnonzero(begins)
        repeated = _earlier_words(np.where(inside, codes, 0).astype(np.uint64), starts, text[starts])
        in_passage = np.bincount(passage[starts], minlength=total)
        features[:, -2] = np.bincount(passage[starts], repeated, total) / np.maximum(in_passage, 1)
        features[:, -1] = np.log1p(in_passage) / np.log1p(PASSAGE)
    return features, passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class PassageModel:
    """Weights of the encoding ``E``, the attention ``V``, ``U`` and ``w``, and the score ``c``."""

    def __init__(self, width: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        shapes = {"E": (FEATURES + 1, width), "V": (width, width), "U": (width, width), "w": (width,), "c": (width + 1,)}
        self.weights = {name: draw(0, shape[0] ** -0.5, shape).astype(np.float32) for name, shape in shapes.items()}
        self.weights["c"][:] = 0

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        p, starts = self.weights, np.cumsum(passages) - passages
        h = np.tanh(x @ p["E"][:-1] + p["E"][-1])
        tanh, gate = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        strength = (tanh * gate) @ p["w"]
        strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, starts), passages))
        weight = strength / np.repeat(np.add.reduceat(strength, starts), passages)
        whole = np.add.reduceat(weight[:, None] * h, starts)
        score = _sigmoid(whole @ p["c"][:-1] + p["c"][-1])
        return {"h": h, "tanh": tanh, "gate": gate, "weight": weight, "whole": whole, "score": score, "starts": starts}

    def gradients(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        p, f = self.weights, self.forward(x, passages)
        h, tanh, gate, weight = f["h"], f["tanh"], f["gate"], f["weight"]
        error = ((f["score"] - label) / len(label)).astype(np.float32)
        to_whole = np.repeat(error, passages)[:, None] * p["c"][:-1]
        to_weight = (to_whole * h).sum(axis=1)
        mean = np.repeat(np.add.reduceat(weight * to_weight, f["starts"]), passages)
        to_strength = (weight * (to_weight - mean))[:, None]
        to_tanh = to_strength * p["w"] * gate * (1 - tanh**2)
        to_gate = to_strength * p["w"] * tanh * gate * (1 - gate)
        to_h = weight[:, None] * to_whole + to_tanh @ p["V"].T + to_gate @ p["U"].T
        to_sum = to_h * (1 - h**2)
        return {
            "E": np.vstack([x.T @ to_sum, to_sum.sum(axis=0)]),
            "V": h.T @ to_tanh,
            "U": h.T @ to_gate,
            "w": (to_strength * tanh * gate).sum(axis=0),
            "c": np.append(f["whole"].T @ error, error.sum()),
        }

    def fit(self, x: np.ndarray, passages: np.ndarray, label: np.ndarray, steps: int = 300, rate: float = 0.02, decay: float = 1e-4):
        """Minimise the log loss with small weights (Adam)."""
        moments = {name: [np.zeros_like(w), np.zeros_like(w)] for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self.gradients(x, passages, label).items():
                slope = slope + decay * self.weights[name]
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                self.weights[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance of label 1 of each text."""
        found, stretch, length = [np.empty(0)], [], 0
        for i, text in enumerate(texts, start=1):
            stretch.append(text)
            length += len(text or "")
            if length >= STRETCH or i == len(texts):
                found.append(self.forward(*passage_features(stretch))["score"])
                stretch, length = [], 0
        return np.concatenate(found)


def learn_quality(texts: DataFrame, labels: DataFrame, sample: int = 5_000) -> PassageModel:
    """A model from ``(key, text)`` and ``(key, label)`` with labels 0 and 1.

    ``sample`` bounds the labels learned from (see ``labelled_sample``).  Only their
    features leave the tasks: at most ``MOST_PASSAGES`` short vectors for each text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x, _ = passage_features([batch["text"][row].as_py()])
                cells = [[batch["key"][row].as_py()], [batch["label"][row].as_py()], [x.astype(np.float16).tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(cells, types, strict=True)], ["key", "label", "x"])

    labelled = labelled_sample(texts, labels.where("label IN (0, 1)"), sample)
    labelled = labelled.select("key", F.col("label").cast("int").alias("label"), "text")
    types = [pa.int64(), pa.int32(), pa.binary()]
    model = PassageModel()
    rows = labelled.mapInArrow(encode, "key long, label int, x binary").collect()
    rows.sort(key=lambda row: (row.key, row.label, bytes(row.x)))
    label = np.array([row.label for row in rows], float)
    if len(set(label)) == 2:
        bags = [np.frombuffer(row.x, np.float16).reshape(-1, FEATURES) for row in rows]
        model.fit(np.concatenate(bags).astype(np.float32), np.array([len(bag) for bag in bags]), label)
    return model


def quality_of(model: PassageModel) -> Callable[[Column], Column]:
    """A column function from a text to the chance of label 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist()), pa.float64())

    return score
