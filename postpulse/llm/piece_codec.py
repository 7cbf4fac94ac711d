"""SentencePiece encoding and decoding.

Each task keeps a table of the distinct marked words it has met (see
``pieces``).  A word is segmented once; a text's ids are the ids of its words,
joined by position.  Words are not shuffled: a table for all tasks would cost
a row for every word of the corpus, and saves only the segmentation of words
that several tasks share.

A null or empty text has no ids, and no ids decode to an empty text.  Texts of
any length are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postpulse.llm.pieces import MarkedWords

#: Rows that are encoded before their results leave the task.
ROWS = 256


def _few(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for rows in batches:
        for start in range(0, len(rows), ROWS):
            yield rows.slice(start, ROWS)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _encode(words: MarkedWords, texts: Iterable[str | None]) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(ids), np.int32) for ids in words.values(texts)]


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *ids]))


def encoder(model: bytes) -> Callable[[Column], Column]:
    """A column function from a text to its ids (``array<int>``), without begin and end ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = MarkedWords(model, _packed)
        for texts in _few(batches):
            yield _id_lists(_encode(words, texts.to_pylist()))

    return encode


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A column function from ids to the text they stand for."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = SentencePieceProcessor(model_proto=model)
        for ids in _few(batches):
            yield pa.array([pieces.decode(x.as_py() or []) for x in ids], pa.string())

    return decode


def round_trip(model: bytes) -> Callable[[Column], Column]:
    """A column function from a text to a struct of its ``ids`` and the ``text`` they decode to."""

    @F.arrow_udf("ids array<int>, text string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = MarkedWords(model, _packed)
        for texts in _few(batches):
            ids = _encode(words, texts.to_pylist())
            decoded = pa.array([words.model.decode(x.tolist()) for x in ids], pa.string())
            yield pa.StructArray.from_arrays([_id_lists(ids), decoded], ["ids", "text"])

    return encode_and_decode
