"""Token counts of texts under a SentencePiece model.

Most words of a text are in the vocabulary as they stand.  Which vocabulary
strings encode alone as one token is proven once, before any text is read
(``whole_tokens``): a string can be in the vocabulary and still be cut in two,
since merges happen in a fixed order.  Words of a text that are in this table
count 1.  Only the others are merged by the model, each distinct one once per
task (see ``pieces``).

A null or empty text has 0 tokens.  Texts of any length are counted whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.llm.pieces import MARKER, MarkedWords


def whole_tokens(model: bytes) -> dict[str, int]:
    """Marked words of the vocabulary that the model encodes as one token, each with the count 1.

    There are at most as many as the model has pieces.
    """
    words = MarkedWords(model, len)
    pieces = map(words.model.id_to_piece, range(words.model.get_piece_size()))
    marked = sorted({p.replace(MARKER, " ") for p in pieces if p.startswith(MARKER)})
    alone = [len(ids) == 1 for ids in words.segment(marked)]
    return {} if words.whole_texts else dict.fromkeys(compress(marked, alone), 1)


def token_counter(model: bytes) -> Callable[[Column], Column]:
    """A column function from a text to its number of tokens, without begin and end tokens."""
    known = whole_tokens(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counts = MarkedWords(model, len, known)
        for texts in batches:
            yield pa.array(map(sum, counts.values(text.as_py() for text in texts)), pa.int64())

    return count
