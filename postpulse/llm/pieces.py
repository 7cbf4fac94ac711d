"""SentencePiece models, and texts cut where no piece can cross.

SentencePiece writes white space as a marker in front of the word it precedes.
In most models a piece holds markers only at its start, so segmentation never
joins what stands on the two sides of a marked word's beginning.  A marked word
can then be segmented by itself, once, wherever it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from sentencepiece import SentencePieceProcessor

MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]*[^ {MARKER}]+|[ {MARKER}]+")
#: Marked words that a task remembers, and characters of text that it cuts at a time.
MOST_WORDS, STRETCH = 400_000, 1_000_000
#: Slots, by hash, that tell which words were met in an earlier stretch.
SLOTS = 1 << 22


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the 32k BPE model in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def pieces_stay_in_words(model: SentencePieceProcessor) -> bool:
    """Whether each marked word can be segmented by itself: no piece has a marker
    after another character, and the model leaves the text as it is."""
    inner = re.compile(f"[^{MARKER}]{MARKER}")
    probe = " a  ﬁ ½\tB́ "
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return model.decode(model.encode(probe)) == probe and not any(map(inner.search, pieces))


class MarkedWords:
    """A task's table of distinct marked words, each with ``value`` of its ids.

    A word enters the table when a second stretch of text has it.  Most distinct
    words of a corpus occur once, and remembering them would take most of the memory.
    ``known`` holds words whose value is given; a full table starts again from these.
    """

    def __init__(self, model: bytes, value: Callable, known: dict | None = None):
        self.model = SentencePieceProcessor(model_proto=model)
        self.whole_texts = not pieces_stay_in_words(self.model)
        self.value, self.known = value, known or {}
        self.table = dict(self.known)
        self.met = bytearray(SLOTS)

    def segment(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        if self.whole_texts:
            return self.model.encode(words, num_threads=1)
        # The model puts a marker in front itself, and gives no ids for the text of a marker alone.
        marker = self.model.encode(". ")[len(self.model.encode(".")) :]
        return [ids or marker for ids in self.model.encode([word[1:] for word in words], num_threads=1)]

    def split(self, text: str) -> list[str]:
        if self.whole_texts or not text:
            return [text] * bool(text)
        return _MARKED_WORD.findall(" " + text)

    def values(self, texts: Iterable[str | None]) -> Iterator[list]:
        """For each text the values of its marked words in order; none for null or no text."""
        stretch, length = [], 0
        for text in texts:
            stretch.append(self.split(text or ""))
            length += len(text or "")
            if length >= STRETCH:
                yield from self._look_up(stretch)
                stretch, length = [], 0
        yield from self._look_up(stretch)

    def _look_up(self, texts: list[list[str]]) -> Iterator[list]:
        new = list(set(chain.from_iterable(texts)) - self.table.keys())
        values = dict(zip(new, map(self.value, self.segment(new)), strict=True))
        for words in texts:
            yield [self.table[word] if word in self.table else values[word] for word in words]
        self._remember(values)

    def _remember(self, values: dict) -> None:
        """Puts the words that an earlier stretch had too into the table."""
        again = {}
        for word, value in values.items():
            slot = hash(word) % SLOTS
            if self.met[slot]:
                again[word] = value
            self.met[slot] = 1
        if len(self.table) + len(again) > MOST_WORDS:
            self.table, self.met = dict(self.known), bytearray(SLOTS)
        self.table.update(again)
