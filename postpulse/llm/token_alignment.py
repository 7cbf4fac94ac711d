"""Which tokens of two tokenizers stand for the same part of a text.

A text is encoded by a byte-level BPE tokenizer (A) and by a SentencePiece model (B).
Where a token of each ends at the same byte, the text can be cut for both, and the
cuts slice the tokens into groups that stand for the same bytes.  The common ends are
found by a galloping intersection: each end of the shorter list is searched for in the
longer one from the last place on, in steps that double, and then by halves.

Tokens of a group are linked with each other.  How many texts hold a pair of linked
ids tells which ids are counterparts, as a table for moving embeddings or
probabilities from one vocabulary to the other needs.

Neither tokenizer joins what stands before a space with what follows it, so a word is
aligned once for a block of texts, and texts are rows of word numbers.  Blocks keep
what is shuffled small: a pair of ids is one row for each block, not for each text.

A null or empty text has no tokens, and neither has one that a tokenizer cannot give
back byte by byte, such as one with SentencePiece's own marker in it.  Repeated rows
count as often as they occur.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm.pieces import MARKER
from postpulse.llm.words import stored

#: Characters of the texts of a block, of words encoded at a time, and texts returned at a time.
BLOCK, STRETCH, ROWS = 8_000_000, 20_000, 256
_WORD_START = re.compile(r"(?<=\S)(?= +[^ ])")
_SPACE_WITHIN = re.compile(r"\S ")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default the 50k byte-level BPE one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and those from 256 on for the other bytes in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Places in ``a`` and in ``b`` of the numbers that are in both; both are strictly ascending."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    in_a, in_b, at, last = [], [], 0, len(b)
    for i, end in enumerate(a):
        if at < last and b[at] < end:
            step = 1
            while at + step < last and b[at + step] < end:
                at += step
                step *= 2
            at = bisect_left(b, end, at + 1, min(at + step + 1, last))
        if at == last:
            break
        if b[at] == end:
            in_a.append(i)
            in_b.append(at)
            at += 1
    return in_a, in_b


class Aligned(NamedTuple):
    """Groups of tokens: how many each word has, or -1 if a tokenizer changes the word; how many tokens of A
    and of B each group has; and its links, as ``id of A << 32 | id of B``."""

    per_word: np.ndarray
    sizes: np.ndarray
    links: np.ndarray


NO_GROUPS = np.empty((0, 2), int), np.empty(0, int)


class Aligner:
    """Aligns the tokens of texts that start with a space."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        byte, vocabulary = byte_of_character(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for entry, i in vocabulary.items():
            self.a_bytes[i] = bytes(map(byte.__getitem__, entry))
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARKER, " ").encode() for i, piece in pieces
        ]
        tokens = (token.decode(errors="replace") for token in chain(self.a_bytes, self.b_bytes))
        self.whole_texts = any(map(_SPACE_WITHIN.search, tokens))

    def words(self, text: str) -> list[str]:
        """The parts of a text that can be aligned by themselves, each with the space before it."""
        return [text] if self.whole_texts else _WORD_START.split(text)

    def align(self, words: Iterable[str]) -> Iterator[Aligned]:
        """Aligns the words, many at a time."""
        stretch, size = [], 0
        for word in words:
            # White space at the end of a text is cut differently when a word follows.
            alone = self.whole_texts or word[-1].isspace()
            if stretch and (alone or size >= STRETCH):
                yield from self._align(stretch)
                stretch, size = [], 0
            if alone:
                yield from self._align([word])
            else:
                stretch.append(word)
                size += len(word)
        if stretch:
            yield from self._align(stretch)

    def _align(self, words: list[str]) -> Iterator[Aligned]:
        coded = [word.encode() for word in words]
        content = b"".join(coded)
        text = content.decode()
        (found,) = self.a.encode_batch_fast([text], add_special_tokens=False)
        a, b = found.ids, self.b.encode(text[1:])
        a_parts, b_parts = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b"".join(a_parts) == b"".join(b_parts) == content:
            if len(words) > 1:
                for word in words:
                    yield from self._align([word])
            else:
                yield Aligned(np.array([-1]), *NO_GROUPS)
            return
        a_ends = list(accumulate(map(len, a_parts)))
        in_a, in_b = common_ends(a_ends, list(accumulate(map(len, b_parts))))
        x, y = np.array([-1, *in_a]) + 1, np.array([-1, *in_b]) + 1
        sizes = np.stack([np.diff(x), np.diff(y)], axis=1)
        links = sizes.prod(axis=1)
        number, width = _expand(np.zeros(len(links), int), links), np.repeat(sizes[:, 1], links)
        first = np.array(a, np.int64)[np.repeat(x[:-1], links) + number // width]
        second = np.array(b, np.int64)[np.repeat(y[:-1], links) + number % width]
        # Where each word ends among the groups.
        ends = np.searchsorted(np.array(a_ends)[in_a], np.cumsum(list(map(len, coded)))) + 1
        yield Aligned(np.diff(ends, prepend=0), sizes, first << 32 | second)


def notations(sizes: np.ndarray, links: np.ndarray, pairs: np.ndarray) -> list[str]:
    """Each group as text, as in ``a1,a2|b1``, from its size and its links' places in ``pairs``."""
    a, b = list(map(str, (pairs >> 32).tolist())), list(map(str, (pairs & 0xFFFFFFFF).tolist()))
    both = list(map("|".join, zip(a, b, strict=True)))
    starts, links, found = np.cumsum(sizes.prod(axis=1)).tolist(), links.tolist(), []
    for start, end, width in zip([0, *starts], starts, sizes[:, 1].tolist()):
        if end - start == 1:
            found.append(both[links[start]])
        else:
            found.append(",".join([a[i] for i in links[start:end:width]]) + "|" + ",".join([b[i] for i in links[start : start + width]]))
    return found


def _lists(values: np.ndarray, sizes: Sequence[int]) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values, pa.int32()))


def _one(values: pa.Array) -> pa.ListArray:
    """One row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of the parts of ``values`` between ``ends``, which start with 0; a part may be empty."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ends])


def _expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start, as many as its size says."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)


#: What is known of a block: everything about its texts, packed, and of each distinct pair of
#: ids how many texts hold it.
BLOCK_FIELDS = "block long, texts binary, pairs array<long>, holders array<long>"


def _packed(columns: dict[str, pa.Array]) -> bytes:
    """Columns of any lengths, compressed."""
    batch = pa.RecordBatch.from_arrays([_one(values) for values in columns.values()], list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: pa.Scalar) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}


def _holders(texts: list[np.ndarray], links: np.ndarray, per_word: np.ndarray, pairs: int) -> np.ndarray:
    """How many texts hold each pair, from the texts' words and the words' links."""
    starts, found = np.cumsum(per_word) - per_word, np.zeros(pairs, np.int64)
    for start in range(0, len(texts), ROWS):
        few = texts[start : start + ROWS]
        text = np.repeat(np.arange(len(few)), [len(words) for words in few])
        text, word = np.divmod(np.unique(text * len(per_word) + np.concatenate(few)), max(1, len(per_word)))
        held = np.repeat(text * pairs, per_word[word]) + links[_expand(starts[word], per_word[word])]
        found += np.bincount(np.unique(held) % max(1, pairs), minlength=pairs)
    return found


def _block(aligner: Aligner, number: int, keys: list, texts: list[np.ndarray], words: dict[str, int], key_type: pa.DataType) -> pa.RecordBatch:
    parts = [Aligned(np.empty(0, int), *NO_GROUPS), *aligner.align(words)]
    groups, sizes, links = map(np.concatenate, zip(*parts, strict=True))
    changed, groups = groups < 0, np.maximum(groups, 0)
    texts = [text[:0] if changed[text].any() else text for text in texts]
    per_word = _sums(sizes.prod(axis=1), np.cumsum([0, *groups]))
    pairs, links = np.unique(links, return_inverse=True)
    holders = _holders(texts, links, per_word, len(pairs))
    about_texts = {
        "keys": pa.array(keys, key_type),
        "texts": _lists(np.concatenate(texts), [len(text) for text in texts]),
        "groups": pa.array(groups, pa.int32()),
        "sizes": pa.array(sizes.ravel(), pa.int32()),
        "links": pa.array(links, pa.int32()),
        "pairs": pa.array(pairs),
    }
    columns = [pa.array([number], pa.int64()), pa.array([_packed(about_texts)]), _one(pa.array(pairs)), _one(pa.array(holders))]
    return pa.RecordBatch.from_arrays(columns, ["block", "texts", "pairs", "holders"])


def _flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of lists in a row, and where each list ends, starting with 0."""
    ends = np.asarray(lists.offsets)
    return np.asarray(lists.flatten()), ends - ends[0]


def align_tokens(docs: DataFrame, tokenizer: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The alignment of each text of ``docs``, and how common its links are in all of them.

    Returns ``key``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens
    in one group), ``n_best`` (links that, for their id of A, as many texts hold as any
    other), ``count_sum`` (texts that hold the link, summed over links) and ``groups`` (the ids
    of A and of B in each group, as in ``a1,a2|b1;a3|b2,b3``).
    """
    key_type = to_arrow_type(docs.schema[key].dataType)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer, model)
        number = TaskContext.get().partitionId() << 32
        keys, texts, words, length = [], [], {}, 0
        for batch in batches:
            for value, content in zip(batch[0].to_pylist(), batch[1], strict=True):
                content = content.as_py() or ""
                keys.append(value)
                cut = aligner.words(" " + content) if content else []
                texts.append(np.array([words.setdefault(word, len(words)) for word in cut], np.int32))
                length += len(content) + 1
                if length >= BLOCK:
                    yield _block(aligner, number, keys, texts, words, key_type)
                    number += 1
                    keys, texts, words, length = [], [], {}, 0
        if keys:
            yield _block(aligner, number, keys, texts, words, key_type)

    def look_up(block: pa.Table, counts: pa.Table) -> pa.Table:
        row = _unpacked(block["texts"][0])
        count, best = np.zeros((2, len(counts)), np.int64)
        place = np.asarray(counts["place"])
        count[place], best[place] = np.asarray(counts["count"]), np.asarray(counts["best"])
        words, ends = _flat(row["texts"])
        links, sizes = np.asarray(row["links"]), np.asarray(row["sizes"]).reshape(-1, 2)
        group_ends = np.cumsum([0, *np.asarray(row["groups"])])
        link_ends = np.concatenate([[0], np.cumsum(sizes.prod(axis=1))])[group_ends]
        of_word = [
            *(_sums(tokens, group_ends) for tokens in sizes.T),
            np.diff(group_ends),
            np.diff(link_ends),
            _sums(best[links], link_ends),
            _sums(count[links], link_ends),
        ]
        numbers = [pa.array(_sums(values[words], ends), pa.int64()) for values in of_word]
        groups, keys = notations(sizes, links, np.asarray(row["pairs"])), row["keys"]
        groups = [";".join(groups[x:y]) for x, y in zip(group_ends[:-1], group_ends[1:], strict=True)]
        batches = []
        for start in range(0, len(keys), ROWS):
            cuts = ends[start : start + ROWS + 1]
            lines = [";".join([groups[w] for w in words[x:y]]) for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
            columns = [keys.slice(start, ROWS), *(n.slice(start, ROWS) for n in numbers), pa.array(lines, pa.string())]
            batches.append(pa.RecordBatch.from_arrays(columns, result_names))
        return pa.Table.from_batches(batches)

    result_names = [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    result = ", ".join([f"`{key}` {docs.schema[key].dataType.simpleString()}", *(f"{name} long" for name in result_names[1:-1]), "groups string"])
    blocks = stored(docs.select(key, text).mapInArrow(to_blocks, BLOCK_FIELDS), "alignment-blocks")
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.holders").alias("holders"))
    # At most as many rows as both vocabularies have pairs, and for each id of A as B has ids.
    counts = pairs.groupBy("pair").agg(F.sum("holders").alias("count"))
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = counts.select("pair", "count", (F.col("count") == F.max("count").over(same_a)).cast("long").alias("best"))
    looked_up = pairs.join(counts, "pair").select(F.col("block").alias("in_block"), "place", "count", "best")
    return blocks.select("block", "texts").groupBy("block").cogroup(looked_up.groupBy("in_block")).applyInArrow(look_up, result)
