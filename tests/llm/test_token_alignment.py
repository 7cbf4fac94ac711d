"""Alignment of two tokenizers: the intersection, and whole texts against a plain count."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postpulse.llm import token_alignment as ta
from postpulse.llm.jobs import document_token_alignment
from postpulse.llm.pieces import read_model
from postpulse.sources.tables import read_table

TEXTS = [
    None, "", " ", "a  b ", "\x00a\t\n", "a▁ b", "ﬁ ½ 🤗 ", "<s> <|endoftext|> </s>", "a\n  b \n c\x1f d  e", "word it's " * 3_000,
    "x" * 30_000, "same", "same", "12 345\r\n\r\n  x", "日本語 の テキスト", "é" * 40 + "  !?",
]


def test_common_ends_are_those_of_both():
    chosen = random.Random(4)
    for _ in range(300):
        a, b = (sorted(chosen.sample(range(1, 60), chosen.choice([0, 1, 3, 20, 50]))) for _ in "ab")
        both = sorted({*a} & {*b})
        assert ta.common_ends(a, b) == ([a.index(x) for x in both], [b.index(x) for x in both])


def _plain(texts):
    """The expected rows, from whole texts and sets of ends."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte, aligned, counts = ta.byte_of_character(), [], Counter()

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    for text in texts:
        a = [(i, bytes(byte[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in second.encode(text or "")]
        if not text or b"".join(x for _, x in a) != (" " + text).encode() or b"".join(x for _, x in b) != (" " + text).encode():
            aligned.append([])
            continue
        ends = [{len(b"".join(x for _, x in side[: k + 1])) for k in range(len(side))} if len(side) < 3_000 else None for side in (a, b)]
        if None in ends:
            ends = []
            for side in (a, b):
                at, found = 0, set()
                for _, x in side:
                    at += len(x)
                    found.add(at)
                ends.append(found)
        groups = defaultdict(lambda: ([], []))
        common = sorted(ends[0] & ends[1])
        for n, side in enumerate((a, b)):
            at = group = 0
            for i, x in side:
                at += len(x)
                groups[group][n].append(i)
                group += at == common[group]
        aligned.append(list(groups.values()))
        counts.update({(x, y) for a, b in groups.values() for x in a for y in b})
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for groups in aligned:
        links = [(x, y) for a, b in groups for x in a for y in b]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links), text,
        )


def test_alignment_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK", 20_000)
    docs = spark.createDataFrame([(f"k{i}", t, 1) for i, t in enumerate(TEXTS)], "doc_id string, text string, n_a int").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in ta.align_tokens(docs, ta.read_tokenizer(), read_model()).collect()}
    assert [found[f"k{i}"] for i in range(len(TEXTS))] == list(_plain(TEXTS))
    assert ta.align_tokens(docs.limit(0), ta.read_tokenizer(), read_model()).collect() == []


def test_words_are_aligned_once():
    aligner = ta.Aligner(ta.read_tokenizer(), read_model())
    assert aligner.words(" a  b\n c ") == [" a", "  b\n c "] and not aligner.whole_texts


def test_documents_equal_a_plain_count(spark, sf0001):
    docs = read_table(spark, sf0001, "documents").select("doc_id", "text").collect()
    found = {r.doc_id: tuple(r)[1:] for r in document_token_alignment(spark, sf0001).collect()}
    for row, (*numbers, text) in zip(docs, _plain([r.text for r in docs]), strict=True):
        assert found[row.doc_id] == (*numbers, hashlib.sha256(text.encode()).hexdigest() if text else "")
