"""Packing: ids equal the tokenizer's, every token is placed once and sequences are well filled."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepulse.llm.packing import OpenSequences, pack_documents
from carepulse.llm.tokens import _PIECE, Encoder, _cuts, default_tokenizer

ODD = ["", " ", "  two  spaces ", "a\n b", "a \nb", "tab\t x", "<|endoftext|> x", "it's we'll", " x   y", "a \x1cb",
       "Ġ Ġx", "é 漢字 漢 字 🙂 🙂", "line one.\nLine two  \n\n  three", "1 22 333 a1 b", "x" * 5000, " lead", "end \n ", "x",
       "a \xa0b \u2003c \u3000 d", "a\t \nb", "don't 'tis ' s", "b  <|endoftext|>  <|endoftext|>", "тест, тест  тест"]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_equal_the_tokenizers(special_as_text):
    bpe = Tokenizer.from_file(default_tokenizer())
    bpe.encode_special_tokens = special_as_text
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("ab .,'1\n\t é  s", k=rng.randint(1, 60))) for _ in range(3000)]
    encoder = Encoder(default_tokenizer(), special_as_text)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [
            bpe.encode(t, add_special_tokens=False).ids for t in texts]


def test_texts_are_cut_only_where_pieces_begin():
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices("ab .,'1\n\t é\u2003 s", k=rng.randint(0, 60))) for _ in range(3000)]
    begins, ends = {0}, [0]
    for text in texts:
        at = ends[-1]
        for piece in _PIECE.findall(text):
            begins.add(at)
            at += len(piece.encode())
        ends.append(at)
    cuts = _cuts(np.frombuffer("".join(texts).encode(), np.uint8), np.array(ends[1:]))
    assert set(ends) <= set(cuts.tolist()) <= begins | {ends[-1]} and len(cuts) > len(begins) / 3


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    texts = [None, *ODD, *(" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 4000))) for _ in range(200))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] * 2, "doc_id long, text string, piece int")
    rows = pack_documents(docs.coalesce(2)).collect()
    bpe = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and 1 <= r.length <= 1024
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = bpe.encode(text or "", add_special_tokens=False).ids + [2]
        got = sorted(pieces[i], key=lambda r: r.piece)
        assert len(got) == 2 * -(-len(ids) // 1024)
        assert np.frombuffer(b"".join(r.ids for r in got[::2]), "<u4").tolist() == ids
        assert all(r.length == 1024 for r in got if r.piece)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 1024 + 2


@pytest.mark.parametrize("most_open", [1, 3, 50])
def test_best_fit_matches_a_plain_search(most_open):
    rng, bins, free = random.Random(most_open), OpenSequences(20, most_open), {}
    for _ in range(2000):
        length = rng.randint(1, 20)
        sequence, offset = bins.place(length)
        fitting = [space for space in free.values() if space >= length]
        assert free.get(sequence, 20) == (min(fitting) if fitting else 20) == 20 - offset
        free[sequence] = 20 - offset - length
        if not free[sequence]:
            del free[sequence]
        elif len(free) > most_open:
            closed = {s for s, space in free.items() if space == min(free.values())}
            kept = {s for spaces in bins.by_space.values() for s in spaces}
            assert len(free.keys() - kept) == 1 and free.keys() - kept <= closed
            del free[(free.keys() - kept).pop()]


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
