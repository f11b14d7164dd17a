"""Token ids of whole texts by a byte-level BPE tokenizer, with each piece encoded once.

Such a tokenizer first cuts a text into pieces, which are words, numbers, punctuation and white space, and never merges
across them. Every Python worker keeps the ids of the pieces it has met lately and gives only new ones to the tokenizer.

Most cuts show in two neighbouring bytes, so many texts are cut there at once, and equal parts are looked up once. A part
that still holds several pieces is cut by the full rule.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
import regex

PIECES_KEPT = 400_000
# How byte-level tokenizers cut texts.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


_LETTERS = _byte_letters()
_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_NO_LETTER = (_BYTES < 128) & ~_LETTER
# First bytes of characters that are never white space; those left out begin some that are.
_SOLID = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


def _cuts(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where to cut texts that lie one after another and end at ``ends``: around them, after a letter, and before a space
    that leads a word. A piece begins at each of these places."""
    cut = np.zeros(len(text) + 1, bool)
    cut[1:-1] = _LETTER[text[:-1]] & _NO_LETTER[text[1:]]
    leads = (text[:-1] == 32) & _SOLID[text[1:]]
    leads[ends[(ends > 0) & (ends < len(text))] - 1] = False
    cut[:-2] |= leads
    cut[0] = cut[ends] = True
    return np.flatnonzero(cut)


def default_tokenizer() -> str:
    """Path of the 50k byte-level BPE in the folder named by TOKENIZER_DIR; every machine has it there."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to their ids as little-endian unsigned 32-bit integers.

    The strings of special tokens give these tokens, or are ordinary text with ``special_as_text``.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        bpe = Tokenizer.from_file(path)
        self._model = bpe.model
        special = {} if special_as_text else {t.content: i for i, t in bpe.get_added_tokens_decoder().items()}
        self._special = {text: i.to_bytes(4, "little") for text, i in special.items()}
        self._cut = re.compile("|".join(f"({re.escape(s)})" for s in sorted(special, key=len, reverse=True)) or "(?!)")
        self._lately: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}

    def _encoded(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(letters)])

    def _ids(self, part: str) -> bytes:
        found = self._lately.get(part) or self._before.get(part)
        if not found:
            word = part.isascii() and part.removeprefix(" ").isalpha()
            pieces = [part] if word else _PIECE.findall(part)
            if len(pieces) > 1:
                return b"".join(map(self._ids, pieces))
            found = self._encoded(part)
        self._lately[part] = found
        return found

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without special tokens."""
        raw = [t.encode() for t in texts]
        ends = np.cumsum([len(t) for t in raw], dtype=np.int64)
        if not len(ends) or not ends[-1]:
            return [b""] * len(texts)
        joined = b"".join(raw)
        cuts = _cuts(np.frombuffer(joined, np.uint8), ends)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(joined)).dictionary_encode()
        known, different = self._lately.get, parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([known(p) or self._ids(p) for p in different], pa.large_binary()).take(parts.indices)
        _, starts, data = ids.buffers()
        stops = np.frombuffer(starts, np.int64)[np.searchsorted(cuts, ends)].tolist()
        return [data[a:b].to_pybytes() for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._lately) > PIECES_KEPT:
            self._before, self._lately = self._lately, {}
        split = [[p for p in self._cut.split(t) if p] if self._cut.search(t) else [t] for t in texts]
        plain = iter(self._encode_plain([p for parts in split for p in parts if p not in self._special]))
        return [b"".join([self._special.get(p) or next(plain) for p in parts]) for parts in split]


@functools.cache
def encoder(path: str, special_as_text: bool = False) -> Encoder:
    return Encoder(path, special_as_text)


def encoded(column: pa.Array, path: str, special_as_text: bool = False) -> list[bytes]:
    """Ids of each text of an Arrow column; a null text is empty."""
    return encoder(path, special_as_text).encode([t or "" for t in column.to_pylist()])
