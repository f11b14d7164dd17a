"""Word and shingle hashes of many texts at once, in numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. All texts of a chunk are hashed in
one pass over their joined bytes: a running sum of byte values times powers of an odd number gives every
word's polynomial hash as the difference of two entries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

CHUNK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, 2 * CHUNK), _powers(_INVERSE, 2 * CHUNK)


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
    """(text number, bytes) with long texts cut at white space."""
    for i, text in enumerate(texts):
        at = 0
        while len(text) - at > CHUNK:
            cut = _SPACE.search(text, at + CHUNK)
            if cut is None:
                break
            yield i, text[at:cut.start()]
            at = cut.end()
        yield i, text[at:] if at else text


def _hash_words(pieces: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b" ".join(p for _, p in pieces) + b" ", np.uint8)
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[:len(data)], out=total[1:])
    first = np.cumsum([0] + [len(p) + 1 for _, p in pieces])
    owner = np.array([i for i, _ in pieces])[np.searchsorted(first, starts, "right") - 1]
    return mix((total[ends] - total[starts]) * down[starts]), owner


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word of all texts in order, bounds): text i has the hashes from bounds[i] to bounds[i+1]."""
    hashes, owners, group, size = [], [], [], 0
    for i, piece in _pieces([t.lower() for t in texts]):
        if group and size + len(piece) > CHUNK:
            h, o = _hash_words(group)
            hashes.append(h), owners.append(o)
            group, size = [], 0
        group.append((i, piece))
        size += len(piece) + 1
    if group:
        h, o = _hash_words(group)
        hashes.append(h), owners.append(o)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    run = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        run = run * np.uint64(_BASE) + words[k:k + len(run)]
    run = mix(run)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(np.unique(run[a:b - width + 1]))
        else:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = mix(np.atleast_1d(whole))[0] ^ w
            out.append(np.array([mix(np.atleast_1d(whole))[0]] if b > a else [], np.uint64))
    return out
