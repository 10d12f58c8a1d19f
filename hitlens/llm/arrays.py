"""Texts as flat arrays: characters, words, word hashes and word shingles of many documents at once.

Tasks work on runs of documents whose characters lie in one array, so that the work per character is
a few array operations. A word is a longest run of letters and digits, compared without case.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_CHARS = 400_000
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@cache
def tables() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case form if it is a letter or digit, else 0; and whether it is a letter."""
    fold = np.zeros(sys.maxunicode + 1, np.uint32)
    letter = np.zeros(len(fold), bool)
    for c in range(0x40000):  # the planes above hold no letters
        x = chr(c)
        fold[c] = ord(x.lower()[0]) if x.isalnum() else 0
        letter[c] = x.isalpha()
    return fold, letter


def runs(column: pa.Array, chars: int = RUN_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``chars`` characters each."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    group = (np.cumsum(size, dtype=np.int64) - size) // chars
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    return ((a, b) for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a line feed, and where each text starts (one more than texts)."""
    texts = [t or "" for t in texts]
    points = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = int(_BASE), pow(int(_BASE), -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(n, b, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(31))


def words(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first character and end of each word, and where each text's words start (one more than texts)."""
    folded = tables()[0][points]
    inside = folded > 0
    change = np.flatnonzero(np.diff(inside, prepend=False))  # every text ends in a line feed
    first, end = change[::2], change[1::2]
    power, inverse = _powers(1 << max(20, int(len(points)).bit_length()))
    total = np.cumsum(folded * power[: len(points)], dtype=np.uint64)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return mixed((total[end - 1] - before) * inverse[first]), first, end, np.searchsorted(first, starts)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and where each text's runs start.

    A text of fewer words has one run, of all its words; a text without words has none.
    """
    count = np.diff(bounds)
    own = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out = np.concatenate([[0], np.cumsum(own)])
    at = np.repeat(bounds[:-1] - out[:-1], own) + np.arange(out[-1])
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    limit = np.repeat(bounds[1:], own)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(at + k < limit, padded[at + k], np.uint64(k + 1))
    return mixed(total), out
