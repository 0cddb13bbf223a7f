"""Hashes of words and of runs of words, computed for many texts at once in numpy.

A word is a run of bytes other than ASCII white space. Its hash is a polynomial in its bytes,
read off a running sum over all texts, then mixed. Arithmetic wraps modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WIDTH = 5
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers_of_size(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_of_size(1 << max(20, (n - 1).bit_length()))


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive index ranges whose texts hold about ``limit`` bytes, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    space = _SPACE[data]
    before = np.concatenate(([True], space[:-1]))
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(space & ~before)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    limits = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, limits), prepend=0)


def shingles(texts: list[bytes], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the number of runs of each text.

    A text of fewer words has one run of all of them; a text without words has none.
    """
    words, n = word_hashes(texts)
    runs = np.maximum(n - width + 1, np.minimum(n, 1))
    ends = np.cumsum(n)
    at = np.arange(runs.sum()) + np.repeat(ends - n - (np.cumsum(runs) - runs), runs)
    last = np.repeat(ends, runs)
    out = np.zeros(len(at), np.uint64)
    for j in range(width):
        word = words[np.minimum(at + j, len(words) - 1)] if len(words) else out
        out = out * np.uint64(_BASE) + np.where(at + j < last, word, np.uint64(0))
    return mix(out), runs


def counted_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text in ascending order, their counts, and how many each text has."""
    runs, n = shingles(texts)
    owner = np.repeat(np.arange(len(texts)), n)
    order = np.lexsort((runs, owner))
    runs = runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return runs[at], np.diff(at, append=len(runs)), np.bincount(owner[at], minlength=len(texts))


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for null."""
    return text.encode("utf-8", "replace") if text else b""
