"""Vectorised word hashing over Arrow columns of texts.

A word is a maximal run of characters other than space and the control characters 9 to 13, after
lower-casing A-Z. Texts are handled as UTF-8 bytes, in slices of bounded size, so that memory does
not follow the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


#: A 64-bit value for each byte, equal for both cases of a letter, and one that tells them apart.
_VALUE = mixed(_LOWER.astype(_U64) + _U64(1))
_EXACT = mixed(_BYTES.astype(_U64) + _U64(1))


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, as many as the longest slice needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_BASE, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate([np.ones(1, _U64), np.cumprod(np.full(n - 1, b, _U64))]) for b in (_BASE, inverse)
            )
        return self.up, self.down


_POWERS = _Powers()


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, ends)``: consecutive texts of about ``limit`` bytes together.

    ``ends`` has a leading zero and then the end of each text in ``bytes``. A null counts as empty.
    A text longer than ``limit`` forms a slice of its own.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, ends: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each text's words begin (one more entry than texts).

    Without ``lower``, words that differ in case have different hashes.
    """
    n = len(data)
    word = np.zeros(n + 2, bool)
    word[1:-1] = ~_IS_SPACE[data]
    begins = word[1:] & ~word[:-1]
    finishes = word[:-1] & ~word[1:]
    # Two texts may meet without white space between them.
    inner = ends[1:-1]
    touching = inner[word[inner] & word[inner + 1]] if n else inner[:0]
    begins[touching] = finishes[touching] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(finishes)
    up, down = _POWERS.upto(n + 1)
    sums = np.zeros(n + 1, _U64)
    np.cumsum((_VALUE if lower else _EXACT)[data] * up[:n], out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start]), np.searchsorted(start, ends)


def hash_of(text: str) -> int:
    """The hash that :func:`word_hashes` gives a single word."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]))[0][0])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` neighbouring words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return hashes[:0]
    total = np.zeros(n, _U64)
    for k in range(size):
        total = mixed(total + hashes[k : k + n])
    return total
