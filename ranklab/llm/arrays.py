"""NumPy helpers for the texts of one Arrow batch: words, rolling hashes and window minima.

All texts of a slice lie in one byte array.  Hashes of byte or word ranges are differences of
running sums modulo 2**64, so every range costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
BASES = (0x9E3779B97F4A7C15 | 5, 0xC2B2AE3D27D4EB4F | 5)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` modulo 2**64 for i below ``size``."""
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(base, max(SLICE_BYTES + 1, 1 << int(size).bit_length()))
    return up[:size], down[:size]


def forget() -> None:
    """Drop the powers kept between batches; those for one long text can take hundreds of megabytes."""
    _powers.cache_clear()


def mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of splitmix: spreads every input bit over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Ranges:
    """Hashes of ranges [start, end) of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, lane: int = 0):
        up, self.down = powers(BASES[lane], len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every range of ``width`` codes, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self.down[:n])


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: index of the first, bytes, and offsets.

    A null counts as an empty text.  A text longer than the limit comes alone.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(data: np.ndarray, offsets: np.ndarray,
          between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and for each text its first word (one more entry).

    Words are runs of bytes that ``between`` doesn't mark, by default all but space and the
    controls 9 to 13; they end with their text.
    """
    inside = ~between[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    start[edges] |= inside[edges]
    end[edges - 1] |= inside[edges - 1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return start, end, np.searchsorted(start, offsets)


def lowest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values the index of its smallest, the leftmost among equals.

    Only the upper bits of the values are compared; the lower ones carry the index.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (values >> bits << bits) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:n], low[width - span:width - span + n])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def within(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``starts[i], starts[i]+1, ...`` with ``counts[i]`` values each."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


def stars(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``ids`` the smallest one that the links ``i``-``j`` lead to."""
    low = ids.copy()
    order = np.argsort(ids)
    while True:
        new = low.copy()
        np.minimum.at(new, i, low[j])
        np.minimum.at(new, j, new[i])
        new = np.minimum(new, new[order[np.searchsorted(ids, new, sorter=order)]])
        if (new == low).all():
            return low
        low = new
