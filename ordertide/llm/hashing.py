"""Vectorised hashing of words and byte windows over Arrow text columns.

A chunk of texts is one byte array with row offsets. Every hash is a
difference of prefix sums of ``code[byte] * BASE**position`` modulo 2**64,
scaled back by ``BASE**-start``, so any span hashes in constant time and equal
spans hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _codes(fold_case: bool) -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)

    def series(base: int) -> np.ndarray:
        out = np.ones(size, np.uint64)
        done, step = 1, base
        while done < size:
            take = min(done, size - done)
            out[done:done + take] = out[:take] * np.uint64(step)
            done, step = done + take, step * step & _MASK
        return out

    return series(_BASE), series(inverse)


class SpanHasher:
    """Hashes of byte spans of one chunk."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        size = 1 << max(21, int(len(data) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_codes(fold_case)[data] * powers[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of ``length`` bytes at every start."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count])


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of whole texts.

    A run holds about ``chunk_bytes``, or one longer text. Null counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], (offsets[first:end + 1] - offsets[first]).astype(np.int64)
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of a chunk: runs of bytes outside ``separators`` within one row."""
    is_separator = np.zeros(256, bool)
    is_separator[list(separators)] = True
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~is_separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    # A word ends before the next separator, or at the end of its row.
    stops = np.flatnonzero(~inside)
    ends = np.minimum(stops[np.searchsorted(stops, starts)], offsets[np.searchsorted(offsets, starts, side="right")])
    return starts, ends


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a chunk, A-Z folded, and each row's range in them."""
    starts, ends = word_spans(data, offsets)
    return SpanHasher(data, fold_case=True).spans(starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of runs of ``size`` words; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    take = min(size, len(words))
    count = len(words) - take + 1
    total = np.zeros(count, np.uint64)
    for k in range(take):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return np.unique(mix(total))
