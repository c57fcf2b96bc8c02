"""Suffix arrays in numpy: which windows of a fixed length stand more than once."""

from __future__ import annotations

import numpy as np


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one big-endian number, zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    out = np.zeros(len(data), np.uint64)
    for k in range(8):
        out = out << np.uint64(8) | padded[k:k + len(data)]
    return out


def _sorted_keys(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of ``keys`` of up to ``bits`` bits, and the keys in it."""
    low = max(len(keys) - 1, 1).bit_length()
    if bits + low > 64:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    # Sorting numbers that carry their position is much faster than sorting indirectly.
    packed = np.sort(keys.astype(np.uint64) << np.uint64(low) | np.arange(len(keys), dtype=np.uint64))
    return (packed & np.uint64((1 << low) - 1)).astype(np.int64), packed >> np.uint64(low)


def suffix_array(data: np.ndarray, depth: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``wanted`` positions sorted by their suffixes' first ``depth`` bytes or more.

    Also tells which positions are tied with the one before, sharing at least
    ``depth`` bytes with it; ties are in order of position.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are
    sorted by 2h using the ranks h further on, and only groups that are still
    tied are touched. The last round needs no ranks of unwanted positions.
    """
    size = len(data)
    bits = size.bit_length()
    present = np.bincount(data, minlength=256) > 0
    codes = np.cumsum(present).astype(np.uint64) * present
    width = max(int(present.sum()).bit_length(), 1)
    reached = max(1, min(depth, (64 - bits) // width))
    padded = np.concatenate([codes[data], np.zeros(reached, np.uint64)])
    first = np.zeros(size, np.uint64)
    for k in range(reached):
        first = first << np.uint64(width) | padded[k:k + size]
    order, keys = _sorted_keys(first, reached * width)
    fresh = np.r_[True, keys[1:] != keys[:-1]][:size]
    rank = np.empty(size + 1, np.int64)
    rank[size] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(size), 0))
    tied = np.flatnonzero(~(fresh & np.r_[fresh[1:], True][:size]))
    while len(tied) and reached < depth:
        if 2 * reached >= depth:
            tied = tied[wanted[order[tied]]]
        own = order[tied]
        keys = rank[own] * (size + 1) + rank[np.minimum(own + reached, size)] + 1
        by_key, keys = _sorted_keys(keys, 2 * bits + 1)
        own = own[by_key]
        order[tied] = own
        fresh = np.r_[True, keys[1:] != keys[:-1]][:len(own)]
        rank[own] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.r_[fresh[1:], True][:len(own)])]
        reached *= 2
    order = order[wanted[order]]
    return order, np.r_[False, rank[order[1:]] == rank[order[:-1]]][:len(order)]


def common_prefixes(
    words: np.ndarray, order: np.ndarray, tied: np.ndarray, starts: np.ndarray, counts: np.ndarray, limit: int
) -> np.ndarray:
    """Bytes each position of ``order`` shares with the one before it, up to ``limit``.

    ``order`` sorts runs of positions, given by their ``starts`` and
    ``counts``. Kasai's argument, applied to all runs in step: a suffix shares
    at most one byte less than the suffix one position earlier did. It needs a
    strict order and a neighbour that has a next position in its run, so
    otherwise the count starts anew.
    """
    size = len(words)
    place = np.full(size + 1, -1, np.int64)
    place[order] = np.arange(len(order))
    out = np.zeros(len(order), np.int64)
    by_count = np.argsort(-counts, kind="stable")
    starts, counts = starts[by_count], counts[by_count]
    shared = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = int(np.searchsorted(-counts, -step, side="left"))
        at = starts[:live] + step
        here = place[at]
        other = np.where(here > 0, order[here - 1], -1)
        is_tied = tied[here]
        shared = np.maximum(shared[:live] - 1, 0)
        shared[is_tied] = limit
        going = np.flatnonzero((other >= 0) & (shared < limit))
        while len(going):
            left, right = at[going] + shared[going], other[going] + shared[going]
            inside = np.maximum(left, right) < size
            going, left, right = going[inside], left[inside], right[inside]
            differ = words[left] ^ words[right]
            equal = np.zeros(len(going), np.int64)
            for k in range(8):
                equal += differ >> np.uint64(56 - 8 * k) == 0
            # Padding past the end is never text.
            equal = np.minimum(equal, size - np.maximum(left, right))
            shared[going] += equal
            going = going[(equal == 8) & (shared[going] < limit)]
        out[here] = np.minimum(shared, limit)
        shared[is_tied | (other < 0) | (place[other + 1] < 0)] = 0
    return out


class Fragments:
    """Distinct byte strings laid end to end, and the sorted windows in them.

    ``copies`` says how often each string stands in the corpus.
    """

    def __init__(self, texts: list[bytes], copies: np.ndarray, length: int):
        self.length = length
        sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.words = _words(self.data)
        self.copies = np.repeat(copies, sizes)
        self.is_window = np.arange(len(self.data)) + length <= np.repeat(self.starts + sizes, sizes)
        self.order, tied = suffix_array(self.data, length, self.is_window)
        runs = np.maximum(sizes - length + 1, 0)
        prefixes = common_prefixes(self.words, self.order, tied, self.starts, runs, length)
        # Windows that share all their bytes are one block.
        self.blocks = np.cumsum(prefixes < length) - 1

    def repeated(self) -> np.ndarray:
        """Window starts whose bytes start at another place of the corpus too."""
        hit = np.zeros(len(self.data), bool)
        if len(self.order):
            hit[self.order] = np.bincount(self.blocks, weights=self.copies[self.order])[self.blocks] > 1
        return hit

    def _compare(self, mine: np.ndarray, other: Fragments, theirs: np.ndarray) -> np.ndarray:
        """-1, 0 or 1 as the window of ``self`` sorts before, with or after that of ``other``."""
        result = np.zeros(len(mine), np.int8)
        open_ = np.arange(len(mine))
        for k in range(0, self.length, 8):
            skip = min(k, self.length - 8)
            a, b = self.words[mine[open_] + skip], other.words[theirs[open_] + skip]
            result[open_] = np.where(a < b, -1, np.where(a > b, 1, 0))
            open_ = open_[a == b]
        return result

    def shared_with(self, other: Fragments) -> tuple[np.ndarray, np.ndarray]:
        """Window starts of each side found in the other, by binary search in this side's order."""
        mine, theirs = np.zeros(len(self.data), bool), np.zeros(len(other.data), bool)
        wanted = np.flatnonzero(other.is_window)
        if not len(self.order) or not len(wanted):
            return mine, theirs
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.order))
        while (low < high).any():
            middle = (low + high) // 2
            below = self._compare(self.order[np.minimum(middle, len(self.order) - 1)], other, wanted) < 0
            searching = low < high
            low = np.where(searching & below, middle + 1, low)
            high = np.where(searching & ~below, middle, high)
        at = np.minimum(low, len(self.order) - 1)
        found = self._compare(self.order[at], other, wanted) == 0
        theirs[wanted[found]] = True
        mine[self.order[np.isin(self.blocks, self.blocks[at[found]])]] = True
        return mine, theirs
