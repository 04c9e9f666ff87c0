"""A compressed FM-index: the Burrows-Wheeler transform in a wavelet matrix.

Each bit level is packed 64 to a word with one running count per word, so an
index takes about 1.5 bits per item and level. Many patterns are searched at
once, one item further to the left in each step.
"""

from __future__ import annotations

import numpy as np

from mutascreen.llm.suffixes import suffix_order

#: Items that a search takes from the sorted suffixes before it steps backwards.
SEED = 16


class Bits:
    """Packed bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.packed = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.packed), dtype=np.int32))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.packed[word] & mask)


class FMIndex:
    """Index of ``items`` (0 separates segments) for patterns of up to ``size`` items."""

    def __init__(self, items: np.ndarray, size: int) -> None:
        self.items = items
        order, levels = suffix_order(items.astype(np.int64), 1, size)
        self.seeds = levels[SEED]
        self.group = np.append(np.unique(self.seeds), len(items))
        self.smaller = np.append(0, np.cumsum(np.bincount(items)))
        column = items[order - 1]
        self.levels: list[tuple[int, Bits]] = []
        for bit in range(int(items.max()).bit_length() - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append((bit, Bits(ones)))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        symbols = np.arange(int(items.max()) + 1)
        self.shift = self.smaller[symbols] - self._descend(symbols, np.zeros(len(symbols), np.int64))

    def _descend(self, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, bits in self.levels:
            ones = bits.ones(at)
            at = np.where((item >> bit) & 1 == 1, bits.zeros + ones, at - ones)
        return at

    def step_left(self, item: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Move the border ``at`` of a pattern's suffixes to that of ``item`` and the pattern."""
        return self.shift[item] + self._descend(item, at)

    def matching_statistics(self, ends: np.ndarray, size: int) -> np.ndarray:
        """For patterns that end before ``ends``: items, up to ``size``, of the longest that occurs twice.

        Matches shorter than ``SEED`` count as 0. The ``size`` items before
        each end must lie in one segment.
        """
        seed = self.seeds[ends - SEED]
        low, high = seed.astype(np.int64), self.group[np.searchsorted(self.group, seed) + 1].astype(np.int64)
        length = np.where(high - low > 1, SEED, 0)
        active = np.flatnonzero(length)
        low, high = low[active], high[active]
        for step in range(SEED + 1, size + 1):
            item = self.items[ends[active] - step]
            low, high = self.step_left(item, low), self.step_left(item, high)
            alive = high - low > 1
            active, low, high = active[alive], low[alive], high[alive]
            length[active] = step
        return length


def repeated_windows(items: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the windows of ``size`` items that occur twice or more in the segments."""
    symbols = np.unique(items, return_inverse=True)[1] + 1
    n = len(bounds) - 1
    spread = np.zeros(len(items) + n + 1, np.int64)
    at = np.arange(len(items)) + np.repeat(np.arange(n), np.diff(bounds))
    spread[at] = symbols
    inside = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(items)) >= size
    starts = np.flatnonzero(inside)
    index = FMIndex(spread, size)
    return starts[index.matching_statistics(at[starts] + size, size) >= size]
