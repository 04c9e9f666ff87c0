"""Longest-previous-factor arrays: the longest match of each suffix that starts earlier.

In suffix order, the best earlier match of a position is next to it among the
smaller positions: the nearest one before or the nearest one after.
"""

from __future__ import annotations

import numpy as np

from mutascreen.llm.suffixes import suffix_order

#: Items that the first sort compares at once, nine bits each.
STEP = 7


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value to the left of each value, or -1.

    All values between an entry and its pointer are larger, so a pointer to a
    larger value may jump on to where that one points, for all at once.
    """
    bounded = np.append(values, -1)
    out = np.arange(-1, len(values) - 1)
    open_ = np.flatnonzero(bounded[out] > values)
    while len(open_):
        out[open_] = out[out[open_]]
        open_ = open_[bounded[out[open_]] > values[open_]]
    return out


def _common(a: np.ndarray, b: np.ndarray, text: np.ndarray, levels: dict[int, np.ndarray]) -> np.ndarray:
    """Equal items from ``a`` and ``b`` on, up to about twice the longest level."""
    length = np.zeros(len(a), np.int64)
    for step in sorted(levels, reverse=True):
        ranks = levels[step]
        x, y = a + length, b + length
        within = np.maximum(x, y) < len(ranks)
        length += step * (within & (ranks[np.where(within, x, 0)] == ranks[np.where(within, y, 0)]))
    more = np.arange(len(a))
    for _ in range(STEP - 1):
        more = more[np.maximum(a[more], b[more]) + length[more] < len(text)]
        more = more[text[a[more] + length[more]] == text[b[more] + length[more]]]
        length[more] += 1
    return length


def longest_previous_factors(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Length and start of the longest earlier match of each position.

    ``text`` holds numbers from 0 to 511. Lengths are counted up to ``size`` at
    least, and those of less than half of ``size`` as 0.
    """
    padded = np.append(text, np.zeros(STEP - 1, text.dtype)).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for k in range(STEP):
        keys = (keys << np.uint64(9)) | padded[k : k + len(text)]
    order, levels = suffix_order(keys, STEP, size)
    begins = levels[max([STEP, *(k for k in levels if k <= size)])]
    length, source = np.zeros(len(text), np.int64), np.full(len(text), -1)
    for way in (order, order[::-1]):
        near = previous_smaller(way)
        at, match = way[near >= 0], way[near[near >= 0]]
        same = begins[at] == begins[match]
        at, match = at[same], match[same]
        found = _common(at, match, text, levels)
        longer = found > length[at]
        length[at[longer]], source[at[longer]] = found[longer], match[longer]
    return length, source


def repeated_windows(text: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Starts of the ``size``-byte strings that occur twice or more in the segments.

    Later copies have an earlier match; the first copy is what one of them matches.
    """
    n = len(bounds) - 1
    spread = np.zeros(len(text) + n, np.uint16)  # 0 between segments
    at = np.arange(len(text)) + np.repeat(np.arange(n), np.diff(bounds))
    spread[at] = text.astype(np.uint16) + 1
    length, source = longest_previous_factors(spread, size)
    inside = np.zeros(len(spread), bool)
    inside[at] = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text)) >= size
    later = np.flatnonzero(inside & (length >= size))
    found = np.zeros(len(spread), bool)
    found[later] = found[source[later]] = True
    return np.flatnonzero(found[at])
