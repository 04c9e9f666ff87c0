"""Suffix order of integer sequences by prefix doubling, vectorised with numpy."""

from __future__ import annotations

import numpy as np

#: Up to so many items, two ranks and a position fit into one 63-bit sort key.
PACKED_ITEMS = 1 << 21


def _firsts(keys: np.ndarray) -> np.ndarray:
    """For each sorted key, the index of the first one equal to it."""
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return np.repeat(new, np.diff(np.append(new, len(keys))))


def _sorted(major: np.ndarray, minor: np.ndarray, packed: bool) -> tuple[np.ndarray, np.ndarray]:
    """Order by two ranks, and the keys in that order."""
    if packed:
        keys = np.sort((major << 42) | (minor << 21) | np.arange(len(major)))
        return keys & (PACKED_ITEMS - 1), keys >> 21
    keys = (major << 32) | minor
    order = np.argsort(keys)
    return order, keys[order]


def suffix_order(keys: np.ndarray, step: int, size: int) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Suffixes sorted by their first ``size`` or more items.

    ``keys`` orders the suffixes by their first ``step`` items. Also returns
    the ranks by the first ``step``, ``2 * step``, ... items, where suffixes
    with equal beginnings have equal ranks. Suffixes that are alone with their
    beginning are in place and leave the later sorts.
    """
    n = len(keys)
    order = np.argsort(keys)
    first = _firsts(keys[order])
    ranks = np.empty(n, np.int64)
    ranks[order] = first
    levels = {step: ranks}
    slots = np.arange(n)
    while step < size:
        if not len(slots):
            step *= 2
            levels[step] = ranks
            continue
        # Of the slots still open, those stay whose first equal is another one.
        tied = np.append(first[1:] == first[:-1], False)
        tied[1:] |= tied[:-1].copy()
        slots = slots[tied]
        members = order[slots]
        after = np.where(members + step < n, ranks[np.minimum(members + step, n - 1)] + 1, 0)
        sequence, ordered = _sorted(ranks[members], after, n < PACKED_ITEMS)
        order[slots] = members[sequence]
        first = slots[_firsts(ordered)]
        ranks = ranks.copy()
        ranks[order[slots]] = first
        step *= 2
        levels[step] = ranks
    return order, levels
