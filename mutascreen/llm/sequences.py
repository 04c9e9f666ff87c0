"""Numpy helpers that turn Arrow text batches into word and byte hashes.

A *word* is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
Hashes are 64-bit polynomials of the bytes (or words) they cover, taken from
running sums, so the hash of any window costs one subtraction whatever its
length. All functions work on whole texts; long batches are cut between
documents so that the arrays stay near ``SLICE_BYTES`` entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a single longer text is one slice.
SLICE_BYTES = 2_000_000
#: Odd multipliers of the polynomials over bytes and over word hashes.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

#: Bytes that end a word, as flags by byte value: white space, or all ASCII but letters and digits.
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of consecutive documents: hash, byte range, and first word per document."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    return _powers(base, 1 << max(16, int(n).bit_length()))[:n]


def running(values: np.ndarray, base: int) -> np.ndarray:
    """Running polynomial sums of ``values``, starting with zero."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=out[1:])
    return out


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the ranges ``starts`` to ``ends``, from ``running`` sums."""
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * powers(inverse, len(sums))[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of runs of documents; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = SPACE) -> Words:
    """Words of the documents whose bytes are ``data[offsets[i]:offsets[i + 1]]``."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a text ends and the next begins within a run
    if len(cuts):
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    hashes = window_hashes(running(data.astype(np.uint64), BYTE_BASE), starts, ends, BYTE_BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` items from each position; shorter by ``size - 1`` than the input."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    at = np.arange(n)
    return window_hashes(running(hashes, WORD_BASE), at, at + size, WORD_BASE)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbouring values, by doubling."""
    width, out = 1, values
    while width * 2 <= size:
        out = np.minimum(out[:-width], out[width:])
        width *= 2
    rest = size - width
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def document_shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each document's runs of ``size`` words, and its first one.

    A document with fewer words has a single shingle of all that it has.
    """
    first, last = found.first[:-1], found.first[1:]
    counts = np.maximum(1, last - first - size + 1)
    starts = ranges(first, counts)
    ends = np.minimum(starts + size, np.repeat(last, counts))
    hashes = window_hashes(running(found.hashes, WORD_BASE), starts, ends, WORD_BASE)
    return hashes, np.append(0, np.cumsum(counts))


def label_occurrences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Make equal hashes of one document differ, by how many of them came before."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = mix(hashes ^ mix(owner + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(keys)])
    before = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    again = np.flatnonzero(before)
    out = hashes.copy()
    out[order[again]] = mix(out[order[again]] + before[again].astype(np.uint64))
    return out
