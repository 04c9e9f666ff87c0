"""Per-text statistics that quality rules are learned from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutascreen.llm.sequences import BYTE_BASE, mix, running, shingles, text_slices, window_hashes, words

#: Name and meaning of each statistic of one text.
STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line of the text",
    "n_repeat_words": "words in 3-word windows that the text holds twice or more",
    "n_upper": "letters A to Z",
    "n_marks": "ASCII punctuation other than the symbols",
}
REPEAT_WINDOW = 3

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_MARK = np.isin(_BYTE, np.frombuffer(b"!\"'()+,-./:;=?@[\\]^_`{}~", np.uint8))
_POINT = ((_BYTE & 0xC0) != 0x80) & ~np.isin(_BYTE, [32, 9, 10, 11, 12, 13])


def _per_document(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeats(keys: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does its document hold it again, and did it hold it before."""
    mixed = mix(keys + document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(mixed, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = mixed[order[1:]] == mixed[order[:-1]]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order], before[order] = same[1:] | same[:-1], same[:-1]
    return again, before


def slice_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each document of a slice."""
    found = words(data, offsets)
    n, documents = len(found.hashes), np.arange(len(offsets) - 1)
    out = np.zeros((len(documents), len(STATISTICS)), np.int64)
    out[:, 0] = np.diff(found.first)
    for k, table in ((1, _POINT), (2, _SYMBOL), (5, _UPPER), (6, _MARK)):
        out[:, k] = _per_document(table[data], offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = np.where(data[ends - 1] == 10, ends - 1, ends)
    filled = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[filled], ends[filled]
    lines = window_hashes(running(data.astype(np.uint64), BYTE_BASE), starts, ends, BYTE_BASE)
    owner = np.searchsorted(offsets, starts, "right") - 1
    out[:, 3] = np.bincount(owner[_repeats(lines, owner)[1]], minlength=len(documents))

    if n >= REPEAT_WINDOW:
        owner = np.repeat(documents, out[:, 0])
        inside = np.flatnonzero(owner[: n - REPEAT_WINDOW + 1] == owner[REPEAT_WINDOW - 1 :])
        again, _ = _repeats(shingles(found.hashes, REPEAT_WINDOW)[inside], owner[inside])
        covered = np.zeros(n, bool)
        for k in range(REPEAT_WINDOW):
            covered[inside[again] + k] = True
        out[:, 4] = np.bincount(owner[covered], minlength=len(documents))
    return out


_TYPE = T.StructType([T.StructField(name, T.LongType(), False) for name in STATISTICS])


@F.arrow_udf(_TYPE)
def _text_statistics(text: pa.Array) -> pa.Array:
    rows = [slice_statistics(data, offsets) for _, _, data, offsets in text_slices(text)]
    table = np.concatenate(rows) if rows else np.zeros((0, len(STATISTICS)), np.int64)
    return pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(len(STATISTICS))], list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` for each text; a null text counts as empty."""
    return _text_statistics(text)
