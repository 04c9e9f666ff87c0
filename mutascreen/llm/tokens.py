"""Encode texts exactly as a ``tokenizers`` file does, but each distinct piece once.

A byte-level BPE tokenizer never merges across its split pattern. Texts are cut
where that pattern always ends a token: before a single space that something
visible follows, and between an ASCII letter and ASCII punctuation. Most pieces
come again and again, so their ids are kept in arrays and found by a 64-bit hash
of the piece. New pieces that begin with such a space are encoded together, as
one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mutascreen.llm.sequences import BYTE_BASE, ranges, running, text_slices, window_hashes

#: Pieces that a Python worker keeps at most before it starts anew.
KEPT_PIECES = 1_500_000
#: Bytes of text whose pieces are told apart at once, and pieces encoded at once.
SLICE_BYTES, BATCH_PIECES = 4_000_000, 5_000

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122)
_MARK = (_BYTE > 32) & (_BYTE < 127) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57))
# Bytes that begin a visible character; 0xC2 and 0xE1 to 0xE3 may begin a space.
_VISIBLE = ((_BYTE > 32) & (_BYTE < 127)) | ((_BYTE >= 0xC3) & ~np.isin(_BYTE, [0xE1, 0xE2, 0xE3]))


def _hashes(pieces: pa.LargeBinaryArray) -> np.ndarray:
    """64 bits for each piece; never 0."""
    data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
    offsets = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
    sums = running(data[: offsets[-1]].astype(np.uint64), BYTE_BASE)
    return window_hashes(sums, offsets[:-1], offsets[1:], BYTE_BASE) | np.uint64(1)


class PieceEncoder:
    """Encodes texts with the byte-level tokenizer of one file."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level token is written with one character for each byte.
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.numbers = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(0, np.int64)

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that are encoded one by one, and the number for each."""
        ids, counts = [np.zeros(0, np.uint32)], []
        for k in range(0, len(pieces), BATCH_PIECES):
            texts = [p.decode() for p in pieces[k : k + BATCH_PIECES].to_pylist()]
            for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                ids.append(np.array(e.ids, np.uint32))
                counts.append(len(ids[-1]))
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_joined(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces that may follow any other: as one text, cut again by the bytes of each id."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k in range(0, len(pieces), BATCH_PIECES):
            part = pieces[k : k + BATCH_PIECES]
            text = b"".join(part.to_pylist()).decode()
            found = np.zeros(0, np.uint32)
            if not any(token in text for token in self.added):
                found = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.cumsum(pc.binary_length(part).to_numpy())
            reached = np.cumsum(self.id_bytes[found])
            last = np.searchsorted(reached, ends)
            if len(found) and reached[-1] == ends[-1] and (reached[last] == ends).all():
                ids.append(found)
                counts.append(np.diff(last, prepend=-1))
            else:
                for out, x in zip((ids, counts), self._encode_each(part)):
                    out.append(x)
        return np.concatenate(ids), np.concatenate(counts)

    def _learn(self, pieces: pa.Array, hashes: np.ndarray) -> None:
        """Keep the ids of new pieces."""
        first, second = (pc.binary_slice(pieces, k, k + 1) for k in (0, 1))
        joinable = pc.and_(pc.equal(first, b" "), pc.is_in(second, pa.array([bytes([b]) for b in np.flatnonzero(_VISIBLE)], second.type)))
        joinable = joinable.to_numpy(zero_copy_only=False)
        for chosen, encode in ((joinable, self._encode_joined), (~joinable, self._encode_each)):
            ids, counts = encode(pieces.filter(pa.array(chosen)))
            order = np.argsort(hashes[chosen])
            at = np.searchsorted(self.hashes, hashes[chosen][order])
            self.numbers = np.insert(self.numbers, at, len(self.ends) + order)
            self.hashes = np.insert(self.hashes, at, hashes[chosen][order])
            self.ends = np.append(self.ends, len(self.ids) + np.cumsum(counts))
            self.ids = np.append(self.ids, ids)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces stand among the known ones, and which of them are known."""
        at = np.searchsorted(self.hashes, hashes)
        return at, np.append(self.hashes, np.uint64(0))[at] == hashes

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[: len(data) - 1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
            cut[1 : len(data)] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        for i in whole:
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        return np.flatnonzero(cut)

    def encode(self, text: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Token ids of runs of texts, one after the other, and the number for each; nulls are empty.

        Each run comes with its first and end row.
        """
        special = np.zeros(len(text), bool)
        for token in self.added:
            special |= pc.match_substring(text, token).fill_null(False).to_numpy(zero_copy_only=False)
        for row, end, data, offsets in text_slices(text, SLICE_BYTES):
            if len(self.ends) > KEPT_PIECES:
                self._forget()
            cuts = self._cuts(data, offsets, np.flatnonzero(special[row:end]))
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
            coded = pieces.dictionary_encode()
            hashes = _hashes(coded.dictionary)
            at, known = self._places(hashes)
            if not known.all():
                self._learn(coded.dictionary.filter(pa.array(~known)), hashes[~known])
                at, _ = self._places(hashes)
            piece = self.numbers[at][coded.indices.to_numpy()]
            starts = np.append(0, self.ends)[piece]
            n = self.ends[piece] - starts
            yield row, end, self.ids[ranges(starts, n)], np.diff(np.append(0, np.cumsum(n))[np.searchsorted(cuts, offsets)])


@cache
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a file, one for each Python worker."""
    return PieceEncoder(path)
