"""Find benchmark items in documents by SimHash fingerprints of item-sized windows.

Texts are compared by 5-word shingles (letters and digits, lower case). For
every shingle that a document shares with an item, the window is taken that
would hold the whole item there; other windows share nothing with any item, so
they cannot be similar. Windows get 64-bit SimHash fingerprints. A multi-index
finds all items within ``RADIUS`` bits: of eight fingerprint blocks, one at
least differs in no more than an eighth of these bits. For each candidate the
exact similarity decides: shingles in common over shingles in either, weighted
by how often each occurs.

Items are processed in blocks of ``BLOCK_ITEMS``, one pass over the documents
for each, so a benchmark of any size fits. Items and windows of fewer than five
words match nothing; null texts count as empty; repeated items and documents
are matched each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm.sequences import NOT_ALPHANUMERIC, label_occurrences, mix, ranges, shingles, text_slices, words

SHINGLE_WORDS, THRESHOLD = 5, 0.8
#: Bits that fingerprints of texts with a similarity of 0.8 may differ in; 10 are to be expected.
RADIUS = 20
BLOCK_ITEMS = 100_000
_MATCH = "doc_id long, item_id long, start_word long, n_words long, similarity double"


def fingerprints(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """SimHash of each run of shingle hashes: the majority of every bit."""
    out = np.zeros(len(starts), np.uint64)
    step = 20_000
    for a in range(0, len(starts), step):
        n = lengths[a : a + step]
        bits = np.unpackbits(mix(values[ranges(starts[a : a + step], n)]).view(np.uint8).reshape(-1, 8), axis=1)
        ones = np.add.reduceat(bits, np.cumsum(n) - n, axis=0, dtype=np.int32)
        out[a : a + step] = np.packbits(2 * ones > n[:, None], axis=1).view(np.uint64).ravel()
    return out


class ItemIndex:
    """Shingles and fingerprints of benchmark items."""

    def __init__(self, ids: list[int | None], texts: list[str | None]) -> None:
        self.ids = np.array([-1 if i is None else i for i in ids], np.int64)
        self.hashes = [_words(pa.array([t or ""])) for t in texts]
        sizes = np.array([len(h) for h in self.hashes], np.int64)
        self.long = np.flatnonzero(sizes >= SHINGLE_WORDS)
        runs = [shingles(self.hashes[i], SHINGLE_WORDS) for i in self.long]
        n = np.array([len(r) for r in runs], np.int64)
        self.values = np.concatenate([*runs, np.zeros(0, np.uint64)]).astype(np.uint64)
        self.prints = fingerprints(self.values, np.cumsum(n) - n, n)
        # Where in which sizes of items each shingle stands.
        table = np.stack([self.values, ranges(np.zeros(len(n), np.int64), n).astype(np.uint64), np.repeat(n, n).astype(np.uint64)])
        self.places = np.unique(table, axis=1) if table.size else table
        self.labelled = [np.sort(label_occurrences(r, np.array([0, len(r)]))) for r in runs]

    @cached_property
    def mask(self) -> np.ndarray:
        """Flags by the low bits of a shingle, to pass over most others at once."""
        flags = np.zeros(1 << 22, bool)
        flags[(self.values & np.uint64((1 << 22) - 1)).astype(np.int64)] = True
        return flags

    @cached_property
    def blocks(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each byte of the fingerprints: items sorted by it, and where each value begins."""
        out = []
        for column in self.prints.view(np.uint8).reshape(-1, 8).T:
            order = np.argsort(column, kind="stable")
            out.append((order, np.searchsorted(column[order], np.arange(257))))
        return out

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given fingerprint and an item that differ in ``RADIUS`` bits or fewer."""
        near = np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) <= RADIUS // 8)
        pairs = [np.zeros(0, np.int64)]
        for (order, begin), column in zip(self.blocks, prints.view(np.uint8).reshape(-1, 8).T):
            for flip in near:
                value = column ^ flip
                low, n = begin[value], begin[value.astype(np.int64) + 1] - begin[value]
                query, item = np.repeat(np.arange(len(prints)), n), order[ranges(low, n)]
                close = np.bitwise_count(prints[query] ^ self.prints[item]) <= RADIUS
                pairs.append(query[close] * len(self.prints) + item[close])
        found = np.unique(np.concatenate(pairs))
        return found // max(1, len(self.prints)), found % max(1, len(self.prints))

    def matches(self, text: pa.Array, threshold: float) -> Iterator[tuple[int, int, int, int, float]]:
        """Row, item id, first word, words and similarity of the best window for each item in each text."""
        if not len(self.values):
            return
        for row, _, data, offsets in text_slices(pc.utf8_lower(text)):
            found = words(data, offsets, NOT_ALPHANUMERIC)
            values = shingles(found.hashes, SHINGLE_WORDS)
            at = np.flatnonzero(self.mask[(values & np.uint64((1 << 22) - 1)).astype(np.int64)])
            low, high = (np.searchsorted(self.places[0], values[at], side) for side in ("left", "right"))
            at, place = np.repeat(at, high - low), ranges(low, high - low)
            start, n = at - self.places[1][place].astype(np.int64), self.places[2][place].astype(np.int64)
            # A window keeps within the document that holds the shingle, and is cut off at its ends.
            owner = np.searchsorted(found.first, at, "right") - 1
            last = found.first[owner + 1] - SHINGLE_WORDS + 1
            end = np.minimum(start + n, last)
            start = np.maximum(start, found.first[owner])
            windows = np.unique(np.stack([owner, start, end])[:, (at < last) & (end > start)], axis=1)
            owner, start, end = windows
            if not len(owner):
                continue
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for w, item in zip(*self.within_radius(fingerprints(values, start, end - start))):
                own = values[start[w] : end[w]]
                own = np.sort(label_occurrences(own, np.array([0, len(own)])))
                common = len(np.intersect1d(own, self.labelled[item], assume_unique=True))
                similarity = common / (len(own) + len(self.labelled[item]) - common)
                key = int(owner[w]), int(item)
                if similarity >= threshold and similarity > best.get(key, (0,))[0]:
                    best[key] = similarity, int(start[w] - found.first[owner[w]]), int(end[w] - start[w]) + SHINGLE_WORDS - 1
            for (document, item), (similarity, first, size) in best.items():
                yield row + document, int(self.ids[self.long[item]]), first, size, similarity


def _words(text: pa.Array) -> np.ndarray:
    for _, _, data, offsets in text_slices(pc.utf8_lower(text)):
        return words(data, offsets, NOT_ALPHANUMERIC).hashes
    return np.zeros(0, np.uint64)


def item_blocks(benchmark: DataFrame, size: int = BLOCK_ITEMS) -> Iterator[ItemIndex]:
    """Indexes of about ``size`` items each, one after the other."""
    blocks = benchmark.count() // size + 1
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text")
        rows = part.collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def _find(index: ItemIndex, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(index.matches(batch["text"], threshold))
            rows, *rest = zip(*found) if found else [()] * 5
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in rest[:3]), pa.array(rest[3], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start_word", "n_words", "similarity"])

    return find


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every document and benchmark item in it, with the place and similarity of the best window."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = [texts.mapInArrow(_find(index, threshold), _MATCH) for index in item_blocks(benchmark)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_benchmark(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    def drop(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[m[0] for m in index.matches(batch["text"], threshold)]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for index in item_blocks(benchmark):
        documents = documents.mapInArrow(drop(index), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of the ``benchmark`` table in texts of the ``documents`` table."""
    return benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
