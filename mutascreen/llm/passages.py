"""Remove long passages that occur more than once in a corpus, in every copy.

``remove_repeated_words`` removes the words under windows of 35 words that
start anywhere else too, found by backward search in FM-indexes of the texts'
contested parts. ``remove_repeated_bytes`` removes the bytes under strings of
400 bytes, found with longest-previous-factor arrays. Both judge the texts as
they came in; windows never cross documents. See ``repeats`` for how the work
is dealt over the cluster.

Null texts count as empty and lose nothing; repeated rows are copies of each
other; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm import earlier_matches, fm_index
from mutascreen.llm.repeats import COMMON, Index, Unit, repeated_spans
from mutascreen.llm.sequences import ranges, text_slices, words

WORD_WINDOWS = Unit(size=35, gram=16, of_words=True, shard_items=500_000)
BYTE_WINDOWS = Unit(size=400, gram=200, of_words=False, shard_items=1_000_000)
_KEPT = "doc_id long, n long, n_removed long, n_spans long, kept binary"


def _covered(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Flags of the items under any span; ``bounds`` are the first items of the documents."""
    change = np.zeros(bounds[-1] + 1, np.int32)
    spans = spans.fill_null([]) if spans.null_count else spans
    shift = np.repeat(bounds[:-1], spans.value_lengths().to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    np.add.at(change, flat.field("start").to_numpy() + shift, 1)
    np.add.at(change, flat.field("end").to_numpy() + shift, -1)
    return np.cumsum(change[:-1]) > 0


def _remove(of_words: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_slices(batch["text"]):
                found = words(data, offsets) if of_words else None
                bounds = found.first if of_words else offsets
                gone = _covered(batch["spans"].slice(row, end - row), bounds)
                removed = np.append(0, np.cumsum(gone))[bounds]
                begins = gone & ~np.append(False, gone[:-1])
                firsts = bounds[:-1][np.diff(bounds) > 0]
                begins[firsts] = gone[firsts]
                if of_words:
                    # Each kept word with one byte after it, which becomes the space.
                    starts, lengths = found.starts[~gone], (found.ends - found.starts)[~gone] + 1
                    kept = np.append(data, 32).astype(np.uint8)[ranges(starts, lengths)]
                    kept[np.cumsum(lengths) - 1] = 32
                    cuts = np.append(0, np.cumsum(lengths))[bounds - removed]
                    kept = [kept[a : max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                else:
                    kept, cuts = data[~gone], bounds - removed
                    kept = [kept[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
                spans = np.diff(np.append(0, np.cumsum(begins))[bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, end - row), pa.array(np.diff(bounds)), pa.array(np.diff(removed)), pa.array(spans), pa.array(kept, pa.binary())],
                    ["doc_id", "n", "n_removed", "n_spans", "kept"],
                )

    return remove


def _remove_repeats(documents: DataFrame, unit: Unit, index: Index, common: int) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    spans = repeated_spans(texts.select("text_key", "text"), unit, index, common)
    return texts.join(spans, "text_key", "left").select("doc_id", "text", "spans").mapInArrow(_remove(unit.of_words), _KEPT)


def remove_repeated_words(documents: DataFrame, unit: Unit = WORD_WINDOWS, common: int = COMMON) -> DataFrame:
    """Per document: words, removed words, removed runs and the ``kept`` words, joined by one space."""
    return _remove_repeats(documents, unit, fm_index.repeated_windows, common)


def remove_repeated_bytes(documents: DataFrame, unit: Unit = BYTE_WINDOWS, common: int = COMMON) -> DataFrame:
    """Per document: bytes, removed bytes, removed runs and the ``kept`` bytes."""
    return _remove_repeats(documents, unit, earlier_matches.repeated_windows, common)


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of what stays of each text of the ``documents`` table."""
    kept = remove_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of what stays of each text of the ``documents`` table."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
