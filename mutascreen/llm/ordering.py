"""Long ordered groups: lasting row ids, places within a group, and digests in order.

A group may hold a large part of all rows. Its rows are therefore dealt out by
ranges of the order, not by the group; only what is small for each range, or
streams through a task, is brought together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutascreen.llm.staging import stored

#: Rows that are gathered into one array at most.
BLOCK = 4_000


def in_order(rows: DataFrame, order: Sequence[str], text: str, purpose: str) -> DataFrame:
    """Store ``rows`` with an ``id`` that grows with ``order`` and then with ``text``.

    Ids are consecutive within the part of a group that one task sorted. Only the
    beginning of a text counts for dealing rows out, so that no long text is sampled.
    """
    dealt = rows.repartitionByRange(*order, F.left(text, F.lit(20)))
    return stored(dealt.sortWithinPartitions(*order, text).withColumn("id", F.monotonically_increasing_id()), purpose)


def _part() -> Column:
    return F.shiftright("id", 33)


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """Add ``at``, the place from 0 of each row of ``in_order`` within its ``group``."""
    parts = rows.groupBy(group, _part().alias("part")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.withColumn("part", _part()).join(starts, [group, "part"]).withColumn("at", F.col("id") + F.col("shift")).drop("part", "shift")


def joined_sha256(pieces: DataFrame, group: Sequence[str], order: Sequence[str], separator: str) -> DataFrame:
    """``sha256`` of each group's texts in ``piece``, joined in ``order``.

    Such a digest can only be computed from the first text to the last, so a group
    passes through one task, but never lies in its memory.
    """
    kinds = T.StructType([*[pieces.schema[k] for k in group], T.StructField("sha256", T.StringType())])
    names = [f.name for f in kinds]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*(column.to_pylist() for column in batch.columns)):
                if digest is not None and key == current:
                    digest.update(separator.encode())
                else:
                    if digest is not None:
                        done.append([*current, digest.hexdigest()])
                    current, digest = key, hashlib.sha256()
                digest.update(piece.encode())
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, [*current, digest.hexdigest()]))], schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(kinds)
    dealt = pieces.repartition(*group).sortWithinPartitions(*group, *order)
    return dealt.select(*group, "piece").mapInArrow(digests, kinds)
