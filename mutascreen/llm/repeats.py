"""Find every window of a fixed size that occurs more than once in a corpus.

A window is ``size`` consecutive items (words or bytes) of one text. All windows
that hold the same smallest gram form a *segment*; equal windows have equal
smallest grams, so only segments that share one need to be compared:

1. each text is cut into segments, as rows of hashes (about one for every
   ``(size - gram) / 2`` items);
2. the rows are sorted over the cluster by gram and content. Equal neighbours
   are repeated as a whole; segments with the same gram but other content are
   *contested*;
3. the items of contested segments are fetched and dealt to shards by their
   gram, where an index (see ``fm_index`` and ``earlier_matches``) reports the
   windows that occur again.

A range sort splits even a segment that a third of all texts hold, and the
rows at partition borders count as contested, so nothing is lost there. Where
more than ``COMMON`` segments share a gram, such as the edges of a very common
passage, their windows are first counted by hash. Only two copies of each go to
the index, and its answer is joined back to all places of the window.

Texts are known by a 64-bit hash, so exact copies share their spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mutascreen.llm.sequences import (
    BYTE_BASE,
    WORD_BASE,
    running,
    sliding_min,
    text_slices,
    window_hashes,
    words,
)
from mutascreen.llm.staging import stored

#: Contested segments of one gram that a single shard takes.
COMMON = 50_000
_LOW = np.uint64((1 << 20) - 1)
_SEGMENT = "gram long, content long, text_key long, start long, n long"


class Unit(NamedTuple):
    """What windows consist of: ``size`` items each, grouped by their smallest ``gram`` items."""

    size: int
    gram: int
    of_words: bool
    shard_items: int


#: Finds, for concatenated segments and their offsets, the positions at which a repeated window starts.
Index = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def _items(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, int]:
    if unit.of_words:
        found = words(data, offsets)
        return found.hashes, found.first, WORD_BASE
    return data, offsets, BYTE_BASE


def segments(items: np.ndarray, bounds: np.ndarray, base: int, unit: Unit) -> dict[str, np.ndarray]:
    """Rows of gram hash, content hash, document, start in it and number of windows."""
    size, gram = unit.size, unit.gram
    starts = np.arange(max(0, len(items) - size + 1))
    owner = np.searchsorted(bounds, starts, "right") - 1
    starts, owner = starts[keep := starts + size <= bounds[owner + 1]], owner[keep]
    if not len(starts):
        return {k: np.zeros(0, np.int64) for k in ("gram", "content", "document", "start", "n")}
    sums = running(items.astype(np.uint64), base)
    at = np.arange(len(items) - gram + 1)
    grams = window_hashes(sums, at, at + gram, base)
    # The low bits hold the position, so the first of equal grams counts.
    least = sliding_min((grams & ~_LOW) | (at.astype(np.uint64) & _LOW), size - gram + 1)[starts]
    place = starts + ((least & _LOW).astype(np.int64) - starts) % (1 << 20)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return {
        "gram": grams[place[new]].view(np.int64),
        "content": window_hashes(sums, first, last + size, base).view(np.int64),
        "document": owner[new],
        "start": first - bounds[owner[new]],
        "n": last - first + 1,
    }


def _segment_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for row, _, data, offsets in text_slices(batch["text"]):
                s = segments(*_items(data, offsets, unit), unit)
                s["text_key"] = keys[row + s.pop("document")]
                yield pa.RecordBatch.from_pydict({k: s[k] for k in ("gram", "content", "text_key", "start", "n")})

    return cut


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark rows sorted by gram and content as ``repeated`` or ``contested``; drop the others."""
    names = ["gram", "content", "text_key", "start", "n"]
    held: np.ndarray | None = None  # the last row, whose follower is still to come, and the one before

    def judged(rows: np.ndarray, first: int, last: int) -> pa.RecordBatch:
        same_gram = rows[0, 1:] == rows[0, :-1]
        same = same_gram & (rows[1, 1:] == rows[1, :-1])
        edge = ~same & same_gram
        repeated = np.append(False, same) | np.append(same, False)
        contested = np.append(first == 0, edge) | np.append(edge, last == rows.shape[1])
        keep = np.arange(rows.shape[1])
        keep = keep[(repeated | contested) & (keep >= first) & (keep < last)]
        columns = [pa.array(x) for x in (*rows[:, keep], repeated[keep], contested[keep])]
        return pa.RecordBatch.from_arrays(columns, [*names, "repeated", "contested"])

    for batch in batches:
        if batch.num_rows:
            rows, first = np.stack([batch[c].to_numpy() for c in names]), 0
            if held is not None:
                rows, first = np.concatenate([held, rows], axis=1), held.shape[1] - 1
            if rows.shape[1] > 1:
                yield judged(rows, first, rows.shape[1] - 1)
            held = rows[:, -2:]
    if held is not None:
        yield judged(held, held.shape[1] - 1, held.shape[1])


def _wanted_items(batches: Iterator[pa.RecordBatch], unit: Unit) -> Iterator[tuple[int, list[dict], np.ndarray, int]]:
    """Key, wanted segments and items of each text, and the base of their hashes.

    Exact copies have equal spans, so one of those in a partition is enough.
    """
    seen: set[int] = set()
    for batch in batches:
        keys = batch["text_key"].to_pylist()
        fresh = [k not in seen and not seen.add(k) for k in keys]
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        wanted = batch["wanted"].to_pylist()
        for row, end, data, offsets in text_slices(batch["text"]):
            items, bounds, base = _items(data, offsets, unit)
            for i in range(row, end):
                yield batch["text_key"][i].as_py(), wanted[i], items[bounds[i - row] : bounds[i - row + 1]], base


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*part), schema.types)], schema=schema)


def _fetch(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The items of the segments asked for."""
    schema = pa.schema([("deal", pa.int64()), ("text_key", pa.int64()), ("start", pa.int64()), ("common", pa.bool_()), ("items", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (w["deal"], key, w["start"], w["common"], own[w["start"] : w["start"] + w["n"] + unit.size - 1].tobytes())
            for key, wanted, own, _ in _wanted_items(batches, unit)
            for w in wanted
        )
        return _batches(rows, schema, 5_000)

    return fetch


def _window_rows(unit: Unit) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hash and place of each window in the segments asked for."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, wanted, own, base in _wanted_items(batches, unit):
            at = np.concatenate([np.arange(w["start"], w["start"] + w["n"]) for w in wanted])
            deal = window_hashes(running(own.astype(np.uint64), base), at, at + unit.size, base)
            yield pa.RecordBatch.from_pydict({"deal": deal.view(np.int64), "text_key": np.full(len(at), key), "start": at})

    return cut


def _search(unit: Unit, index: Index) -> Callable[[pa.Table], pa.Table]:
    """Spans of items under repeated windows, from all segments of one shard, and the deal of each segment."""
    def search(shard: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64 if unit.of_words else np.uint8) for x in shard["items"].to_pylist()]
        bounds = np.cumsum([0, *map(len, parts)])
        hits = index(np.concatenate(parts), bounds, unit.size)
        owner = np.searchsorted(bounds, hits, "right") - 1
        new = np.append(True, (np.diff(hits) > 1) | (np.diff(owner) > 0))[: len(hits)]
        first, last = hits[new], hits[np.append(new[1:], True)[: len(hits)]]
        owner = owner[new]
        shift = shard["start"].to_numpy()[owner] - bounds[owner]
        found = shard.select(["deal", "text_key", "common"]).take(pa.array(owner))
        return found.append_column("start", pa.array(first + shift)).append_column("end", pa.array(last + shift + unit.size))

    return search


def repeated_spans(texts: DataFrame, unit: Unit, index: Index, common: int = COMMON) -> DataFrame:
    """``text_key`` and ``spans`` (start and end, in items) that repeated windows cover.

    ``texts`` holds ``text_key`` and ``text``. Spans may overlap. Texts that
    repeat nothing have no row.
    """
    segment_rows = stored(texts.mapInArrow(_segment_rows(unit), _SEGMENT), "segments")
    order = ["gram", "content", "text_key", "start"]
    compared = stored(
        segment_rows.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(_compare_neighbours, f"{_SEGMENT}, repeated boolean, contested boolean"),
        "compared-segments",
    )
    contested = compared.where("contested")
    many = contested.groupBy("gram").count().where(F.col("count") > common).select("gram", F.lit(True).alias("common"))
    contested = stored(contested.join(many, "gram", "left").withColumn("common", F.coalesce("common", F.lit(False))), "contested-segments")
    segment = F.struct(F.col("gram").alias("deal"), "start", "n", "common")
    wanted = contested.where("NOT common").select("text_key", segment.alias("segment"))
    asked = contested.where("common").groupBy("text_key").agg(F.collect_set(segment).alias("wanted"))
    windows = stored(texts.join(asked, "text_key").mapInArrow(_window_rows(unit), "deal long, text_key long, start long"), "common-windows")
    place = F.struct("text_key", "start")
    copies = windows.groupBy("deal").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    copies = copies.select("deal", F.explode(F.array("a", "b")).alias("at"))
    window = F.struct("deal", F.col("at.start").alias("start"), F.lit(1).cast("long").alias("n"), F.lit(True).alias("common"))
    wanted = stored(wanted.unionByName(copies.select("at.text_key", window.alias("segment"))), "wanted-segments")
    total = wanted.agg(F.sum(F.col("segment.n") + unit.size)).first()[0] or 0
    shards = max(1, int(total // unit.shard_items) + 1)
    found = stored(
        texts.join(wanted.groupBy("text_key").agg(F.collect_set("segment").alias("wanted")), "text_key")
        .mapInArrow(_fetch(unit), "deal long, text_key long, start long, common boolean, items binary")
        .groupBy(F.pmod("deal", F.lit(shards)).alias("shard"))
        .applyInArrow(_search(unit, index), "deal long, text_key long, common boolean, start long, end long"),
        "repeated-spans",
    )
    everywhere = windows.join(found.where("common").select("deal").distinct(), "deal")
    spans = [
        found.where("NOT common").select("text_key", "start", "end"),
        everywhere.select("text_key", "start", (F.col("start") + unit.size).alias("end")),
        compared.where("repeated").select("text_key", "start", (F.col("start") + F.col("n") + unit.size - 1).alias("end")),
    ]
    return reduce(DataFrame.unionByName, spans).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
