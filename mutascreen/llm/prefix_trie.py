"""The prefix tree of conversations: which beginnings they share, and what that saves.

A prefix has an id: the XOR of hashes of its turns, each hashed with its place. Every
task indexes the conversations that it holds in a z-fast trie. Edges without a
branch are one node, which is hashed under its handle: the prefix whose length is
the multiple of the highest power of two on the edge. A binary search over these lengths
finds the edge where a conversation leaves the trie. Conversations are inserted in
batches; then the edges are expanded, and each prefix of a batch is one row with its
sums. Only those are shuffled, so a beginning that all conversations share is no hot key.

What a subtree holds is a sum over conversations too. Each node belongs to its
smallest member; a conversation has the leaves and the savings of its own nodes, and
a subtree is what its members have, less what the smallest member has above it.

Null roles and texts count as empty. Turns of equal number are ordered by role and text.
Repeated rows are repeated turns. A conversation whose only row has a null ``at`` has
no turns and belongs to the root. Rows without a ``conv_id`` are left out; an empty table
gives an empty tree. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mutascreen.llm.ordering import BLOCK, in_order, joined_sha256, numbered
from mutascreen.llm.staging import stored

Prefix = tuple[int, int, int]
_ID = ["depth", "high", "low"]


def fattest(above: int, to: int) -> int:
    """The number in (``above``, ``to``] that is a multiple of the highest power of two."""
    return to & -(1 << (above ^ to).bit_length() - 1)


class Edge:
    """A path without branches: the prefixes longer than ``above``, up to ``path[-1]``."""

    def __init__(self, parent: Edge | None, above: int, path: list[Prefix], lengths: list[int], sums: np.ndarray, least: int):
        self.parent, self.above, self.path, self.lengths, self.sums, self.least = parent, above, path, lengths, sums, least

    @property
    def depth(self) -> int:
        return self.above + len(self.path)


class ZFastTrie:
    """Compacted trie over paths of prefix ids, with sums for the paths that end at each edge's end."""

    def __init__(self) -> None:
        self.handles: dict[Prefix, Edge] = {}
        self.first: dict[Prefix, Edge] = {}
        self.roots: dict[Prefix, Edge] = {}

    def _hash(self, edge: Edge) -> None:
        self.handles[edge.path[fattest(edge.above, edge.depth) - edge.above - 1]] = edge
        self.first[edge.path[0]] = edge

    def _deepest(self, root: Edge, path: list[Prefix]) -> Edge:
        """The deepest edge that lies wholly on ``path``, by fat binary search."""
        start, found = root.depth, root
        low, high = start, start + len(path)
        while low < high:
            length = fattest(low, high)
            edge = self.handles.get(path[length - start - 1])
            if edge is None:
                high = length - 1
            elif edge.depth <= start + len(path) and edge.path[-1] == path[edge.depth - start - 1]:
                found, low = edge, edge.depth
            else:
                return edge.parent
        return found

    def insert(self, start: Prefix, path: list[Prefix], lengths: list[int], sums: np.ndarray, least: int) -> None:
        """Add a path that continues the prefix ``start``."""
        root = self.roots.get(start)
        if root is None:
            root = self.roots[start] = Edge(None, start[0] - 1, [start], [0], np.zeros_like(sums), least)
        edge = self._deepest(root, path)
        rest = path[edge.depth - start[0] :]
        if rest and (leaving := self.first.get(rest[0])):
            same, most = 1, min(len(rest), len(leaving.path))
            while same < most:
                middle = (same + most + 1) // 2
                same, most = (middle, most) if rest[middle - 1] == leaving.path[middle - 1] else (same, middle - 1)
            edge, rest = self._split(leaving, same), rest[same:]
        if rest:
            edge = Edge(edge, edge.depth, rest, lengths[-len(rest) :], np.zeros_like(sums), least)
            self._hash(edge)
        edge.sums = edge.sums + sums
        edge.least = min(edge.least, least)

    def _split(self, edge: Edge, at: int) -> Edge:
        """Cut an edge after ``at`` prefixes and return its upper part."""
        if at == len(edge.path):
            return edge
        del self.handles[edge.path[fattest(edge.above, edge.depth) - edge.above - 1]]
        upper = Edge(edge.parent, edge.above, edge.path[:at], edge.lengths[:at], np.zeros_like(edge.sums), edge.least)
        edge.parent, edge.above, edge.path, edge.lengths = upper, edge.above + at, edge.path[at:], edge.lengths[at:]
        self._hash(upper)
        self._hash(edge)
        return upper

    def expanded(self) -> Iterator[tuple]:
        """Each prefix with the one before it, its last length, the smallest member and the sums over its members."""
        for edge in sorted(self.first.values(), key=lambda e: -e.depth):
            before = edge.parent.path[-1]
            for prefix, length in zip(edge.path, edge.lengths):
                yield prefix, before, length, edge.least, edge.sums
                before = prefix
            edge.parent.sums = edge.parent.sums + edge.sums
            edge.parent.least = min(edge.parent.least, edge.least)
        for start, root in self.roots.items():
            if start[0] == 0:
                yield start, None, 0, root.least, root.sums


def _prefix_sums(blocks: DataFrame, names: list[str]) -> DataFrame:
    """For each prefix: ``conv_id`` (smallest member), ``length`` of its last text, the ids of the prefix before, and sums of ``names``."""
    kind = T.StructType()
    for name in [*_ID, "before_high", "before_low", "length", "conv_id", *names]:
        kind = kind.add(name, "long")

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trie, turns = ZFastTrie(), batch.column("turns")
            ends = np.cumsum([0, *turns.value_lengths().to_pylist()])
            high, low, length = (turns.flatten().field(c).to_numpy() for c in ("high", "low", "length"))
            rows = zip(*(batch.column(c).to_pylist() for c in ("start", "high", "low", "conv_id")), ends[:-1], ends[1:])
            weights = np.stack([batch.column(n).to_numpy() for n in names], axis=1)
            for (start, before_high, before_low, conversation, a, b), sums in zip(rows, weights):
                highs = (np.bitwise_xor.accumulate(high[a:b]) ^ before_high).tolist()
                lows = (np.bitwise_xor.accumulate(low[a:b]) ^ before_low).tolist()
                path = list(zip(range(start + 1, start + 1 + b - a), highs, lows))
                trie.insert((start, before_high, before_low), path, length[a:b].tolist(), sums, conversation)
            rows = [(*p, *(before[1:] if before else (0, 0)), length, least, *sums.tolist()) for p, before, length, least, sums in trie.expanded()]
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], kind.names)

    found = blocks.select("conv_id", "start", "high", "low", "turns", *names).mapInArrow(indexed, kind)
    same = [F.first(c).alias(c) for c in ("before_high", "before_low", "length")]
    return found.groupBy(*_ID).agg(F.min("conv_id").alias("conv_id"), *same, *[F.sum(n).alias(n) for n in names])


def _turn_blocks(turns: DataFrame) -> DataFrame:
    """Stretches of up to ``BLOCK`` turns of a conversation, with the id of the prefix before each."""
    places = F.struct("at", "high", "low", "length")
    kept = F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), places)))
    blocks = turns.groupBy("conv_id", F.coalesce(F.expr(f"at div {BLOCK}"), F.lit(0)).alias("block")).agg(
        kept.alias("turns"), *[F.coalesce(F.bit_xor(c), F.lit(0)).alias(f"all_{c}") for c in ("high", "low")]
    )
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = [F.coalesce(F.bit_xor(f"all_{c}").over(earlier), F.lit(0)).alias(c) for c in ("high", "low")]
    return blocks.select("conv_id", (F.col("block") * BLOCK).alias("start"), *start, "turns")


def _running(nodes: DataFrame, value: Column) -> DataFrame:
    """Add ``above``, the sum of ``value`` over the nodes of the same conversation that are less deep."""
    block = F.expr(f"depth div {BLOCK}").alias("block")
    blocks = nodes.groupBy("conv_id", block).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("conv_id", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("blocks_above"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    above = F.coalesce(F.sum(value).over(inside), F.lit(0)) + F.col("blocks_above")
    return nodes.withColumn("block", block).join(blocks, ["conv_id", "block"]).withColumn("above", above).drop("block", "blocks_above")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``at`` (place from 0 by ``turn``, nulls first), two hashes of role and text, and the text's ``length``."""
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    turns = in_order(conversations.where("conv_id IS NOT NULL").select("conv_id", "turn", *texts), ["conv_id", "turn", "role"], "text", "turns")
    keys = [F.xxhash64(F.lit(salt), "role", "text").alias(name) for salt, name in ((1, "high"), (2, "low"))]
    return numbered(turns.select("conv_id", "id", *keys, F.length("text").cast("long").alias("length")), "conv_id").drop("id")


def prefix_tree(turns: DataFrame) -> DataFrame:
    """A row for each distinct beginning of the conversations in ``turns``, as ``numbered_turns`` returns them.

    ``conv_id`` is its smallest member and ``depth`` its turns; both name it, and
    ``parent_conv_id`` names the beginning one turn shorter. ``n_convs`` members start with it,
    ``n_children`` beginnings are one turn longer, and ``n_leaves`` of those below (or itself)
    have no longer one. ``saved_tokens`` are the code points that need no storage if each node
    below is stored once, and ``ends_sha256`` is the digest of the members that end here.
    """
    known = turns.where("conv_id IS NOT NULL")
    placed = [F.when(F.col("at").isNotNull(), F.xxhash64(F.lit(salt), "at", c)).alias(c) for salt, c in ((1, "high"), (2, "low"))]
    known = known.select("conv_id", "at", *placed, "length")
    blocks = stored(_turn_blocks(known), "turn-blocks")
    nodes = _prefix_sums(blocks.withColumn("n_convs", F.lit(1).cast("long")), ["n_convs"])
    saved = (F.col("n_convs") - 1) * F.col("length")
    nodes = stored(nodes.withColumn("saved", saved), "prefixes")

    before = (F.col("depth") - 1).alias("depth"), F.col("before_high").alias("high"), F.col("before_low").alias("low")
    children = nodes.where("depth > 0").groupBy(*before).agg(F.count("*").alias("n_children"))
    nodes = stored(_running(nodes, F.col("saved")).join(children, _ID, "left").na.fill(0, ["n_children"]), "prefixes-above")

    own = nodes.groupBy("conv_id").agg(F.count_if(F.col("n_children") == 0).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    sums = ["n_leaves", "saved_tokens"]
    below = _prefix_sums(blocks.join(own, "conv_id", "left").na.fill(0, sums), sums).select(*_ID, *sums)

    ends = blocks.groupBy("conv_id").agg(
        F.max(F.col("start") + F.size("turns")).alias("depth"),
        *[F.max_by(F.expr(f"aggregate(turns, {c}, (x, t) -> x ^ t.{c})"), "start").alias(c) for c in ("high", "low")],
    )
    digests = joined_sha256(ends.withColumn("piece", F.col("conv_id").cast("string")), _ID, ["conv_id"], ",")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("high").alias("before_high"), F.col("low").alias("before_low"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, _ID).join(digests, _ID, "left").join(parents, ["depth", "before_high", "before_low"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_tokens") - F.col("above")).alias("saved_tokens"),
            F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
