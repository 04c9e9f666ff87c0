"""Near-duplicate texts by Order MinHash and banded alignment.

Texts are read as sequences of 5-word shingles (letters and digits, lower case),
where the second copy of a shingle in a text is another item than the first. An
alignment pairs equal shingles in the same order in both texts; similarity is the
number of words under paired shingles over the words of either text. It is at
least the share of common shingles, unless passages change places, and a single
changed word costs one word, not five shingles.

1. *Sketch*: for each of ``SKETCHES`` hash functions, a text's ``PICKS``
   smallest shingles, in text order. Two texts that share 0.8 of their shingles
   agree in one with probability 0.5, and miss each other once in 60,000 pairs.
2. *Candidates*: of the texts that agree in a sketch, each is aligned with one
   leader only, so large groups of copies make no more pairs than texts.
3. *Classes*: connected components over all links of at least the threshold.
   A group whose other texts are in several classes then gets ``LEADERS`` new
   leaders, up to ``TURNS`` times.
4. *Rest*: in groups that are still in several classes, all texts are compared
   with each other, in blocks of bounded size. So every two texts that agree in a
   sketch are aligned, unless links have put them in one class before.

Null texts count as empty. All texts without a word are copies of each other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mutascreen.llm.components import components
from mutascreen.llm.sequences import NOT_ALPHANUMERIC, document_shingles, label_occurrences, mix, text_slices, words
from mutascreen.llm.staging import stored

SHINGLE_WORDS, THRESHOLD = 5, 0.8
SKETCHES, PICKS = 16, 3
#: Rounds of comparisons with leaders, and leaders of each group after the first round.
TURNS, LEADERS = 3, 8
#: Texts of a group that are compared with as many others at a time.
BLOCK = 256
_MULTIPLIERS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(text: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Labelled shingles of runs of texts, and the first one of each text."""
    for _, _, data, offsets in text_slices(pc.utf8_lower(text)):
        values, bounds = document_shingles(words(data, offsets, NOT_ALPHANUMERIC), SHINGLE_WORDS)
        yield label_occurrences(values, bounds), bounds


def order_min_hashes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``SKETCHES`` hashes for each text."""
    begin, n = bounds[:-1], np.diff(bounds)
    out = np.empty((len(begin), SKETCHES), np.int64)
    for k, multiplier in enumerate(_MULTIPLIERS):
        hashes = values * multiplier
        picked = np.full((len(begin), PICKS), len(values))
        for pick in range(PICKS):
            least = np.minimum.reduceat(hashes, begin)
            at = np.flatnonzero(hashes == np.repeat(least, n))
            at = at[np.searchsorted(at, begin)]
            picked[:, pick] = np.where(n > pick, at, len(values))
            hashes[at] = np.uint64((1 << 64) - 1)
        picked.sort(axis=1)
        sketch = np.full(len(begin), k, np.uint64)
        for column in picked.T:
            sketch = mix(sketch + np.append(values, np.uint64(0))[column])
        out[:, k] = sketch.view(np.int64)
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [order_min_hashes(*part) for part in _shingles(batch["text"])]
        if rows:
            flat = pa.array(np.concatenate(rows).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCHES), flat)
            yield pa.RecordBatch.from_arrays([batch["text_key"], lists], ["text_key", "sketches"])


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """32 bits of each shingle, once for each text of the partition."""
    seen: set[int] = set()
    for batch in batches:
        fresh = [k not in seen and not seen.add(k) for k in batch["text_key"].to_pylist()]
        batch = batch.filter(pa.array(fresh, pa.bool_()))
        rows = []
        for values, bounds in _shingles(batch["text"]):
            short = (values >> np.uint64(32)).astype(np.uint32)
            rows += [short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(rows, pa.binary())], ["text_key", "shingles"])


def _longest_increasing(values: np.ndarray) -> np.ndarray:
    """Indexes of a longest increasing subsequence."""
    if (values[1:] > values[:-1]).all():
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for k, x in enumerate(values.tolist()):
        at = bisect_left(tails, x)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [x], [k]
    out = [ends[-1]]
    while before[out[-1]] >= 0:
        out.append(before[out[-1]])
    return np.array(out[::-1])


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Share of aligned words of two texts, given as shingles without repeats; 0 if under ``least``.

    In an alignment that good, no shingle moves by more than the words without a partner.
    """
    more = SHINGLE_WORDS - 1
    n = len(a) + len(b) + 2 * more
    wanted = least * n / (1 + least)
    if min(len(a), len(b)) + more < wanted:
        return 0.0
    _, i, j = np.intersect1d(a, b, return_indices=True)
    near = np.abs(i - j) <= n - 2 * wanted
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if not len(i):
        return 0.0
    kept = _longest_increasing(j)
    covered = min(SHINGLE_WORDS + int(np.minimum(np.diff(x[kept]), SHINGLE_WORDS).sum()) for x in (i, j))
    return covered / (n - covered) if covered >= wanted else 0.0


def _align(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["leader_shingles"].to_pylist(), batch["member_shingles"].to_pylist())
            near = [aligned(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), threshold) > 0 for a, b in pairs]
            yield pa.RecordBatch.from_arrays([batch["leader"], batch["member"]], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    return align


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Links between two blocks of one group, or within one if all rows are on side 0."""
    more = SHINGLE_WORDS - 1

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("side")
        keys, roots, side = (rows[c].to_numpy() for c in ("text_key", "root", "side"))
        roots = roots.copy()
        shingles = [np.frombuffer(x, np.uint32) for x in rows["shingles"].to_pylist()]
        sketches = rows["sketches"].combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
        size = np.array([len(x) for x in shingles])
        _, codes = np.unique(np.concatenate(shingles), return_inverse=True)
        owner = np.repeat(np.arange(len(size)), size)
        # Word numbers over all texts: the last shingle of a text covers all its words before the next text.
        place = np.arange(len(codes)) + more * owner
        ends = np.cumsum(size)
        shared = np.zeros(len(codes), bool)
        # Texts that agree in several sketches meet in the group of the first one.
        own = int((sketches[0] == rows["group"][0].as_py()).argmax())
        links = []
        for i in np.flatnonzero(side == 0):
            others = (side == side[-1]) & (roots != roots[i]) & ((sketches == sketches[i]).argmax(axis=1) == own)
            others[: i + 1] = False
            if not others.any():
                continue
            # No alignment covers more words than all common shingles do.
            mine = codes[ends[i] - size[i] : ends[i]]
            shared[mine] = True
            at = np.flatnonzero(shared[codes])
            shared[mine] = False
            covered = np.bincount(owner[at], np.minimum(np.diff(place[at], prepend=-SHINGLE_WORDS), SHINGLE_WORDS), len(size))
            others &= covered >= threshold * (size + size[i] + 2 * more) / (1 + threshold) - 0.5
            for j in np.flatnonzero(others):
                if roots[i] != roots[j] and aligned(shingles[i], shingles[j], threshold) > 0:
                    links.append((keys[i], keys[j]))
                    roots[roots == roots[j]] = roots[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return compare


def _remaining_links(groups: DataFrame, sketched: DataFrame, sequences: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links among all texts of each group that are in different classes.

    A class of more than ``block`` texts has blocks of its own, which are not
    compared with each other; the smaller classes of a group share theirs.
    """
    classes = groups.groupBy("group", "root").agg(F.count("*").alias("size"))
    large = F.col("size") > block
    blocks = (
        classes.groupBy("group", F.when(large, F.col("root")).alias("only"))
        .agg(F.ceil(F.sum("size") / block).alias("n"))
    )
    numbered = stored(blocks.select("group", "only", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block")), "blocks")
    x, y = (numbered.select("group", F.struct("only", "block").alias(k)) for k in "xy")
    pairs = x.join(y, "group").where("x <= y AND (x.only IS NULL OR NOT x.only <=> y.only)")
    sides = F.when(F.expr("x = y"), F.array("x")).otherwise(F.array("x", "y"))
    tasks = pairs.select("group", F.xxhash64("group", "x", "y").alias("task"), F.posexplode(sides).alias("side", "at"))
    tasks = tasks.select("group", "task", "side", F.xxhash64("at").alias("at"))
    sized = classes.select("group", "root", F.when(large, F.col("root")).alias("only"))
    sized = sized.join(blocks.withColumnRenamed("group", "g").withColumnRenamed("only", "o"), F.expr("group = g AND only <=> o")).drop("g", "o")
    part = F.struct("only", F.pmod(F.xxhash64("text_key"), "n").alias("block"))
    members = groups.join(sized, ["group", "root"]).select("group", "root", "text_key", F.xxhash64(part).alias("at"))
    rows = members.join(tasks, ["group", "at"]).drop("at").join(sketched, "text_key").join(sequences, "text_key")
    return rows.groupBy("task").applyInArrow(_compare(threshold), "a long, b long")


def _with_key(documents: DataFrame) -> DataFrame:
    return documents.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))


def near_duplicate_roots(texts: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``node`` and ``root`` of the near-duplicates among ``texts`` (``text_key``, ``text``), but for the roots."""
    sketched = stored(texts.mapInArrow(_sketch, "text_key long, sketches array<long>"), "sketches").dropDuplicates(["text_key"])
    groups = sketched.select("text_key", F.col("text_key").alias("root"), F.explode("sketches").alias("group"))
    groups = stored(_undecided(groups), "sketch-groups")
    wanted = groups.select("text_key").distinct()
    sequences = stored(
        texts.join(wanted, "text_key").mapInArrow(_sequences, "text_key long, shingles binary").dropDuplicates(["text_key"]),
        "shingle-sequences",
    )
    side = lambda name: sequences.select(F.col("text_key").alias(name), F.col("shingles").alias(f"{name}_shingles"))
    roots = None
    for turn in range(TURNS):
        # One order of all texts for each leader, so that the groups of similar texts share them.
        orders = range(LEADERS * turn, LEADERS * turn + (LEADERS if turn else 1))
        first = F.array(*[F.min(F.struct(F.xxhash64(F.lit(k), "text_key"), F.col("text_key").alias("leader"), F.col("root").alias("leader_root"))) for k in orders])
        leaders = groups.groupBy("group").agg(first.alias("first")).select("group", F.inline("first")).drop("col1")
        pairs = groups.join(leaders, "group").where("root != leader_root").select("leader", F.col("text_key").alias("member")).distinct()
        pairs = pairs.join(side("member"), "member").join(side("leader"), "leader")
        links = pairs.mapInArrow(_align(threshold), "a long, b long")
        roots = components(links if roots is None else links.unionByName(roots.toDF("a", "b")))
        # All pairs of a leader are settled now, so only the other texts of its groups are left.
        left = groups.drop("root").join(leaders.select("group", F.col("leader").alias("text_key")), ["group", "text_key"], "left_anti")
        left = left.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
        groups = stored(_undecided(left.select("text_key", F.coalesce("root", "text_key").alias("root"), "group")), "sketch-groups")
        if groups.isEmpty():
            return roots
    links = _remaining_links(groups, sketched, sequences, threshold, block)
    return components(links.unionByName(roots.toDF("a", "b")))


def _undecided(groups: DataFrame) -> DataFrame:
    """Only the groups with texts of two classes or more."""
    many = groups.groupBy("group").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return groups.join(many.select("group"), "group")


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``doc_id`` and ``text_key`` of every document with the ``class_key`` that near-duplicates share."""
    texts = _with_key(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    roots = near_duplicate_roots(texts.select("text_key", "text"), threshold, block).withColumnRenamed("node", "text_key")
    return texts.select("doc_id", "text_key").join(roots, "text_key", "left").select(
        "doc_id", "text_key", F.coalesce("root", "text_key").alias("class_key")
    )


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the ``documents`` table with its class: the smallest ``doc_id`` in it, and its size."""
    classes = stored(near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet")), "text-classes")
    summary = classes.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classes.join(summary, "class_key").select("doc_id", "class_id", "class_size")


def keep_one_of_each(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents without near-duplicates: of each class, one with the smallest ``doc_id`` stays."""
    classes = stored(near_duplicate_classes(documents, threshold), "text-classes")
    least = classes.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
    kept = least.select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key"))
    keyed = _with_key(documents.select(F.struct("*").alias("document"), "doc_id", "text"))
    same = (F.col("text_key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    return keyed.join(kept, same).dropDuplicates(["text_key"]).select("document.*")
