"""Mix documents of several sources to target weights by weighted fair queueing.

Every source gets a target number of words. Its documents queue in shuffled
order, once for each time they may be used, and each has a virtual finish time:
the words of its source up to its own end, over the source's target. All queues
are merged by finish time and cut where the budget is spent, so each source
gives about its target whatever the sizes of its documents.

The cut leaves one row per source (rounds taken in full, last document of the
next one), which decides for any document how often it is used. Running totals
are taken in two steps, within ``SLICES`` slices and over them, so a source
that holds most of the corpus is spread over many tasks.

Null sources are one source, the last; null texts have no words and are used
like the documents beside them in the queue; equal rows are used equally often; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored

#: Weights of the sources in the order of their names; they repeat.
WEIGHTS = (3, 1, 2)
#: Words of the mix over words of the corpus, and how often a document may be used.
BUDGET, MOST = 1.5, 2
SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _row(seed: int) -> dict[str, Column]:
    """What the mix needs of a document: its source, size and place in the shuffled queue."""
    text = F.coalesce("text", F.lit(""))
    return {
        "queue": F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-")),
        "size": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "place": F.xxhash64(F.lit(seed), "doc_id", text),
    }


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST) -> DataFrame:
    """``queue``, ``source_size`` and ``target``: shares by weight, with none above ``most`` times the source.

    A common level times the weights, cut off at the limits, has to give the
    budget. With the sources by limit over weight, that level is the largest
    one that results if all before some source are at their limits.
    """
    # One row per source from here on.
    sources = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("queue") == "-", "queue")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "queue")
    everyone = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    at_limit = F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (budget * F.sum("source_size").over(everyone) - F.coalesce(at_limit, F.lit(0))) / open_weight
    sources = sources.withColumn("level", level).withColumn("level", F.max("level").over(everyone))
    return sources.select("queue", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def _running(rows: DataFrame, queue: list[str], slice_: str, order: list[str], total: str) -> DataFrame:
    """Add the running sum of ``size`` in each queue, slice by slice."""
    within = F.sum("size").over(Window.partitionBy(*queue, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sums = rows.groupBy(*queue, slice_).agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy(*queue).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1))
    before = sums.select(*queue, slice_, F.coalesce(before, F.lit(0)).alias("before"))
    return rows.withColumn(total, within).join(before, [*queue, slice_]).withColumn(total, F.col(total) + F.col("before")).drop("before")


def queue_cuts(sized: DataFrame, targets: DataFrame, budget: float = BUDGET, most: int = MOST) -> DataFrame:
    """For each ``queue``: ``rounds`` taken in full and the last ``place`` taken in the next one."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    sliced = sized.where("size > 0").withColumn("slice", F.shiftright("place", 64 - SLICES.bit_length() + 1))
    waiting = (
        _running(sliced, ["queue"], "slice", ["place"], "own").join(targets, "queue")
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
        .withColumn("finish", (F.col("round") * F.col("source_size") + F.col("own")) / F.col("target"))
        .withColumn("slice", F.floor(SLICES * F.log2(1 + F.col("finish"))))
        .select("queue", "place", "size", "round", "finish", "slice", F.lit(0).alias("all"))
    )
    merged = _running(waiting, ["all"], "slice", ["finish", "queue", "round", "place"], "used")
    last = merged.where(F.col("used") <= budget * total).groupBy("queue").agg(F.max(F.struct("round", "place")).alias("last"))
    return last.select("queue", F.col("last.round").alias("rounds"), F.col("last.place").alias("last_place"))


def _times() -> Column:
    return F.coalesce(F.col("rounds") + (F.col("place") <= F.col("last_place")).cast("int"), F.lit(0))


def mix_report(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Per document: words, its source's words and target, times used and words taken."""
    sized = stored(documents.select("doc_id", *[c.alias(k) for k, c in _row(seed).items()]), "document-sizes")
    targets = stored(source_targets(sized), "source-targets")
    cuts = stored(queue_cuts(sized, targets), "queue-cuts")
    return sized.join(targets, "queue").join(cuts, "queue", "left").select(
        "doc_id", "size", "source_size", "target", _times().alias("times"), (_times() * F.col("size")).alias("taken")
    )


def mixed(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is used, with its own columns."""
    sized = stored(documents.select(*[c.alias(k) for k, c in _row(seed).items()]), "document-sizes")
    cuts = stored(queue_cuts(sized, stored(source_targets(sized), "source-targets")), "queue-cuts")
    own = documents.select(F.struct("*").alias("document"), *[c.alias(k) for k, c in _row(seed).items() if k != "size"])
    used = own.join(cuts, "queue").where(_times() > 0)
    return used.select("document", F.explode(F.array_repeat(F.lit(0), _times()))).select("document.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix uses each text of the ``documents`` table."""
    return mix_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
