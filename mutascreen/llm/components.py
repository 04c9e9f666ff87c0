"""Connected components of a link table, by repeated star contraction.

Each pass links the larger neighbours of every node to its smallest neighbour,
then all smaller ones to the smallest. The number of passes grows with the
logarithm of the longest chain. Only counts and sums reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutascreen.llm.staging import stored


def _star(edges: DataFrame) -> DataFrame:
    """Both contractions of ``a`` > ``b`` edges."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a")
    return (
        small.select("a", F.col("least").alias("b"))
        .unionByName(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for the linked nodes but the roots.

    ``links`` has two long columns, ``a`` and ``b``.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = stored(edges, "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = state, _star(edges)
