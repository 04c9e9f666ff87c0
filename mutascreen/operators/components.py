"""Connected components of links between names, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutascreen.session import stored


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to, for every node of ``links`` (``a``, ``b``).

    Each round gives every node the smallest root among its neighbours, then replaces
    roots by their own roots until they stand. Links between equal roots are
    dropped, so at least half of the roots that still have links go in each round.
    """
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("node")).where("node IS NOT NULL").distinct().withColumn("root", F.col("node")), "roots")
    open_links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("b")), "parents")
        while True:
            above = parents.select(F.col("a").alias("b"), F.col("b").alias("c"))
            jumped = stored(parents.join(above, "b").select("a", F.col("c").alias("b"), (F.col("b") != F.col("c")).alias("moved")), "parents")
            parents = jumped.select("a", "b")
            if jumped.where("moved").isEmpty():
                break
        moved = parents.select(F.col("a").alias("root"), F.col("b").alias("new"))
        roots = stored(roots.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")), "roots")
        for end in ("a", "b"):
            open_links = open_links.join(moved.withColumnRenamed("root", end), end).drop(end).withColumnRenamed("new", end)
        open_links = stored(open_links.where("a != b").select("a", "b").distinct(), "links")
    return roots
