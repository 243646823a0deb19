"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import stored


def hooked(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else smaller) neighbours to its smallest one; ``links`` holds ``a < b``."""
    if larger:
        ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                                              F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e")
                            ).select("e.node", "e.other")
    else:
        ends = links.select(F.col("b").alias("node"), F.col("a").alias("other"))
    least = ends.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    moved = ends.join(least, "node")
    if larger:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("root").alias("a"), F.col("other").alias("b"))
    else:
        moved = moved.select(F.col("root").alias("a"), F.explode(F.array("node", "other")).alias("b"))
    return moved.where("a < b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``: the smallest node that it is connected to.

    Alternates two steps until nothing changes: larger neighbours hook onto a node's smallest neighbour, then
    smaller ones do.  That takes about the logarithm of the longest path.  An empty table gives an empty one.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(),
                   "links")
    while True:
        after = stored(hooked(hooked(links, larger=True), larger=False), "links")
        # A forest of stars maps onto itself.
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    return after.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("root")) \
        .groupBy("node").agg(F.min("root").alias("root"))
