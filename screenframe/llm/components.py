"""Connected components of a graph of links, without collecting any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenframe.session import cut_lineage


def _point_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least node among them and itself.

    ``larger_only`` moves only neighbours above the node, else the node and those below it.
    """
    if larger_only:
        both = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger_only:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            least.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links ``(u, v)`` reach from it.

    Only nodes with a smaller one in reach have a row. Alternates two steps that shorten all
    paths to stars; the number of rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.where("u <> v").select("u", "v").distinct())
    state = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size[0] == 0 or size == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = size
        edges = cut_lineage(_point_to_least(_point_to_least(edges, larger_only=True), larger_only=False))
