"""Connected components of large graphs, and the clusters of duplicate posts they give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.runtime import checkpointed

DUPLICATE = 3


def _down(edges: DataFrame) -> DataFrame:
    """Edges as ``(high, low)`` without loops and repeats."""
    return edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).filter("high != low").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every edge leads to a root: its high end has no other edge."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("is_high")).unionByName(
        edges.select(F.col("low").alias("node"), F.lit(0).alias("is_high"))
    )
    busy = ends.groupBy("node").agg(F.max("is_high").alias("is_high"), F.count(F.lit(1)).alias("edges"))
    return busy.filter("is_high = 1 and edges > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the graph ``edges(a, b)`` that has an edge.

    ``root`` is the smallest node reachable.  Each round first links every
    node's larger neighbours to its smallest one, then its smaller neighbours
    too; chains shorten by a constant factor a round.  Loops and edges with a
    null end are ignored.
    """
    now = checkpointed(_down(edges.filter("a is not null and b is not null")))
    while not _settled(now):
        both = now.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            now.select(F.col("low").alias("node"), F.col("high").alias("other"))
        )
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = _down(both.filter("other > node").join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")))
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").select(F.col("low").alias("a"), F.col("least").alias("b"))
        now = checkpointed(_down(small.unionByName(lowest.select(F.col("high").alias("a"), F.col("least").alias("b")))))
    reached = now.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return reached.unionByName(reached.select(F.col("root").alias("node"), "root").distinct())


def link_components(links: DataFrame) -> DataFrame:
    """``(post_id, component_id, size)``: component id is the smallest post id reachable over duplicate links."""
    duplicates = links.filter(F.col("link_type_id") == DUPLICATE)
    found = components(duplicates.select(F.col("post_id").alias("a"), F.col("related_post_id").alias("b")))
    sizes = found.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "root").select(F.col("node").alias("post_id"), F.col("root").alias("component_id"), "size")
