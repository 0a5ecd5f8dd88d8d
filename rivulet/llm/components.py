"""Connected components of an edge table by alternating large-star and small-star steps.

Every step is a grouping and a join over edges, so no component, however large,
has to fit into one task (Kiveris et al., "Connected Components in MapReduce and
Beyond").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored


def _relinked(neighbours: DataFrame, with_self: bool) -> DataFrame:
    """Links each neighbour (and with ``with_self`` the node) to the smallest of a node and its neighbours."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = neighbours.join(least, "a")
    if not with_self:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Edges may repeat, run either way or join a node to itself; edges with a null
    end are ignored.  An empty table gives no rows.
    """
    nodes = edges.where("a is not null and b is not null")
    nodes = stored(nodes.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    links, before = nodes.where("a != b"), None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _relinked(both, with_self=False).where("a != b").distinct()
        links = stored(_relinked(large, with_self=True).where("a != b").distinct(), "stars")
    roots = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return roots.join(links.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component"))
