"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demographix.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    A component is named by its smallest node. Each round links all neighbours
    of a node to its smallest one (first the larger neighbours, then the
    others), which halves the depth of every tree; the edges stay in tables and
    the driver only sees two sums per round that tell whether anything changed.
    Loops, repeated edges and either direction are fine; rows with a null end
    are ignored.
    """
    current = staged(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = current.union(current.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        current = (both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .where("a <> b").distinct())
        smallest = current.groupBy("a").agg(F.min("b").alias("m"))
        current = (current.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .union(smallest.select("a", "m")).where("a <> b").distinct())
        current = staged(current, "edges")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    members = current.groupBy("a").agg(F.min("b").alias("component"))
    roots = current.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()
    return members.union(roots).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("component"))
