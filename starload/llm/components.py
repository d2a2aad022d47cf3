"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b); root is the
    smallest node reachable.

    Alternates two star operations until the edges stop changing: every node
    links its larger neighbours, then its smaller ones, to the smallest it
    knows. The number of edges never grows, and a node's neighbours are only
    ever aggregated, never gathered."""
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = state(current)
    while before[0]:
        both = current.union(current.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(smallest.select("a", "least")))
        current = saved(small.distinct(), "edges")
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
