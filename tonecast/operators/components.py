"""Connected components of a graph given as an edge table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.session import storage_root


def toward_lowest(edges: DataFrame) -> DataFrame:
    """Large star: every node links its larger neighbours to the lowest node it knows."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low"))
    return (both.join(lowest, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def below_lowest(edges: DataFrame) -> DataFrame:
    """Small star: every node links itself and its smaller neighbours to the lowest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = (edges.join(lowest, "a").where("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an edge: the smallest node it is connected to.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and loops don't matter.
    Large and small stars alternate until nothing changes, which takes a number of steps that
    grows with the logarithm of the graph, long chains included. Every step is cut from its
    lineage by a checkpoint on the shared storage."""
    storage_root(edges.sparkSession)
    state = F.struct(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")))
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, edges.agg(state).first()
    while now != before:
        edges = toward_lowest(edges).distinct().checkpoint()
        edges = below_lowest(edges).distinct().checkpoint()
        before, now = now, edges.agg(state).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
