"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component
    is the smallest node that can be reached.

    Alternates two contractions until nothing changes: each node hands its
    larger neighbours, then its smaller ones, to the smallest of them.  The
    number of links never grows, and the steps grow with the logarithm of the
    longest chain.  A node with very many links is one key of a join that
    adaptive execution can split, never one task's list.
    """
    edges = stored(_downward(links.select("a", "b")), "links")
    state = _digest(edges)
    while state[0]:
        edges = stored(_small_star(_large_star(edges)), "links")
        before, state = state, _digest(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger end ``a`` to its smaller end ``b``."""
    return (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    """Number of links and a sum of their hashes: equal when nothing moved."""
    hashed = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    return _downward(
        both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least.select("a", "m")))
