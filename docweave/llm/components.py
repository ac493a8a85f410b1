"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with its component's least node.

    Alternates two steps until nothing changes: every node's larger neighbours move to its
    least neighbour, then its smaller ones do. The number of rounds grows with the logarithm
    of the longest path. Neighbours are never gathered: each step is a minimum by node and a
    join, so a node with very many edges is pre-aggregated and its join can be split. Nodes
    without an edge to another are left out. Columns: ``node`` and ``component``.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = pairs.distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        moved = pairs.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = stored(least.select("a", F.col("m").alias("b")).union(moved).distinct(), "links")
        if (now := _state(pairs)) == state:
            break
        state = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(pairs: DataFrame) -> tuple:
    """Number of pairs and an order-free checksum, which together show a change."""
    return tuple(pairs.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
