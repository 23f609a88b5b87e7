"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges with the least neighbour of their first node.

    The small side is dealt out by other columns first: the join then shuffles both sides itself
    and can split the partition of a node with very many edges.
    """
    return edges.join(least.repartition("least", "a"), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (``a``, ``b``); a component is its least node.

    Alternates between tying each node's larger neighbours and its smaller ones to the least of
    them, which turns every component into a star around its least node in a few rounds.  Each
    round is written to the checkpoint folder, so a lost executor costs one round at most.
    Links with a null end and links of a node to itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _with_least(both.where("b > a"), least).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        tied = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
        edges = _with_least(larger, least).select(tied.alias("a"), F.col("least").alias("b")).where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
