"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.where("b > a").join(least, "a")
        .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    return (
        down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (columns a, b of one type) with the smallest
    node it can reach.

    Returns columns ``node`` and ``root``; roots themselves are left out, and
    so are nodes without an edge to another node. Edges with a NULL end are
    ignored. The passes alternate between linking larger and smaller
    neighbours to the local minimum until only stars remain; a node with very
    many links is reduced by partial aggregation, never gathered in one task.
    """
    signature = [F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    edges = written(edges.where("a <> b").select("a", "b").distinct(), "component_edges")
    before = tuple(edges.agg(*signature).first())
    while before[0]:
        edges = written(_small_star(_large_star(edges)), "component_edges")
        after = tuple(edges.agg(*signature).first())
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
