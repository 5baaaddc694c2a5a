"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach, as rows ``(node, root)``.

    ``edges`` has two long columns ``a`` and ``b``; a node that is its own root has no row.
    Each round joins every node to the least neighbour of its neighbours, so chains shrink
    exponentially. Rounds end in a checkpoint in the shared folder: a lost executor repeats one
    round at most, and no node's neighbours are ever gathered in one task.
    """
    links = _ordered(edges.select("a", "b")).checkpoint()
    before = None
    for _ in range(MAX_ROUNDS):
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        hung = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = _ordered(moved.union(least)).checkpoint()
    raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges that lead from the larger to the smaller node; loops are dropped."""
    a, b = edges.columns
    return edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
