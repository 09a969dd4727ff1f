"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.llm.storage import cut


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, or itself if that is smaller."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for columns ``a`` and ``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself. Each
    step keeps the components and about halves the paths. Nodes with very many
    neighbours are no burden, as only minima are gathered. Nodes
    without an edge to another are not listed.
    """
    edges = cut(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = (both.join(_nearest(both), "a").where(F.col("b") > F.col("a"))
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = _nearest(larger)
        smaller = larger.join(least, "a")
        edges = cut(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .union(least.select("a", F.col("least").alias("b")))
                    .where(F.col("a") != F.col("b")).distinct())
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = mark
