"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.llm.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected links ``a, b`` (both long): one row ``node, component`` per linked node.

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: every node hands its smallest neighbour to its larger
    ones, then to its smaller ones. Links turn into stars around the smallest
    node in a number of rounds that grows with the logarithm of the graph.
    Only a row count and a checksum reach the driver: tables of nodes are joined
    by sorting, since a broadcast would pass them through it in every round.
    """
    ordered = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    stars = written(ordered.where("high <> low").distinct(), "components")
    state = _checksum(stars)
    while True:
        stars = written(_smaller_step(_larger_step(stars)), "components")
        before, state = state, _checksum(stars)
        if state == before:
            roots = stars.select("low").distinct()
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                roots.select("low", "low")
            )


def _larger_step(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least.hint("merge"), "node").where("other > node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _smaller_step(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    passed = links.join(least.hint("merge"), "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return passed.union(least).distinct()


def _checksum(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
