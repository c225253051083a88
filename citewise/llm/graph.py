"""Connected components of a link table by alternating stars, entirely as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewise.tables import stable


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of ``links`` (two long columns): component is its smallest reachable node.

    Each round replaces paths by stars, so the number of rounds grows with the
    logarithm of the longest path. Every round ends in a reliable checkpoint.
    A node linked only to itself has no row.
    """
    a, b = (F.col(name) for name in links.columns)
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low")
    now = stable(now.distinct())
    state = _state(now)
    while state[0]:
        now = stable(_small_star(_large_star(now).distinct()).distinct())
        before, state = state, _state(now)
        if state == before:
            break
    members = now.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = now.select("low").distinct()
    return members.union(roots.select("low", F.col("low").alias("component")))
