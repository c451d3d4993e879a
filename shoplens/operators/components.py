"""Connected components of a large undirected graph.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) contract every component to
a star around its smallest node in O(log^2 n) rounds. Each round is a few
aggregations and joins on the edge list; neighbour lists are never gathered
into one row, so a node with millions of neighbours stays distributed.
Lineage is cut every round with ``checkpoint()`` into the session's
checkpoint folder, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(e: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest among them."""
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lower = both.where(F.col("v") <= F.col("u"))
    m = lower.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = (lower.join(m, "u").select(F.col("v").alias("u"), "m")
              .unionByName(m.select("u", "m")))
    return (linked.where(F.col("u") != F.col("m"))
            .select(F.greatest("u", "m").alias("u"), F.least("u", "m").alias("v")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v``
    (both non-NULL, any orientation). Isolated nodes are their own component.
    """
    e = (edges.where(F.col("u") != F.col("v"))
         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    e = e.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        # Converged when the edge set no longer changes.
        changed = nxt.join(e, ["u", "v"], "left_anti").limit(1).count() + \
            e.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge joins a node (u) to its component's minimum (v).
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.select("node").distinct()
            .join(label.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
