"""Compare all rows of a group with each other without gathering the group or listing its pairs.

A group is dealt into tiles of bounded load, and every two tiles meet in one
cell, which is one unit of work. A cell returns a row for each of its own
rows: how much it links to, and one row that it can reach by links. Summed
over cells this gives link counts and connected components.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.components import connected_components


def deal_pairs(rows: DataFrame, group: list[str], node: str, load: Column) -> DataFrame:
    """Copies of ``rows`` with ``a``, ``b`` and ``tile``: any two rows of a group meet in one cell (group, a, b).

    ``load``: the share of a tile that a row takes. Rows of different tiles
    meet where a < b, rows of one tile where a = b.
    """
    tiles = rows.groupBy(*group).agg(F.ceil(F.sum(load)).cast("int").alias("tiles"))
    dealt = rows.join(tiles, group).withColumn("tile", F.pmod(F.xxhash64(node), "tiles").cast("int"))
    return (dealt.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)")))
            .withColumns({"a": F.least("tile", "other"), "b": F.greatest("tile", "other")}).drop("tiles", "other"))


class Links:
    """Links found within a cell: their weight per row, and components."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.total = np.zeros(len(weights), np.int64)
        self.label = np.arange(len(weights))

    def add(self, rows: np.ndarray, partners: np.ndarray) -> None:
        """Links between rows[k] and partners[k], each pair given once; ``rows`` ascends."""
        if not len(rows):
            return
        size = len(self.total)
        self.total += np.bincount(rows, self.weights[partners], size).astype(np.int64)
        self.total += np.bincount(partners, self.weights[rows], size).astype(np.int64)
        heads = np.flatnonzero(np.diff(rows, prepend=-1))
        for a, b in zip(heads.tolist(), np.append(heads[1:], len(rows)).tolist()):
            met = np.append(self.label[partners[a:b]], self.label[rows[a]])
            low = met.min()
            if (met != low).any():
                self.label[np.isin(self.label, met)] = low


def components_of(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """(node, links, component) for every row of ``nodes``, from what cells found: (node, links, reach)."""
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("node"), found.select(F.col("node").alias("u"), F.col("reach").alias("v")))
    return (nodes.join(links.join(joined, "node"), "node", "left")
            .select("node", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "node").alias("component")))
