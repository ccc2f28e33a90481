"""Connected components of large graphs, and of small ones inside a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import stored


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the sets of ``i[k]`` and ``j[k]`` for every ``k``.  ``parent`` holds the smallest
    index of each element's set, before and after."""
    while True:
        apart = parent[i] != parent[j]
        if not apart.any():
            return parent
        i, j = i[apart], j[apart]
        a, b = parent[i], parent[j]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent = up


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Point every node's neighbours at the smallest node among them and itself: with
    ``larger`` the neighbours above the node, else those below it and the node."""
    links = edges.union(edges.select("low", "high")) if larger else edges
    lowest = links.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("high", "least").alias("least"))
    around = links.join(lowest, "high")
    if larger:
        moved = around.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = around.select(F.col("low").alias("high"), F.col("least").alias("low")).union(lowest)
    return moved.where("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of all nodes that an edge (a, b) of longs names; ``component`` is the
    smallest node of the component.

    Alternates two star contractions until nothing changes, which takes a number of rounds that
    grows with the logarithm of the number of nodes.  Each round only aggregates and joins by
    node, and is written before the next one starts.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = stored(edges, "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_star(_star(edges, True), False), "component-edges")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
