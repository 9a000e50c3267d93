"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.sources.scratch import release, spool


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list to its `root`, the smallest node in its component.

    `edges` has two columns of non-null nodes. Root nodes have no output row of their own.

    In each iteration a node takes its smallest neighbor as its parent. The edge to the parent is
    redirected to the grandparent (pointer jumping), and every other edge moves to the parents of
    its endpoints, so path lengths halve and the edge count never grows. Both sides of each join are
    materialized, which truncates the lineage and lets adaptive query execution split the edges of
    a high-degree node across many tasks.
    """
    endpoint_cols = edges.columns
    node, lower = F.col("node"), F.col("lower")
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    )
    edges = spool(edges.where(node != lower).distinct())
    while True:
        parents = spool(edges.groupBy("node").agg(F.min("lower").alias("parent")))
        new_src = F.when(lower == F.col("parent"), node).otherwise(F.col("parent"))
        new_dst = F.coalesce("lower_parent", "lower")
        previous_edges = edges
        edges = spool(
            edges.join(parents, "node")
            .join(parents.toDF("lower", "lower_parent"), "lower", "left")
            .where(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("lower"),
            )
            .agg(F.bool_or((new_src != node) | (new_dst != lower)).alias("moved"))
        )
        release(previous_edges, parents)
        if edges.where("moved").isEmpty():
            return edges.select("node", lower.alias("root"))


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each of nodes 0, 1, ... using task-local edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots
