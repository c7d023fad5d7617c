"""Connected components, computed in memory for small graphs or distributed on Spark for graphs of any size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.scratch import SaveFn


def connected_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given edges (left, right)."""
    roots = np.arange(num_nodes)
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
    return roots


def component_roots(edges: DataFrame, save: SaveFn) -> DataFrame:
    """Map each non-root node to the smallest node in its component, given edges (node, root) with ``root < node``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never increases, and the
    number of iterations is logarithmic in component size. High-degree nodes don't overload a single task: their
    neighbours are aggregated to a minimum, which is materialised so that the skewed join can be split.
    """
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = save(
                step(
                    edges, save(edges.groupBy("node").agg(F.min("root").alias("least")))
                )
            )
    return edges


def _large_star(edges: DataFrame, least_roots: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    root_lookup = least_roots.withColumnRenamed("node", "root")
    return edges.join(root_lookup, "root", "left").select(
        "node", F.coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame, least_roots: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(least_roots, "node")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("has_root") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0
