"""Derive the scores of shallower random forests from a single deep forest.

Trees grow level by level. With the same rows and seed, a shallower forest is therefore a truncation
of a deeper one, and the leaf that a row reaches in a deep tree determines its leaf at every depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitmetry.session import new_scratch_path
from pitmetry.sources.files import FileSystem, literal_glob


def score_at_depths(
    forest: RandomForestClassificationModel, examples: DataFrame, depths: Sequence[int]
) -> DataFrame:
    """Return each example's ``label`` and ``probability_<depth>``: P(label = 1) from the forest cut at that depth."""
    trees = _nodes(examples.sparkSession, forest)
    # One array per tree, indexed by (leaf, depth, class).
    tree_probs = [
        np.stack([_get_leaf_probabilities(nodes, depth) for depth in depths], axis=1)
        for nodes in trees
    ]
    columns = ["label", *(f"probability_{depth}" for depth in depths)]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = (
                batch["leaves"]
                .flatten()
                .to_numpy()
                .astype(int)
                .reshape(-1, len(tree_probs))
            )
            totals = sum(
                probs[leaf_indices] for probs, leaf_indices in zip(tree_probs, leaves.T)
            )
            yield pa.record_batch(
                [batch["label"], *(totals[:, :, 1] / totals.sum(axis=2)).T],
                names=columns,
            )

    predictions = (
        forest.copy().setProbabilityCol("").setLeafCol("leaves").transform(examples)
    )
    leaves_df = predictions.select(
        F.col("label").cast("double"), vector_to_array(F.col("leaves")).alias("leaves")
    )
    return leaves_df.mapInArrow(
        score_batches, ", ".join(f"{name} double" for name in columns)
    )


def _nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> list[dict[int, Row]]:
    """Return each tree's nodes keyed by id. Their class counts are only accessible from Python via a saved model."""
    path = new_scratch_path(spark, "forest")
    forest.save(path)
    try:
        node_rows = (
            spark.read.parquet(literal_glob(f"{path}/data"))
            .select("treeID", "nodeData")
            .collect()
        )
    finally:
        FileSystem(spark, path).remove_folder(path)
    trees = [{} for _ in range(forest.getNumTrees)]
    for tree_id, node in node_rows:
        trees[tree_id][node.id] = node
    return trees


def _get_leaf_probabilities(nodes: dict[int, Row], depth: int) -> np.ndarray:
    """For each leaf, left to right, return the class probabilities of its node in the tree pruned to ``depth``."""

    def get_effective_leaves(node: Row, level: int) -> list[Row]:
        if node.leftChild < 0:
            return [node]
        leaves = get_effective_leaves(
            nodes[node.leftChild], level + 1
        ) + get_effective_leaves(nodes[node.rightChild], level + 1)
        # MLlib also collapses a subtree into a single leaf if all its leaves predict the same class.
        is_leaf = level >= depth or len({leaf.prediction for leaf in leaves}) == 1
        return [node] * len(leaves) if is_leaf else leaves

    counts = np.array(
        [node.impurityStats for node in get_effective_leaves(nodes[0], 0)]
    )
    totals = counts.sum(axis=1, keepdims=True)
    return counts / np.where(totals > 0, totals, 1.0)
