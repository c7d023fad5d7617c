"""Shared random seed and deterministic partitioning for reproducible training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

SEED = 42

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 1_000_000


def repartition_deterministically(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition ``df`` by a unique key and sort within partitions.

    MLlib samples per partition. A deterministic layout makes the model depend only on the data, not on
    the input file splits, and lets a lost partition be recomputed exactly.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _ROWS_PER_PARTITION))
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)
