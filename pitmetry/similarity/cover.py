"""Greedy selection of a small signature library that covers every recorded fault."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.operators.filters import filter_anomalous_readings
from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.session import materialize
from pitmetry.similarity.kernel import (
    MatchCondition,
    normalize_vectors,
    select_dissimilar_points,
)
from pitmetry.similarity.search import find_nearest_neighbors
from pitmetry.similarity.vectors import (
    SIMILARITY_THRESHOLD,
    is_nonzero_vector,
    signature_vector,
)

_SALT_BUCKETS = 256


def select_covering_signatures(
    readings: DataFrame, threshold: float = SIMILARITY_THRESHOLD, step: int = 1000
) -> DataFrame:
    """Select signatures so that, within each label, every fault matches one and no two match each other.

    This is equivalent to a greedy scan over all faults in a fixed pseudorandom order that selects each
    fault not yet covered. Each iteration processes the next ``step`` uncovered faults of each label in
    one task, then Spark filters out every fault the new signatures cover. Because the order is
    pseudorandom, the uncovered set shrinks by orders of magnitude per iteration. The selected set is
    independent of ``step`` and the partitioning.

    Returns:
        Every fault with a non-zero vector, in the library schema, plus the ``signature_id`` and
        ``score`` of a selected fault that covers it. A selected fault references itself.
    """
    uncovered = (
        filter_anomalous_readings(readings)
        .select("id", "machine_id", "alert_label", "timestamp", signature_vector())
        .filter(is_nonzero_vector(F.col("vector")))
    )
    columns = uncovered.columns
    same_label = [MatchCondition("alert_label", np.equal, "signature_alert_label")]

    def select_signatures(candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("rank_no")
        return candidates.take(
            select_dissimilar_points(normalize_vectors(candidates["vector"]), threshold)
        )

    covered = []
    while not covered or not uncovered.isEmpty():
        next_candidates = _get_next_candidates(
            uncovered.select("id", "alert_label", "vector"), step
        )
        selected = materialize(
            next_candidates.groupBy("alert_label")
            .applyInArrow(select_signatures, next_candidates.schema)
            .drop("rank_no")
        )
        matches = find_nearest_neighbors(
            uncovered, selected, threshold, rules=same_label
        )
        matches = materialize(matches.select(*columns, "signature_id", "score"))
        covered.append(matches.filter(F.col("score").isNotNull()))
        uncovered = matches.filter(F.col("score").isNull()).select(*columns)
    return reduce(DataFrame.union, covered)


def _get_next_candidates(faults: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` faults per label in hash order, with ``rank_no``.

    Each task emits up to ``count`` faults per label. These are first ranked within salt buckets, so that
    no single task receives all of them.
    """
    sort_keys = (F.xxhash64("id"), "id")
    salted = faults.withColumn(
        "lane", F.struct("alert_label", F.spark_partition_id() % _SALT_BUCKETS)
    )
    return get_top_n_per_key(
        get_top_n_per_key(salted, "lane", count, *sort_keys).drop("lane"),
        "alert_label",
        count,
        *sort_keys,
    )
