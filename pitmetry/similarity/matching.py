"""Match readings to historical faults by cosine similarity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import iso_date, utc_date
from pitmetry.functions.labels import is_fault
from pitmetry.functions.numbers import format_percent, safe_divide
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    get_first_anomalies,
    filter_readings_with_machine_and_time,
)
from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.session import materialize
from pitmetry.similarity.kernel import MatchCondition
from pitmetry.similarity.search import find_nearest_neighbors
from pitmetry.similarity.vectors import (
    FULL_SCALE,
    SIMILARITY_THRESHOLD,
    Scaling,
    signature_vector,
    unit_components,
)

LIBRARY_SIZE = 500

# Candidate thresholds for the sweep, in basis points.
SWEEP_THRESHOLDS = (9500, 9800, 9900, 9990, 9999)


def build_signatures(
    readings: DataFrame, size: int = LIBRARY_SIZE, scaling: Scaling = FULL_SCALE
) -> DataFrame:
    """Build a signature library from the first ``size`` faults: id, machine_id, alert_label, timestamp and vector."""
    first_faults = get_first_anomalies(readings, size)
    return first_faults.select(
        "id", "machine_id", "alert_label", "timestamp", signature_vector(scaling)
    )


def match_signatures(
    readings: DataFrame,
    library: DataFrame,
    *passthrough_columns: str,
    threshold: float = SIMILARITY_THRESHOLD,
    scaling: Scaling = FULL_SCALE,
) -> DataFrame:
    """Match each reading to its nearest signature scoring at least ``threshold``. A reading may match itself.

    Returns:
        id, the ``passthrough_columns``, matched, signature_id, score, fault_label, source_machine_id and
        fault_date. The last five are null for unmatched readings.
    """
    dated_library = library.withColumn(
        "date", iso_date(utc_date(F.col("timestamp")))
    ).drop("timestamp")
    queries = readings.select("id", *passthrough_columns, signature_vector(scaling))
    return find_nearest_neighbors(
        queries, dated_library, threshold, keep_vector=False
    ).select(
        "id",
        *passthrough_columns,
        F.col("score").isNotNull().alias("matched"),
        "signature_id",
        "score",
        F.col("signature_alert_label").alias("fault_label"),
        F.col("signature_machine_id").alias("source_machine_id"),
        F.col("signature_date").alias("fault_date"),
    )


def similarity_alerts(
    readings: DataFrame, library: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return one row per reading with its matching historical fault, if any, and the score as a percentage."""
    matches = match_signatures(readings, library, "machine_id", threshold=threshold)
    return matches.withColumn("score_text", format_percent(F.col("score")))


def search_probes(
    probes: DataFrame, library: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the nearest signature, even below ``threshold``, for each named ``probe`` of manually entered measures."""
    nearest = match_signatures(
        probes.withColumn("id", F.col("probe")), library, "probe", threshold=-1.0
    )
    matched = F.coalesce(F.col("score") >= threshold, F.lit(False)).alias("matched")
    return nearest.select(
        "probe", matched, "signature_id", "score", "fault_label", "source_machine_id"
    )


def sweep_thresholds(
    readings: DataFrame,
    library: DataFrame,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """Compute flagged counts, recall and false alarm rate per threshold, on labeled readings not in the library."""
    holdout = (
        readings.filter(F.col("alert_label").isNotNull())
        .join(library.select("id"), "id", "left_anti")
        .select("id", is_fault().alias("faulty"), signature_vector())
    )
    is_faulty = F.col("faulty")

    def count_outcomes(threshold_bp: int) -> Column:
        is_flagged = F.col("score") >= threshold_bp / 10_000
        return F.struct(
            F.lit(threshold_bp).alias("threshold_bp"),
            F.count_if(~is_faulty).alias("normals"),
            F.count_if(is_faulty).alias("faults"),
            F.count_if(is_flagged & ~is_faulty).alias("flagged_normals"),
            F.count_if(is_flagged & is_faulty).alias("flagged_faults"),
        )

    return (
        find_nearest_neighbors(
            holdout,
            library.select("id", "vector"),
            min(thresholds) / 10_000,
            keep_vector=False,
        )
        .agg(F.array(*map(count_outcomes, thresholds)).alias("tallies"))
        .select(F.inline("tallies"))
        .withColumn(
            "fault_recall", safe_divide(F.col("flagged_faults"), F.col("faults"))
        )
        .withColumn(
            "false_alarm_rate", safe_divide(F.col("flagged_normals"), F.col("normals"))
        )
    )


def search_all_faults(
    readings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    cell_size: float = 0.002,
) -> DataFrame:
    """Find each reading's approximate nearest neighbor among all other recorded faults.

    Fault unit vectors are bucketed into grid cells of side ``cell_size``, which bounds the library size
    as the data grows. Each cell keeps two representatives, so that one remains when the other is the
    reading itself. With the default cell size, a representative is within 0.0045 of the true nearest
    neighbor, which lowers the score by less than 0.001 for cosines of 0.98 and above. Reported scores
    are exact.
    """
    vectors = readings.select("id", "alert_label", signature_vector())
    grid_cell = F.struct(
        *(
            F.floor(component / cell_size)
            for component in unit_components(F.col("vector"))
        )
    )
    representatives = get_top_n_per_key(
        filter_anomalous_readings(vectors).withColumn("cell", grid_cell),
        "cell",
        2,
        "id",
    )
    library = materialize(representatives.select(*vectors.columns))
    exclude_self = [MatchCondition("id", np.not_equal, "signature_id")]
    matches = find_nearest_neighbors(
        vectors.drop("alert_label"),
        library,
        threshold,
        rules=exclude_self,
        keep_vector=False,
    )
    return matches.filter(F.col("score").isNotNull()).select(
        "id",
        "signature_id",
        F.col("signature_alert_label").alias("fault_label"),
        "score",
    )


def find_fault_precedents(
    readings: DataFrame, count: int = 3, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """For each machine's latest fault, find the most similar earlier faults on other machines by exact search."""
    faults = filter_anomalous_readings(filter_readings_with_machine_and_time(readings))
    faults = materialize(
        faults.select(
            "id", "machine_id", "timestamp", "alert_label", signature_vector()
        )
    )
    latest_faults = get_top_n_per_key(
        faults, "machine_id", 1, F.desc("timestamp"), F.desc("id")
    ).drop("rank_no", "alert_label")
    rules = [
        MatchCondition("machine_id", np.not_equal, "signature_machine_id"),
        MatchCondition("timestamp", np.greater, "signature_timestamp"),
    ]
    matches = find_nearest_neighbors(
        latest_faults,
        _prune_precedent_candidates(faults, count),
        threshold,
        count,
        rules,
        keep_vector=False,
    )
    return matches.filter(F.col("score").isNotNull()).select(
        "machine_id",
        "rank_no",
        F.col("id").alias("fault_id"),
        F.col("signature_id").alias("precedent_id"),
        F.col("signature_machine_id").alias("precedent_machine_id"),
        F.col("signature_alert_label").alias("precedent_label"),
        "score",
    )


def _prune_precedent_candidates(faults: DataFrame, count: int) -> DataFrame:
    """Drop faults with a heavily duplicated vector that cannot rank in the top ``count`` for any query.

    A duplicate with a lower id and an equal or earlier timestamp dominates a fault: it ranks higher in
    every query that doesn't exclude the duplicate's machine. A fault can be dropped if it is dominated by
    ``count`` duplicates from its own machine, or by ``2 * count`` duplicates with at most ``count`` per
    machine, since a query excludes only one machine.
    """
    frequent_vectors = materialize(
        faults.groupBy("vector")
        .count()
        .filter(F.col("count") > 8 * count)
        .select("vector")
    )
    if frequent_vectors.isEmpty():
        return faults
    duplicates = faults.join(frequent_vectors, "vector", "left_semi").withColumn(
        "origin", F.struct("vector", "machine_id")
    )
    top_duplicates = get_top_n_per_key(
        get_top_n_per_key(duplicates, "origin", count, "id"), "vector", 2 * count, "id"
    )
    duplicate_list = F.collect_list(F.struct("id", "machine_id", "timestamp"))
    duplicates_by_vector = materialize(
        top_duplicates.groupBy("vector").agg(duplicate_list.alias("rivals"))
    )

    def dominates(duplicate: Column) -> Column:
        return (duplicate["id"] < F.col("id")) & (
            duplicate["timestamp"] <= F.col("timestamp")
        )

    dominating = F.filter("rivals", dominates)
    dominating_same_machine = F.filter(
        dominating, lambda duplicate: duplicate["machine_id"] == F.col("machine_id")
    )
    is_candidate = F.col("rivals").isNull() | (
        (F.size(dominating) < 2 * count) & (F.size(dominating_same_machine) < count)
    )
    return materialize(
        faults.join(duplicates_by_vector, "vector", "left")
        .filter(is_candidate)
        .select(*faults.columns)
    )
