"""Queries that build and search fault signature libraries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.functions.clock import iso_timestamp
from pitmetry.jobs import signatures as job
from pitmetry.plans.workspace import (
    TableSourceLike,
    new_store,
    read,
    read_repartitioned,
)
from pitmetry.schemas import READINGS
from pitmetry.session import create_literal_df
from pitmetry.similarity import matching
from pitmetry.similarity.vectors import FULL_SCALE, SIMILARITY_THRESHOLD

# Vibration, current, oil temperature, cycle time and fuel rate for a healthy machine and a failing one.
EXAMPLE_PROBES = {"healthy": (2.1, 50, 60, 30, 15), "danger": (15, 300, 120, 10, 55)}

_COMPONENT_NAMES = ("v_vibration", "v_amperage", "v_oil_temp", "v_cycle", "v_fuel")


def _build_and_load_library(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    store = new_store(spark, data)
    job.rebuild_library(store, store)
    return store.read(job.SIGNATURES)


def _load_readings(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    return read_repartitioned(spark, data, READINGS)


def signature_library_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Rebuild the fault signature library from historical readings and return it."""
    return _build_and_load_library(spark, data).select(
        F.col("id").alias("signature_id"),
        "machine_id",
        "alert_label",
        iso_timestamp(F.col("timestamp")).alias("time_text"),
        *(
            F.col("vector")[index].alias(name)
            for index, name in enumerate(_COMPONENT_NAMES)
        ),
    )


def similarity_alerts(
    spark: SparkSession, data: TableSourceLike, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return every reading with its matching historical fault, if any."""
    return matching.similarity_alerts(
        _load_readings(spark, data), _build_and_load_library(spark, data), threshold
    )


def signature_probe_search(
    spark: SparkSession,
    data: TableSourceLike,
    probes: Mapping[str, Sequence[float]] = EXAMPLE_PROBES,
) -> DataFrame:
    """Find the nearest stored signature for each set of user-supplied measurements."""
    columns = {"probe": "string", **dict.fromkeys(FULL_SCALE, "double")}
    probes_df = create_literal_df(
        spark, [(name, *values) for name, values in probes.items()], columns
    )
    return matching.search_probes(probes_df, _build_and_load_library(spark, data))


def similarity_threshold_sweep(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count the faults and healthy readings flagged at each similarity threshold."""
    return matching.sweep_thresholds(
        _load_readings(spark, data), _build_and_load_library(spark, data)
    )


def standardized_signature_match(
    spark: SparkSession, data: TableSourceLike, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return readings that match a signature after standardizing each measure to a fleet-wide z-score."""
    store = new_store(spark, data)
    job.rebuild_standardized_library(store, store)
    library, scaling = job.load_standardized_library(store)
    matches = matching.match_signatures(
        _load_readings(spark, data), library, threshold=threshold, scaling=scaling
    )
    return matches.filter("matched").select(
        "id", "signature_id", "fault_label", "score"
    )


def latest_fault_precedents(
    spark: SparkSession, data: TableSourceLike, count: int = 3
) -> DataFrame:
    """For each machine's latest fault, find the most similar earlier faults on other machines."""
    return matching.find_fault_precedents(*read(spark, data, READINGS), count)


def approx_signature_search(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find each reading's approximate nearest neighbour among all recorded faults."""
    return matching.search_all_faults(_load_readings(spark, data))


def signature_library_cover(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Store a compact library that covers every recorded fault and return each fault's signature."""
    store = new_store(spark, data)
    return job.rebuild_covering_library(store, store).select(
        "id", "alert_label", "signature_id", "score"
    )


def signature_clusters(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Cluster faults by cosine similarity, store the clusters and return each fault's assignment."""
    store = new_store(spark, data)
    return job.rebuild_clusters(store, store)
