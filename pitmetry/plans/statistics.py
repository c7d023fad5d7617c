"""Exact and approximate fleet-wide statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.jobs import statistics as job
from pitmetry.jobs.housekeeping import MACHINE_SKETCHES, refresh_machine_sketches
from pitmetry.jobs.main_path import queue_to_statistics
from pitmetry.operators import correlations, estimates, statistics
from pitmetry.plans.workspace import (
    TableSourceLike,
    new_store,
    read,
    read_repartitioned,
    stream,
)
from pitmetry.schemas import (
    BRANDS,
    MACHINE_TYPES,
    MACHINES,
    MESSAGES,
    MACHINE_MODEL_KEYS,
    READINGS,
    SITES,
)

_MODEL_METRICS = ("temp_moyenne", "vibration_moyenne", "total_releves")


def anomaly_counts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count faults per machine and label directly from the readings."""
    return statistics.anomaly_counts(*read(spark, data, READINGS))


def model_stats(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute mean temperature and vibration per machine model directly from the readings."""
    return statistics.model_stats(*read(spark, data, READINGS, MACHINES)).select(
        *MACHINE_MODEL_KEYS, *_MODEL_METRICS
    )


def fleet_statistics_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Refresh the fault counts and model statistics and return their union, tagged by source in ``result``."""
    store = new_store(spark, data)
    job.refresh_statistics(store, store)
    anomalies = store.read(job.ANOMALY_COUNTS).select(
        F.lit("anomalies").alias("result"), "*"
    )
    models = store.read(job.MODEL_STATS).select(
        F.lit("models").alias("result"), *MACHINE_MODEL_KEYS, *_MODEL_METRICS
    )
    combined_df = anomalies.unionByName(models, allowMissingColumns=True)
    return combined_df.select(
        "result",
        "machine_id",
        "alert_label",
        *MACHINE_MODEL_KEYS,
        "nombre_alertes",
        *_MODEL_METRICS,
    )


def queue_to_statistics_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Ingest all queued messages, recompute the statistics and return the machine models with their names."""
    store = new_store(spark, data)
    return queue_to_statistics(stream(spark, data, MESSAGES), store)


def top_anomalies(
    spark: SparkSession, data: TableSourceLike, count: int = 10
) -> DataFrame:
    """Refresh the stored fault counts and return the most frequent (machine, fault) pairs."""
    store = new_store(spark, data)
    job.refresh_anomaly_counts(store, store)
    return statistics.top_anomalies(store.read(job.ANOMALY_COUNTS), count)


def model_ranking(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Refresh the stored model statistics and return them with model names, by descending temperature."""
    store = new_store(spark, data)
    job.refresh_model_stats(store, store)
    return statistics.model_ranking(
        *map(store.read, (job.MODEL_STATS, MACHINE_TYPES, BRANDS))
    )


def site_fault_rollup(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Roll up fault rates by site type (surface or underground), site and machine type, with subtotals."""
    return statistics.site_fault_rollup(
        *read(spark, data, READINGS, MACHINES, SITES, MACHINE_TYPES)
    )


def environment_fault_rates(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute fault rates by humidity, ambient temperature and depth."""
    return statistics.environment_fault_rates(*read(spark, data, READINGS, MACHINES))


def measure_correlations(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute pairwise correlations among the measures and the fault indicator, per machine type."""
    return correlations.compute_measure_correlations(
        *read(spark, data, READINGS, MACHINES)
    )


def machine_peer_comparison(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compare each machine's temperature and vibration with same-model peers, using normal readings."""
    return statistics.peer_comparison(*read(spark, data, READINGS, MACHINES))


def approx_measure_percentiles(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate the healthy range of each measure per machine model."""
    return estimates.estimate_healthy_ranges(
        read_repartitioned(spark, data, READINGS), *read(spark, data, MACHINES)
    )


def approx_reporting_machines(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Store hourly sketches and use them to estimate distinct reporting machines per hour, day and week."""
    store = new_store(spark, data)
    refresh_machine_sketches(store)
    return estimates.reporting_machines(store.read(MACHINE_SKETCHES))


def approx_frequent_faults(
    spark: SparkSession, data: TableSourceLike, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter (machine, fault) pairs in the alert feed, with approximate counts."""
    return estimates.estimate_frequent_faults(*read(spark, data, READINGS), share)
