"""Data quality audits, data profiling and network delivery metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitmetry.jobs.housekeeping import (
    REMOVED_DUPLICATES,
    audit_links,
    deduplicate_history,
)
from pitmetry.operators import audits, messages, network, quality
from pitmetry.plans.workspace import (
    TableSourceLike,
    new_store,
    read,
    read_repartitioned,
)
from pitmetry.schemas import (
    BATCHES,
    BRANDS,
    MACHINES,
    MAINTENANCE_LOG,
    MEASURES,
    MESSAGES,
    READINGS,
    REQUESTS,
)


def constraint_audit(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Report required-value, length, allowed-value and uniqueness violations in pending changes."""
    return audits.audit_constraints(
        *read(spark, data, REQUESTS, BATCHES, BRANDS, MACHINES)
    )


def link_audit(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Store orphaned rows from all tables and count the null, matched and orphaned rows per foreign key."""
    return audit_links(new_store(spark, data))


def stored_copy_cleanup(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Write the deduplicated reading history and return the removed duplicates."""
    store = new_store(spark, data)
    deduplicate_history(store)
    return store.read(REMOVED_DUPLICATES)


def sensor_quality_profile(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Profile each measure per machine type to distinguish absent sensors from failing ones."""
    return quality.profile_sensors(*read(spark, data, READINGS, MACHINES))


def stuck_sensor_runs(
    spark: SparkSession,
    data: TableSourceLike,
    measure: str = "oil_temp_c",
    min_readings: int = 6,
) -> DataFrame:
    """Find runs of consecutive readings in which a machine's sensor reports the same value."""
    return quality.find_stuck_sensor_runs(
        *read(spark, data, READINGS), measure, min_readings
    )


def hour_meter_restarts(
    spark: SparkSession, data: TableSourceLike, min_fall: float = 1.0
) -> DataFrame:
    """Find readings at which a machine's hour meter was reset or replaced."""
    return quality.find_meter_resets(*read(spark, data, READINGS), min_fall)


def repeated_interventions(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Find duplicate interventions in the maintenance log."""
    return quality.find_duplicate_interventions(*read(spark, data, MAINTENANCE_LOG))


def delivery_quality_by_site(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute network latency, jitter and message redeliveries per site."""
    return network.compute_delivery_quality(
        read_repartitioned(spark, data, MESSAGES), *read(spark, data, MACHINES)
    )


def lost_reports_by_site(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate the report loss rate per site and day."""
    return network.estimate_lost_reports(*read(spark, data, READINGS, MACHINES))


def message_key_profile(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Profile the JSON keys and value types in queued messages."""
    return messages.profile_message_keys(read_repartitioned(spark, data, MESSAGES))


def decode_messages(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Dry-run ingestion and return the parsed values or rejection reason for each pending delivery."""
    validated_df = messages.validate_messages(
        read_repartitioned(spark, data, MESSAGES), *read(spark, data, MACHINES)
    )
    return validated_df.select(
        "delivery_id", "reason", "machine_id", "message_time", *MEASURES, "alert_label"
    )
