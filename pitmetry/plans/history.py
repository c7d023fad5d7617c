"""Queries that analyse, archive and publish machine activity history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pitmetry.jobs.exchange import publish_readings
from pitmetry.jobs.housekeeping import HOURLY_SUMMARY, merge_hourly_summary
from pitmetry.operators import activity, availability, summaries, ventilation
from pitmetry.plans.workspace import TableSourceLike, new_store, read
from pitmetry.schemas import FAN_READINGS, MACHINES, READINGS, STATUS_LOG, Table
from pitmetry.session import new_scratch_path
from pitmetry.sources.archive import DatePartitionedArchive


def machine_sessions(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each machine's online sessions."""
    return activity.machine_sessions(*read(spark, data, READINGS))


def fault_episodes(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Merge consecutive fault readings into episodes, each with its preceding fault."""
    return activity.build_fault_episodes(*read(spark, data, READINGS))


def fleet_availability(
    spark: SparkSession, data: TableSourceLike, until: datetime = datetime(2025, 4, 7)
) -> DataFrame:
    """Return daily uptime, downtime and breakdowns per site and machine type."""
    return availability.compute_daily_availability(
        *read(spark, data, STATUS_LOG, MACHINES), until
    )


def model_reliability(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the online hours between faults for each model."""
    return activity.compute_model_reliability(*read(spark, data, READINGS, MACHINES))


def fuel_use_by_site(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return fuel consumption in litres per site and day, and the portion used while idling."""
    return activity.compute_fuel_use_by_site(*read(spark, data, READINGS, MACHINES))


def rolling_trends(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each reading with its machine's rolling 15-minute temperature, vibration and fault metrics."""
    return activity.rolling_trends(*read(spark, data, READINGS))


def hourly_rollup_merge(
    spark: SparkSession, data: TableSourceLike, loads: int = 3
) -> DataFrame:
    """Incrementally merge the full history into a stored rollup per machine and hour, and return the rollup."""
    store = new_store(spark, data)
    merge_hourly_summary(store, loads)
    return summaries.hourly_means(store.read(HOURLY_SUMMARY))


def _archive_and_read(
    spark: SparkSession, data: TableSourceLike, table: Table
) -> DataFrame:
    archive = DatePartitionedArchive(spark, new_scratch_path(spark, "archive"), table)
    archive.write(*read(spark, data, table))
    return archive.read()


def readings_by_day_store(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Archive readings partitioned by date, and return a summary of each partition."""
    return summaries.summarise_daily_partitions(
        _archive_and_read(spark, data, READINGS)
    )


def ventilation_daily_summary(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Archive fan readings partitioned by date, and return a daily summary per fan."""
    return ventilation.summarise_daily_ventilation(
        _archive_and_read(spark, data, FAN_READINGS)
    )


def fan_stoppages(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the periods during which each fan was stopped."""
    return ventilation.find_fan_stoppages(*read(spark, data, FAN_READINGS))


def telemetry_publish_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Publish readings from machines with a known type as JSON messages, and return the messages."""
    store = new_store(spark, data)
    return publish_readings(store, store, compress=True).rows
