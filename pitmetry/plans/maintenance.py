"""Reports for the maintenance crew."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pitmetry.jobs.housekeeping import HEALTH_REPORT, refresh_health_report
from pitmetry.operators import maintenance
from pitmetry.operators.monitoring import get_latest_timestamp
from pitmetry.plans.workspace import TableSourceLike, new_store, read
from pitmetry.schemas import MACHINES, MAINTENANCE_LOG, MAINTENANCE_PLAN, READINGS


def recent_maintenance(
    spark: SparkSession, data: TableSourceLike, count: int = 20
) -> DataFrame:
    """Return the most recent interventions across the fleet."""
    return maintenance.get_recent_maintenance(
        *read(spark, data, MAINTENANCE_LOG), count
    )


def machine_health_report(
    spark: SparkSession, data: TableSourceLike, as_of: datetime | None = None
) -> DataFrame:
    """Write and return one row per machine with its status, connectivity, faults and maintenance."""
    store = new_store(spark, data)
    refresh_health_report(store, as_of or get_latest_timestamp(store.read(READINGS)))
    return store.read(HEALTH_REPORT)


def readings_since_service(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each reading with its machine's most recent prior service."""
    enriched_readings = maintenance.with_last_service(
        *read(spark, data, READINGS, MAINTENANCE_LOG)
    )
    return enriched_readings.select(
        "id", "machine_id", "alert_label", "log_id", "service_date", "days_since"
    )


def maintenance_effect(
    spark: SparkSession, data: TableSourceLike, days: int = 7
) -> DataFrame:
    """Return each machine's fault rate in the days before and after every intervention."""
    return maintenance.maintenance_effect(
        *read(spark, data, MAINTENANCE_LOG, READINGS), days
    )


def service_due(
    spark: SparkSession, data: TableSourceLike, today: date = date(2025, 4, 7)
) -> DataFrame:
    """Report which planned service tasks are due, by calendar days or meter hours."""
    return maintenance.compute_service_due(
        *read(spark, data, MAINTENANCE_PLAN, MACHINES, MAINTENANCE_LOG, READINGS), today
    )


def maintenance_cost_by_model(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the monthly cost of spare parts per model."""
    return maintenance.compute_cost_by_model(
        *read(spark, data, MAINTENANCE_LOG, MACHINES)
    )


def wear_metal_summary(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Summarise oil analysis results per machine and wear metal."""
    return maintenance.summarise_wear_metals(*read(spark, data, READINGS))
