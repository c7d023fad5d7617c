"""Monitoring dashboard queries and alert threshold checks.

``as_of`` is the reference time for a query. These queries run on historical data, so it defaults to the
timestamp of the latest reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.functions.clock import EPOCH, epoch_day_range
from pitmetry.jobs.intake import read_limit_changes
from pitmetry.operators import filters, limits, monitoring
from pitmetry.plans.workspace import TableSourceLike, open_tables, read, read_days
from pitmetry.schemas import CONFIGS, MACHINES, MEASURES, READINGS
from pitmetry.session import materialize
from pitmetry.sources.store import Store
from pitmetry.streaming.dashboard import get_reading_totals


def latest_telemetry(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each machine's latest reading with its status and its model's temperature limit."""
    return monitoring.latest_telemetry(*read(spark, data, READINGS, MACHINES, CONFIGS))


def machine_stats(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute all-time reading, temperature, vibration, fuel and alert statistics per machine."""
    return monitoring.machine_stats(*read(spark, data, READINGS))


def machine_recent_alerts(
    spark: SparkSession, data: TableSourceLike, count: int = 5
) -> DataFrame:
    """Return the most recent faults for each machine."""
    return monitoring.recent_alerts(*read(spark, data, READINGS), count)


def machine_details(
    spark: SparkSession, data: TableSourceLike, machine_id: str | None = None
) -> DataFrame:
    """Return statistics and a JSON array of recent faults for one machine or all machines."""
    details = monitoring.build_machine_details(*read(spark, data, READINGS), machine_id)
    return details.withColumn(
        "recent_alerts", F.to_json("recent_alerts", {"ignoreNullFields": "false"})
    )


def machine_history(
    spark: SparkSession, data: TableSourceLike, machine_id: str = "VOR-BR0-001"
) -> DataFrame:
    """Return all readings for one machine."""
    history = filters.filter_machine_readings(*read(spark, data, READINGS), machine_id)
    return history.select("id", "timestamp", *MEASURES, "alert_label")


def global_monitoring(
    spark: SparkSession, data: TableSourceLike, as_of: datetime | None = None
) -> DataFrame:
    """Compute the dashboard counters: readings, last update, recent alerts, fleet size and machines online."""
    if not isinstance(data, Store):
        readings, machines = read(spark, data, READINGS, MACHINES)
        return monitoring.global_monitoring(
            readings, machines, as_of or monitoring.get_latest_timestamp(readings)
        )
    totals = materialize(get_reading_totals(data))
    as_of = as_of or monitoring.get_latest_timestamp(totals, "last_update") or EPOCH
    recent_readings = read_days(
        spark, data, epoch_day_range(as_of - monitoring.RECENT_ALERT_WINDOW)
    )
    return monitoring.with_live_counters(
        totals, recent_readings, data.read(MACHINES), as_of
    )


def active_alerts(
    spark: SparkSession, data: TableSourceLike, as_of: datetime | None = None
) -> DataFrame:
    """Return faults from the last 15 minutes."""
    as_of = (
        as_of or monitoring.get_latest_timestamp(*read(spark, data, READINGS)) or EPOCH
    )
    return monitoring.active_alerts(
        read_days(spark, data, epoch_day_range(as_of - monitoring.ACTIVE_ALERT_WINDOW)),
        as_of,
    )


def dashboard_series(
    spark: SparkSession,
    data: TableSourceLike,
    start: datetime = datetime(2025, 3, 29),
    end: datetime = datetime(2025, 4, 1),
    panels: Sequence[str] = tuple(monitoring.PANELS),
) -> DataFrame:
    """Return the oil temperature, vibration and fuel chart series for a time range."""
    return monitoring.dashboard_series(
        read_days(spark, data, epoch_day_range(start, end)), start, end, panels
    )


def threshold_breaches(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return one row per reading and measure that breaches the machine model's alert limits."""
    return limits.threshold_breaches(*read(spark, data, READINGS, MACHINES, CONFIGS))


def threshold_label_agreement(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count hits, misses and false alarms for each machine model's alert limits against the fault labels."""
    return limits.evaluate_label_agreement(
        *read(spark, data, READINGS, MACHINES, CONFIGS)
    )


def limit_review(
    spark: SparkSession, data: TableSourceLike, deviations: float = 3.0
) -> DataFrame:
    """Report each machine model's alert limits, false alarms and suggested limits based on normal readings."""
    return limits.review_limits(
        *read(spark, data, READINGS, MACHINES, CONFIGS), deviations
    )


def overheats_under_changing_limits(
    spark: SparkSession, data: TableSourceLike
) -> DataFrame:
    """Find readings that breach the temperature limit in effect at their timestamp, given change requests."""
    return limits.find_historical_overheats(
        *read(spark, data, READINGS, MACHINES),
        *read_limit_changes(open_tables(spark, data)),
    )
