"""Monitoring dashboard queries: latest telemetry, fleet counters, alerts and chart series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import EPOCH, HOUR, ONLINE_GAP, iso_timestamp
from pitmetry.functions.labels import display_label, is_fault
from pitmetry.functions.numbers import to_double, rounded_mean
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    filter_machine_readings,
    filter_readings_between,
    filter_recent_readings,
)
from pitmetry.operators.joins import effective_temperature_limit, with_limits
from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.operators.sequences import apply_window_steps, row_number

RECENT_ALERT_WINDOW = HOUR
ACTIVE_ALERT_WINDOW = timedelta(minutes=15)

# Maps each dashboard panel to the measure it plots.
PANELS = {
    "oil_temp": "oil_temp_c",
    "vibration": "vibration_rms_mm_s",
    "fuel": "fuel_consumption_lh",
}


def get_latest_timestamp(
    readings: DataFrame, time_col: str = "timestamp"
) -> datetime | None:
    """Return the latest reading timestamp, for use as the as-of time when querying historical data."""
    latest_us = readings.agg(F.unix_micros(F.max(time_col))).first()[0]
    return None if latest_us is None else EPOCH + timedelta(microseconds=latest_us)


def _get_latest_per_machine(readings: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` readings per machine. Null timestamps rank first to surface broken clocks."""
    machine_readings = readings.filter(F.col("machine_id").isNotNull())
    return get_top_n_per_key(
        machine_readings,
        "machine_id",
        count,
        F.desc_nulls_first("timestamp"),
        F.desc("id"),
    )


def status_board(
    latest_readings: DataFrame,
    machines: DataFrame,
    configs: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Join each machine's latest reading to its status and temperature limit, keeping ``extra_cols``."""
    return with_limits(latest_readings, machines, configs, "temp_threshold_max").select(
        "machine_id",
        *extra_cols,
        to_double(F.col("oil_temp_c")).alias("temp"),
        to_double(F.col("cycle_speed_s")).alias("speed"),
        "status",
        display_label().alias("alert_label"),
        effective_temperature_limit(F.col("temp_threshold_max"))
        .cast("double")
        .alias("temp_max"),
    )


def latest_telemetry(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Build the status board from the latest reading of each machine that has reported."""
    latest_readings = _get_latest_per_machine(readings, 1).withColumns(
        {"reading_id": F.col("id"), "time_text": iso_timestamp(F.col("timestamp"))}
    )
    return status_board(latest_readings, machines, configs, "reading_id", "time_text")


def recent_alerts(readings: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest ``count`` faults for each machine."""
    return _get_latest_per_machine(filter_anomalous_readings(readings), count).select(
        "machine_id",
        "rank_no",
        F.col("id").alias("reading_id"),
        iso_timestamp(F.col("timestamp")).alias("time_text"),
        F.col("alert_label").alias("label"),
    )


def machine_stats(readings: DataFrame) -> DataFrame:
    """Aggregate reading count, temperature, vibration, fuel and alerts per machine. Null aggregates become 0."""

    def mean(measure: str) -> Column:
        return to_double(rounded_mean(F.sum(measure), F.count(measure), places=2))

    return (
        readings.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("total_records"),
            mean("oil_temp_c").alias("avg_temp"),
            to_double(F.max("oil_temp_c")).alias("max_temp"),
            mean("vibration_rms_mm_s").alias("avg_vib"),
            to_double(F.max("vibration_rms_mm_s")).alias("max_vib"),
            mean("fuel_consumption_lh").alias("avg_fuel"),
            F.count_if(is_fault()).alias("alerts_count"),
        )
    )


def build_machine_details(
    readings: DataFrame, machine_id: str | None = None
) -> DataFrame:
    """Return detail page statistics and an array of recent alerts for one machine, or for all by default."""
    if machine_id is not None:
        readings = filter_machine_readings(readings, machine_id)
    alert = F.struct("rank_no", F.col("time_text").alias("time"), "label")
    sorted_alerts = F.transform(
        F.sort_array(F.collect_list(alert)), lambda item: item.dropFields("rank_no")
    )
    alerts = (
        recent_alerts(readings)
        .groupBy("machine_id")
        .agg(sorted_alerts.alias("recent_alerts"))
    )
    details = machine_stats(readings).join(alerts, "machine_id", "left")
    return details.withColumn("recent_alerts", F.coalesce("recent_alerts", F.array()))


def compute_ingest_totals(readings: DataFrame) -> DataFrame:
    """Return a single row with the total reading count and the latest timestamp."""
    return readings.agg(
        F.count("*").alias("total_records"), F.max("timestamp").alias("last_update")
    )


def count_recent_alerts(
    readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return a single row with the number of faults in the last hour."""
    recent_faults = filter_recent_readings(
        filter_anomalous_readings(readings), RECENT_ALERT_WINDOW, as_of
    )
    return recent_faults.agg(F.count("*").alias("recent_alerts"))


def count_machines(machines: DataFrame) -> DataFrame:
    """Return a single row with the number of machines, regardless of status."""
    return machines.agg(F.count("machine_id").alias("total_machines"))


def online_machines(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return a single row with the number of machines that reported in the last two minutes."""
    recent_readings = filter_recent_readings(readings, ONLINE_GAP, as_of)
    return recent_readings.agg(F.count_distinct("machine_id").alias("online_machines"))


def global_monitoring(
    readings: DataFrame, machines: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return all five counters in a single row. Only the ingest totals scan the full history, reading one column."""
    return with_live_counters(
        compute_ingest_totals(readings), readings, machines, as_of
    )


def with_live_counters(
    totals: DataFrame,
    recent_readings: DataFrame,
    machines: DataFrame,
    as_of: datetime | None,
) -> DataFrame:
    """Add alert and machine counts to the single-row ``totals``. Only the last hour of readings is required."""
    return totals.withColumns(
        {
            "recent_alerts": count_recent_alerts(recent_readings, as_of).scalar(),
            "total_machines": count_machines(machines).scalar(),
            "online_machines": online_machines(recent_readings, as_of).scalar(),
        }
    )


def active_alerts(readings: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return all faults from the last 15 minutes."""
    recent_faults = filter_recent_readings(
        filter_anomalous_readings(readings), ACTIVE_ALERT_WINDOW, as_of
    )
    return recent_faults.select("id", "machine_id", "alert_label")


def dashboard_series(
    readings: DataFrame,
    start: datetime,
    end: datetime,
    panels: Sequence[str] = tuple(PANELS),
) -> DataFrame:
    """Return chart points in ``[start, end]`` without downsampling, numbered within each machine's series."""
    readings_in_range = filter_readings_between(readings, start, end).select(
        "id",
        F.col("timestamp").alias("time"),
        F.col("machine_id").alias("metric"),
        *(F.col(PANELS[panel]).cast("double").alias(panel) for panel in panels),
    )
    return (
        apply_window_steps(
            readings_in_range, ["metric"], ["time", "id"], point_no=row_number()
        )
        .unpivot(["id", "time", "metric", "point_no"], list(panels), "panel", "value")
        .select("panel", "id", "time", "metric", "value", "point_no")
    )
