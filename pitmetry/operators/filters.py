"""Filters for readings. Each compares stored columns with literals to allow predicate pushdown."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import cutoff, timestamp_literal
from pitmetry.functions.labels import is_fault


def filter_anomalous_readings(readings: DataFrame) -> DataFrame:
    """Return fault readings, i.e. those with a label other than ``Normal``."""
    return readings.filter(is_fault())


def filter_machine_readings(readings: DataFrame, machine_id: str) -> DataFrame:
    """Return all readings for one machine."""
    return readings.filter(F.col("machine_id") == machine_id)


def filter_readings_with_machine_and_time(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null machine_id and timestamp."""
    return readings.filter(
        F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull()
    )


def filter_recent_readings(
    readings: DataFrame, lookback: timedelta, as_of: datetime | None = None
) -> DataFrame:
    """Return readings at or after ``as_of - lookback``, with no upper bound. ``as_of`` defaults to now."""
    return readings.filter(F.col("timestamp") >= cutoff(as_of, lookback))


def filter_readings_between(
    readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return readings between ``start`` and ``end``, inclusive."""
    return readings.filter(
        F.col("timestamp").between(timestamp_literal(start), timestamp_literal(end))
    )


def get_latest_readings(readings: DataFrame, limit: int = 500) -> DataFrame:
    """Return the latest ``limit`` readings across the fleet. Null timestamps sort last."""
    return readings.orderBy(F.desc_nulls_last("timestamp"), F.desc("id")).limit(limit)


def get_first_anomalies(readings: DataFrame, limit: int = 500) -> DataFrame:
    """Return the first ``limit`` fault readings in insertion (id) order."""
    return filter_anomalous_readings(readings).orderBy("id").limit(limit)


def has_min_rows(df: DataFrame, min_rows: int = 1) -> bool:
    """Check whether ``df`` has at least ``min_rows`` rows without running a full count."""
    return len(df.select(F.lit(1)).take(min_rows)) == min_rows
