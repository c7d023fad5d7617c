"""Hourly and daily aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import HOUR, period_start
from pitmetry.functions.labels import is_fault
from pitmetry.functions.numbers import safe_divide
from pitmetry.operators.filters import filter_readings_with_machine_and_time

HOURLY_KEY = ("machine_id", "hour_start")

# Source columns for the hourly means, keyed by their name in the summary.
_AVERAGED_MEASURES = {
    "temp": "oil_temp_c",
    "vibration": "vibration_rms_mm_s",
    "fuel": "fuel_consumption_lh",
}


def compute_hourly_aggregates(readings: DataFrame) -> DataFrame:
    """Compute counts, min/max and exact sums per machine and hour. Unlike means, these can be merged."""
    return (
        filter_readings_with_machine_and_time(readings)
        .groupBy(
            "machine_id", period_start(F.col("timestamp"), HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_fault()).alias("faults"),
            F.min("oil_temp_c").alias("min_temp"),
            F.max("oil_temp_c").alias("max_temp"),
            *(
                F.sum(measure).alias(f"{name}_sum")
                for name, measure in _AVERAGED_MEASURES.items()
            ),
            *(
                F.count(measure).alias(f"{name}_count")
                for name, measure in _AVERAGED_MEASURES.items()
            ),
        )
    )


def hourly_means(sums: DataFrame) -> DataFrame:
    """Derive hourly means for charting from the output of :func:`compute_hourly_aggregates`."""
    means = {
        f"mean_{name}": safe_divide(F.col(f"{name}_sum"), F.col(f"{name}_count"))
        for name in _AVERAGED_MEASURES
    }
    return sums.withColumns(means).select(
        *HOURLY_KEY,
        "readings",
        "faults",
        "min_temp",
        "mean_temp",
        "max_temp",
        "mean_vibration",
        "mean_fuel",
    )


def summarise_daily_partitions(archive: DataFrame) -> DataFrame:
    """Summarise each ``reading_date`` partition of an archive for reconciliation with its source."""
    return archive.groupBy("reading_date").agg(
        F.count("*").alias("readings"),
        F.count_distinct("machine_id").alias("machines"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.sum("oil_temp_c").cast("decimal(28,2)").alias("oil_temp_sum"),
    )
