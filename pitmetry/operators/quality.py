"""Data quality checks: duplicate records, dead or stuck sensors and meter resets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import to_micros
from pitmetry.functions.numbers import null_if_zero, floor_div, safe_divide
from pitmetry.operators.activity import apply_machine_windows
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.operators.joins import with_machine
from pitmetry.operators.sequences import (
    apply_window_steps,
    lag,
    running_min,
    aggregate_runs,
)
from pitmetry.schemas import MEASURES
from pitmetry.session import materialize

REDELIVERY_WINDOW = timedelta(seconds=120)

_DEDUP_COLUMNS = ("machine_id", "alert_label", *MEASURES)


def find_duplicate_readings(
    readings: DataFrame, tolerance: timedelta = REDELIVERY_WINDOW
) -> DataFrame:
    """Find readings with the same content as a lower-id reading within ``tolerance`` of their timestamp.

    ``original_id`` is the lowest id among the matches. There is no pairwise comparison, so the cost
    per row doesn't grow when a machine sends identical values for days.
    """
    hashed_readings = (
        filter_readings_with_machine_and_time(readings)
        .select("id", "timestamp", *_DEDUP_COLUMNS)
        .withColumn("hash", F.xxhash64(*_DEDUP_COLUMNS))
    )
    # Nearly all readings are unique, so prefilter by hash count and compare only the candidates exactly.
    duplicate_hashes = (
        hashed_readings.groupBy("hash")
        .count()
        .filter(F.col("count") > 1)
        .select("hash")
    )
    content = F.to_json(
        F.array(*(F.col(name).cast("string") for name in _DEDUP_COLUMNS))
    ).alias("content")
    candidates = materialize(
        hashed_readings.join(materialize(duplicate_hashes), "hash", "left_semi").select(
            "id", "machine_id", "timestamp", content
        )
    )

    # Compute a sliding-window minimum using time blocks as wide as the window. Each window covers a
    # suffix of one block (a reverse running minimum) and a prefix of the next (a forward one).
    time_us = F.unix_micros("timestamp")
    tolerance_us = to_micros(tolerance)

    def make_event(event_time_us: Column, reverse: bool, is_query: bool) -> Column:
        return F.struct(
            F.lit(reverse).alias("backwards"),
            floor_div(event_time_us, 2 * tolerance_us + 1).alias("block"),
            (-event_time_us if reverse else event_time_us).alias("at"),
            F.lit(is_query).alias("asks"),
        )

    events = F.array(
        make_event(time_us, reverse=False, is_query=False),
        make_event(time_us, reverse=True, is_query=False),
        make_event(time_us + tolerance_us, reverse=False, is_query=True),
        make_event(time_us - tolerance_us, reverse=True, is_query=True),
    )
    timeline = candidates.select("*", F.inline(events))
    min_id = running_min(F.when(~F.col("asks"), F.col("id")))
    return (
        apply_window_steps(
            timeline,
            ["block", "backwards", "content"],
            ["at", "asks", "id"],
            lowest=min_id,
        )
        .filter(F.col("asks") & (F.col("lowest") < F.col("id")))
        .groupBy("id", "machine_id", "timestamp")
        .agg(F.min("lowest").alias("original_id"))
    )


def drop_duplicate_readings(readings: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the readings identified by :func:`find_duplicate_readings`."""
    return readings.join(duplicates.select("id"), "id", "left_anti")


def profile_sensors(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Profile each measure by machine type: null and zero counts, min, max, mean and dead sensors.

    Zero means no sensor is installed, so zeros are excluded from the min, max and mean. A sensor is
    considered dead if its machine has only reported nulls for that measure.
    """

    def aggregate_measure(name: str) -> Column:
        nonzero_value = null_if_zero(F.col(name))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("present"),
            F.count(nonzero_value).alias("measured"),
            F.sum(nonzero_value).alias("total"),
            F.min(nonzero_value).alias("low"),
            F.max(nonzero_value).alias("high"),
        )

    machine_stats = readings.groupBy("machine_id").agg(
        F.count("*").alias("readings"),
        F.array(*map(aggregate_measure, MEASURES)).alias("sensors"),
    )
    return (
        with_machine(machine_stats, machines, "type_id", how="left")
        .select("type_id", "machine_id", "readings", F.inline("sensors"))
        .groupBy("type_id", "measure")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(F.col("readings") - F.col("present")).alias("null_values"),
            F.sum(F.col("present") - F.col("measured")).alias("zero_values"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            safe_divide(F.sum("total"), F.sum("measured")).alias("mean_value"),
            F.count_if(F.col("machine_id").isNotNull() & (F.col("present") == 0)).alias(
                "dead_machines"
            ),
        )
    )


def find_stuck_sensor_runs(
    readings: DataFrame, measure: str = "oil_temp_c", min_readings: int = 6
) -> DataFrame:
    """Find runs where a machine's sensor repeats a non-null, non-zero value for at least ``min_readings`` readings."""
    is_stuck = (F.col("value") != 0) & (F.col("readings") >= min_readings)
    return aggregate_runs(
        filter_readings_with_machine_and_time(readings), F.col(measure), keep=is_stuck
    ).select(
        "first_id",
        "machine_id",
        "started_at",
        "ended_at",
        F.col("value").alias(measure),
        "readings",
    )


def find_meter_resets(readings: DataFrame, min_drop_hours: float = 1.0) -> DataFrame:
    """Find readings where the hour meter dropped by at least ``min_drop_hours``, indicating a reset or replacement."""
    meter_readings = apply_machine_windows(
        readings.filter(F.col("hours_hmr") > 0), hours_before=lag(F.col("hours_hmr"))
    )
    return meter_readings.filter(
        F.col("hours_before") - F.col("hours_hmr") >= min_drop_hours
    ).select(
        "id",
        "machine_id",
        "timestamp",
        "hours_before",
        F.col("hours_hmr").alias("hours_after"),
    )


def find_duplicate_interventions(log: DataFrame) -> DataFrame:
    """Find maintenance log entries that match an earlier one on every column but ``log_id``, inflating costs."""
    entries = log.withColumn("content", F.struct(*log.drop("log_id").columns))
    duplicate_groups = (
        entries.groupBy("content")
        .agg(F.min("log_id").alias("original_id"), F.count("*").alias("entries"))
        .filter(F.col("entries") > 1)
    )
    return (
        entries.join(materialize(duplicate_groups), "content")
        .filter(F.col("log_id") > F.col("original_id"))
        .select(
            "log_id", "original_id", "machine_id", "date_intervention", "cout_pieces"
        )
    )
