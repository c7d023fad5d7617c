"""Telemetry delivery metrics per site: delay, jitter, redeliveries and lost reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import (
    DAY,
    ONLINE_GAP,
    to_micros,
    micros_between,
    utc_date,
)
from pitmetry.functions.numbers import floor_div, safe_divide
from pitmetry.operators.activity import apply_machine_windows, online_micros
from pitmetry.operators.joins import with_machine
from pitmetry.operators.messages import with_message_identifiers
from pitmetry.operators.sequences import apply_window_steps, lag
from pitmetry.session import materialize

# Expected reporting interval of a running machine.
REPORT_INTERVAL = timedelta(seconds=10)


def compute_delivery_quality(
    messages: DataFrame,
    machines: DataFrame,
    late_after: timedelta = ONLINE_GAP,
    max_delay: timedelta = DAY,
) -> DataFrame:
    """Compute message, redelivery and late-arrival counts and delay statistics per site.

    Messages from known machines are deduplicated by machine and message time, and delay is measured to
    the first delivery. Delays that are negative or above ``max_delay`` are attributed to clock skew. Those
    messages are counted as ``bad_clocks`` and excluded from the delay statistics, which are in seconds.
    """
    unique_messages = (
        with_message_identifiers(messages)
        .dropna(subset=["machine_id", "message_time"])
        .groupBy("machine_id", "message_time")
        .agg(
            F.count("*").alias("deliveries"),
            F.min("received_at").alias("first_received"),
        )
    )
    raw_delay_us = micros_between(F.col("message_time"), F.col("first_received"))
    delay = F.col("delay")
    return (
        with_machine(unique_messages, machines, "localisation_id")
        .withColumn(
            "delay",
            F.when(raw_delay_us.between(0, to_micros(max_delay)), raw_delay_us / 1e6),
        )
        .groupBy("localisation_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("deliveries") - 1).alias("redeliveries"),
            F.count_if(delay.isNull()).alias("bad_clocks"),
            F.count_if(delay > late_after.total_seconds()).alias("late_messages"),
            F.avg(delay).alias("mean_delay"),
            F.stddev_samp(delay).alias("jitter"),
            F.max(delay).alias("longest_delay"),
        )
    )


def compute_delivery_timing(
    messages: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Compute timing in microseconds for deliveries with a machine id and valid timestamp, keeping ``extra_cols``.

    ``delay_us`` is arrival time minus message time. Relative to the machine's previous delivery in arrival
    order, ``gap_us`` is the difference in message time and ``jitter_us`` is the absolute difference in delay.
    """
    sent_at = F.col("message_time")
    delay = micros_between(F.col("message_time"), F.col("received_at"))
    deliveries = with_message_identifiers(messages).dropna(
        subset=["machine_id", "message_time"]
    )
    deliveries = materialize(
        deliveries.select(
            "delivery_id", "machine_id", "received_at", sent_at, *extra_cols
        )
    )
    arrival_order = ["received_at", "delivery_id"]
    lagged_deliveries = apply_window_steps(
        deliveries, ["machine_id"], arrival_order, _sent=lag(sent_at), _delay=lag(delay)
    )
    gap = micros_between(F.col("_sent"), sent_at)
    jitter = F.abs(delay - F.col("_delay"))
    return lagged_deliveries.withColumns(
        {"delay_us": delay, "gap_us": gap, "jitter_us": jitter}
    ).drop("_sent", "_delay")


def estimate_lost_reports(
    readings: DataFrame, machines: DataFrame, interval: timedelta = REPORT_INTERVAL
) -> DataFrame:
    """Estimate how many reports from online machines were never stored, per site and day.

    A gap of about n intervals between consecutive readings implies n - 1 lost reports, attributed to the
    date of the later reading. Gaps long enough for the machine to count as offline are ignored.
    """
    lagged_readings = apply_machine_windows(readings, before=lag(F.col("timestamp")))
    gap_us = online_micros(F.col("before"), F.col("timestamp"))
    num_intervals = floor_div(gap_us + to_micros(interval / 2), to_micros(interval))
    daily_counts = lagged_readings.groupBy(
        "machine_id", utc_date(F.col("timestamp")).alias("reading_date")
    ).agg(
        F.count("*").alias("stored"),
        F.sum(F.greatest(num_intervals - 1, F.lit(0))).alias("lost"),
    )
    return (
        with_machine(daily_counts, machines, "localisation_id")
        .groupBy("localisation_id", "reading_date")
        .agg(F.sum("stored").alias("stored"), F.sum("lost").alias("lost"))
        .withColumn(
            "loss_rate", safe_divide(F.col("lost"), F.col("lost") + F.col("stored"))
        )
    )
