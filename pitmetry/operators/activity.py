"""Machine activity over time: sessions, fault episodes, operating hours, fuel use and rolling trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import (
    HOUR,
    ONLINE_GAP,
    to_micros,
    micros_between,
    period_index,
    utc_date,
)
from pitmetry.functions.labels import is_fault
from pitmetry.functions.numbers import (
    FIXED_POINT_SCALE,
    to_double,
    to_fixed_point,
    safe_divide,
)
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.operators.joins import with_machine
from pitmetry.operators.sequences import (
    WindowStep,
    lead,
    apply_window_steps,
    lag,
    aggregate_runs,
    compute_cumulative_sums,
)
from pitmetry.schemas import MACHINE_MODEL_KEYS
from pitmetry.session import materialize

TREND_WINDOW = timedelta(minutes=15)


def apply_machine_windows(readings: DataFrame, **steps: WindowStep) -> DataFrame:
    """Apply window steps per machine, ordered by timestamp and id. Readings without a machine or timestamp are dropped."""
    return apply_window_steps(
        filter_readings_with_machine_and_time(readings),
        ["machine_id"],
        ["timestamp", "id"],
        **steps,
    )


def online_micros(start: Column, end: Column) -> Column:
    """Return the microseconds between two consecutive readings, or null if the gap exceeds ``ONLINE_GAP``."""
    gap = micros_between(start, end)
    return F.when(gap <= to_micros(ONLINE_GAP), gap)


def machine_sessions(readings: DataFrame, max_gap: timedelta = ONLINE_GAP) -> DataFrame:
    """Group each machine's readings into online sessions, numbered chronologically.

    Readings in the same time bucket of length ``max_gap`` always share a session, so each bucket is
    pre-aggregated before the shuffle. This bounds window partition size by the time range, not the reading volume.
    """
    buckets = (
        filter_readings_with_machine_and_time(readings)
        .groupBy("machine_id", period_index(F.col("timestamp"), max_gap))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("readings"),
            F.count_if(is_fault()).alias("faults"),
        )
    )
    machine_window = Window.partitionBy("machine_id").orderBy("started_at")
    gap = micros_between(F.lag("ended_at").over(machine_window), F.col("started_at"))
    return (
        buckets.withColumn("opens", F.when(gap <= to_micros(max_gap), 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(machine_window))
        .groupBy("machine_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.sum("faults").alias("faults"),
        )
    )


def build_fault_episodes(
    readings: DataFrame, max_gap: timedelta = ONLINE_GAP
) -> DataFrame:
    """Group consecutive faults with the same label into episodes, adding the label of the machine's previous episode."""
    peak_aggs = {
        "peak_temp": (F.max, F.col("oil_temp_c")),
        "peak_vibration": (F.max, F.col("vibration_rms_mm_s")),
    }
    fault_label = F.when(is_fault(), F.col("alert_label"))
    episodes = aggregate_runs(
        filter_readings_with_machine_and_time(readings),
        fault_label,
        max_gap,
        peak_aggs,
        keep=F.col("value").isNotNull(),
    )
    return apply_window_steps(
        materialize(episodes),
        ["machine_id"],
        ["started_at", "first_id"],
        previous_label=lag(F.col("value")),
    ).select(
        "first_id",
        "machine_id",
        F.col("value").alias("alert_label"),
        "started_at",
        "ended_at",
        "readings",
        *peak_aggs,
        "previous_label",
    )


def with_onsets(readings: DataFrame) -> DataFrame:
    """Add ``online_micros`` (operating time since the previous reading) and ``is_onset`` (whether a fault starts)."""
    fault_flag = F.coalesce(is_fault(), F.lit(False))
    lagged = apply_machine_windows(
        readings.withColumn("_faulty", fault_flag),
        _before=lag(F.struct("timestamp", "_faulty")),
    )
    uptime_micros = online_micros(F.col("_before.timestamp"), F.col("timestamp"))
    return lagged.withColumns(
        {
            "online_micros": F.coalesce(uptime_micros, F.lit(0)),
            "is_onset": F.col("_faulty")
            & (uptime_micros.isNull() | ~F.col("_before._faulty")),
        }
    ).drop("_faulty", "_before")


def compute_model_reliability(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute total online hours and mean hours between fault onsets for each machine model."""
    per_machine = (
        with_onsets(readings)
        .groupBy("machine_id")
        .agg(
            F.sum("online_micros").cast("decimal(20,0)").alias("online"),
            F.count_if("is_onset").alias("onsets"),
        )
    )
    return (
        with_machine(per_machine, machines, *MACHINE_MODEL_KEYS)
        .groupBy(*MACHINE_MODEL_KEYS)
        .agg(
            F.count("*").alias("machines"),
            safe_divide(F.sum("online"), F.lit(to_micros(HOUR))).alias("online_hours"),
            F.sum("onsets").alias("onsets"),
        )
        .withColumn(
            "hours_between_faults", safe_divide(F.col("online_hours"), F.col("onsets"))
        )
    )


def compute_fuel_use_by_site(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute online hours and total and idle fuel consumption in litres per site and day.

    A reading's rates apply until the machine's next reading, unless it went offline in between.
    """
    intervals = apply_machine_windows(readings, next_time=lead(F.col("timestamp")))
    hours = to_double(
        online_micros(F.col("timestamp"), F.col("next_time"))
    ) / to_micros(HOUR)
    litres = hours * to_double(F.col("fuel_consumption_lh"))
    metrics = {
        "online_hours": hours,
        "litres": litres,
        "idle_litres": litres * to_double(F.col("idle_time_pct")) / 100,
    }
    per_machine = intervals.groupBy(
        "machine_id", utc_date(F.col("timestamp")).alias("reading_date")
    ).agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    return (
        with_machine(per_machine, machines, "localisation_id")
        .groupBy("localisation_id", "reading_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def compute_rolling_sums(
    readings: DataFrame, length: timedelta, **metrics: Column
) -> DataFrame:
    """Return each reading's id, machine_id and timestamp with per-machine rolling sums over the last ``length``.

    A sliding window frame is recomputed for every row, which is quadratic for high-volume machines.
    Instead, each reading emits its values at its timestamp and a retraction once ``length`` has passed,
    and the cumulative sum of those events is taken at each reading's timestamp. Metrics should be
    integers so that retractions cancel exactly. Readings without a machine or timestamp are dropped.
    """
    timestamp_micros = F.unix_micros("timestamp")

    def build_event(event_micros: Column, sign: int) -> Column:
        deltas = ((sign * metric).alias(name) for name, metric in metrics.items())
        return F.struct(
            event_micros.alias("at"), F.lit(sign > 0).alias("adds"), *deltas
        )

    event_pair = F.array(
        build_event(timestamp_micros, 1),
        build_event(timestamp_micros + to_micros(length) + 1, -1),
    )
    events = filter_readings_with_machine_and_time(readings).select(
        "id", "machine_id", F.inline(event_pair)
    )
    totals = compute_cumulative_sums(
        events, ["machine_id"], "at", "id", list(metrics)
    ).filter("adds")
    return totals.select(
        "id", "machine_id", F.timestamp_micros("at").alias("timestamp"), *metrics
    )


def rolling_trends(readings: DataFrame, length: timedelta = TREND_WINDOW) -> DataFrame:
    """For each reading, compute its machine's reading and fault counts and mean oil temperature and vibration.

    All values cover a trailing window of ``length``.
    """
    metrics = {"window_readings": F.lit(1), "window_faults": is_fault().cast("int")}
    means = []
    for name, measure in (("temp", "oil_temp_c"), ("vibration", "vibration_rms_mm_s")):
        metrics[f"{name}_sum"] = to_fixed_point(F.col(measure))
        metrics[f"{name}_count"] = F.col(measure).isNotNull().cast("int")
        means.append(
            safe_divide(
                F.col(f"{name}_sum"), F.col(f"{name}_count") * FIXED_POINT_SCALE
            ).alias(f"mean_{name}")
        )
    totals = compute_rolling_sums(readings, length, **metrics)
    return totals.select(
        "id", "machine_id", "timestamp", "window_readings", "window_faults", *means
    )
