"""Fault forecasting: the probability that a machine with a normal reading faults within the forecast horizon."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import (
    cutoff,
    timestamp_literal,
    period_index,
    add_duration,
)
from pitmetry.functions.labels import is_fault, is_normal
from pitmetry.functions.numbers import (
    FIXED_POINT_SCALE,
    to_double,
    to_fixed_point,
    safe_divide,
)
from pitmetry.ml.forest import ForestConfig
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.operators.monitoring import get_latest_timestamp

HORIZON = timedelta(seconds=60)
LOOKBACK = timedelta(minutes=5)

# The measures that drift before a fault.
SYMPTOM_COLUMNS = (
    "vibration_rms_mm_s",
    "vibration_accel_g",
    "oil_temp_c",
    "oil_pressure_bar",
    "filter_diff_pressure_bar",
    "water_ppm",
    "amperage",
)

FORECASTER = ForestConfig(
    (*SYMPTOM_COLUMNS, *(f"{name}_drift" for name in SYMPTOM_COLUMNS), "recent_faults"),
    depth=8,
)

_PERIOD_KEYS = ["machine_id", "period"]


def build_forecast_examples(
    readings: DataFrame, horizon: timedelta = HORIZON, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build examples from normal readings, with historical features and a forward-looking ``label``.

    Readings are bucketed into periods of length ``horizon`` and joined to per-machine aggregates of the
    surrounding periods, which avoids sorting individual readings by time. The features are the symptom
    measures, their drift from the machine's baseline over all earlier periods, and the fault count in the
    periods within ``lookback``. The label is 1.0 if a fault follows within ``horizon``. Readings whose
    horizon extends past the latest timestamp are excluded.
    """
    event_time = F.col("timestamp")
    bucketed = filter_readings_with_machine_and_time(readings).withColumn(
        "period", period_index(event_time, horizon)
    )
    examples = bucketed.filter(
        is_normal() & (event_time <= cutoff(get_latest_timestamp(readings), horizon))
    )

    # A fault within the horizon occurs either later in the same period or early enough in the next one.
    fault_in_horizon = (F.col("last_fault") > event_time) | (
        F.col("next_first_fault") <= add_duration(event_time, horizon)
    )
    return examples.join(
        _build_period_context(bucketed, lookback // horizon), _PERIOD_KEYS, "left"
    ).select(
        "id",
        "machine_id",
        "timestamp",
        *(to_double(F.col(name)).alias(name) for name in SYMPTOM_COLUMNS),
        *(
            to_double(F.col(name) - F.col(f"{name}_usual")).alias(f"{name}_drift")
            for name in SYMPTOM_COLUMNS
        ),
        to_double(F.col("recent_faults")).alias("recent_faults"),
        to_double(fault_in_horizon).alias("label"),
    )


def _build_period_context(readings: DataFrame, lookback_periods: int) -> DataFrame:
    """Compute baselines, recent fault counts, and current and next period fault times per machine and period."""
    # Fixed-point sums are exact, so the features don't depend on summation order.
    normal_values = {
        name: F.when(is_normal(), to_fixed_point(F.col(name)))
        for name in SYMPTOM_COLUMNS
    }
    fault_time = F.when(is_fault(), F.col("timestamp"))
    period_stats = readings.groupBy(*_PERIOD_KEYS).agg(
        F.count(fault_time).alias("faults"),
        F.min(fault_time).alias("first_fault"),
        F.max(fault_time).alias("last_fault"),
        *(
            safe_divide(F.sum(value), F.count(value) * FIXED_POINT_SCALE).alias(name)
            for name, value in normal_values.items()
        ),
    )
    # One row per period, so window partition size is bounded by the time range, not the reading volume.
    machine_window = Window.partitionBy("machine_id").orderBy("period")
    preceding_window = machine_window.rowsBetween(Window.unboundedPreceding, -1)
    return period_stats.select(
        *_PERIOD_KEYS,
        "last_fault",
        F.lead("first_fault").over(machine_window).alias("next_first_fault"),
        F.sum("faults")
        .over(machine_window.rangeBetween(-lookback_periods, -1))
        .alias("recent_faults"),
        *(
            F.avg(name).over(preceding_window).alias(f"{name}_usual")
            for name in SYMPTOM_COLUMNS
        ),
    )


def split_examples_by_time(
    examples: DataFrame, split_time: datetime, horizon: timedelta = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Split examples chronologically into train and test sets, with a one-horizon gap to prevent label leakage."""
    event_time = F.col("timestamp")
    return examples.filter(event_time < cutoff(split_time, horizon)), examples.filter(
        event_time >= timestamp_literal(split_time)
    )
