"""Evaluate readings against the alert limits of their machine model."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.labels import is_fault, is_normal
from pitmetry.functions.numbers import null_if_zero, safe_divide
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.operators.joins import effective_temperature_limit, with_limits
from pitmetry.operators.requests import is_accepted
from pitmetry.operators.sequences import apply_window_steps, forward_fill
from pitmetry.schemas import MACHINE_MODEL_KEYS
from pitmetry.session import materialize


class Limit(NamedTuple):
    """An alert limit: the measure, its side (min or max) and the config column holding the threshold."""

    measure: str
    side: str
    column: str

    def value(self) -> Column:
        """Return the threshold. Only oil temperature falls back to a default when none is configured."""
        configured_limit = F.col(self.column)
        return (
            effective_temperature_limit(configured_limit)
            if self.measure == "oil_temp_c"
            else configured_limit
        )

    def is_breached(self) -> Column:
        """Check whether the measure is strictly beyond the threshold. Returns null if either is null."""
        measured_value = F.col(self.measure)
        return (
            measured_value > self.value()
            if self.side == "max"
            else measured_value < self.value()
        )


LIMITS = (
    Limit("fuel_consumption_lh", "max", "fuel_consumption_max_lh"),
    Limit("amperage", "max", "amperage_max_a"),
    Limit("idle_time_pct", "max", "idle_time_max_pct"),
    Limit("oil_temp_c", "max", "temp_threshold_max"),
    Limit("vibration_rms_mm_s", "max", "vibration_threshold_mm_s"),
    Limit("vibration_accel_g", "max", "vibration_acceleration_g_max"),
    Limit("oil_viscosity_cst", "max", "oil_viscosity_max_cst"),
    Limit("silicon_ppm", "max", "silicon_ppm_max"),
    Limit("water_ppm", "max", "water_ppm_max"),
    Limit("exhaust_temp_c", "max", "exhaust_temp_max_c"),
    Limit("turbo_boost_bar", "max", "turbo_pressure_max_bar"),
    Limit("filter_diff_pressure_bar", "max", "filter_diff_pressure_max_bar"),
    Limit("oil_viscosity_cst", "min", "oil_viscosity_min_cst"),
    Limit("tbn_value", "min", "tbn_min"),
    Limit("oil_pressure_bar", "min", "oil_pressure_min_bar"),
)


def _with_all_limits(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    return with_limits(readings, machines, configs, *(limit.column for limit in LIMITS))


def _is_any_limit_breached() -> Column:
    return F.coalesce(
        reduce(or_, (limit.is_breached() for limit in LIMITS)), F.lit(False)
    )


def threshold_breaches(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Return one row per reading and breached limit."""
    breaches = (
        F.when(
            limit.is_breached(),
            F.struct(
                F.lit(limit.measure).alias("measure"),
                F.lit(limit.side).alias("side"),
                F.col(limit.measure).cast("double").alias("measured_value"),
                limit.value().cast("double").alias("limit_value"),
            ),
        )
        for limit in LIMITS
    )
    return (
        _with_all_limits(readings, machines, configs)
        .filter(_is_any_limit_breached())
        .select("id", "machine_id", "timestamp", F.inline(F.array(*breaches)))
        .filter(F.col("measure").isNotNull())
        .select(
            "id",
            "measure",
            "side",
            "machine_id",
            "timestamp",
            "measured_value",
            "limit_value",
        )
    )


def evaluate_label_agreement(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Compute the confusion matrix, precision and recall of each model's limits against the fault labels."""
    labelled_readings = readings.filter(F.col("alert_label").isNotNull())
    alarm, hits = F.col("alarm"), F.col("hits")
    return (
        _with_all_limits(labelled_readings, machines, configs)
        .withColumn("alarm", _is_any_limit_breached())
        .groupBy(*MACHINE_MODEL_KEYS)
        .agg(
            F.count_if(alarm & is_fault()).alias("hits"),
            F.count_if(~alarm & is_fault()).alias("misses"),
            F.count_if(alarm & is_normal()).alias("false_alarms"),
            F.count_if(~alarm & is_normal()).alias("quiet"),
        )
        .withColumns(
            {
                "alarm_precision": safe_divide(hits, hits + F.col("false_alarms")),
                "fault_recall": safe_divide(hits, hits + F.col("misses")),
            }
        )
    )


def review_limits(
    readings: DataFrame,
    machines: DataFrame,
    configs: DataFrame,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Count false alarms on normal readings and suggest a threshold for each model and limit.

    The suggestion is ``num_stddevs`` standard deviations beyond the mean of the normal readings. Zeros
    indicate that no sensor is installed and are excluded from the suggestion, but they can still raise
    alarms and are included in the counts. Limits with no non-null measurements are omitted.
    """

    def build_comparison(limit: Limit) -> Column:
        return F.struct(
            F.col(limit.measure).cast("double").alias("value"),
            limit.value().alias("bound"),
            limit.is_breached().alias("is_breached"),
        )

    def get_limit_field(field: str) -> Column:
        return F.lit([getattr(limit, field) for limit in LIMITS])[F.col("limit_no")]

    nonzero_value = null_if_zero(F.col("value"))
    margin = F.stddev_samp(nonzero_value) * F.when(
        get_limit_field("side") == "max", num_stddevs
    ).otherwise(-num_stddevs)
    return (
        _with_all_limits(readings.filter(is_normal()), machines, configs)
        .select(
            *MACHINE_MODEL_KEYS,
            F.posexplode(F.array(*map(build_comparison, LIMITS))).alias(
                "limit_no", "comparison"
            ),
        )
        .select(*MACHINE_MODEL_KEYS, "limit_no", "comparison.*")
        .filter(F.col("value").isNotNull())
        .groupBy(*MACHINE_MODEL_KEYS, "limit_no")
        .agg(
            get_limit_field("measure").alias("measure"),
            get_limit_field("side").alias("side"),
            F.first("bound").cast("double").alias("limit_value"),
            F.count("*").alias("normal_values"),
            F.count_if("is_breached").alias("false_alarms"),
            (F.avg(nonzero_value) + margin).alias("suggested_limit"),
        )
        .drop("limit_no")
    )


def find_historical_overheats(
    readings: DataFrame, machines: DataFrame, configs: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Return readings whose oil temperature exceeded the limit in effect at their timestamp.

    This is an as-of join: limit changes (accepted ``decisions`` on configuration requests) are unioned with
    the readings and forward-filled per configuration, which avoids joining each reading to every change.
    Readings at or below their model's lowest historical limit are filtered out first.
    """
    limit_changes = decisions.filter(is_accepted()).select(
        "config_id",
        F.col("received_at").alias("timestamp"),
        F.col("request_id").alias("id"),
        F.struct(
            "request_id", effective_temperature_limit(F.col("temp")).alias("temp_max")
        ).alias("change"),
    )
    min_limits = limit_changes.groupBy("config_id").agg(
        F.min("change.temp_max").alias("lowest_change")
    )
    limits = configs.join(min_limits, "config_id", "left")
    stored_limit = effective_temperature_limit(F.col("temp_threshold_max"))
    candidates = (
        with_limits(
            filter_readings_with_machine_and_time(readings),
            machines,
            limits,
            "temp_threshold_max",
            "lowest_change",
        )
        .filter(F.col("oil_temp_c") > F.least(stored_limit, "lowest_change"))
        .select(
            "config_id",
            "timestamp",
            "id",
            "machine_id",
            "oil_temp_c",
            "temp_threshold_max",
        )
    )
    timeline = candidates.unionByName(
        limit_changes, allowMissingColumns=True
    ).withColumn("is_reading", F.col("change").isNull())
    filled_timeline = apply_window_steps(
        materialize(timeline),
        ["config_id"],
        ["timestamp", "is_reading", "id"],
        last=forward_fill(F.col("change")),
    )
    return filled_timeline.select(
        "id",
        "machine_id",
        "timestamp",
        "oil_temp_c",
        F.coalesce("last.temp_max", stored_limit).alias("temp_max"),
        "last.request_id",
    ).filter(F.col("oil_temp_c") > F.col("temp_max"))
