"""Approximate aggregations using sketches: bounded-size summaries built per task and merged by Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import DAY, HOUR, period_start, add_duration
from pitmetry.functions.labels import is_normal
from pitmetry.functions.numbers import null_if_zero
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    filter_readings_with_machine_and_time,
)
from pitmetry.operators.joins import with_machine
from pitmetry.schemas import MEASURES, MACHINE_MODEL_KEYS

QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_healthy_ranges(
    readings: DataFrame, machines: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate quantiles of normal readings per model and measure, as a basis for alert limits.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``. Zeros
    indicate that no sensor is installed and are excluded.
    """

    def aggregate_quantiles(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.percentile_approx(measure, list(QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )

    return (
        with_machine(readings.filter(is_normal()), machines, *MACHINE_MODEL_KEYS)
        .withColumns({name: null_if_zero(F.col(name)) for name in MEASURES})
        .groupBy(*MACHINE_MODEL_KEYS)
        .agg(F.array(*map(aggregate_quantiles, MEASURES)).alias("sketches"))
        .select(*MACHINE_MODEL_KEYS, F.inline("sketches"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def build_hourly_machine_sketches(
    readings: DataFrame, log2_size: int = 13
) -> DataFrame:
    """Return the reading count and a Theta sketch of distinct machines for each hour.

    A sketch keeps the ``2 ** log2_size`` smallest hashes, so row order and duplicates don't affect it.
    The default is exact up to 8,192 machines and has a standard error of about 1% above that.
    """
    return (
        filter_readings_with_machine_and_time(readings)
        .groupBy(
            period_start(F.col("timestamp"), HOUR).alias("hour_start"),
            F.xxhash64("machine_id").alias("machine"),
        )
        .agg(F.count("*").alias("readings"))
        .groupBy("hour_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.theta_sketch_agg("machine", log2_size).alias("sketch"),
        )
    )


def reporting_machines(sketches: DataFrame, log2_size: int = 13) -> DataFrame:
    """Roll up hourly sketches into reading counts and distinct machine estimates per hour, day and trailing week."""
    rollup_aggs = (
        F.sum("readings").alias("readings"),
        F.theta_union_agg("sketch", log2_size).alias("sketch"),
    )
    hourly_df = sketches.withColumnRenamed("hour_start", "start")
    daily_df = hourly_df.groupBy(period_start(F.col("start"), DAY).alias("start")).agg(
        *rollup_aggs
    )
    week_starts = F.array(
        *(add_duration(F.col("start"), -offset * DAY) for offset in range(7))
    )
    weekly_df = (
        daily_df.select(
            "readings",
            "sketch",
            F.posexplode(week_starts).alias("day_of_week", "start"),
        )
        .groupBy("start")
        .agg(*rollup_aggs, F.max("day_of_week").alias("last_day"))
        .filter(F.col("last_day") == 6)
    )

    def select_estimates(grain: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(grain).alias("grain"),
            F.col("start").alias("period_start"),
            "readings",
            F.theta_sketch_estimate("sketch").alias("machines"),
        )

    return (
        select_estimates("hour", hourly_df)
        .union(select_estimates("day", daily_df))
        .union(select_estimates("week", weekly_df))
    )


def estimate_frequent_faults(
    readings: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Estimate in one pass which (machine, fault) pairs account for at least ``min_support`` of all faults.

    Uses a frequent-items sketch instead of exact counts. Its error is below ``min_support / 4``, so a cutoff
    of ``0.75 * min_support`` returns every qualifying pair and none below ``min_support / 2``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(24 / min_support)
    fault_pairs = (
        filter_anomalous_readings(readings)
        .filter(F.col("machine_id").isNotNull())
        .select(F.to_json(F.array("machine_id", "alert_label")).alias("pair"))
    )
    # Pre-aggregate the sketches into buckets so that no single task has to merge them all.
    partial_sketches = fault_pairs.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(256))
    ).agg(
        F.count("*").alias("faults"),
        F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant so that empty input yields no rows. Combining zero sketches would raise an error.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("faults").alias("total_faults"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    pair = F.from_json("item", "array<string>")
    return (
        merged_sketch.select(
            "total_faults", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= 0.75 * min_support * F.col("total_faults"))
        .withColumns(
            {"machine_id": pair[0], "alert_label": pair[1], "alerts": F.col("count")}
        )
        .select("machine_id", "alert_label", "alerts", "total_faults")
    )
