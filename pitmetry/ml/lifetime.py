"""Remaining useful life: the operating hours left before a machine's next breakdown.

A breakdown is a day on which the maintenance log shows that the machine needed spare parts. Intervals
between breakdowns are converted to operating hours using the daily usage from the machine's hour meter, and
modelled as a Weibull distribution whose scale depends on the machine's features. Open intervals are
right-censored, so machines that never broke down also contribute to the fit.

The maintenance log predates the readings. A machine's daily usage, fault rate, oil temperature and vibration
are therefore treated as static features that also apply to its earlier intervals.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import HOUR, to_micros, micros_between, utc_date
from pitmetry.functions.labels import is_fault, is_normal
from pitmetry.functions.numbers import log_scale, null_if_zero, safe_divide
from pitmetry.ml.layout import repartition_deterministically
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.session import cached, materialize

FEATURES = (
    "earlier_breakdowns",
    "days_on_record",
    "machine_age",
    "fault_percent",
    "heat",
    "vibration",
    "is_silent",
)

# Minimum number of breakdowns required to fit a model.
MIN_BREAKDOWNS = 30

# Hours per model time unit. MLlib's optimiser starts at a scale of 1 and converges much faster near it.
_UNIT_HOURS = 1000


def build_machine_features(readings: DataFrame) -> DataFrame:
    """Aggregate readings per machine into hours_per_day (from the hour meter), fault_percent, heat, vibration and last_day."""
    has_meter_value = F.col("hours_hmr") > 0
    daily_stats = (
        filter_readings_with_machine_and_time(readings)
        .groupBy("machine_id", utc_date(F.col("timestamp")).alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_fault()).alias("faults"),
            F.avg(F.when(is_normal(), null_if_zero(F.col("oil_temp_c")))).alias("heat"),
            F.avg(F.when(is_normal(), null_if_zero(F.col("vibration_rms_mm_s")))).alias(
                "vibration"
            ),
            F.max(F.when(has_meter_value, F.col("hours_hmr"))).alias("meter"),
            F.max(F.when(has_meter_value, F.col("timestamp"))).alias("metered_at"),
        )
    )
    machine_window = Window.partitionBy("machine_id").orderBy("day")
    meter_delta = F.col("meter") - F.lag("meter").over(machine_window)
    elapsed_hours = micros_between(
        F.lag("metered_at").over(machine_window), F.col("metered_at")
    ) / to_micros(HOUR)
    # A delta that is negative or exceeds the elapsed time indicates a meter replacement.
    is_valid = F.col("rise").between(0, F.col("elapsed"))
    daily_usage = 24 * safe_divide(
        F.sum(F.when(is_valid, F.col("rise"))),
        F.sum(F.when(is_valid, F.col("elapsed"))),
    )
    return (
        daily_stats.withColumns({"rise": meter_delta, "elapsed": elapsed_hours})
        .groupBy("machine_id")
        .agg(
            F.nullif(daily_usage, F.lit(0.0)).alias("hours_per_day"),
            (100 * safe_divide(F.sum("faults"), F.sum("readings"))).alias(
                "fault_percent"
            ),
            F.avg("heat").alias("heat"),
            F.avg("vibration").alias("vibration"),
            F.max("day").alias("last_day"),
        )
    )


def build_survival_intervals(
    readings: DataFrame,
    machines: DataFrame,
    maintenance_log: DataFrame,
    today: date | None = None,
) -> DataFrame:
    """Build one row per machine and survival interval, with its ``hours``, ``has_ended`` event indicator and features.

    The first interval starts at the earliest log entry or the purchase date, whichever is later. The last is
    censored at ``today``, which defaults to the latest date in the data. Machines without usable hour meter
    data fall back to the fleet's average daily usage.
    """
    machine_features = materialize(build_machine_features(readings))
    last_reading_date, avg_daily_usage = machine_features.agg(
        F.max("last_day"), F.avg("hours_per_day")
    ).first()
    first_log_date, last_log_date = maintenance_log.agg(
        F.min("date_intervention"), F.max("date_intervention")
    ).first()
    end_date = F.coalesce(
        F.lit(today), F.greatest(F.lit(last_reading_date), F.lit(last_log_date))
    ).cast("date")

    fleet = machines.join(machine_features, "machine_id", "left").withColumns(
        {
            "on_record_since": F.least(
                F.greatest(F.lit(first_log_date), "date_achat"), end_date
            ),
            "hours_per_day": F.coalesce(
                "hours_per_day", F.lit(avg_daily_usage or 24.0)
            ),
        }
    )
    breakdowns = maintenance_log.filter(
        (F.col("cout_pieces") > 0) & (F.col("date_intervention") <= end_date)
    )
    interval_starts = (
        breakdowns.select(
            "machine_id", F.col("date_intervention").alias("last_breakdown")
        )
        .unionByName(machines.select("machine_id"), allowMissingColumns=True)
        .distinct()
    )
    # At most one row per day, so window partition size is bounded by the date range.
    machine_window = Window.partitionBy("machine_id").orderBy(
        F.asc_nulls_first("last_breakdown")
    )
    intervals = interval_starts.withColumns(
        {
            "breakdowns": F.row_number().over(machine_window) - 1,
            "ended": F.lead("last_breakdown").over(machine_window),
        }
    )
    start_date = F.coalesce("last_breakdown", "on_record_since")
    # The log has daily granularity, so an interval that starts and ends on the same date counts as half a day.
    duration_days = F.greatest(
        F.datediff(F.coalesce("ended", end_date), start_date), F.lit(0.5)
    )
    return intervals.join(fleet, "machine_id").withColumns(
        {
            "hours": duration_days * F.col("hours_per_day"),
            "has_ended": F.col("ended").isNotNull().cast("double"),
            "earlier_breakdowns": log_scale(F.col("breakdowns")),
            "days_on_record": log_scale(F.datediff(start_date, "on_record_since")),
            "machine_age": log_scale(F.datediff(start_date, "date_achat")),
            "is_silent": F.col("last_day").isNull().cast("double"),
            **{
                name: log_scale(F.col(name))
                for name in ("fault_percent", "heat", "vibration")
            },
        }
    )


def fit_lifetime(intervals: DataFrame) -> PipelineModel:
    """Fit a Weibull AFT survival model to the interval durations. Some intervals must be uncensored."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = AFTSurvivalRegression(censorCol="has_ended", tol=1e-5)
    duration = (F.col("hours") / _UNIT_HOURS).alias("label")
    examples = intervals.select(
        "machine_id", "breakdowns", duration, "has_ended", *FEATURES
    )
    with cached(
        repartition_deterministically(examples, "machine_id", "breakdowns")
    ) as examples:
        return Pipeline(stages=[assembler, regression]).fit(examples)


def remaining_life(model: PipelineModel, intervals: DataFrame) -> DataFrame:
    """Predict each machine's median remaining operating hours, and ``safe_hours`` at 90% survival probability."""
    weibull_scale = F.col("prediction") * _UNIT_HOURS
    sigma = model.stages[-1].scale
    cumulative_hazard = F.pow(F.col("hours") / weibull_scale, 1 / sigma)

    def compute_remaining_hours(survival_prob: float) -> Column:
        """Return the Weibull quantile of remaining life, conditional on survival to date."""
        return F.round(
            weibull_scale * F.pow(cumulative_hazard - math.log(survival_prob), sigma)
            - F.col("hours"),
            1,
        )

    return model.transform(intervals.filter(F.col("has_ended") == 0)).select(
        "machine_id",
        "breakdowns",
        "last_breakdown",
        F.round("hours_per_day", 2).alias("hours_per_day"),
        F.round("hours", 1).alias("hours_run"),
        compute_remaining_hours(0.5).alias("remaining_hours"),
        compute_remaining_hours(0.9).alias("safe_hours"),
    )
