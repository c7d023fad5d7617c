"""Fault hazard model: estimates a machine's operating time to its next fault from its current state.

Operating time is time spent online, and consecutive faulty readings count as a single onset. The hazard is
constant within each hour and is fitted with a Poisson regression: a machine's state at the end of an hour
predicts the onsets per operating hour in its next active hour. Machines that never faulted still contribute
their operating hours as exposure.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import HOUR, to_micros, period_index, utc_date
from pitmetry.functions.labels import is_normal
from pitmetry.functions.numbers import log_scale, safe_divide
from pitmetry.ml.forecast import SYMPTOM_COLUMNS
from pitmetry.operators.activity import with_onsets
from pitmetry.operators.joins import with_machine
from pitmetry.operators.maintenance import with_last_service
from pitmetry.session import materialize

FEATURES = (
    *SYMPTOM_COLUMNS,
    "past_onsets",
    "past_hours",
    "service_age",
    "never_serviced",
    "machine_age",
)

# Minimum number of hours with a fault onset required to fit the hazard model.
MIN_ONSETS = 10


def build_machine_states(
    readings: DataFrame, machines: DataFrame, maintenance_log: DataFrame
) -> DataFrame:
    """Build one row per known machine and active hour, with end-of-hour features and the next active hour's outcome.

    ``next_hours`` and ``next_onsets`` are null in each machine's last row, which is its current state.
    """
    hourly_stats = (
        with_onsets(readings)
        .groupBy("machine_id", period_index(F.col("timestamp"), HOUR).alias("hour"))
        .agg(
            F.max("timestamp").alias("timestamp"),
            (F.sum("online_micros") / to_micros(HOUR)).alias("hours"),
            F.count_if("is_onset").alias("onsets"),
            *(
                F.avg(F.when(is_normal(), F.col(name))).alias(name)
                for name in SYMPTOM_COLUMNS
            ),
        )
    )
    # One row per hour, so window partition size is bounded by the time range, not the reading volume.
    machine_window = Window.partitionBy("machine_id").orderBy("hour")
    states = hourly_stats.withColumns(
        {
            "hours_observed": F.sum("hours").over(machine_window),
            "onsets_observed": F.sum("onsets").over(machine_window),
            "next_hours": F.lead("hours").over(machine_window),
            "next_onsets": F.lead("onsets").over(machine_window),
        }
    )
    return with_last_service(
        materialize(with_machine(states, machines, "date_achat")), maintenance_log
    ).withColumns(
        {
            **{name: log_scale(F.col(name)) for name in SYMPTOM_COLUMNS},
            "past_onsets": log_scale(F.col("onsets_observed")),
            "past_hours": log_scale(F.col("hours_observed")),
            "service_age": log_scale(F.col("days_since")),
            "never_serviced": F.col("days_since").isNull().cast("double"),
            "machine_age": log_scale(
                F.datediff(utc_date(F.col("timestamp")), "date_achat")
            ),
        }
    )


def filter_observed_states(states: DataFrame) -> DataFrame:
    """Keep the states usable for training: those followed by non-zero operating time."""
    return states.filter(F.col("next_hours") > 0)


def fit_hazard(states: DataFrame) -> PipelineModel:
    """Fit a Poisson regression of the fault onset rate. At least one state must be followed by an onset."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="rate",
        weightCol="next_hours",
        predictionCol="hazard",
        regParam=0.01,
        tol=1e-4,
    )
    rates = filter_observed_states(states).withColumn(
        "rate", F.col("next_onsets") / F.col("next_hours")
    )
    return PipelineModel([assembler, regression.fit(assembler.transform(rates))])


def evaluate_calibration(model: PipelineModel, states: DataFrame) -> DataFrame:
    """Return one row with the operating hours following ``states`` and their observed and expected onset counts."""
    return model.transform(filter_observed_states(states)).agg(
        F.sum("next_hours").alias("hours"),
        F.sum("next_onsets").alias("onsets"),
        F.sum(F.col("hazard") * F.col("next_hours")).alias("expected_onsets"),
    )


def predict_hours_to_fault(model: PipelineModel, states: DataFrame) -> DataFrame:
    """Predict each machine's expected operating hours to its next fault, and the hours at 90% survival probability."""
    expected_hours = safe_divide(F.lit(1), F.col("hazard"))
    return model.transform(states.filter(F.col("next_hours").isNull())).select(
        "machine_id",
        F.col("timestamp").alias("last_seen"),
        "hours_observed",
        "onsets_observed",
        F.col("days_since").alias("days_since_service"),
        expected_hours.alias("expected_hours"),
        (expected_hours * -math.log(0.9)).alias("safe_hours"),
    )
