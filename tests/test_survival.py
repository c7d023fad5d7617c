"""Test time-to-fault and time-to-breakdown predictions against known rates and held-out outcomes."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitmetry.functions.clock import timestamp_literal
from pitmetry.ml import hazard, lifetime
from pitmetry.plans import prediction
from pitmetry.plans.prediction import SPLIT_TIME
from pitmetry.schemas import MACHINES, MAINTENANCE_LOG, READINGS
from pitmetry.sources.tables import empty_table
from tests.builders import timestamp_at, make_df, make_reading, collect_sorted
from tests.comparison import run_sql


def test_hazard_model_recovers_known_fault_rates(spark):
    rng = random.Random(1)
    mean_hours_to_fault = {f"M{i}": 4.0 if i % 2 else 0.5 for i in range(20)}
    rows = []
    for machine_id, hours in mean_hours_to_fault.items():
        for minute in range(20 * 60):
            label = "Balourd" if rng.random() < 1 / (60 * hours) else "Normal"
            rows.append(
                make_reading(
                    len(rows),
                    60 * minute,
                    machine_id,
                    alert_label=label,
                    vibration_rms_mm_s=4 / hours,
                )
            )
    rows += [
        make_reading(-1, None, "M0"),
        make_reading(-2, 0, None),
        make_reading(-3, 0, "ghost"),
    ]
    machines = make_df(
        spark,
        MACHINES,
        [{"machine_id": machine_id} for machine_id in [*mean_hours_to_fault, "quiet"]],
    )
    states = hazard.build_machine_states(
        make_df(spark, READINGS, rows), machines, empty_table(spark, MAINTENANCE_LOG)
    )

    estimates = (
        hazard.predict_hours_to_fault(hazard.fit_hazard(states), states)
        .toArrow()
        .to_pylist()
    )
    assert {
        row["machine_id"]: row["expected_hours"] for row in estimates
    } == pytest.approx(mean_hours_to_fault, rel=0.45)
    assert {row["last_seen"] for row in estimates} == {timestamp_at(60 * (20 * 60 - 1))}
    assert np.allclose(
        [math.exp(-row["safe_hours"] / row["expected_hours"]) for row in estimates], 0.9
    )


def test_hazard_model_is_calibrated_on_holdout_period(sample):
    states = hazard.build_machine_states(
        *map(sample.read, (READINGS, MACHINES, MAINTENANCE_LOG))
    )
    is_train = F.col("timestamp") < timestamp_literal(SPLIT_TIME)
    calibration = hazard.evaluate_calibration(
        hazard.fit_hazard(states.filter(is_train)), states.filter(~is_train)
    ).first()
    assert calibration.expected_onsets == pytest.approx(calibration.onsets, rel=0.35)


def test_hours_per_day_ignores_meter_replacements_and_gaps(spark):
    meter_values = [1000, 1010, 1020, 5, 15, None, 0, 9000, 9010]
    rows = [
        make_reading(day, day * 86_400, hours_hmr=hours)
        for day, hours in enumerate(meter_values)
    ]
    rows += [
        make_reading(-1, None, hours_hmr=7),
        make_reading(-2, 0, None),
        make_reading(-3, 0, "once", hours_hmr=3),
    ]
    features = lifetime.build_machine_features(make_df(spark, READINGS, rows))
    assert collect_sorted(features, "machine_id", "hours_per_day") == [
        ("A", pytest.approx(10)),
        ("once", None),
    ]


def test_remaining_life_matches_known_weibull_distribution(spark):
    rng = random.Random(1)
    today = timestamp_at(86_400).date()
    shape = 3
    hours_per_day = 10
    scale_days = {f"M{i}": 90 if i % 2 else 30 for i in range(60)}
    readings = []
    log = [
        {"machine_id": name, "date_intervention": today, "cout_pieces": 9}
        for name in (None, "ghost")
    ]
    for machine_id, days in scale_days.items():
        for day in (0, 1):
            values = {
                "hours_hmr": 500 + day * hours_per_day,
                "vibration_rms_mm_s": 270 / days,
            }
            readings.append(
                make_reading(len(readings), day * 86_400, machine_id, **values)
            )
        days_ago = 1500
        while (days_ago := days_ago - math.ceil(rng.weibullvariate(days, shape))) > 0:
            entry = {
                "machine_id": machine_id,
                "date_intervention": today - timedelta(days_ago),
                "cout_pieces": 100,
            }
            log += [
                entry,
                entry,
                {
                    **entry,
                    "date_intervention": today - timedelta(days_ago + 3),
                    "cout_pieces": 0,
                },
            ]
    machines = make_df(
        spark, MACHINES, [{"machine_id": machine_id} for machine_id in scale_days]
    )
    intervals = lifetime.build_survival_intervals(
        make_df(spark, READINGS, readings),
        machines,
        make_df(spark, MAINTENANCE_LOG, log),
    )

    def compute_true_survival_probability(row, additional_hours):
        scale = scale_days[row.machine_id] * hours_per_day
        return math.exp(
            (row.hours_run / scale) ** shape
            - ((row.hours_run + additional_hours) / scale) ** shape
        )

    estimates = lifetime.remaining_life(
        lifetime.fit_lifetime(intervals), intervals
    ).collect()
    assert sorted(row.machine_id for row in estimates) == sorted(scale_days)
    assert np.allclose(
        [
            compute_true_survival_probability(row, row.remaining_hours)
            for row in estimates
        ],
        0.5,
        atol=0.06,
    )
    assert np.allclose(
        [compute_true_survival_probability(row, row.safe_hours) for row in estimates],
        0.9,
        atol=0.03,
    )


def test_remaining_life_is_calibrated_in_six_month_backtest(sample, sample_dir):
    cutoff_date = date(2024, 10, 6)
    intervals = lifetime.build_survival_intervals(
        *map(sample.read, (READINGS, MACHINES, MAINTENANCE_LOG)), today=cutoff_date
    )
    outcomes_sql = f"""
        WITH later AS (
            SELECT machine_id, min(date_intervention) - DATE '{cutoff_date}' AS days_lasted
            FROM maintenance_log WHERE cout_pieces > 0 AND date_intervention > DATE '{cutoff_date}' GROUP BY machine_id
        )
        SELECT
            avg(coalesce(days_lasted * hours_per_day >= remaining_hours, true)::INT) AS reached_median,
            avg(coalesce(days_lasted * hours_per_day >= safe_hours, true)::INT) AS reached_safe
        FROM estimates LEFT JOIN later USING (machine_id)
        WHERE remaining_hours < 180 * hours_per_day
    """
    estimates = lifetime.remaining_life(lifetime.fit_lifetime(intervals), intervals)
    (survival_rates,) = run_sql(
        sample_dir, outcomes_sql, estimates=estimates
    ).to_pylist()
    assert survival_rates == pytest.approx(
        {"reached_median": 0.5, "reached_safe": 0.9}, abs=0.07
    )


def test_remaining_life_covers_all_machines_and_hazard_covers_reporting_machines(
    spark, sample, sample_dir
):
    fleet_ids, reporting_ids = (
        set(collect_sorted(sample.read(table), "machine_id"))
        for table in (MACHINES, READINGS)
    )
    estimates = prediction.remaining_useful_life(spark, sample_dir).filter(
        "safe_hours BETWEEN 0 AND remaining_hours"
    )
    assert collect_sorted(estimates, "machine_id") == sorted(fleet_ids)
    assert collect_sorted(
        prediction.hours_to_next_fault(spark, sample_dir), "machine_id"
    ) == sorted(fleet_ids & reporting_ids)
