"""Model training jobs. With insufficient data, each job returns False and leaves its previous results unchanged."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import timestamp_literal
from pitmetry.ml import (
    detector,
    fault_kinds,
    forecast,
    hazard,
    lifetime,
    network_detector,
    tuning,
)
from pitmetry.ml.forest import MIN_ROWS, compute_area_under_roc, score
from pitmetry.operators.filters import has_min_rows
from pitmetry.schemas import (
    MACHINES,
    MAINTENANCE_LOG,
    READINGS,
    Table,
    define_derived_table,
)
from pitmetry.session import create_literal_df, materialize, run_concurrently
from pitmetry.sources.models import load_model, save_model
from pitmetry.sources.store import Store
from pitmetry.sources.tables import TableSource, TableSink

logger = logging.getLogger(__name__)

PREDICTIVE_ALERTS = define_derived_table(
    "predictive_alerts",
    id="bigint",
    machine_id="string",
    timestamp="timestamp",
    actual_label="string",
    predicted_anomaly_flag="double",
)
DETECTOR_ACCURACY = define_derived_table(
    "detector_accuracy",
    total_rows="bigint",
    total_faults="bigint",
    test_rows="bigint",
    true_pos="bigint",
    false_pos="bigint",
    true_neg="bigint",
    false_neg="bigint",
    accuracy="double",
    accuracy_text="string",
)
DETECTOR_RECALL = define_derived_table(
    "detector_recall",
    alert_label="string",
    readings="bigint",
    tested="bigint",
    flagged="bigint",
    flagged_share="double",
    mean_probability="double",
)
FAULT_SCORES = define_derived_table(
    "fault_scores",
    id="bigint",
    machine_id="string",
    target="double",
    held_out="boolean",
    probability="double",
    prediction="double",
)
WIDE_SCORES = define_derived_table(
    "wide_detector_scores",
    id="bigint",
    target="double",
    probability="double",
    prediction="double",
)
FEATURE_IMPORTANCE = define_derived_table(
    "feature_importance", **detector.IMPORTANCE_COLUMNS
)
DEPTH_TRIALS = define_derived_table("depth_trials", **tuning.TRIAL_COLUMNS)
FAULT_KINDS = define_derived_table(
    "fault_kinds",
    id="bigint",
    alert_label="string",
    predicted_label="string",
    confidence="double",
)
FORECASTS = define_derived_table(
    "fault_forecasts",
    id="bigint",
    machine_id="string",
    timestamp="timestamp",
    target="double",
    probability="double",
)
FORECAST_QUALITY = define_derived_table(
    "forecast_quality", cases="bigint", faults="bigint", auc="double"
)
DELIVERY_SCORES = define_derived_table(
    "delivery_scores",
    delivery_id="bigint",
    machine_id="string",
    **dict.fromkeys(("delay_us", "gap_us", "jitter_us"), "bigint"),
    target="double",
    held_out="boolean",
    probability="double",
)
NETWORK_DETECTOR_REPORT = define_derived_table(
    "network_detector_report",
    **FORECAST_QUALITY.columns,
    **{f"{group}_importance": "double" for group in network_detector.FEATURE_GROUPS},
)
HOURS_TO_FAULT = define_derived_table(
    "hours_to_fault",
    machine_id="string",
    last_seen="timestamp",
    hours_observed="double",
    onsets_observed="bigint",
    days_since_service="int",
    expected_hours="double",
    safe_hours="double",
)
REMAINING_LIFE = define_derived_table(
    "remaining_life",
    machine_id="string",
    breakdowns="bigint",
    last_breakdown="date",
    hours_per_day="double",
    hours_run="double",
    remaining_hours="double",
    safe_hours="double",
)


def _has_enough_rows(rows: DataFrame, min_rows: int = MIN_ROWS) -> bool:
    if has_min_rows(rows, min_rows):
        return True
    logger.warning(
        "Fewer than %d rows to learn from; earlier results stay as they are", min_rows
    )
    return False


def _read_split_dataset(source: TableSource) -> DataFrame:
    return detector.with_train_test_split(
        detector.build_detector_features(source.read(READINGS), source.read(MACHINES))
    )


def _read_wide_dataset(source: TableSource) -> DataFrame:
    return detector.build_detector_features(
        source.read(READINGS), source.read(MACHINES), detector.WIDE_DETECTOR
    )


def _before(cutoff: datetime) -> Column:
    return F.col("timestamp") < timestamp_literal(cutoff)


def _rename_label_to_target(predictions: DataFrame) -> DataFrame:
    return predictions.withColumnRenamed("label", "target")


def _evaluate_predictions(tested: DataFrame) -> tuple[int, int, float | None]:
    """Return the row count, fault count and ROC AUC. The AUC is None unless both classes are present."""
    row_count, fault_count = tested.agg(
        F.count("*"), F.count_if(F.col("target") == 1)
    ).first()
    auc = (
        compute_area_under_roc(tested.withColumnRenamed("target", "label"))
        if 0 < fault_count < row_count
        else None
    )
    logger.info("Area under the ROC curve on %d unseen cases: %s", row_count, auc)
    return row_count, fault_count, auc


def _save_model_and_results(
    store: Store, name: str, model: PipelineModel, table: Table, rows: DataFrame
) -> None:
    run_concurrently(
        store.spark,
        lambda: save_model(store, name, model),
        lambda: store.replace(table, rows),
    )


def refresh_predictions(source: TableSource, target: TableSink) -> bool:
    """Train the detector on 80% of the history, report its accuracy on the rest and score the latest readings."""
    readings = source.read(READINGS)
    machines = source.read(MACHINES)
    if not _has_enough_rows(readings):
        return False
    dataset = detector.with_train_test_split(
        detector.build_detector_features(readings, machines)
    )
    dataset = materialize(
        dataset.select("id", "label", "held_out", *detector.DETECTOR.features)
    )
    model = detector.train_detector(dataset)
    run_concurrently(
        readings.sparkSession,
        lambda: target.replace(DETECTOR_ACCURACY, detector.evaluate(model, dataset)),
        lambda: target.replace(
            PREDICTIVE_ALERTS, detector.score_latest_readings(model, readings, machines)
        ),
    )
    logger.info(
        "Accuracy on held-out readings: %s",
        target.read(DETECTOR_ACCURACY).first()["accuracy_text"],
    )
    return True


def measure_recall(store: Store) -> bool:
    """Train the detector and write the fraction of held-out readings it flags for each alert label."""
    if not _has_enough_rows(store.read(READINGS)):
        return False
    dataset = _read_split_dataset(store)
    store.replace(
        DETECTOR_RECALL,
        detector.compute_recall_by_label(detector.train_detector(dataset), dataset),
    )
    return True


def score_history(store: Store) -> bool:
    """Train and save the detector, then reload it and predict a fault probability for every reading."""
    if not _has_enough_rows(store.read(READINGS)):
        return False
    dataset = _read_split_dataset(store)
    save_model(store, "detector", detector.train_detector(dataset))
    store.replace(
        FAULT_SCORES,
        _rename_label_to_target(score(load_model(store, "detector"), dataset)),
    )
    return True


def train_wide_detector(store: Store, split_time: datetime) -> bool:
    """Train the detector with all features on readings before ``split_time``, save it and score the rest."""
    if not _has_enough_rows(store.read(READINGS).filter(_before(split_time))):
        return False
    dataset = _read_wide_dataset(store)
    model = detector.WIDE_DETECTOR.fit(dataset.filter(_before(split_time)))
    _save_model_and_results(
        store,
        "wide_detector",
        model,
        WIDE_SCORES,
        _rename_label_to_target(score(model, dataset.filter(~_before(split_time)))),
    )
    return True


def rank_features(store: Store) -> bool:
    """Write the feature importances of a random forest trained on the full history."""
    if not _has_enough_rows(store.read(READINGS)):
        return False
    model = detector.WIDE_DETECTOR.fit(_read_wide_dataset(store))
    store.replace(
        FEATURE_IMPORTANCE, detector.get_feature_importance(store.spark, model)
    )
    return True


def tune_detector(store: Store) -> bool:
    """Cross-validate the detector's max depth, write the trials and save the best model refit on all rows."""
    readings = store.read(READINGS)
    if not _has_enough_rows(readings.filter(F.col("machine_id").isNotNull())):
        return False
    tuning_result = tuning.tune_max_depth(readings, store.read(MACHINES))
    _save_model_and_results(
        store, "tuned_detector", tuning_result.model, DEPTH_TRIALS, tuning_result.trials
    )
    return True


def classify_faults(
    store: Store, split_time: datetime, max_kinds: int = fault_kinds.MAX_CLASSES
) -> bool:
    """Train a fault type classifier on faults before ``split_time``, save it and classify the later faults."""
    readings = store.read(READINGS)
    model = fault_kinds.train_fault_classifier(
        readings.filter(_before(split_time)), max_kinds
    )
    if model is None:
        logger.warning("No faults to learn from; earlier results stay as they are")
        return False
    predictions = fault_kinds.name_faults(model, readings.filter(~_before(split_time)))
    _save_model_and_results(store, "fault_kinds", model, FAULT_KINDS, predictions)
    return True


def forecast_faults(store: Store, split_time: datetime) -> bool:
    """Train the fault forecaster on data before ``split_time``, save it and evaluate it on the later data."""
    train_df, test_df = forecast.split_examples_by_time(
        materialize(forecast.build_forecast_examples(store.read(READINGS))), split_time
    )
    if not _has_enough_rows(train_df):
        return False
    model = forecast.FORECASTER.fit(train_df)
    _save_model_and_results(
        store,
        "forecaster",
        model,
        FORECASTS,
        _rename_label_to_target(score(model, test_df)),
    )
    metrics = _evaluate_predictions(store.read(FORECASTS))
    store.replace(
        FORECAST_QUALITY,
        create_literal_df(store.spark, [metrics], FORECAST_QUALITY.columns),
    )
    return True


def train_network_detector(messages: DataFrame, store: Store) -> bool:
    """Train on sensor and delivery timing features, save the model, and report metrics and feature importance."""
    dataset = materialize(
        detector.with_train_test_split(
            network_detector.build_delivery_examples(messages)
        )
    )
    if not _has_enough_rows(dataset):
        return False
    model = detector.train_detector(dataset, network_detector.NETWORK_DETECTOR)
    _save_model_and_results(
        store,
        "network_detector",
        model,
        DELIVERY_SCORES,
        _rename_label_to_target(score(model, dataset)),
    )
    metrics = _evaluate_predictions(store.read(DELIVERY_SCORES).filter("held_out"))
    report = (*metrics, *network_detector.get_group_importance(model).values())
    store.replace(
        NETWORK_DETECTOR_REPORT,
        create_literal_df(store.spark, [report], NETWORK_DETECTOR_REPORT.columns),
    )
    return True


def estimate_fault_hazard(store: Store) -> bool:
    """Fit and save the hazard model, and write the predicted online hours until each machine's next fault."""
    states = materialize(
        hazard.build_machine_states(
            *map(store.read, (READINGS, MACHINES, MAINTENANCE_LOG))
        )
    )
    if not _has_enough_rows(
        hazard.filter_observed_states(states).filter(F.col("next_onsets") > 0),
        hazard.MIN_ONSETS,
    ):
        return False
    model = hazard.fit_hazard(states)
    _save_model_and_results(
        store,
        "fault_hazard",
        model,
        HOURS_TO_FAULT,
        hazard.predict_hours_to_fault(model, states),
    )
    return True


def estimate_remaining_life(store: Store) -> bool:
    """Fit and save a survival model of time between breakdowns, and write each machine's remaining operating hours."""
    intervals = materialize(
        lifetime.build_survival_intervals(
            *map(store.read, (READINGS, MACHINES, MAINTENANCE_LOG))
        )
    )
    if not _has_enough_rows(
        intervals.filter(F.col("has_ended") == 1), lifetime.MIN_BREAKDOWNS
    ):
        return False
    model = lifetime.fit_lifetime(intervals)
    _save_model_and_results(
        store,
        "lifetime",
        model,
        REMAINING_LIFE,
        lifetime.remaining_life(model, intervals),
    )
    return True
