"""Model training and prediction queries. Results are empty if there is insufficient training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.jobs import prediction as job
from pitmetry.ml import detector
from pitmetry.ml.fault_kinds import MAX_CLASSES
from pitmetry.plans.workspace import (
    TableSourceLike,
    new_store,
    read,
    read_repartitioned,
)
from pitmetry.schemas import MACHINES, MESSAGES, READINGS

# Cutoff for time-based train/test splits. Earlier readings are used for training.
SPLIT_TIME = datetime(2025, 4, 4)


def detector_training_set(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the detector's labelled feature rows with a random train/test split."""
    features_df = detector.with_train_test_split(
        detector.build_detector_features(*read(spark, data, READINGS, MACHINES))
    )
    split = F.when(F.col("held_out"), "test").otherwise("train")
    return features_df.select(
        "id", *detector.DETECTOR.features, "label", split.alias("split")
    )


def predictive_maintenance_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Train the detector, report its accuracy, and store and return predictions for the latest readings."""
    store = new_store(spark, data)
    job.refresh_predictions(store, store)
    return store.read(job.PREDICTIVE_ALERTS)


def classifier_accuracy(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return the detector's confusion matrix counts and accuracy on the test set."""
    store = new_store(spark, data)
    job.refresh_predictions(store, store)
    return store.read(job.DETECTOR_ACCURACY)


def top_predicted_machines(
    spark: SparkSession, data: TableSourceLike, count: int = 10
) -> DataFrame:
    """Store predictions for the latest readings and return the machines with the most predicted faults."""
    return detector.top_predicted_machines(
        predictive_maintenance_job(spark, data), count
    )


def fleet_fault_scores(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Predict a fault probability for every reading using the saved and reloaded detector."""
    store = new_store(spark, data)
    job.score_history(store)
    return store.read(job.FAULT_SCORES)


def detector_recall_by_fault(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Compute the detector's recall per fault type."""
    store = new_store(spark, data)
    job.measure_recall(store)
    return store.read(job.DETECTOR_RECALL)


def fault_detector_all_measures(
    spark: SparkSession, data: TableSourceLike, split_time: datetime = SPLIT_TIME
) -> DataFrame:
    """Train a detector on all measures before the split time and score the later readings."""
    store = new_store(spark, data)
    job.train_wide_detector(store, split_time)
    return store.read(job.WIDE_SCORES)


def network_aware_detector(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Score each delivery with a detector trained on sensor, environmental and network timing features."""
    store = new_store(spark)
    job.train_network_detector(read_repartitioned(spark, data, MESSAGES), store)
    return store.read(job.DELIVERY_SCORES)


def feature_importance(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Rank the measures by random forest feature importance for fault detection."""
    store = new_store(spark, data)
    job.rank_features(store)
    return store.read(job.FEATURE_IMPORTANCE)


def detector_cross_validation(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Cross-validate the detector's tree depth on held-out machines and flag the best trial."""
    store = new_store(spark, data)
    job.tune_detector(store)
    return store.read(job.DEPTH_TRIALS)


def fault_kind_classifier(
    spark: SparkSession,
    data: TableSourceLike,
    split_time: datetime = SPLIT_TIME,
    max_kinds: int = MAX_CLASSES,
) -> DataFrame:
    """Train a classifier on faults before the split time and predict the type of each later fault."""
    store = new_store(spark, data)
    job.classify_faults(store, split_time, max_kinds)
    return store.read(job.FAULT_KINDS)


def fault_forecast(
    spark: SparkSession, data: TableSourceLike, split_time: datetime = SPLIT_TIME
) -> DataFrame:
    """Predict the probability of a fault within the next minute for each healthy reading in the test period."""
    store = new_store(spark, data)
    job.forecast_faults(store, split_time)
    return store.read(job.FORECASTS)


def hours_to_next_fault(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate the expected online hours until the next fault for each reporting machine."""
    store = new_store(spark, data)
    job.estimate_fault_hazard(store)
    return store.read(job.HOURS_TO_FAULT)


def remaining_useful_life(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Estimate each machine's operating hours until its next breakdown that requires spare parts."""
    store = new_store(spark, data)
    job.estimate_remaining_life(store)
    return store.read(job.REMAINING_LIFE)
