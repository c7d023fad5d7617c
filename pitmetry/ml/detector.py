"""Binary fault detector: classifies a reading as faulty or normal from its own measures."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.functions.labels import fault_target
from pitmetry.functions.numbers import to_double, safe_divide, deterministic_uniform
from pitmetry.ml.forest import ForestConfig, build_accuracy_report, score
from pitmetry.ml.layout import SEED
from pitmetry.operators.filters import get_latest_readings
from pitmetry.operators.joins import with_elevation
from pitmetry.operators.ranking import get_top_n
from pitmetry.schemas import MEASURES
from pitmetry.session import create_literal_df

ELEVATION = "niveau_elevation_machine"

# Default detector. It cannot detect faults that only affect pressure or oil analysis measures.
DETECTOR = ForestConfig(
    (
        "vibration_rms_mm_s",
        "amperage",
        "oil_temp_c",
        "cycle_speed_s",
        "fuel_consumption_lh",
        ELEVATION,
    )
)

# Detector that uses every measure as a feature.
WIDE_DETECTOR = ForestConfig((*MEASURES, ELEVATION), depth=8)

TRAIN_FRACTION = 0.8

IMPORTANCE_COLUMNS = {"feature": "string", "importance": "double", "rank_no": "int"}


def build_detector_features(
    readings: DataFrame, machines: DataFrame, config: ForestConfig = DETECTOR
) -> DataFrame:
    """Add ``label`` to the readings and cast the configured features to double, filling missing values with 0."""
    features = {name: to_double(F.col(name)) for name in config.features}
    return with_elevation(readings, machines).withColumns(
        {**features, "label": fault_target()}
    )


def with_train_test_split(
    df: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``held_out`` flag derived from the id, so the split is independent of row order and partitioning."""
    return df.withColumn(
        "held_out", deterministic_uniform(seed, "id") >= train_fraction
    )


def train_detector(df: DataFrame, config: ForestConfig = DETECTOR) -> PipelineModel:
    """Fit the detector on the training split assigned by :func:`with_train_test_split`."""
    return config.fit(df.filter(~F.col("held_out")))


def evaluate(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return one row with the dataset totals and the test set's confusion matrix counts and accuracy."""
    totals = F.struct(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("label") == 1).alias("total_faults"),
    )
    report = build_accuracy_report(score(model, df.filter("held_out")))
    return report.withColumn("totals", df.agg(totals).scalar()).select(
        "totals.*", *report.columns
    )


def compute_recall_by_label(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Compute the number and fraction of test readings flagged as faults for each alert label."""
    test_scores = score(model, df.filter("held_out")).select(
        "alert_label", "probability"
    )
    train_labels = df.filter(~F.col("held_out")).select("alert_label")
    flagged_count = F.count_if(F.col("probability") > 0.5)
    return (
        test_scores.unionByName(train_labels, allowMissingColumns=True)
        .groupBy("alert_label")
        .agg(
            F.count("*").alias("readings"),
            F.count("probability").alias("tested"),
            flagged_count.alias("flagged"),
            safe_divide(flagged_count, F.count("probability")).alias("flagged_share"),
            F.avg("probability").alias("mean_probability"),
        )
    )


def score_latest_readings(
    model: PipelineModel, readings: DataFrame, machines: DataFrame, count: int = 500
) -> DataFrame:
    """Return predictions for the latest ``count`` readings. The limit is applied before joining and scoring."""
    return score(
        model, build_detector_features(get_latest_readings(readings, count), machines)
    ).select(
        "id",
        "machine_id",
        "timestamp",
        F.col("alert_label").alias("actual_label"),
        F.col("prediction").alias("predicted_anomaly_flag"),
    )


def summarise_predictions(alerts: DataFrame) -> DataFrame:
    """Count predictions and predicted faults per machine in the output of :func:`score_latest_readings`."""
    return alerts.groupBy("machine_id").agg(
        F.count("*").alias("num_predictions"),
        F.count_if(F.col("predicted_anomaly_flag") == 1).alias("anomalies_predites"),
    )


def top_predicted_machines(alerts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` machines by predicted faults. Machines with none may be included."""
    ranked = get_top_n(
        summarise_predictions(alerts),
        count,
        F.desc("anomalies_predites"),
        F.asc_nulls_last("machine_id"),
    )
    return ranked.select(
        "machine_id", "rank_no", "num_predictions", "anomalies_predites"
    )


def get_feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return the forest's features ranked by normalised Gini importance."""
    assembler, forest = model.stages
    importances = zip(
        assembler.getInputCols(), forest.featureImportances.toArray().tolist()
    )
    ranked = sorted(importances, key=lambda item: (-item[1], item[0]))
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    return create_literal_df(spark, rows, IMPORTANCE_COLUMNS)
