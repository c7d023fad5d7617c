"""Multiclass classifier that predicts the fault type from a reading's measures."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.numbers import to_double
from pitmetry.ml.forest import ForestConfig
from pitmetry.operators.filters import filter_anomalous_readings
from pitmetry.schemas import MEASURES

# Every tree node stores per-class counts. Above this cardinality, labels are likely free text rather than classes.
MAX_CLASSES = 1000

# With many classes, each task uses its full histogram budget regardless of row count, and tasks share one heap.
# This budget still fits a full level of the forest for up to 15 classes.
_HISTOGRAM_MEMORY_MB = 96


def _build_forest_config(num_classes: int) -> ForestConfig:
    """Scale depth and bins to the class count. Entropy splits classes evenly, while Gini may isolate one at a time."""
    depth = max(8, 2 * num_classes.bit_length())
    bins = max(32, 2 * num_classes)
    return ForestConfig(
        tuple(MEASURES),
        depth=depth,
        bins=bins,
        features_per_split="0.5",
        impurity="entropy",
        counts_mb=_HISTOGRAM_MEMORY_MB,
    )


def _build_fault_features(readings: DataFrame) -> DataFrame:
    return filter_anomalous_readings(readings).withColumns(
        {name: to_double(F.col(name)) for name in MEASURES}
    )


def train_fault_classifier(
    readings: DataFrame, max_kinds: int = MAX_CLASSES
) -> PipelineModel | None:
    """Train a classifier on all faults in ``readings``, or return None if there are none.

    Each distinct label is a class. The last pipeline stage stores the labels, so they are saved with the model.

    Raises:
        ValueError: there are more than ``max_kinds`` distinct labels.
    """
    faults = _build_fault_features(readings)
    label_counts = (
        faults.groupBy("alert_label")
        .count()
        .orderBy(F.desc("count"), "alert_label")
        .limit(max_kinds + 1)
    )
    labels = [row["alert_label"] for row in label_counts.collect()]
    if len(labels) > max_kinds:
        raise ValueError(
            f"the faults have more than {max_kinds} different labels; clean them or raise max_kinds"
        )
    if not labels:
        return None
    label_index = (F.array_position(F.lit(labels), F.col("alert_label")) - 1).cast(
        "double"
    )
    model = _build_forest_config(len(labels)).fit(
        faults.withColumn("label", label_index), classes=max(len(labels), 2)
    )
    return PipelineModel(
        [
            *model.stages,
            IndexToString(inputCol="kind", outputCol="predicted_label", labels=labels),
        ]
    )


def name_faults(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Return the most likely label and its probability for each fault in ``readings``."""
    *forest_stages, label_decoder = model.stages
    probabilities = F.slice(
        vector_to_array(F.col("probability")), 1, len(label_decoder.getLabels())
    )
    scored = (
        PipelineModel(forest_stages)
        .transform(_build_fault_features(readings))
        .withColumn("confidence", F.array_max(probabilities))
        .withColumn("kind", F.array_position(probabilities, F.col("confidence")) - 1)
    )
    return label_decoder.transform(scored).select(
        "id", "alert_label", "predicted_label", "confidence"
    )
