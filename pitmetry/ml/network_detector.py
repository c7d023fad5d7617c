"""Fault detector trained on raw messages, using network timing features alongside the measures."""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.numbers import to_double
from pitmetry.functions.strict_json import parse_object_fields, value_kind
from pitmetry.ml.forest import ForestConfig
from pitmetry.operators.network import compute_delivery_timing
from pitmetry.schemas import MEASURES, NORMAL

_ENVIRONMENTAL_MEASURES = ("ambient_temp", "humidity_percent")

FEATURE_GROUPS = {
    "physical": tuple(name for name in MEASURES if name not in _ENVIRONMENTAL_MEASURES),
    "environmental": _ENVIRONMENTAL_MEASURES,
    "network": ("delay", "gap", "jitter"),
}

NETWORK_DETECTOR = ForestConfig(sum(FEATURE_GROUPS.values(), ()), depth=8)


def build_delivery_examples(messages: DataFrame) -> DataFrame:
    """Build features and a ``label`` for each delivery with a machine and a valid timestamp. Nothing else is validated.

    Measures that are not JSON numbers default to 0, as do the gap and jitter of a machine's first delivery.
    """
    fields = F.col("fields")

    def parse_measure(name: str) -> Column:
        value = F.when(
            value_kind(fields[name]) == "number", fields[name].try_cast("double")
        )
        return F.when(F.abs(value) < math.inf, value).otherwise(0.0).alias(name)

    is_normal = fields["alert_label"].isNull() | (
        fields["alert_label"].try_cast("string") == NORMAL
    )
    parsed = messages.select(
        "*",
        parse_object_fields(F.col("body"), ("alert_label", *MEASURES)).alias("fields"),
    )
    examples = compute_delivery_timing(
        parsed,
        *map(parse_measure, MEASURES),
        F.when(is_normal, 0.0).otherwise(1.0).alias("label"),
    )
    timing_features = {
        name: to_double(F.col(f"{name}_us")) for name in FEATURE_GROUPS["network"]
    }
    return examples.withColumns({"id": F.col("delivery_id"), **timing_features})


def get_group_importance(model: PipelineModel) -> dict[str, float]:
    """Sum the forest's impurity-based feature importances by feature group."""
    assembler, forest = model.stages
    importances = dict(
        zip(assembler.getInputCols(), forest.featureImportances.toArray().tolist())
    )
    return {
        group: sum(importances[name] for name in names)
        for group, names in FEATURE_GROUPS.items()
    }
