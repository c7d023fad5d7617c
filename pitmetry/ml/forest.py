"""Random forest training and evaluation, reproducible regardless of input order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.numbers import format_percent, safe_divide
from pitmetry.ml.layout import SEED, repartition_deterministically
from pitmetry.session import cached

# Minimum number of rows required to train a model.
MIN_ROWS = 100


@dataclass(frozen=True)
class ForestConfig:
    """Feature columns and hyperparameters for a random forest.

    Faults lie in the outermost percentile of a measure. MLlib's default of 32 quantile ``bins`` is too
    coarse to split there, so the default here is higher.

    ``counts_mb`` caps each task's histogram memory (counts per node, bin and class). Nodes that don't fit
    are deferred to a later pass.
    """

    features: tuple[str, ...]
    depth: int = 5
    trees: int = 20
    bins: int = 128
    features_per_split: str = "auto"
    impurity: str = "gini"
    seed: int = SEED
    counts_mb: int = 256

    def fit(self, df: DataFrame, classes: int = 2) -> PipelineModel:
        """Fit a pipeline on rows with a unique ``id``, the feature columns and a ``label`` from 0 to ``classes - 1``."""
        with cached(self.examples(df, classes)) as examples:
            return self.pipeline(self.grow(examples))

    def examples(
        self, df: DataFrame, classes: int = 2, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Build the input for :meth:`grow`: the feature vector, the label and the passthrough columns in ``keep``."""
        repartitioned = repartition_deterministically(
            df.select("id", "label", *self.features, *keep), "id"
        )
        # Setting the class count in the metadata saves a pass and preserves classes absent from the data.
        label = F.col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}
        )
        return (
            self._assembler().transform(repartitioned).select("features", label, *keep)
        )

    def grow(self, examples: DataFrame) -> RandomForestClassificationModel:
        """Train the random forest. MLlib scans ``examples`` several times, so it should be cached."""
        classifier = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=self.bins,
            featureSubsetStrategy=self.features_per_split,
            impurity=self.impurity,
            seed=self.seed,
            maxMemoryInMB=self.counts_mb,
        )
        # Output only the probability: each extra column traverses the trees again or copies their votes.
        return classifier.fit(examples).setRawPredictionCol("").setPredictionCol("")

    def pipeline(self, forest: RandomForestClassificationModel) -> PipelineModel:
        """Wrap a trained forest in a pipeline that assembles its feature vector from the input columns."""
        return PipelineModel([self._assembler(), forest])

    def _assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=list(self.features), outputCol="features")


def score(model: Model, df: DataFrame) -> DataFrame:
    """Add the positive-class ``probability`` and a ``prediction`` of 1.0 if it exceeds 0.5, else 0.0."""
    return (
        model.transform(df)
        .select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias("probability")
        )
        .withColumn("prediction", (F.col("probability") > 0.5).cast("double"))
    )


def build_accuracy_report(scored: DataFrame) -> DataFrame:
    """Return one row with the confusion matrix counts and accuracy of the scored rows."""

    def count_outcomes(prediction: int, label: int) -> Column:
        return F.count_if(
            (F.col("prediction") == prediction) & (F.col("label") == label)
        )

    return (
        scored.agg(
            F.count("*").alias("test_rows"),
            count_outcomes(1, 1).alias("true_pos"),
            count_outcomes(1, 0).alias("false_pos"),
            count_outcomes(0, 0).alias("true_neg"),
            count_outcomes(0, 1).alias("false_neg"),
        )
        .withColumn(
            "accuracy",
            safe_divide(F.col("true_pos") + F.col("true_neg"), F.col("test_rows")),
        )
        .withColumn("accuracy_text", format_percent(F.col("accuracy")))
    )


def compute_area_under_roc(scored: DataFrame) -> float:
    """Compute the exact area under the ROC curve. ``scored`` must contain both classes."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(scored)
