"""Tune the detector's maximum depth with k-fold cross-validation grouped by machine.

Readings from the same machine are correlated, so row-level folds would inflate the scores of deep forests.
Each machine is assigned to a single fold instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.ml.depths import score_at_depths
from pitmetry.ml.detector import DETECTOR, build_detector_features
from pitmetry.ml.forest import compute_area_under_roc
from pitmetry.operators.sequences import apply_window_steps, row_number
from pitmetry.session import cached, create_literal_df, materialize, run_concurrently

TRIAL_COLUMNS = {
    "max_depth": "int",
    "fold": "int",
    "train_rows": "bigint",
    "test_rows": "bigint",
    "test_faults": "bigint",
    "auc": "double",
    "chosen": "boolean",
}

_TASKS_PER_CORE = 4


class DepthTuningResult(NamedTuple):
    """Scores for all trials, and the model refitted on the full dataset at the best depth."""

    trials: DataFrame
    model: PipelineModel


class _FoldStats(NamedTuple):
    number: int
    train_rows: int
    train_faults: int
    test_rows: int
    test_faults: int

    def has_both_classes(self) -> bool:
        return (
            0 < self.train_faults < self.train_rows
            and 0 < self.test_faults < self.test_rows
        )


def tune_max_depth(
    readings: DataFrame,
    machines: DataFrame,
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
) -> DepthTuningResult:
    """Cross-validate each depth and select the one with the highest mean ROC AUC. Ties go to the smaller depth."""
    valid_readings = readings.filter(F.col("machine_id").isNotNull())
    df = build_detector_features(valid_readings, machines).join(
        _assign_machine_folds(valid_readings, num_folds), "machine_id"
    )

    with cached(DETECTOR.examples(df, keep=["fold"])) as examples:
        folds = _compute_fold_stats(examples, num_folds)
        tasks = (
            partial(_evaluate_fold, examples, sorted(set(depths)), fold)
            for fold in folds
        )
        fold_aucs = dict(
            zip(
                folds,
                run_concurrently(
                    df.sparkSession, *tasks, at_once=_get_training_parallelism(examples)
                ),
            )
        )

        def mean_auc(depth: int) -> float:
            return fmean(
                [fold_aucs[fold][depth] for fold in folds if fold.has_both_classes()]
                or [0.0]
            )

        best_depth = max(sorted(depths), key=mean_auc)
        model = DETECTOR.pipeline(replace(DETECTOR, depth=best_depth).grow(examples))

    trials = [
        (
            depth,
            fold.number,
            fold.train_rows,
            fold.test_rows,
            fold.test_faults,
            fold_aucs[fold][depth],
            depth == best_depth,
        )
        for depth in sorted(depths)
        for fold in folds
    ]
    return DepthTuningResult(
        create_literal_df(df.sparkSession, trials, TRIAL_COLUMNS), model
    )


def _assign_machine_folds(readings: DataFrame, num_folds: int) -> DataFrame:
    """Assign each machine in ``readings`` to a ``fold``, round-robin in machine id order."""
    machines = materialize(readings.select("machine_id").distinct())
    numbered = apply_window_steps(machines, [], ["machine_id"], number=row_number())
    return materialize(
        numbered.select("machine_id", ((F.col("number") - 1) % num_folds).alias("fold"))
    )


def _compute_fold_stats(examples: DataFrame, num_folds: int) -> list[_FoldStats]:
    is_fault = F.col("label") == 1
    test_masks = [F.col("fold") == index for index in range(num_folds)]
    count_exprs = (
        F.array(*map(F.count_if, (~mask, ~mask & is_fault, mask, mask & is_fault)))
        for mask in test_masks
    )
    return [
        _FoldStats(index, *counts)
        for index, counts in enumerate(examples.agg(*count_exprs).first())
    ]


def _get_training_parallelism(examples: DataFrame) -> int:
    """Limit concurrent fits to the number that saturates the cores, since each caches its own copy of the data."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        _TASKS_PER_CORE * num_cores / max(examples.rdd.getNumPartitions(), num_cores)
    )


def _evaluate_fold(
    examples: DataFrame, depths: Sequence[int], fold: _FoldStats
) -> dict[int, float | None]:
    """Return the ROC AUC on ``fold`` by depth. A single forest, trained on the other folds, is reused for all depths."""
    if not fold.has_both_classes():
        return dict.fromkeys(depths)
    test_mask = F.col("fold") == fold.number
    forest = replace(DETECTOR, depth=max(depths)).grow(examples.filter(~test_mask))
    with cached(score_at_depths(forest, examples.filter(test_mask), depths)) as scored:
        return {
            depth: compute_area_under_roc(
                scored.withColumnRenamed(f"probability_{depth}", "probability")
            )
            for depth in depths
        }
