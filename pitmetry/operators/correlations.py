"""Pearson correlations between all measures and the fault indicator, per machine type.

Correlations use pairwise-complete observations, which MLlib's correlation matrix doesn't support,
and 171 separate ``corr`` aggregates are too wide for whole-stage codegen. Instead, each task
reduces its partition to moments with a few matrix products, and Spark merges the partial results.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.labels import is_fault
from pitmetry.operators.joins import with_machine
from pitmetry.schemas import MEASURES

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARIABLES = tuple(sorted([*MEASURES, "fault"]))

_MOMENTS_SCHEMA = (
    "type_id bigint, variable_a string, variable_b string, pairs bigint, mean_a double, mean_b double, "
    "scatter_aa double, scatter_bb double, scatter_ab double, "
    "low_a double, high_a double, low_b double, high_b double"
)


class _Moments(NamedTuple):
    """Pairwise statistics: matrix entry (a, b) describes variable a over the rows where a and b are non-null."""

    pairs: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    joint_scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of_complete(cls, rows: np.ndarray) -> _Moments:
        """Compute moments for rows without missing values (the common case) using a single matrix product."""
        mean = rows.mean(axis=0)
        joint_scatter = (rows - mean).T @ (rows - mean)
        column_stats = (
            np.full(len(mean), len(rows)),
            mean,
            joint_scatter.diagonal(),
            rows.min(axis=0),
            rows.max(axis=0),
        )
        pairs, mean, scatter, low, high = (
            np.broadcast_to(stat[:, None], joint_scatter.shape) for stat in column_stats
        )
        return cls(pairs, mean, scatter, joint_scatter, low, high)

    @classmethod
    def of_incomplete(cls, rows: np.ndarray) -> _Moments:
        """Compute moments for rows with missing values, centring each variable pair on its own means."""
        pairwise_values = rows[:, :, None] + 0 * rows[:, None, :]
        valid_mask = ~np.isnan(pairwise_values)
        pairs = valid_mask.sum(axis=0)
        mean = pairwise_values.sum(axis=0, where=valid_mask) / np.maximum(pairs, 1)
        centred = np.where(valid_mask, pairwise_values - mean, 0.0)
        scatter = np.einsum("nab,nab->ab", centred, centred)
        joint_scatter = np.einsum("nab,nba->ab", centred, centred)
        return cls(
            pairs,
            mean,
            scatter,
            joint_scatter,
            np.fmin.reduce(pairwise_values),
            np.fmax.reduce(pairwise_values),
        )

    def merged(self, other: _Moments) -> _Moments:
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        pairs = self.pairs + other.pairs
        delta = other.mean - self.mean
        weight = other.pairs / np.maximum(pairs, 1)
        return _Moments(
            pairs,
            self.mean + delta * weight,
            self.scatter + other.scatter + delta * delta * self.pairs * weight,
            self.joint_scatter
            + other.joint_scatter
            + delta * delta.T * self.pairs * weight,
            np.fmin(self.low, other.low),
            np.fmax(self.high, other.high),
        )

    def as_batch(self, type_id: int) -> pa.RecordBatch:
        a, b = np.triu_indices(len(VARIABLES), k=1)
        names = np.array(VARIABLES)
        return pa.record_batch(
            {
                "type_id": np.full(len(a), type_id),
                "variable_a": names[a],
                "variable_b": names[b],
                "pairs": self.pairs[a, b],
                "mean_a": self.mean[a, b],
                "mean_b": self.mean[b, a],
                "scatter_aa": self.scatter[a, b],
                "scatter_bb": self.scatter[b, a],
                "scatter_ab": self.joint_scatter[a, b],
                "low_a": self.low[a, b],
                "high_a": self.high[a, b],
                "low_b": self.low[b, a],
                "high_b": self.high[b, a],
            }
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments: dict[int, _Moments] = {}
    for batch in batches:
        type_ids = batch["type_id"].to_numpy()
        values = np.column_stack(
            [batch[name].to_numpy(zero_copy_only=False) for name in VARIABLES]
        )
        has_missing = np.isnan(values).any(axis=1)
        for mask, compute_moments in (
            (~has_missing, _Moments.of_complete),
            (has_missing, _Moments.of_incomplete),
        ):
            for type_id in np.unique(type_ids[mask]):
                batch_moments = compute_moments(values[mask & (type_ids == type_id)])
                moments[type_id] = (
                    moments[type_id].merged(batch_moments)
                    if type_id in moments
                    else batch_moments
                )
    for type_id, type_moments in moments.items():
        yield type_moments.as_batch(type_id)


def compute_measure_correlations(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Compute the correlation per machine type and variable pair, or null if either variable is constant."""
    enriched_df = with_machine(
        readings, machines.filter(F.col("type_id").isNotNull()), "type_id"
    )
    observations = enriched_df.withColumn("fault", is_fault()).select(
        "type_id", *(F.col(name).cast("double") for name in VARIABLES)
    )
    group_keys = ("type_id", "variable_a", "variable_b")
    pair_window = Window.partitionBy(*group_keys)

    def compute_mean_delta(side: str) -> Column:
        mean = F.col(f"mean_{side}")
        return mean - F.try_divide(
            F.sum(mean * F.col("pairs")).over(pair_window),
            F.sum("pairs").over(pair_window),
        )

    def merge_scatter(left: str, right: str) -> Column:
        between_partition_scatter = (
            F.col("pairs") * F.col(f"drift_{left}") * F.col(f"drift_{right}")
        )
        return F.sum(F.col(f"scatter_{left}{right}") + between_partition_scatter)

    def has_variance(side: str) -> Column:
        has_pairs = F.col("pairs") > 0
        return F.min(F.when(has_pairs, F.col(f"low_{side}"))) < F.max(
            F.when(has_pairs, F.col(f"high_{side}"))
        )

    coefficient = F.try_divide(
        merge_scatter("a", "b"),
        F.sqrt(merge_scatter("a", "a") * merge_scatter("b", "b")),
    )
    return (
        observations.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)
        .withColumns(
            {"drift_a": compute_mean_delta("a"), "drift_b": compute_mean_delta("b")}
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("pairs").alias("pairs"),
            F.when(has_variance("a") & has_variance("b"), coefficient).alias(
                "correlation"
            ),
        )
    )
