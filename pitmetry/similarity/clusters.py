"""K-means clustering of fault signatures on their unit vectors."""

from __future__ import annotations

from functools import partial, reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.ml.layout import SEED, repartition_deterministically
from pitmetry.operators.filters import filter_anomalous_readings
from pitmetry.operators.ranking import with_rank
from pitmetry.session import cached, materialize, run_concurrently
from pitmetry.similarity.vectors import (
    DIMENSIONS,
    is_nonzero_vector,
    signature_vector,
    unit_components,
)

_UNIT_VECTOR_COLUMNS = [f"unit_{axis}" for axis in range(DIMENSIONS)]
_SUM_SCALE = 10**6


class Clusters(NamedTuple):
    """Clustering result: ``members`` (id, alert_label, cluster_no, distance) and ``centres`` (cluster_no, size, centre)."""

    members: DataFrame
    centres: DataFrame


def cluster_faults(
    readings: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> Clusters:
    """Group the faults with a non-zero vector into ``num_clusters`` clusters.

    If there are fewer distinct unit vectors than that, each gets its own cluster. Clusters are numbered
    in order of their lowest fault id. ``distance`` is the Euclidean distance from a fault's unit vector
    to its cluster centroid. The result is deterministic for a given set of faults.
    """
    points = materialize(_get_fault_unit_vectors(readings))
    if points.isEmpty():
        assignments = points.withColumn("family", F.lit(0))
    else:
        model = _fit_best_model(points, num_clusters, num_runs).setPredictionCol(
            "family"
        )
        assignments = model.transform(
            points.withColumn("features", _build_feature_vector())
        )

    # Sum as fixed-point integers so the result doesn't depend on summation order.
    means = (
        F.sum(F.rint(F.col(name) * _SUM_SCALE).cast("long")) / F.count("*") / _SUM_SCALE
        for name in _UNIT_VECTOR_COLUMNS
    )
    cluster_stats = assignments.groupBy("family").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("size"),
        F.array(*means).alias("centre"),
    )
    centroids = materialize(
        with_rank(cluster_stats, "first_id").withColumn(
            "cluster_no", F.col("rank_no") - 1
        )
    )

    offsets = [
        F.col(name) - F.col("centre")[axis]
        for axis, name in enumerate(_UNIT_VECTOR_COLUMNS)
    ]
    distance = F.sqrt(reduce(add, (offset * offset for offset in offsets)))
    # The broadcast side has at most ``num_clusters`` rows.
    members = assignments.join(F.broadcast(centroids), "family", "left")
    return Clusters(
        members.select("id", "alert_label", "cluster_no", distance.alias("distance")),
        centroids.select("cluster_no", "size", "centre"),
    )


def _get_fault_unit_vectors(readings: DataFrame) -> DataFrame:
    """Return the faults with their unit vectors, rounded so that parallel vectors are exactly equal."""
    faults = filter_anomalous_readings(readings).select(
        "id", "alert_label", signature_vector()
    )
    components = (
        F.rint(component * 1e12) / 1e12
        for component in unit_components(F.col("vector"))
    )
    return (
        faults.filter(is_nonzero_vector(F.col("vector")))
        .withColumns(dict(zip(_UNIT_VECTOR_COLUMNS, components)))
        .drop("vector")
    )


def _build_feature_vector() -> Column:
    return array_to_vector(F.array(*_UNIT_VECTOR_COLUMNS))


def _fit_best_model(points: DataFrame, num_clusters: int, num_runs: int) -> KMeansModel:
    """Fit k-means with several seeds and pick the model with the most non-empty clusters, then the lowest cost.

    Duplicate unit vectors are collapsed into one weighted point, so they add no work and can't dominate
    initialization.
    """
    weighted = repartition_deterministically(
        points.groupBy(*_UNIT_VECTOR_COLUMNS).count(), *_UNIT_VECTOR_COLUMNS
    ).select(_build_feature_vector().alias("features"), "count")

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        # With only a few distinct points, the default initialization can miss some and the default solver fails.
        kmeans = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            solver="row",
            maxIter=100,
            weightCol="count",
            seed=seed,
        )
        model = kmeans.fit(weighted)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return -num_nonempty, model.summary.trainingCost, model

    with cached(weighted):
        results = run_concurrently(
            points.sparkSession,
            *(partial(fit_with_seed, SEED + run) for run in range(num_runs)),
        )
    return min(results, key=lambda result: result[:2])[2]
