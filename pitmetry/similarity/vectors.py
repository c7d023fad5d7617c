"""Signature vectors: five measures of a reading, scaled so that no single feature dominates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.numbers import to_double

# Maps each measure to (offset, scale), applied as (value - offset) / scale.
Scaling = Mapping[str, tuple[float, float]]

# The measures of a signature in vector order, each divided by a typical full-scale value.
FULL_SCALE: Scaling = {
    "vibration_rms_mm_s": (0.0, 10.0),
    "amperage": (0.0, 300.0),
    "oil_temp_c": (0.0, 150.0),
    "cycle_speed_s": (0.0, 50.0),
    "fuel_consumption_lh": (0.0, 100.0),
}

DIMENSIONS = len(FULL_SCALE)

# Minimum cosine similarity for a reading to match a historical fault.
SIMILARITY_THRESHOLD = 0.98


def signature_vector(scaling: Scaling = FULL_SCALE) -> Column:
    """Build a reading's ``vector`` column. Null measures are treated as 0, and a scale of 0 yields 0."""

    def scale_measure(measure: str) -> Column:
        offset, scale = scaling[measure]
        return (to_double(F.col(measure)) - offset) / scale if scale else F.lit(0.0)

    return F.array(*map(scale_measure, FULL_SCALE)).alias("vector")


def compute_fleet_scaling(readings: DataFrame) -> Scaling:
    """Compute the mean and sample standard deviation of each signature measure, treating nulls as 0."""

    def compute_stats(measure: str) -> Column:
        value = to_double(F.col(measure))
        stddev = F.when(F.min(value) < F.max(value), F.stddev_samp(value))
        return F.array(to_double(F.avg(value)), to_double(stddev))

    return dict(
        zip(
            FULL_SCALE,
            map(tuple, readings.agg(*map(compute_stats, FULL_SCALE)).first()),
        )
    )


def _squared_norm(vector: Column) -> Column:
    return reduce(add, (vector[axis] * vector[axis] for axis in range(DIMENSIONS)))


def is_nonzero_vector(vector: Column) -> Column:
    """Return whether the vector has a non-zero norm."""
    return _squared_norm(vector) > 0


def unit_components(vector: Column) -> list[Column]:
    """Return the components of the L2-normalized vector, or nulls for a zero vector."""
    return [
        F.try_divide(vector[axis], F.sqrt(_squared_norm(vector)))
        for axis in range(DIMENSIONS)
    ]
