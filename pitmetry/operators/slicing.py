"""Range-based salting for window functions: split skewed keys into order-preserving slices.

Random salting does not preserve row order, so the salt is a range instead. Quantiles of the sort key are
estimated from a small random sample, and keys that span several quantiles are split at those boundaries,
even between rows with the same timestamp. Other keys are not split. Sampling affects only how balanced
the slices are: results are the same for any boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pitmetry.functions.clock import JSON_TIMESTAMP_OPTIONS
from pitmetry.session import IntSetting

SLICE_COLUMN = "_slice"

# Minimum target number of rows per slice.
MIN_SLICE_ROWS = IntSetting("spark.pitmetry.minSliceRows", 5000)

MAX_SLICES = 2**15
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 16


class SliceResult(NamedTuple):
    """The input ``rows`` with ``SLICE_COLUMN`` added, and a predicate for skewed keys (None if there are none)."""

    rows: DataFrame
    is_busy: Column | None


class _SliceBoundary(NamedTuple):
    position_json: str
    key_hash: int


def slice_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    ties_apart: bool = False,
) -> SliceResult:
    """Assign slice ids that increase with ``order_by`` within each key. Scans the key and sort columns twice.

    Boundaries are literals in the query plan, so slice assignment is stable across branches and retries.

    Rows *tie* if they differ only in the last column of ``order_by``. With ``ties_apart``, a slice contains
    either complete groups of tied rows or part of a single group.
    """
    sort_key = F.struct(*keys, *order_by)
    key_hash = F.xxhash64(F.lit(0), *keys)
    quantiles = _estimate_boundaries(
        df.select(sort_key.alias("position"), key_hash.alias("key_hash"))
    )
    skewed_hashes = {
        key
        for key, count in Counter(boundary.key_hash for boundary in quantiles).items()
        if count > 1
    }
    if not skewed_hashes:
        return SliceResult(df.withColumn(SLICE_COLUMN, F.lit(0)), None)

    is_skewed = key_hash.isin(sorted(skewed_hashes))
    boundaries = [
        boundary.position_json
        for boundary in quantiles
        if boundary.key_hash in skewed_hashes
    ]
    sliced_df = _assign_slice_ids(
        df.withColumn("_position", F.when(is_skewed, sort_key)), boundaries
    )
    if ties_apart:
        sliced_df = _split_boundary_ties(sliced_df, boundaries, order_by[-1])
    return SliceResult(sliced_df.drop("_position"), is_skewed)


def _assign_slice_ids(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Set ``SLICE_COLUMN`` by binary search on ``_position``, one projection per level, all in generated code."""
    df = df.withColumn(SLICE_COLUMN, F.lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivot = F.get(
            _build_boundary_array(df, boundaries[2**level - 1 :: 2 ** (level + 1)]),
            F.col(SLICE_COLUMN),
        )
        df = df.withColumn(
            SLICE_COLUMN,
            2 * F.col(SLICE_COLUMN)
            + F.when(F.col("_position") > pivot, 1).otherwise(0),
        )
    return df


def _split_boundary_ties(
    df: DataFrame, boundaries: list[str], tiebreaker: str
) -> DataFrame:
    """Split each slice in three: rows tied with the lower bound, interior rows, and rows tied with the upper bound."""
    boundary_array = _build_boundary_array(df, boundaries)
    slice_id = F.col(SLICE_COLUMN)
    lower_bound, upper_bound, row_key = (
        sort_key.dropFields(tiebreaker)
        for sort_key in (
            F.get(boundary_array, slice_id - 1),
            F.get(boundary_array, slice_id),
            F.col("_position"),
        )
    )
    return df.withColumn(
        SLICE_COLUMN,
        3 * slice_id
        + F.when(row_key == lower_bound, 0)
        .when(row_key == upper_bound, 2)
        .otherwise(1),
    )


def _build_boundary_array(df: DataFrame, boundaries: list[str]) -> Column:
    """Parse the boundaries into a constant array whose element type matches ``_position``."""
    array_type = ArrayType(df.schema["_position"].dataType)
    return F.from_json(
        F.lit("[" + ",".join(boundaries) + "]"), array_type, JSON_TIMESTAMP_OPTIONS
    )


def _estimate_boundaries(sort_keys_df: DataFrame) -> list[_SliceBoundary]:
    """Estimate boundaries that split the input into a few evenly sized slices per shuffle partition."""
    spark = sort_keys_df.sparkSession
    row_count = sort_keys_df.count()
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_slices = min(
        row_count // MIN_SLICE_ROWS.of(spark),
        num_partitions * _SLICES_PER_PARTITION,
        MAX_SLICES,
    )
    if num_slices < 3:
        return []
    sample_size = num_slices * _SAMPLES_PER_SLICE
    samples = (
        sort_keys_df.sample(fraction=min(1.0, sample_size / row_count), seed=0)
        .orderBy("position")
        .limit(2 * sample_size)
        .select(F.to_json("position", JSON_TIMESTAMP_OPTIONS), "key_hash")
        .collect()
    )
    return (
        [
            _SliceBoundary(*samples[i * len(samples) // num_slices])
            for i in range(1, num_slices)
        ]
        if samples
        else []
    )
