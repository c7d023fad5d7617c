"""Cluster shards on a Hilbert curve over several metadata columns, so a filter on any of them skips most files.

The layout is planned from the metadata alone, by splitting the curve into partitions of equal byte size. Each text is
then shuffled once, to the task that writes its partition. Spark's own sort balances tasks by row count instead, which
causes skew wherever long texts cluster on the curve.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.llm.common.ordering import row_index_in_partition, with_running_total
from pitmetry.llm.common.ragged import lengths_to_offsets
from pitmetry.llm.common.rows import row_key, unique_column_name
from pitmetry.llm.common.scratch import SaveFn, scratch_tables
from pitmetry.session import IntSetting, run_concurrently

PART_BYTES = IntSetting("spark.pitmetry.llm.partBytes", 128 * 2**20)

_MIN_PART_BYTES = 2**20
# The plan takes 32 bytes per partition and is sent to every task. Past this limit, partitions grow in size instead.
_MAX_PARTS = 2**20
# Per-row overhead added to the text size, so that large numbers of empty texts are also split across partitions.
_ROW_BYTES = 64


def write_shards(
    docs: DataFrame,
    folder: str,
    dimensions: Sequence[str],
    shards: int = 16,
    bits: int = 6,
) -> None:
    """Write all documents (doc_id, text, ...) as shards whose row counts differ by at most one.

    Each dimension, a column of any sortable type, is quantised into ``2 ** bits`` cells by exact rank, nulls first.
    Rows are sorted by Hilbert index and then by doc_id, so a very large cell is spread over several tasks and shards.
    The sorted rows are split into contiguous ranges of equal size.

    Rows are written to ``documents/shard=N`` with the columns ``curve``, ``shard`` and ``slot`` (consecutive from 0 in
    each shard), which overwrite columns of the same name. ``ranges`` stores the min and max of each dimension per
    shard. Nulls, texts of any length and duplicate rows are all written. With fewer rows than shards some shards stay
    empty, and empty input produces an empty table. ``docs`` is read twice and must return the same rows both times.
    """
    if shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "expected at least one shard, and 1 to 63 bits in all dimensions together"
        )
    spark = docs.sparkSession
    point = F.struct(*dimensions)
    with scratch_tables(spark) as save:
        row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
        metadata = save(
            docs.select(point.alias("point"), *row_key(), row_bytes.alias("bytes"))
        )
        indexer = _fit_hilbert_indexer(metadata.select("point"), bits, save)
        sort_keys = metadata.select(
            F.array(indexer(F.col("point")), "row_id", "row_hash").alias("place"),
            "bytes",
        )
        lower_bounds, row_offsets = _plan_partitions(sort_keys, save)

    rank_col = unique_column_name(docs, "rank")
    total = int(row_offsets[-1])
    ranked = _partition_and_rank(
        docs.withColumn("curve", indexer(point)), rank_col, lower_bounds, row_offsets
    )
    shard = F.expr(f"{rank_col} * {shards} div {max(total, 1)}L").cast("int")
    shard_offset = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    sharded = (
        ranked.withColumn("shard", shard)
        .withColumn("slot", F.col(rank_col) - shard_offset)
        .drop(rank_col)
    )
    # An empty partitioned table would have no file to infer the schema from.
    writer = sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
        ["shard"] if total else []
    )
    writer.parquet(f"{folder}/documents")
    ranges = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    read_shards(spark, folder).groupBy("shard").agg(*ranges).write.parquet(
        f"{folder}/ranges"
    )


def find_overlapping_shards(
    spark: SparkSession, folder: str, bounds: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the shards that may contain rows within ``bounds``, which maps dimensions to inclusive (min, max)."""
    overlaps = (
        (F.col(name)["high"] >= low) & (F.col(name)["low"] <= high)
        for name, (low, high) in bounds.items()
    )
    ranges = spark.read.parquet(f"{folder}/ranges").filter(
        reduce(and_, overlaps, F.lit(True))
    )
    return sorted(row.shard for row in ranges.select("shard").collect())


def read_shards(
    spark: SparkSession,
    folder: str,
    bounds: Mapping[str, tuple[Any, Any]] | None = None,
) -> DataFrame:
    """Read the output of :func:`write_shards`, optionally filtering to ``bounds`` and pruning shards outside them."""
    docs = spark.read.parquet(f"{folder}/documents")
    if not bounds:
        return docs
    predicates = (
        F.col(name).between(low, high) for name, (low, high) in bounds.items()
    )
    return docs.filter(
        reduce(
            and_,
            predicates,
            F.col("shard").isin(find_overlapping_shards(spark, folder, bounds)),
        )
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, using the method of Skilling (2004)."""
    axes = np.array(cells.T, np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert = (axis >> bit & 1) == 1
            swap_bits = np.where(invert, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_bits
            axes[0] ^= np.where(invert, low_mask, swap_bits)
    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _fit_hilbert_indexer(
    points: DataFrame, bits: int, save: SaveFn
) -> Callable[[Column], Column]:
    """Return a function that maps a struct like ``point`` to the Hilbert index of its cell."""
    names = points.schema["point"].dataType.names
    axes = (points.select(F.col("point")[name].alias("value")) for name in names)
    quantisers = run_concurrently(
        points.sparkSession,
        *(partial(_fit_quantile_bins, axis, 2**bits, save) for axis in axes),
    )

    @F.arrow_udf("long")
    def hilbert_udf(coordinates: pa.Array) -> pa.Array:
        return pa.array(hilbert_index(_to_matrix(coordinates, len(names)), bits))

    return lambda point: hilbert_udf(
        F.array(*(quantise(point[name]) for quantise, name in zip(quantisers, names)))
    )


def _fit_quantile_bins(
    values: DataFrame, cells: int, save: SaveFn
) -> Callable[[Column], Column]:
    """Return a function that maps a value to its quantile bin, using the mid-rank of all rows with that value."""
    counts = save(values.groupBy("value").count())
    ranked, total = with_running_total(counts, "upto", ["value"], F.col("count"), save)
    bin_expr = F.floor((F.col("upto") - F.col("count") / 2) * cells / max(total, 1))
    bins = sorted(ranked.dropna().groupBy(bin_expr).agg(F.min("value")).collect())
    lower_bounds = F.array(*(F.lit(value) for _, value in bins)).cast(
        f"array<{counts.dtypes[0][1]}>"
    )
    bin_ids = F.lit([0, *(bin_id for bin_id, _ in bins)])
    return lambda value: bin_ids[
        F.size(F.filter(lower_bounds, lambda bound: bound <= value))
    ]


def _plan_partitions(
    sort_keys: DataFrame, save: SaveFn
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows (place, bytes) into partitions of equal byte size and return their lower bounds and row offsets."""
    spark = sort_keys.sparkSession
    key_sizes = sort_keys.groupBy("place").agg(
        F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
    )
    cumulative, total_bytes = with_running_total(
        key_sizes, "upto", ["place"], F.col("bytes"), save
    )
    target_bytes = max(
        total_bytes // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1,
        _MIN_PART_BYTES,
    )
    partition_bytes = max(
        min(target_bytes, PART_BYTES.of(spark)), total_bytes // _MAX_PARTS + 1
    )
    partitions = cumulative.groupBy(
        F.expr(f"(upto - bytes) div {partition_bytes}L").alias("part")
    )
    partitions = (
        partitions.agg(F.min("place").alias("first"), F.sum("rows").alias("rows"))
        .toArrow()
        .sort_by("part")
    )
    return _encode_sort_keys(partitions["first"].combine_chunks()), lengths_to_offsets(
        partitions["rows"].to_numpy()
    )


def _partition_and_rank(
    docs: DataFrame, rank_col: str, bounds: np.ndarray, row_offsets: np.ndarray
) -> DataFrame:
    """Range-partition the documents by their lower ``bounds`` and add the 0-based global rank as ``rank_col``."""

    @F.arrow_udf("number int, rows_before long")
    def find_partition(sort_keys: pa.Array) -> pa.Array:
        part_ids = np.searchsorted(
            bounds[1:], _encode_sort_keys(sort_keys), side="right"
        )
        return pa.StructArray.from_arrays(
            [part_ids.astype(np.int32), row_offsets[part_ids]],
            ["number", "rows_before"],
        )

    key_col = unique_column_name(docs, "place")
    part_col = unique_column_name(docs, "part")
    keyed = docs.withColumn(key_col, F.array("curve", *row_key())).withColumn(
        part_col, find_partition(key_col)
    )
    ordered = keyed.repartitionById(
        max(len(bounds), 1), F.col(part_col)["number"]
    ).sortWithinPartitions("curve", key_col)
    return ordered.withColumn(
        rank_col, F.col(part_col)["rows_before"] + row_index_in_partition()
    ).drop(key_col, part_col)


def _encode_sort_keys(sort_keys: pa.Array) -> np.ndarray:
    """Encode sort keys (lists of the Hilbert index and the row key) as order-preserving byte strings."""
    unsigned = _to_matrix(sort_keys, 3).view(np.uint64) ^ np.uint64(2**63)
    return unsigned.astype(">u8").view("S24").ravel()


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), width)
