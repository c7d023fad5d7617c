"""Global row positions and running totals, without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.ragged import lengths_to_offsets
from pitmetry.llm.common.rows import unique_column_name
from pitmetry.llm.common.scratch import SaveFn

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


def with_running_total(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    weight: Column,
    save: SaveFn,
) -> tuple[DataFrame, int]:
    """Return ``df`` with the inclusive running total of ``weight`` in ``output_col``, and the grand total.

    Rows are sorted once and materialised with per-partition cumulative sums. Only one value per partition is
    collected and broadcast to convert these into global running totals.
    """
    partition_col = unique_column_name(df, f"{output_col}_part")
    offset_col = unique_column_name(df, f"{output_col}_base")
    sorted_df = save(
        df.orderBy(*order_by).withColumns(
            {
                partition_col: F.spark_partition_id(),
                output_col: _partition_cumsum(weight),
            }
        )
    )
    totals = (
        sorted_df.groupBy(partition_col)
        .agg(F.max(output_col).alias(output_col))
        .toArrow()
        .sort_by(partition_col)
    )
    offsets = lengths_to_offsets(totals[output_col].to_numpy())
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({partition_col: totals[partition_col], offset_col: offsets[:-1]})
    )
    result_df = sorted_df.join(F.broadcast(offsets_df), partition_col).withColumn(
        output_col, F.col(output_col) + F.col(offset_col)
    )
    return result_df.drop(partition_col, offset_col), int(offsets[-1])


def _partition_cumsum(weight: Column) -> Column:
    @F.arrow_udf("long")
    def cumulative_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for weights in batches:
            sums = total + np.cumsum(weights.to_numpy())
            total = sums[-1]
            yield pa.array(sums)

    return cumulative_sum.asNondeterministic()(weight.cast("long"))
