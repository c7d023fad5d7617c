"""Skew-aware window functions for histories that are too large for one task.

A window partitioned by machine sends all of a machine's rows to a single task. These windows are
partitioned by key and slice (see :mod:`pitmetry.operators.slicing`), and share state across slices through a
carryover table with one row per slice of a skewed key. Without skewed keys, a regular window is used.

The input is scanned several times and shuffled once. Pass a plain scan, or materialize it first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitmetry.functions.clock import to_micros, micros_between
from pitmetry.operators.slicing import SLICE_COLUMN, slice_skewed_keys


@dataclass(frozen=True)
class WindowStep:
    """A window function split into slice-local and cross-slice computations.

    Attributes:
        within: evaluates the function over a window of one slice's rows.
        summary: aggregates one slice's rows, given their sort key.
        between: computes a slice's carryover from a window over its key's slice summaries.
        combine: merges the slice-local value and the carryover into the final result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    between: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_total(value: Column) -> WindowStep:
    """Compute the sum of ``value`` up to and including the current row, treating nulls as zero."""
    return WindowStep(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        between=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carryover: F.coalesce(local, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def running_min(value: Column) -> WindowStep:
    """Compute the minimum non-null ``value`` up to and including the current row."""
    return WindowStep(
        within=lambda window: F.min(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.min(value),
        between=lambda summary, window: F.min(summary).over(_preceding_frame(window)),
        combine=F.least,
    )


def row_number() -> WindowStep:
    """Number rows sequentially, starting at 1."""
    return running_total(F.lit(1))


def lag(value: Column) -> WindowStep:
    """Get ``value`` from the previous row, or null for the first row."""
    return _build_offset_step(value, F.lag, F.max_by)


def lead(value: Column) -> WindowStep:
    """Get ``value`` from the next row, or null for the last row."""
    return _build_offset_step(value, F.lead, F.min_by)


def _build_offset_step(
    value: Column, offset_fn: Callable[..., Column], boundary_agg: Callable[..., Column]
) -> WindowStep:
    # Wrap in a struct to distinguish a null value from having no adjacent row in this slice.
    wrapped_value = F.struct(value.alias("value"))
    return WindowStep(
        within=lambda window: offset_fn(wrapped_value).over(window),
        summary=lambda sort_key: boundary_agg(wrapped_value, sort_key),
        between=lambda summary, window: offset_fn(summary).over(window),
        combine=lambda local, carryover: F.coalesce(local, carryover)["value"],
    )


def forward_fill(value: Column) -> WindowStep:
    """Get the latest non-null ``value`` up to and including the current row."""
    return WindowStep(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        between=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def apply_window_steps(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **steps: WindowStep
) -> DataFrame:
    """Add a column for each step, partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``order_by`` must be unique within each key. Null keys form their own group. If ``keys``
    is empty, the whole table is treated as one group.
    """
    sliced_df, is_skewed = slice_skewed_keys(df, keys, order_by)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
    result = sliced_df.withColumns(
        {f"_own_{name}": step.within(slice_window) for name, step in steps.items()}
    )
    carryover = dict.fromkeys(steps, F.lit(None))
    if is_skewed is not None:
        result = _join_slice_carryover(
            result,
            _compute_slice_carryover(
                sliced_df.filter(is_skewed), keys, order_by, steps
            ),
            keys,
        )
        carryover = {name: F.col(f"_handed_{name}") for name in steps}
    step_columns = (
        step.combine(F.col(f"_own_{name}"), carryover[name]).alias(name)
        for name, step in steps.items()
    )
    return result.select(*df.columns, *step_columns)


def compute_cumulative_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Replace each value column with its cumulative sum per ``keys``, including rows tied on ``time_column``.

    Nulls count as zero. ``tiebreaker`` does not affect the sums; it spreads a skewed timestamp across tasks.
    """
    sliced_df, is_skewed = slice_skewed_keys(
        df, keys, [time_column, tiebreaker], ties_apart=True
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_column)
    key_window = Window.partitionBy(*keys).orderBy(time_column)
    result = sliced_df.withColumns(
        {name: F.zeroifnull(F.sum(name).over(slice_window)) for name in value_columns}
    )
    if is_skewed is not None:
        sums = (F.zeroifnull(F.sum(name)).alias(name) for name in value_columns)
        summaries = (
            sliced_df.filter(is_skewed)
            .groupBy(SLICE_COLUMN, *keys)
            .agg(F.min(time_column).alias(time_column), *sums)
        )
        # Slices with the same timestamp are peers in this window, so each one's carryover includes the others.
        carryover = (
            (F.sum(name).over(key_window) - F.col(name)).alias(f"_handed_{name}")
            for name in value_columns
        )
        result = _join_slice_carryover(
            result, summaries.select(SLICE_COLUMN, *keys, *carryover), keys
        )
        result = result.withColumns(
            {
                name: F.col(name) + F.zeroifnull(f"_handed_{name}")
                for name in value_columns
            }
        )
    return result.select(*df.columns)


def _join_slice_carryover(
    df: DataFrame, carryover_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast join the carryover table, whose size is bounded by ``MAX_SLICES`` regardless of input size."""
    key_aliases = {name: f"_to_{name}" for name in (SLICE_COLUMN, *keys)}
    join_condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        F.broadcast(carryover_df.withColumnsRenamed(key_aliases)),
        join_condition,
        "left",
    )


def _compute_slice_carryover(
    skewed_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    steps: Mapping[str, WindowStep],
) -> DataFrame:
    """Compute the carryover for each slice of a skewed key. The result has fewer than ``2 * MAX_SLICES`` rows."""
    sort_key = F.struct(*order_by)
    summaries = skewed_df.groupBy(SLICE_COLUMN, *keys).agg(
        *(step.summary(sort_key).alias(f"_all_{name}") for name, step in steps.items())
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carryover = (
        step.between(F.col(f"_all_{name}"), key_window).alias(f"_handed_{name}")
        for name, step in steps.items()
    )
    return summaries.select(SLICE_COLUMN, *keys, *carryover)


def aggregate_runs(
    readings: DataFrame,
    value: Column,
    max_gap: timedelta | None = None,
    aggregations: Mapping[str, tuple[Callable[[str], Column], Column]] | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Merge each machine's consecutive readings with the same ``value`` into one row per run (gaps and islands).

    Readings are ordered by timestamp, then id. A gap longer than ``max_gap`` also ends a run.

    Args:
        aggregations: additional output columns, as (aggregate function, input expression) pairs.
            Each function must be able to merge its own partial results (sum, min or max).
        keep: an output filter, applied early to runs that cannot cross a slice boundary.

    Returns:
        machine_id, value, first_id, started_at, ended_at, readings and the ``aggregations`` columns.
    """
    aggregations = {
        "started_at": (F.min, F.col("timestamp")),
        "ended_at": (F.max, F.col("timestamp")),
        "readings": (F.sum, F.lit(1)),
        **(aggregations or {}),
    }
    keep = F.lit(True) if keep is None else keep
    window = Window.partitionBy("machine_id", SLICE_COLUMN).orderBy(
        "started_at", "first_id"
    )

    def merge_adjacent_runs(partial_runs: DataFrame, can_merge: Column) -> DataFrame:
        gap_micros = micros_between(F.lag("ended_at").over(window), F.col("started_at"))
        within_max_gap = (
            gap_micros.isNotNull()
            if max_gap is None
            else gap_micros <= to_micros(max_gap)
        )
        continues_run = (
            can_merge
            & within_max_gap
            & F.lag("value").over(window).eqNullSafe(F.col("value"))
        )
        return (
            partial_runs.withColumn("_opens", F.when(continues_run, 0).otherwise(1))
            .withColumn("_run", F.sum("_opens").over(_cumulative_frame(window)))
            .groupBy("machine_id", SLICE_COLUMN, "_run", "value")
            .agg(
                F.min(F.when(F.col("_opens") == 1, F.col("first_id"))).alias(
                    "first_id"
                ),
                F.max("_head").alias("_head"),
                F.max("_tail").alias("_tail"),
                *(
                    agg_fn(name).alias(name)
                    for name, (agg_fn, _) in aggregations.items()
                ),
            )
        )

    sliced_df, is_skewed = slice_skewed_keys(
        readings, ["machine_id"], ["timestamp", "id"]
    )
    single_reading_runs = sliced_df.select(
        "machine_id",
        SLICE_COLUMN,
        value.alias("value"),
        F.col("id").alias("first_id"),
        *(expression.alias(name) for name, (_, expression) in aggregations.items()),
    ).withColumns(
        {
            "_head": F.lag("first_id").over(window).isNull(),
            "_tail": F.lead("first_id").over(window).isNull(),
        }
    )

    runs = merge_adjacent_runs(single_reading_runs, F.lit(True))
    if is_skewed is not None:
        # Only a slice's first and last runs can cross a boundary. Move them to a shared slice to merge them.
        is_boundary_run = is_skewed & (F.col("_head") | F.col("_tail"))
        partial_runs = runs.filter(is_boundary_run | keep).withColumn(
            SLICE_COLUMN, F.when(is_boundary_run, -1).otherwise(F.col(SLICE_COLUMN))
        )
        runs = merge_adjacent_runs(partial_runs, F.col("_head"))
    return runs.filter(keep).select("machine_id", "value", "first_id", *aggregations)
