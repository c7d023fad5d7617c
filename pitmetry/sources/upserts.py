"""Incremental upserts whose cost scales with the new rows rather than the stored history."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import HOUR, period_index
from pitmetry.schemas import Table
from pitmetry.session import cached
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.tables import conform_to_schema


def with_period(df: DataFrame, time_col: str, duration: timedelta = HOUR) -> DataFrame:
    """Add the period partition column by bucketing ``time_col`` into intervals of ``duration``."""
    return df.withColumn(PERIOD_COLUMN, period_index(F.col(time_col), duration))


def collect_periods(df: DataFrame) -> set[int]:
    """Collect the distinct periods in ``df``. The result size is bounded by the time range of the data."""
    return {period for (period,) in df.select(PERIOD_COLUMN).distinct().collect()}


def sort_by_period(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Rebalance and sort for writing, so each period has few files and skewed periods are split across tasks.

    Adaptive query execution sizes the tasks from shuffle statistics, so the input is read only once.
    """
    return df.hint("rebalance", PERIOD_COLUMN).sortWithinPartitions(
        PERIOD_COLUMN, *sort_cols
    )


def merge(
    store: Store,
    table: Table,
    updates: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    label: str,
) -> None:
    """Upsert ``updates`` by overwriting the affected period partitions with ``combine(existing, updates)``.

    A table not partitioned by period is rewritten in full. Does nothing if ``label`` is already committed.
    """
    if store.has_write(table.name, label):
        return
    if not store.exists(table):
        store.replace(table, updates, label)
    elif PERIOD_COLUMN not in table.columns:
        store.replace(
            table, combine(store.read(table), conform_to_schema(updates, table)), label
        )
    else:
        with cached(conform_to_schema(updates, table)) as updates:
            periods = collect_periods(updates)
            store.replace(
                table, combine(store.read(table, periods), updates), label, periods
            )


@dataclass(frozen=True)
class AggregateTable:
    """A table aggregated by ``keys``. Non-key columns are summed unless ``aggregates`` specifies another function."""

    table: Table
    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)

    def add_up(self, partials: DataFrame) -> DataFrame:
        """Combine partial aggregates into one row per key."""
        value_cols = (name for name in self.table.columns if name not in self.keys)
        totals = partials.groupBy(*self.keys).agg(
            *(self.aggregates.get(name, F.sum)(name).alias(name) for name in value_cols)
        )
        return totals.select(*self.table.columns)

    def merge(self, store: Store, updates: DataFrame, label: str) -> None:
        """Merge partial aggregates into the stored totals. Use for tables or partitions that are cheap to rewrite."""
        merge(
            store,
            self.table,
            updates,
            lambda existing, incoming: self.add_up(existing.union(incoming)),
            label,
        )

    def read(self, store: Store) -> DataFrame:
        """Read the appended partial aggregates and combine them into totals."""
        return self.add_up(store.read(self.table))
