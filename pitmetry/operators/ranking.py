"""Ranking and top-N helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``rank_no`` to a small, lookup-sized DataFrame. The unpartitioned window sorts in a single task.

    For tables that grow with data volume, use :func:`pitmetry.operators.sequences.apply_window_steps`.
    """
    return df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def get_top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``count`` rows with ``rank_no``. Safe for inputs of any size."""
    return with_rank(df.orderBy(*order_by).limit(count), *order_by)


def get_top_n_per_key(
    df: DataFrame, key: str, count: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``count`` rows per key with ``rank_no``.

    Spark also applies the limit before the shuffle, so a skewed key shuffles at most ``count`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def get_first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Return the first row per key according to ``order_by``, using partial aggregation."""
    value_cols = [name for name in df.columns if name not in keys]
    first_rows = df.groupBy(*keys).agg(
        F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("_first")
    )
    return first_rows.select(
        *(
            name if name in keys else F.col("_first")[name].alias(name)
            for name in df.columns
        )
    )
