"""Input and output helpers for the built-in queries."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from pitmetry.schemas import MESSAGES, READINGS, Table
from pitmetry.session import new_scratch_path
from pitmetry.sources.store import MissingTableError, Store
from pitmetry.sources.tables import ParquetFolder, TableSource
from pitmetry.streaming.following import StoredReadingsStream

# Query input: a path to a directory of Parquet tables, a store or a database.
TableSourceLike = str | PathLike | TableSource


def open_tables(spark: SparkSession, data: TableSourceLike) -> TableSource:
    """Resolve ``data`` to a table source, wrapping paths in a ``ParquetFolder``."""
    return ParquetFolder(spark, data) if isinstance(data, (str, PathLike)) else data


def read(spark: SparkSession, data: TableSourceLike, *tables: Table) -> list[DataFrame]:
    """Read the given tables as DataFrames, in order."""
    return list(map(open_tables(spark, data).read, tables))


def read_days(spark: SparkSession, data: TableSourceLike, days: range) -> DataFrame:
    """Load readings covering at least the given days. Partition pruning applies only to stores."""
    return (
        data.read(READINGS, days)
        if isinstance(data, Store)
        else open_tables(spark, data).read(READINGS)
    )


def read_repartitioned(
    spark: SparkSession, data: TableSourceLike, table: Table
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning Parquet input so even one file uses all cores."""
    source = open_tables(spark, data)
    return (
        source.read(table, spread=True)
        if isinstance(source, ParquetFolder)
        else source.read(table)
    )


def stream(
    spark: SparkSession, data: TableSourceLike, table: Table
) -> DataFrame | StoredReadingsStream:
    """Read a table as a stream. A store streams all its readings; other tables come from its base directory."""
    if isinstance(data, Store) and table is READINGS:
        return StoredReadingsStream(data)
    source = data.base if isinstance(data, Store) else open_tables(spark, data)
    if not isinstance(source, ParquetFolder):
        raise MissingTableError(
            f"only a folder of Parquet files can give {table.name} as a stream"
        )
    return source.stream(table, spread=table is MESSAGES)


def new_store(spark: SparkSession, data: TableSourceLike | None = None) -> Store:
    """Create an empty scratch store, using ``data`` as its base source if provided."""
    return Store(
        spark,
        new_scratch_path(spark, "store"),
        None if data is None else open_tables(spark, data),
    )
