"""Read-only Parquet tables, and the protocols for table sources and sinks."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from pitmetry.schemas import Table
from pitmetry.session import configure_session
from pitmetry.sources.files import FileSystem, literal_glob

# By default, a file stream ignores files over a week older than the newest one, which can skip copied files.
UNLIMITED_FILE_AGE = "36500d"


class TableSource(Protocol):
    """A source of tables, such as a directory, a store or a database."""

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


class TableSink(TableSource, Protocol):
    """A destination for output tables, such as a store or a database."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer prunes it from unions and joins."""
    columns = [
        f"CAST(NULL AS {sql_type}) AS `{name}`"
        for name, sql_type in table.columns.items()
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in table.columns.items()
        )
    )


class ParquetFolder:
    """A directory that stores each table as ``<name>.parquet``, either a single file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in this directory."""
        return self._files.exists(self._path(table))

    def read(self, table: Table, spread: bool = False) -> DataFrame:
        """Read the table with its declared schema, which avoids reading footers for schema inference.

        Args:
            spread: Repartition across all cores if the table is a single file with too few row groups
                to use them. Set this when expensive per-row processing follows.
        """
        df = self.spark.read.schema(table.ddl).parquet(literal_glob(self._path(table)))
        return self._spread(df, table) if spread else df

    def stream(
        self, table: Table, spread: bool = False, files_per_batch: int = 1000
    ) -> DataFrame:
        """Stream the table's existing files and any added later.

        File order doesn't imply row order, so ordered tables read all available files in one micro-batch.
        """
        pattern = literal_glob(self._path(table))
        if self._files.is_file(self._path(table)):
            # The file source accepts a directory or a glob pattern, but not a single file path.
            pattern = f"{literal_glob(self.folder)}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        df = (
            reader
            if table.ordered
            else reader.option("maxFilesPerTrigger", files_per_batch)
        ).parquet(pattern)
        return self._spread(df, table) if spread else df

    def _spread(self, df: DataFrame, table: Table) -> DataFrame:
        path = self._path(table)
        parallelism = self.spark.sparkContext.defaultParallelism
        if (
            self._files.is_file(path)
            and self._files.row_groups(path) <= parallelism / 2
        ):
            return df.repartition(parallelism, table.key)
        return df
