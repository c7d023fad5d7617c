"""Time series stored as a standard date-partitioned table that any Parquet reader can use."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.functions.clock import as_utc, utc_date
from pitmetry.operators.filters import filter_readings_between
from pitmetry.schemas import Table
from pitmetry.session import configure_session
from pitmetry.sources.files import literal_glob

DATE_COLUMN = "reading_date"


class DatePartitionedArchive:
    """An archive of ``table`` under ``<root>/<table>_by_day``. Rows with a null timestamp get their own partition."""

    def __init__(self, spark: SparkSession, root: str, table: Table):
        self.spark = configure_session(spark)
        self.table = table
        self.path = f"{str(root).rstrip('/')}/{table.name}_by_day"

    def write(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df`` and leave the others unchanged.

        Files are sorted by timestamp descending, then by the table's foreign keys, so their min/max
        statistics allow data skipping on time filters. Range partitioning on the same sort keys spreads
        a skewed day across tasks.
        """
        sort_keys = (
            DATE_COLUMN,
            F.desc("timestamp"),
            *self.table.links,
            self.table.key,
        )
        (
            df.select(
                *self.table.columns, utc_date(F.col("timestamp")).alias(DATE_COLUMN)
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DATE_COLUMN)
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        """Read all rows, including the ``reading_date`` partition column."""
        return self.spark.read.schema(f"{self.table.ddl}, {DATE_COLUMN} date").parquet(
            literal_glob(self.path)
        )

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` to ``end`` inclusive, pruning partitions outside that range."""
        pruned_df = self.read().filter(
            F.col(DATE_COLUMN).between(as_utc(start).date(), as_utc(end).date())
        )
        return filter_readings_between(pruned_df, start, end)
