"""Read tables from a corpus folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitmetry.session import configure_session
from pitmetry.sources.files import FileSystem, literal_glob


def read_table(
    spark: SparkSession, folder: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read the file or folder ``<name>.parquet`` without enforcing a schema.

    Args:
        spread_by: column to repartition by before expensive per-row work. Applies only if the table is a single
            file with too few row groups to keep all cores busy.
    """
    path = f"{str(folder).rstrip('/')}/{name}.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    df = configure_session(spark).read.parquet(literal_glob(path))
    filesystem = FileSystem(spark, path)
    if (
        spread_by
        and filesystem.is_file(path)
        and filesystem.row_groups(path) <= parallelism / 2
    ):
        return df.repartition(parallelism, spread_by)
    return df
