"""Scratch tables for an operator's intermediate results, written to shared storage to survive executor loss."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pitmetry.session import configure_session, new_scratch_path
from pitmetry.sources.files import FileSystem

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that materialises a DataFrame as a scratch table. The tables are deleted on exit.

    Within the context, Spark cleans up shuffle files after each step, so only one step's files use disk at a time.
    """
    scratch_dir = new_scratch_path(configure_session(spark), "steps")
    table_ids = itertools.count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield save
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)
        FileSystem(spark, scratch_dir).remove_folder(scratch_dir)
