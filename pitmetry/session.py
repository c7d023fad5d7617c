"""Spark session configuration, shared scratch space, and caching and materialization helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.sources.files import FileSystem

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_REQUIRED_SETTINGS = {
    # The legacy INT96 type has no statistics, which prevents row group skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate keys in a nested value should not cause a message to be rejected as invalid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by high-volume machines, even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Reduce overhead for the many small jobs that streams run. These only take effect at session startup.
FAST_STARTUP_SETTINGS = {
    # Capturing the Python call site of a column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can exceed the default cache size of 100 generated classes, forcing recompilation every batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation enabled, each stream start gets its own class loader and cannot reuse the cached classes.
    "spark.sql.artifact.isolation.enabled": "false",
}

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


class IntSetting(NamedTuple):
    """An integer tuning parameter that can be overridden in the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.name, str(self.default)))


def build_session(app_name: str = "pitmetry") -> SparkSession:
    """Get or create a session for the CLI. Master and resources come from ``spark-submit``."""
    return configure_session(
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(map=FAST_STARTUP_SETTINGS)
        .getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's required runtime settings to an existing session."""
    for name, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible to all executors.

    If none is configured, local sessions use a temporary directory and other sessions raise ``RuntimeError``.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is not None:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitmetry-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/pitmetry/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so the result survives executor loss.

    Unlike a checkpoint, Parquet gives downstream steps column pruning and accurate sizes for join planning.
    """
    path = new_scratch_path(df.sparkSession, "intermediate")
    configure_session(df.sparkSession)
    df.write.parquet(path)
    tracked_paths = _intermediate_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Track the data that :func:`materialize` writes inside the block and delete it on exit.

    Use this around a job or micro-batch whose results are stored or printed before the block ends.
    """
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            FileSystem(spark, path).remove_folder(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the context exits. Lineage is preserved, so lost partitions can be recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame from literal expressions, so reading it does not start a Python worker."""
    structs = (
        F.struct(
            *(
                F.lit(value).cast(sql_type).alias(name)
                for value, (name, sql_type) in zip(row, columns.items())
            )
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], T], at_once: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
