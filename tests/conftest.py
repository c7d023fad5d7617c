"""Shared Spark session and table fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pitmetry.operators.slicing import MIN_SLICE_ROWS
from pitmetry.session import FAST_STARTUP_SETTINGS, configure_session
from pitmetry.sources.database import SETTINGS_PREFIX, Database
from pitmetry.sources.store import Store
from pitmetry.sources.tables import ParquetFolder
from tests.awkward import generate_edge_case_tables
from tests.builders import write_table

pytest.register_assert_rewrite("tests.comparison", "tests.streams")


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark():
    """Yield a Spark session configured to expose bugs: its time zone is far from UTC and even tiny inputs are sliced.

    Failed tasks are retried once to mimic cluster behavior.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(map=FAST_STARTUP_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(MIN_SLICE_ROWS.name, "3")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield configure_session(session)
    session.stop()


@pytest.fixture
def settings(spark):
    """Yield a ``(name, value)`` function that overrides a Spark setting for the duration of one test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables, such as sf0.01",
            returncode=4,
        )
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / request.config.getoption("--sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def sample(spark, sample_dir) -> ParquetFolder:
    return ParquetFolder(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_rows():
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward_rows.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> ParquetFolder:
    return ParquetFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, awkward_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in awkward_rows:
        write_table(data_dir, table, [])
    return str(data_dir)


@pytest.fixture
def store(spark, awkward, tmp_path) -> Store:
    """Return a new store backed by the edge-case tables."""
    return Store(spark, tmp_path / "store", awkward)


@pytest.fixture
def inbox(spark, tmp_path) -> ParquetFolder:
    """Return the source directory where streaming tests write their input files."""
    return ParquetFolder(spark, tmp_path / "inbox")


@pytest.fixture
def database(spark, settings, tmp_path) -> Database:
    """Return an in-memory Derby database embedded in the Spark JVM."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    settings(f"{SETTINGS_PREFIX}url", f"jdbc:derby:memory:{tmp_path.name};create=true")
    settings(f"{SETTINGS_PREFIX}pushDownPredicate", "false")
    return Database.from_settings(spark)
