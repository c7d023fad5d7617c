"""Read and write relational database tables over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.schemas import Table
from pitmetry.sources.tables import empty_table, conform_to_schema

# Session config keys with this prefix are passed as Spark JDBC options: url, user, password and so on.
SETTINGS_PREFIX = "spark.pitmetry.jdbc."

_DEFAULT_OPTIONS = {"numPartitions": "8", "fetchsize": "10000", "batchsize": "10000"}

# SQLSTATE codes for "table not found" in PostgreSQL, Derby and the ODBC standard.
_TABLE_NOT_FOUND_SQL_STATES = {"42P01", "42X05", "42S02"}


class Database:
    """Reads and writes tables using at most ``numPartitions`` concurrent connections."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        if "url" not in options:
            raise ValueError(f"no database is named: set {SETTINGS_PREFIX}url")
        self.spark = spark
        self._options = {**_DEFAULT_OPTIONS, **options}

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create an instance from the session config, which keeps credentials out of the code."""
        jdbc_settings = (
            (key, value)
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        )
        return cls(
            spark,
            {key.removeprefix(SETTINGS_PREFIX): value for key, value in jdbc_settings},
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table exists. Other errors, such as a refused connection, are re-raised."""
        try:
            self._load(dbtable=table.name)
        except Py4JJavaError as error:
            if _get_sql_states(error) & _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def read(self, table: Table) -> DataFrame:
        """Read every row once, in parallel key ranges if the key is a bigint.

        A missing derived table is read as empty. As with Parquet tables, missing columns are filled with nulls.
        """
        if table.derived and not self.exists(table):
            return empty_table(self.spark, table)
        df = self._load(dbtable=table.name, **self._ranges(table))
        missing_columns = table.columns.keys() - {name.lower() for name in df.columns}
        return conform_to_schema(
            df.withColumns(dict.fromkeys(missing_columns, F.lit(None))), table
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Drop the table and recreate it from ``df``."""
        self._save(table, df, "overwrite")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed."""
        self._save(table, df, "append")

    def _ranges(self, table: Table) -> dict[str, object]:
        if table.columns.get(table.key) != "bigint":
            return {}
        bounds_query = f'SELECT MIN("{table.key}") AS "low", MAX("{table.key}") AS "high" FROM {table.name}'
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        return (
            {}
            if lower_bound is None
            else {
                "partitionColumn": table.key,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
            }
        )

    def _load(self, **options: object) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._options)
            .options(**options)
            .load()
        )

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        conform_to_schema(df, table).write.format("jdbc").options(
            **self._options, dbtable=table.name
        ).mode(mode).save()


def _get_sql_states(error: Py4JJavaError) -> set[str]:
    states, cause = set(), error.java_exception
    while cause is not None:
        if "getSQLState" in dir(cause):
            states.add(cause.getSQLState())
        cause = cause.getCause()
    return states
