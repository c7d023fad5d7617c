"""Helpers for order-independent comparison of Spark and DuckDB results."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and the given DataFrames."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return pa.table(connection.sql(query))


def _sort_canonically(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_canonically(actual), _sort_canonically(expected)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-10,
                equal_nan=True,
            )
            equal &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            equal = np.array(
                [
                    left == right
                    for left, right in zip(
                        actual_col.to_pylist(), expected_col.to_pylist()
                    )
                ]
            )
        mismatches = np.flatnonzero(~equal)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows:\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\n{expected.take(mismatches[:2]).to_pylist()}"
        )
