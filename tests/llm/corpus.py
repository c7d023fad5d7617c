"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = "result facts ROW_ID row_hash copy rank count data node value place part point odd.name".split()


def make_df(spark, rows, schema="doc_id long, text string", partitions=3):
    """Create a DataFrame from ``rows`` with the given number of partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_colliding_columns(df):
    """Add each column in ``COLLIDING_COLUMNS``, using the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS))


def colliding_columns_preserved(rows) -> bool:
    """Return whether the collected rows still contain the values added by :func:`with_colliding_columns`."""
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def words(seed, num_words, alphabet=string.ascii_lowercase) -> list[str]:
    """Generate random words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(seed, num_words, alphabet=string.ascii_lowercase) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, num_words, alphabet))


def read_sample_rows(data_dir, table) -> list[dict]:
    """Read a sample table without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_equals_sql(result_df, data_dir, query):
    """Assert that ``result_df`` has the same columns and rows as DuckDB's result for ``query``."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
