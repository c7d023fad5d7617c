"""Utilities for attaching results to documents with null or duplicate ids and arbitrary column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import limit_batch_bytes

ROW_KEY = ["row_id", "row_hash"]

_NULL_ID_SENTINEL = 2**63 - 1


def row_key() -> list[Column]:
    """Return a non-null, two-column join key determined by id and text. It sorts by ``doc_id`` with nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)).alias("row_id"),
        F.xxhash64(doc_id, "text").alias("row_hash"),
    ]


def row_id_to_doc_id(row_id: Column) -> Column:
    """Recover the original, nullable ``doc_id`` from ``row_id``."""
    return F.nullif(row_id, F.lit(_NULL_ID_SENTINEL))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_temp_column(df: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """Add ``value`` as a uniquely named column. Return the DataFrame and the column name."""
    limit_batch_bytes(df.sparkSession)
    temp_col = unique_column_name(df, "result")
    return df.withColumn(temp_col, value), temp_col


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace ``struct_col`` with its fields as top-level columns, overwriting any columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the row key as uniquely named columns. Return the DataFrame and the column names."""
    key_cols = [unique_column_name(docs, name) for name in ROW_KEY]
    return docs.withColumns(dict(zip(key_cols, row_key()))), key_cols


def join_on_row_key(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left join ``results`` as a struct column, null where unmatched. Return the DataFrame and the column name.

    ``results`` must have at most one row per row key.
    """
    docs, key_cols = with_row_key(docs)
    struct_col = unique_column_name(docs, "facts")
    nested_results = results.select(
        *ROW_KEY, F.struct(*results.drop(*ROW_KEY).columns)
    ).toDF(*key_cols, struct_col)
    return docs.join(nested_results, key_cols, "left").drop(*key_cols), struct_col
