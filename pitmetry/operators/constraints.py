"""Table constraints for batches of new rows: type casts, defaults, validation, unique keys and id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import parse_date
from pitmetry.functions.fleet import in_list
from pitmetry.operators.ranking import get_first_per_key
from pitmetry.operators.sequences import apply_window_steps, row_number
from pitmetry.schemas import Table
from pitmetry.session import materialize


def cast_to_column_type(value: Column, table: Table, column: str) -> Column:
    """Cast ``value`` to the column's type, returning null on overflow or for an invalid number or date."""
    sql_type = table.columns[column]
    return (
        parse_date(value.cast("string"))
        if sql_type == "date"
        else value.try_cast(sql_type)
    )


def is_invalid_for_column(value: Column, table: Table, column: str) -> Column:
    """Check whether ``value`` is non-null and can't be cast to the column's type."""
    return value.isNotNull() & cast_to_column_type(value, table, column).isNull()


def apply_defaults(df: DataFrame, table: Table) -> DataFrame:
    """Add the table columns missing from ``df`` with their default values. Explicit nulls are preserved."""
    missing_columns = [name for name in table.columns if name not in df.columns]
    return df.withColumns(
        {
            name: F.lit(table.defaults.get(name)).cast(table.columns[name])
            for name in missing_columns
        }
    )


def build_violation_conditions(
    table: Table, columns: Sequence[str]
) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) constraint on ``columns`` to the condition that detects a violation.

    The rules are ``required``, ``length`` and ``allowed``. Only ``required`` rejects nulls.
    """
    conditions = {}
    for name in table.required:
        conditions[name, "required"] = (
            F.coalesce(F.col(name).cast("string"), F.lit("")) == ""
        )
    for name, max_length in table.lengths.items():
        conditions[name, "length"] = F.length(name) > max_length
    for name, allowed_values in table.allowed.items():
        conditions[name, "allowed"] = F.col(name).isNotNull() & ~in_list(
            F.col(name), allowed_values
        )
    return {
        (name, rule): condition
        for (name, rule), condition in conditions.items()
        if name in columns
    }


def violates_constraints(
    table: Table, columns: Sequence[str], rule: str | None = None
) -> Column:
    """Check whether any of ``columns`` violates ``rule`` (default: any rule). The result is never null."""
    has_violation = F.lit(False)
    for (_, rule_name), condition in build_violation_conditions(table, columns).items():
        if rule in (None, rule_name):
            has_violation = has_violation | F.coalesce(condition, F.lit(False))
    return has_violation


def find_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return each row once per constraint it violates, adding ``column_name`` and ``rule``."""
    violations = (
        F.when(
            condition,
            F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for (name, rule), condition in build_violation_conditions(
            table, df.columns
        ).items()
    )
    return df.select("*", F.inline(F.array_compact(F.array(*violations))))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``holders``. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("holders"))
    )
    return counts.filter(F.col("holders") > 1)


def select_new_rows(
    existing_df: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Deduplicate ``candidates`` to the first row per key and drop keys already in ``existing_df``."""
    return get_first_per_key(candidates, list(keys), list(order_by)).join(
        existing_df.select(*keys), list(keys), "left_anti"
    )


def get_max_id(df: DataFrame, key: str) -> int:
    """Return the maximum id, or 0 if there is no positive id."""
    return max(df.agg(F.max(key)).first()[0] or 0, 0)


def assign_ids(
    new_df: DataFrame, existing_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_df`` in ``order_by`` order, starting after the maximum existing id."""
    numbered_df = apply_window_steps(
        materialize(new_df.drop(key)), [], order_by, **{key: row_number()}
    )
    return numbered_df.withColumn(key, F.col(key) + get_max_id(existing_df, key))


def filter_valid_candidates(candidates: DataFrame, table: Table) -> DataFrame:
    """Keep rows with a non-null unique key that pass ``length`` and ``allowed``. Empty strings count as present."""
    is_invalid = violates_constraints(
        table, candidates.columns, "length"
    ) | violates_constraints(table, candidates.columns, "allowed")
    return candidates.dropna(subset=list(table.unique)).filter(~is_invalid)


def build_missing_rows(
    existing_df: DataFrame, candidates: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Build the rows to insert for valid new candidates, with ids and defaults. Existing rows are never updated."""
    new_df = select_new_rows(
        existing_df, filter_valid_candidates(candidates, table), table.unique, order_by
    )
    return apply_defaults(assign_ids(new_df, existing_df, table.key, order_by), table)
