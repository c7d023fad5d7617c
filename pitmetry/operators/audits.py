"""Data quality audits: constraints on pending changes and referential integrity between tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import JSON_TIMESTAMP_OPTIONS
from pitmetry.operators.constraints import (
    find_constraint_violations,
    find_duplicate_keys,
)
from pitmetry.operators.registration import extract_sites
from pitmetry.operators.requests import (
    ADD_BRAND,
    ADD_MACHINE,
    ADD_MAINTENANCE,
    get_requests_for_route,
)
from pitmetry.schemas import (
    BATCHES,
    BRANDS,
    CONFIGS,
    MACHINES,
    MAINTENANCE_LOG,
    MAINTENANCE_PLAN,
    READINGS,
    REQUESTS,
    SITES,
    Table,
)
from pitmetry.session import create_literal_df, materialize


class ForeignKey(NamedTuple):
    """A column of ``child`` that references the primary key of ``parent``."""

    child: Table
    parent: Table

    def linking_rows(self, tables: Mapping[Table, DataFrame]) -> DataFrame:
        """Return the child rows to check. Among requests, only maintenance reports reference an existing machine."""
        if self == (REQUESTS, MACHINES):
            return tables[REQUESTS].filter(F.col("route") == ADD_MAINTENANCE)
        return tables[self.child]

    def mention(self) -> list[Column]:
        """Return the foreign key's identifiers (child_table, column_name) and a string ``key``, for either table."""
        return [
            F.lit(self.child.name).alias("child_table"),
            F.lit(self.parent.key).alias("column_name"),
            F.col(self.parent.key).cast("string").alias("key"),
        ]


FOREIGN_KEYS = tuple(
    ForeignKey(child, parent)
    for child in (
        READINGS,
        MAINTENANCE_LOG,
        MAINTENANCE_PLAN,
        MACHINES,
        CONFIGS,
        REQUESTS,
    )
    for parent in child.links.values()
)

_KEY_USAGE_COLUMNS = {
    "child_table": "string",
    "column_name": "string",
    "key": "string",
    "rows": "bigint",
    "exists": "boolean",
}


def audit_constraints(
    requests: DataFrame, batches: DataFrame, brands: DataFrame, machines: DataFrame
) -> DataFrame:
    """Return constraint violations in pending requests and batches, including every request with a duplicate key."""

    def find_unique_violations(
        route: str, existing_df: DataFrame, key: str
    ) -> DataFrame:
        candidates = get_requests_for_route(requests, route).filter(F.col(key) != "")
        duplicate_keys = materialize(
            find_duplicate_keys(
                candidates.select(key).union(existing_df.select(key)), [key]
            )
        )
        return candidates.join(duplicate_keys, key, "left_semi").withColumns(
            {"column_name": F.lit(key), "rule": F.lit("unique")}
        )

    def format_violations(violations: DataFrame, table: Table) -> DataFrame:
        record_id = F.col(table.key).alias("record_id")
        return violations.select(
            F.lit(table.name).alias("source"), record_id, "column_name", "rule"
        )

    request_violations = (
        find_constraint_violations(get_requests_for_route(requests, ADD_BRAND), BRANDS),
        find_constraint_violations(
            get_requests_for_route(requests, ADD_MACHINE), MACHINES
        ),
        find_constraint_violations(
            get_requests_for_route(requests, ADD_MAINTENANCE), MAINTENANCE_LOG
        ),
        find_unique_violations(ADD_BRAND, brands, "name"),
        find_unique_violations(ADD_MACHINE, machines, "machine_id"),
    )
    batch_violations = find_constraint_violations(
        extract_sites(batches).select("batch_id", "type"), SITES
    )
    return reduce(
        DataFrame.union,
        (format_violations(violations, REQUESTS) for violations in request_violations),
        format_violations(
            batch_violations.withColumn("column_name", F.lit("site_type")), BATCHES
        ),
    )


def count_key_usage(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the child ``rows`` for each foreign key value and flag whether it ``exists`` in the parent.

    A single aggregation over the union of child and parent keys avoids one join per foreign key.
    """

    def union_keys(fk: ForeignKey) -> DataFrame:
        child_keys = fk.linking_rows(tables).select(
            *fk.mention(), F.lit(False).alias("is_parent")
        )
        return child_keys.union(tables[fk.parent].select(*fk.mention(), F.lit(True)))

    return (
        reduce(DataFrame.union, map(union_keys, FOREIGN_KEYS))
        .groupBy("child_table", "column_name", "key")
        .agg(
            F.count_if(~F.col("is_parent")).alias("rows"),
            F.bool_or("is_parent").alias("exists"),
        )
    )


def _is_orphaned_key() -> Column:
    return F.col("key").isNotNull() & ~F.col("exists")


def audit_foreign_keys(key_usage: DataFrame) -> DataFrame:
    """Count null, matched and orphaned rows and unused parents per foreign key, from :func:`count_key_usage`."""

    def sum_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    # Placeholder rows keep a foreign key in the report even when both tables are empty.
    placeholder_rows = [
        (fk.child.name, fk.parent.key, None, 0, False) for fk in FOREIGN_KEYS
    ]
    return (
        key_usage.unionByName(
            create_literal_df(
                key_usage.sparkSession, placeholder_rows, _KEY_USAGE_COLUMNS
            )
        )
        .groupBy("child_table", "column_name")
        .agg(
            sum_rows_if(F.col("key").isNull()).alias("null_rows"),
            sum_rows_if(F.col("exists")).alias("matched_rows"),
            sum_rows_if(_is_orphaned_key()).alias("orphan_rows"),
            F.count_if(F.col("exists") & (F.col("rows") == 0)).alias("unused_parents"),
        )
    )


def find_orphaned_rows(
    tables: Mapping[Table, DataFrame], key_usage: DataFrame
) -> DataFrame:
    """Return each orphaned row once per violated foreign key, with the full record as JSON.

    Semi-joining against the small set of missing keys avoids a shuffle join of each table with its parent.
    """
    missing_keys = materialize(
        key_usage.filter(_is_orphaned_key()).select("child_table", "column_name", "key")
    )

    def find_orphans(fk: ForeignKey) -> DataFrame:
        orphans = (
            fk.linking_rows(tables)
            .select("*", *fk.mention())
            .join(missing_keys, missing_keys.columns, "left_semi")
        )
        record = F.to_json(F.struct(*fk.child.columns), JSON_TIMESTAMP_OPTIONS)
        return orphans.select(
            "child_table",
            "column_name",
            F.col("key").alias("missing_key"),
            record.alias("record"),
        )

    return reduce(DataFrame.union, map(find_orphans, FOREIGN_KEYS))
