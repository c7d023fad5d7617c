"""Batch validation of write requests, with the same results as sequential processing.

Each ``evaluate_*`` function returns one row per request with its cleaned values and an ``outcome``:
``added``, ``applied``, or the first rejection reason.

A parent table may have a ``created_by`` column holding the sort key of the request that created
each row. Such a row is visible only to later requests.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.operators.constraints import (
    violates_constraints,
    cast_to_column_type,
    get_max_id,
    is_invalid_for_column,
)
from pitmetry.operators.sequences import (
    lead,
    apply_window_steps,
    row_number,
    running_total,
)
from pitmetry.schemas import (
    ACTIVE,
    ADJUSTABLE_LIMITS,
    BRANDS,
    CONFIGS,
    MACHINES,
    MAINTENANCE_LOG,
    Table,
)
from pitmetry.session import materialize

ADD_BRAND = "add_brand"
ADD_MACHINE = "add_machine"
UPDATE_CONFIG = "update_config"
ADD_MAINTENANCE = "add_maintenance"

ADDED = "added"
APPLIED = "applied"

REQUEST_ORDER = ("received_at", "request_id")

# Request columns used by each route.
ROUTE_COLUMNS = {
    ADD_BRAND: ("name", "country", "support_contact"),
    ADD_MACHINE: (
        "machine_id",
        "type_id",
        "brand_id",
        "localisation_id",
        "niveau_elevation_machine",
        "date_achat",
    ),
    UPDATE_CONFIG: ("config_id", "limits"),
    ADD_MAINTENANCE: (
        "machine_id",
        "date_intervention",
        "technicien",
        "cout",
        "observations",
    ),
}


def request_sort_key() -> Column:
    """Return a struct that sorts requests in processing order."""
    return F.struct(*REQUEST_ORDER)


def is_accepted() -> Column:
    """Return a predicate that matches accepted requests."""
    return F.col("outcome").isin(ADDED, APPLIED)


def get_requests_for_route(requests: DataFrame, route: str) -> DataFrame:
    """Return the distinct requests for a route, as the log may contain duplicates."""
    return (
        requests.filter(F.col("route") == route)
        .select(*REQUEST_ORDER, *ROUTE_COLUMNS[route])
        .distinct()
    )


def _with_foreign_key_checks(
    requests: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a ``broken_<column>`` violation flag for each foreign key of the table."""
    for column, parent in table.links.items():
        parent_df = parents[parent]
        created_by = (
            F.col("created_by") if "created_by" in parent_df.columns else F.lit(None)
        )
        parent_keys = parent_df.select(
            column, created_by.alias("_created_by"), F.lit(True).alias("_exists")
        )
        is_visible = F.col("_exists").isNotNull() & F.coalesce(
            F.col("_created_by") < request_sort_key(), F.lit(True)
        )
        requests = (
            requests.join(parent_keys, column, "left")
            .withColumn(f"broken_{column}", F.col(column).isNotNull() & ~is_visible)
            .drop("_created_by", "_exists")
        )
    return requests


def _resolve_key_conflicts(
    requests: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Derive ``outcome`` from ``flaw``, accepting only the first valid request for each new key."""
    accepted_requests = (
        requests.filter(F.col("flaw").isNull())
        .groupBy(key)
        .agg(F.min(request_sort_key())["request_id"].alias("request_id"))
        .join(existing_df.select(key), key, "left_anti")
        .select("request_id", F.lit(ADDED).alias("_won"))
    )
    outcome = F.coalesce("flaw", "_won", F.lit("duplicate"))
    return (
        requests.join(accepted_requests, "request_id", "left")
        .withColumn("outcome", outcome)
        .drop("flaw", "_won")
    )


def _with_new_ids(decisions: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Assign consecutive ids to accepted requests in order, starting after the highest existing id."""
    accepted_count = running_total(is_accepted().cast("int"))
    numbered_df = apply_window_steps(
        materialize(decisions), [], REQUEST_ORDER, **{key: accepted_count}
    )
    return numbered_df.withColumn(
        key, F.when(is_accepted(), F.col(key) + get_max_id(existing_df, key))
    )


def evaluate_brand_requests(requests: DataFrame, brands: DataFrame) -> DataFrame:
    """Validate requests for new brands and assign a ``brand_id`` to the accepted ones."""
    columns = ROUTE_COLUMNS[ADD_BRAND]
    rejection_reason = F.when(
        violates_constraints(BRANDS, columns, "required"), "missing_name"
    ).when(violates_constraints(BRANDS, columns, "length"), "too_long")
    validated_df = get_requests_for_route(requests, ADD_BRAND).withColumn(
        "flaw", rejection_reason
    )
    return _with_new_ids(
        _resolve_key_conflicts(validated_df, brands, "name"), brands, BRANDS.key
    )


def evaluate_machine_requests(
    requests: DataFrame, machines: DataFrame, lookups: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate requests for new machines against the existing machines, types, brands and sites."""
    columns = ROUTE_COLUMNS[ADD_MACHINE]
    rejection_reason = (
        F.when(violates_constraints(MACHINES, ["machine_id"], "required"), "missing_id")
        .when(violates_constraints(MACHINES, ["type_id"], "required"), "missing_type")
        .when(violates_constraints(MACHINES, columns, "length"), "too_long")
        .when(
            is_invalid_for_column(F.col("date_achat"), MACHINES, "date_achat"),
            "bad_date",
        )
        .when(F.col("broken_type_id"), "unknown_type")
        .when(F.col("broken_brand_id"), "unknown_brand")
        .when(F.col("broken_localisation_id"), "unknown_site")
    )
    validated_df = _with_foreign_key_checks(
        get_requests_for_route(requests, ADD_MACHINE), MACHINES, lookups
    ).select(*REQUEST_ORDER, *columns, rejection_reason.alias("flaw"))
    decisions = _resolve_key_conflicts(validated_df, machines, MACHINES.key)
    return decisions.withColumn(
        "date_achat", cast_to_column_type(F.col("date_achat"), MACHINES, "date_achat")
    )


def evaluate_config_updates(requests: DataFrame, configs: DataFrame) -> DataFrame:
    """Validate limit updates, returning the rounded limits as columns under their short names."""
    requested_limits = {
        name: (F.col("limits")[name], CONFIGS, column)
        for name, column in ADJUSTABLE_LIMITS.items()
    }
    outcome = (
        F.when(
            reduce(
                or_,
                (
                    is_invalid_for_column(*limit_args)
                    for limit_args in requested_limits.values()
                ),
            ),
            "overflow",
        )
        .when(F.col("_exists").isNull(), "unknown_config")
        .otherwise(APPLIED)
    )
    existing_ids = configs.select("config_id", F.lit(True).alias("_exists"))
    return (
        get_requests_for_route(requests, UPDATE_CONFIG)
        .join(existing_ids, "config_id", "left")
        .select(
            *REQUEST_ORDER,
            "config_id",
            *(
                cast_to_column_type(*limit_args).alias(name)
                for name, limit_args in requested_limits.items()
            ),
            outcome.alias("outcome"),
        )
    )


def validate_maintenance_requests(
    requests: DataFrame, machines: DataFrame
) -> DataFrame:
    """Validate maintenance reports. A null ``machine_id`` is allowed."""
    date_args = (F.col("date_intervention"), MAINTENANCE_LOG, "date_intervention")
    cost_args = (F.col("cout"), MAINTENANCE_LOG, "cout_pieces")
    columns = ROUTE_COLUMNS[ADD_MAINTENANCE]
    outcome = (
        F.when(
            violates_constraints(MAINTENANCE_LOG, columns, "required"), "missing_date"
        )
        .when(is_invalid_for_column(*date_args), "bad_date")
        .when(violates_constraints(MAINTENANCE_LOG, columns, "length"), "too_long")
        .when(is_invalid_for_column(*cost_args), "overflow")
        .when(F.col("broken_machine_id"), "unknown_machine")
        .otherwise(ADDED)
    )
    return _with_foreign_key_checks(
        get_requests_for_route(requests, ADD_MAINTENANCE),
        MAINTENANCE_LOG,
        {MACHINES: machines},
    ).select(
        *REQUEST_ORDER,
        "machine_id",
        cast_to_column_type(*date_args).alias("date_intervention"),
        "technicien",
        cast_to_column_type(*cost_args).alias("cout_pieces"),
        "observations",
        outcome.alias("outcome"),
    )


def evaluate_maintenance_requests(
    requests: DataFrame, maintenance_log: DataFrame, machines: DataFrame
) -> DataFrame:
    """Validate maintenance reports and assign a ``log_id`` to the accepted ones."""
    return _with_new_ids(
        validate_maintenance_requests(requests, machines),
        maintenance_log,
        MAINTENANCE_LOG.key,
    )


def get_latest_config_updates(decisions: DataFrame) -> DataFrame:
    """Return the ``request_id`` and limits of the latest applied request for each configuration."""
    latest_update = F.max_by(
        F.struct("request_id", *ADJUSTABLE_LIMITS), request_sort_key()
    )
    return (
        decisions.filter(is_accepted())
        .groupBy("config_id")
        .agg(latest_update.alias("last"))
        .select("config_id", "last.*")
    )


def update_configs(configs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply each configuration's latest update. All nine limits are overwritten; omitted ones become null."""
    is_updated = F.col("request_id").isNotNull()
    limits = {
        column: F.when(is_updated, F.col(name)).otherwise(F.col(column))
        for name, column in ADJUSTABLE_LIMITS.items()
    }
    joined_df = configs.join(get_latest_config_updates(decisions), "config_id", "left")
    return joined_df.withColumns(limits).select(*configs.columns)


def config_history(configs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each model's adjustable limits.

    Version 0 is the stored row, and each applied request creates a new version.
    """
    initial_versions = configs.select(
        "config_id",
        *(F.col(column).alias(name) for name, column in ADJUSTABLE_LIMITS.items()),
    )
    changes = decisions.filter(is_accepted()).drop("outcome")
    versions = materialize(
        changes.unionByName(initial_versions, allowMissingColumns=True)
    )
    return apply_window_steps(
        versions,
        ["config_id"],
        REQUEST_ORDER,
        position=row_number(),
        valid_to=lead(F.col("received_at")),
    ).select(
        "config_id",
        (F.col("position") - 1).alias("version"),
        "request_id",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        *ADJUSTABLE_LIMITS,
    )


def count_interventions_per_machine(decisions: DataFrame) -> DataFrame:
    """Count accepted maintenance reports per machine, omitting machines with none."""
    return (
        decisions.filter(is_accepted())
        .groupBy("machine_id")
        .agg(F.count("*").alias("interventions"))
    )


def reactivate_machines(machines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Mark machines with an accepted maintenance report as active, regardless of their previous status."""
    status = F.when(F.col("interventions").isNotNull(), ACTIVE).otherwise(
        F.col("status")
    )
    joined_df = machines.join(
        count_interventions_per_machine(decisions), "machine_id", "left"
    )
    return joined_df.withColumn("status", status).select(*machines.columns)
