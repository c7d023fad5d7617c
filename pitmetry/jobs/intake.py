"""Jobs that apply write requests to the fleet tables.

Each route has a ledger that records the outcome of every request, including rejections. The ledger acts
as a write-ahead log: a run appends its decisions and newly assigned ids before applying them to the
tables. Reruns are therefore idempotent: they skip requests already evaluated and finish interrupted writes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.operators import requests as rules
from pitmetry.operators.constraints import apply_defaults
from pitmetry.operators.filters import has_min_rows
from pitmetry.operators.requests import is_accepted, request_sort_key
from pitmetry.schemas import (
    ADJUSTABLE_LIMITS,
    BRANDS,
    CONFIGS,
    MACHINE_TYPES,
    MACHINES,
    MAINTENANCE_LOG,
    REQUESTS,
    SITES,
    define_derived_table,
)
from pitmetry.session import materialize, run_concurrently
from pitmetry.sources.store import Store
from pitmetry.sources.tables import TableSource, empty_table, conform_to_schema

_DECISION_COLUMNS = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "outcome": "string",
}

BRAND_LEDGER = define_derived_table(
    "brand_requests", **_DECISION_COLUMNS, **BRANDS.columns
)
MACHINE_LEDGER = define_derived_table(
    "machine_requests",
    **_DECISION_COLUMNS,
    **{name: MACHINES.columns[name] for name in rules.ROUTE_COLUMNS[rules.ADD_MACHINE]},
)
CONFIG_LEDGER = define_derived_table(
    "config_requests",
    **_DECISION_COLUMNS,
    config_id="bigint",
    **{name: CONFIGS.columns[column] for name, column in ADJUSTABLE_LIMITS.items()},
)
MAINTENANCE_LEDGER = define_derived_table(
    "maintenance_requests", **_DECISION_COLUMNS, **MAINTENANCE_LOG.columns
)

# Snapshot of each updated configuration, taken before its first update.
ORIGINAL_CONFIGS = define_derived_table("original_configurations", **CONFIGS.columns)

# Maps each route to its ledger and target table.
_ROUTE_TABLES = {
    rules.ADD_BRAND: (BRAND_LEDGER, BRANDS),
    rules.ADD_MACHINE: (MACHINE_LEDGER, MACHINES),
    rules.UPDATE_CONFIG: (CONFIG_LEDGER, CONFIGS),
    rules.ADD_MAINTENANCE: (MAINTENANCE_LEDGER, MAINTENANCE_LOG),
}


def _process_requests(
    store: Store,
    route: str,
    requests: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    apply_changes: Callable[[DataFrame, str], None],
) -> None:
    """Evaluate the route's new requests, then call ``apply_changes(accepted, label)``, which must write with that label."""
    ledger, _ = _ROUTE_TABLES[route]

    def apply_latest_decisions() -> None:
        last_write = store.last_write(ledger.name)
        apply_changes(
            store.read_writes(ledger, [last_write]).filter(is_accepted()),
            f"{ledger.name}-{last_write.number}",
        )

    pending = requests.filter(F.col("route") == route)
    if store.exists(ledger):
        apply_latest_decisions()
        pending = pending.join(store.read(ledger), "request_id", "left_anti")
        if not has_min_rows(pending):
            return
    store.append(ledger, evaluate(pending))
    apply_latest_decisions()


def _read_keys_with_created_by(store: Store, route: str) -> DataFrame:
    """Read the target table's keys and, if the ledger exists, ``created_by``: the inserting request's sort key."""
    ledger, table = _ROUTE_TABLES[route]
    if not store.exists(ledger):
        return store.read(table)
    accepted = store.read(ledger).filter(is_accepted())
    sort_keys = accepted.groupBy(*table.unique).agg(
        F.max(request_sort_key()).alias("created_by")
    )
    return materialize(
        store.read(table)
        .join(sort_keys, list(table.unique), "left")
        .select(table.key, "created_by")
    )


def add_brands(store: Store, requests: DataFrame) -> None:
    """Insert the requested brands that have a valid, unused name."""
    _process_requests(
        store,
        rules.ADD_BRAND,
        requests,
        lambda pending: rules.evaluate_brand_requests(pending, store.read(BRANDS)),
        lambda accepted, label: store.append(BRANDS, accepted, label),
    )


def add_machines(store: Store, requests: DataFrame) -> None:
    """Insert the requested machines that have an unused id and valid foreign keys. They start active, at 0 hours."""

    def evaluate(pending: DataFrame) -> DataFrame:
        lookups = {
            MACHINE_TYPES: store.read(MACHINE_TYPES),
            BRANDS: _read_keys_with_created_by(store, rules.ADD_BRAND),
            SITES: store.read(SITES),
        }
        return rules.evaluate_machine_requests(pending, store.read(MACHINES), lookups)

    def apply_changes(accepted: DataFrame, label: str) -> None:
        store.append(MACHINES, apply_defaults(accepted, MACHINES), label)

    _process_requests(store, rules.ADD_MACHINE, requests, evaluate, apply_changes)


def update_configs(store: Store, requests: DataFrame) -> None:
    """Update each configuration's adjustable limits from its latest valid request."""

    def apply_changes(accepted: DataFrame, label: str) -> None:
        affected_ids = accepted.select("config_id").distinct()
        ids_to_snapshot = affected_ids.join(
            store.read(ORIGINAL_CONFIGS), "config_id", "left_anti"
        )
        store.append(
            ORIGINAL_CONFIGS,
            store.read(CONFIGS).join(ids_to_snapshot, "config_id", "left_semi"),
            label,
        )
        # Use each affected configuration's full ledger so a late-arriving request can't overwrite a newer one.
        decisions = store.read(CONFIG_LEDGER).join(
            affected_ids, "config_id", "left_semi"
        )
        store.replace(
            CONFIGS, rules.update_configs(store.read(CONFIGS), decisions), label
        )

    _process_requests(
        store,
        rules.UPDATE_CONFIG,
        requests,
        lambda pending: rules.evaluate_config_updates(pending, store.read(CONFIGS)),
        apply_changes,
    )


def record_maintenance(store: Store, requests: DataFrame) -> None:
    """Append the valid reports to the maintenance log, then reactivate their machines."""

    def evaluate(pending: DataFrame) -> DataFrame:
        return rules.evaluate_maintenance_requests(
            pending,
            store.read(MAINTENANCE_LOG),
            _read_keys_with_created_by(store, rules.ADD_MACHINE),
        )

    def apply_changes(accepted: DataFrame, label: str) -> None:
        store.append(MAINTENANCE_LOG, accepted, label)
        store.replace(
            MACHINES, rules.reactivate_machines(store.read(MACHINES), accepted), label
        )

    _process_requests(store, rules.ADD_MAINTENANCE, requests, evaluate, apply_changes)


def apply_requests(store: Store, requests: DataFrame) -> None:
    """Apply requests for all routes, with the same result as processing them sequentially in arrival order."""

    def apply_inserts() -> None:
        add_brands(store, requests)
        add_machines(store, requests)
        record_maintenance(store, requests)

    run_concurrently(
        store.spark, apply_inserts, lambda: update_configs(store, requests)
    )


def reset_request_ledgers(store: Store) -> None:
    """Truncate the ledgers for a catalog rebuild, so that every request is evaluated again."""
    for table in filter(
        store.exists,
        (ORIGINAL_CONFIGS, *(ledger for ledger, _ in _ROUTE_TABLES.values())),
    ):
        store.replace(table, empty_table(store.spark, table))


def read_limit_changes(source: TableSource) -> tuple[DataFrame, DataFrame]:
    """Return the original configurations and the decisions for all update requests, applied or pending."""
    configs = source.read(CONFIGS)
    decisions = rules.evaluate_config_updates(source.read(REQUESTS), configs)
    if not source.exists(ORIGINAL_CONFIGS):
        return configs, decisions
    originals = source.read(ORIGINAL_CONFIGS)
    ledger = source.read(CONFIG_LEDGER)
    pending = conform_to_schema(
        decisions.join(ledger, "request_id", "left_anti"), CONFIG_LEDGER
    )
    return configs.join(originals, "config_id", "left_anti").unionByName(
        originals
    ), ledger.union(pending)


def request_outcomes(store: Store) -> DataFrame:
    """Return every evaluated request with its route, its outcome and the key of the row it inserted or updated."""
    return reduce(
        DataFrame.union,
        (
            store.read(ledger).select(
                "request_id",
                "received_at",
                F.lit(route).alias("route"),
                "outcome",
                F.when(is_accepted(), F.col(table.key).cast("string")).alias(
                    "record_key"
                ),
            )
            for route, (ledger, table) in _ROUTE_TABLES.items()
        ),
    )
