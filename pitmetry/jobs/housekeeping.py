"""Maintenance jobs for the stored reading history, and report tables for downstream consumers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import DAY
from pitmetry.jobs.intake import read_limit_changes
from pitmetry.operators import audits, requests
from pitmetry.operators.estimates import build_hourly_machine_sketches
from pitmetry.operators.maintenance import health_report
from pitmetry.operators.quality import find_duplicate_readings, drop_duplicate_readings
from pitmetry.operators.summaries import HOURLY_KEY, compute_hourly_aggregates
from pitmetry.schemas import (
    ADJUSTABLE_LIMITS,
    CONFIGS,
    INGESTED_READINGS,
    MACHINES,
    MAINTENANCE_LOG,
    READINGS,
    define_derived_table,
)
from pitmetry.session import materialize
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.tables import TableSource
from pitmetry.sources.upserts import AggregateTable, with_period

REMOVED_DUPLICATES = define_derived_table(
    "removed_copies",
    id="bigint",
    machine_id="string",
    timestamp="timestamp",
    original_id="bigint",
)

HOURLY_SUMMARY = define_derived_table(
    "hourly_summary",
    machine_id="string",
    hour_start="timestamp",
    readings="bigint",
    faults="bigint",
    min_temp="decimal(10,2)",
    max_temp="decimal(10,2)",
    **dict.fromkeys(("temp_sum", "vibration_sum", "fuel_sum"), "decimal(27,4)"),
    **dict.fromkeys(("temp_count", "vibration_count", "fuel_count"), "bigint"),
    period="bigint",
)

MACHINE_SKETCHES = define_derived_table(
    "machine_sketches", hour_start="timestamp", readings="bigint", sketch="binary"
)

HEALTH_REPORT = define_derived_table(
    "health_report",
    machine_id="string",
    status="string",
    readings="bigint",
    faults="bigint",
    last_seen="timestamp",
    online="boolean",
    top_fault="string",
    interventions="bigint",
    last_service="date",
    total_cost="decimal(28,2)",
)

CONFIG_HISTORY = define_derived_table(
    "config_history",
    config_id="bigint",
    version="bigint",
    request_id="bigint",
    valid_from="timestamp",
    valid_to="timestamp",
    **{name: CONFIGS.columns[column] for name, column in ADJUSTABLE_LIMITS.items()},
)

ORPHANED_ROWS = define_derived_table(
    "orphaned_rows",
    child_table="string",
    column_name="string",
    missing_key="string",
    record="string",
)


def deduplicate_history(store: Store) -> None:
    """Record the duplicate readings, then overwrite the history without them."""
    store.replace(REMOVED_DUPLICATES, find_duplicate_readings(store.read(READINGS)))
    store.replace(
        INGESTED_READINGS,
        drop_duplicate_readings(
            store.read(INGESTED_READINGS), store.read(REMOVED_DUPLICATES)
        ),
    )


def merge_hourly_summary(store: Store, loads: int = 1) -> None:
    """Incrementally merge readings stored since the last run into the hourly per-machine summary.

    Ids increase in write order, so the highest merged id is the only checkpoint needed. This high-water
    mark is stored as the write's label, so it commits atomically with the data. A backlog is split into
    ``loads`` id ranges, and an interruption loses only the range in progress.
    """
    last_write = store.last_write(HOURLY_SUMMARY.name)
    readings = store.read(READINGS)
    if last_write:
        readings = readings.filter(F.col("id") > int(last_write.label))
    start_id, max_id = readings.agg(F.min("id"), F.max("id")).first()
    if start_id is None:
        return
    summary = AggregateTable(
        HOURLY_SUMMARY,
        [*HOURLY_KEY, PERIOD_COLUMN],
        {"min_temp": F.min, "max_temp": F.max},
    )
    for end_id in sorted(
        {start_id + (max_id - start_id) * load // loads for load in range(1, loads + 1)}
    ):
        aggregates = with_period(
            compute_hourly_aggregates(
                readings.filter(F.col("id").between(start_id, end_id))
            ),
            "hour_start",
            DAY,
        )
        summary.merge(store, aggregates, str(end_id))
        start_id = end_id + 1


def refresh_machine_sketches(store: Store) -> None:
    """Rebuild the hourly sketches used to estimate distinct reporting machines over longer periods."""
    store.replace(MACHINE_SKETCHES, build_hourly_machine_sketches(store.read(READINGS)))


def refresh_health_report(store: Store, as_of: datetime | None = None) -> None:
    """Rebuild the health report, with one row per machine."""
    store.replace(
        HEALTH_REPORT,
        health_report(*map(store.read, (MACHINES, READINGS, MAINTENANCE_LOG)), as_of),
    )


def refresh_config_history(source: TableSource, store: Store) -> None:
    """Rebuild each model's limit history: the original version, then one per applied or pending request."""
    store.replace(CONFIG_HISTORY, requests.config_history(*read_limit_changes(source)))


def audit_links(store: Store) -> DataFrame:
    """Check referential integrity: write the orphaned rows and return the counts for each foreign key."""
    tables = {table: store.read(table) for table in set().union(*audits.FOREIGN_KEYS)}
    key_usage = materialize(audits.count_key_usage(tables))
    store.replace(
        ORPHANED_ROWS, audits.find_orphaned_rows(tables, key_usage).hint("rebalance")
    )
    return audits.audit_foreign_keys(key_usage)
