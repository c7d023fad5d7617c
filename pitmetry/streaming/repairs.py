"""Failed repair detection using an incremental join of the maintenance report and fault streams.

A stream-stream join would drop late rows or keep unbounded state, and for a hot key it would pair all of a
machine's reports with all of its faults in one task. Instead, each batch appends only its delta to the join:
new faults counted against all reports, and stored faults counted against new reports.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import DAY, HOUR
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    filter_readings_with_machine_and_time,
)
from pitmetry.operators.maintenance import find_faults_after_service
from pitmetry.operators.requests import ADD_MAINTENANCE
from pitmetry.schemas import define_derived_table
from pitmetry.session import materialize
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.upserts import (
    AggregateTable,
    sort_by_period,
    collect_periods,
    with_period,
)
from pitmetry.streaming.following import ReadingsStream
from pitmetry.streaming.runner import start

_REPORT_COLUMNS = {
    "request_id": "bigint",
    "machine_id": "string",
    "received_at": "timestamp",
}
_FAULT_COLUMNS = {
    "id": "bigint",
    "machine_id": "string",
    "timestamp": "timestamp",
    "alert_label": "string",
}
_FIRST_FAULT_COLUMNS = {
    "first_fault_id": "bigint",
    "first_fault_at": "timestamp",
    "first_label": "string",
}


def _first_fault_value(column: str) -> Column:
    return F.min_by(column, F.struct("first_fault_at", "first_fault_id"))


FAILED_REPAIRS = AggregateTable(
    define_derived_table(
        "failed_repairs", **_REPORT_COLUMNS, faults="bigint", **_FIRST_FAULT_COLUMNS
    ),
    keys=list(_REPORT_COLUMNS),
    aggregates=dict.fromkeys(_FIRST_FAULT_COLUMNS, _first_fault_value),
)

# Reports are low-volume, so they are partitioned by day. Faults are partitioned by hour.
REPAIR_REPORTS = define_derived_table(
    "repair_reports", **_REPORT_COLUMNS, period="bigint"
)
REPAIR_FAULTS = define_derived_table("repair_faults", **_FAULT_COLUMNS, period="bigint")


def start_failed_repairs(
    requests: DataFrame,
    readings: ReadingsStream,
    store: Store,
    every: timedelta | None = None,
    within: timedelta = DAY,
) -> StreamingQuery:
    """Track maintenance reports, valid or not, followed by a fault on the same machine at most ``within`` later."""
    hour_offsets = range(math.ceil(within / HOUR) + 1)

    def process_batch(batch: DataFrame, label: str) -> None:
        batch = materialize(with_period(batch, "timestamp"))
        new_faults = batch.filter(F.col("alert_label").isNotNull())
        report_days = {
            (hour - offset) * HOUR // DAY
            for hour in collect_periods(batch)
            for offset in hour_offsets
        }
        stored_reports = store.read(REPAIR_REPORTS, report_days).drop(PERIOD_COLUMN)
        incoming_reports = (
            batch.filter(F.col("alert_label").isNull())
            .drop("alert_label", PERIOD_COLUMN)
            .toDF(*_REPORT_COLUMNS)
        )
        new_reports = materialize(
            incoming_reports.distinct().join(stored_reports, "request_id", "left_anti")
        )

        affected_reports = stored_reports.join(
            new_faults.select("machine_id").distinct(), "machine_id", "left_semi"
        )
        failures = find_faults_after_service(
            materialize(new_reports.unionByName(affected_reports)), new_faults, within
        )
        if store.exists(REPAIR_FAULTS) and (
            report_hours := collect_periods(with_period(new_reports, "received_at"))
        ):
            stored_faults = store.read(
                REPAIR_FAULTS,
                {hour + offset for hour in report_hours for offset in hour_offsets},
            )
            candidate_faults = materialize(
                stored_faults.join(new_reports, "machine_id", "left_semi")
            )
            failures = failures.union(
                find_faults_after_service(new_reports, candidate_faults, within)
            )

        store.append(FAILED_REPAIRS.table, failures, label)
        store.append(
            REPAIR_REPORTS, with_period(new_reports, "received_at", DAY), label
        )
        store.append(
            REPAIR_FAULTS, sort_by_period(new_faults, "timestamp", "id"), label
        )

    # Reports use the fault schema with a null alert_label so the two streams can be unioned.
    reports = requests.filter(
        (F.col("route") == ADD_MAINTENANCE) & F.col("machine_id").isNotNull()
    )
    reports = reports.select(*_REPORT_COLUMNS, F.lit(None).cast("string")).toDF(
        *_FAULT_COLUMNS
    )
    faults = readings.transform(
        lambda df: filter_readings_with_machine_and_time(
            filter_anomalous_readings(df)
        ).select(*_FAULT_COLUMNS)
    )
    return start(
        faults.union(filter_readings_with_machine_and_time(reports)),
        store,
        FAILED_REPAIRS.table.name,
        process_batch,
        every,
    )
