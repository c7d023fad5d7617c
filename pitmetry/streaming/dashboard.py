"""The live dashboard, refreshed incrementally while ingestion runs.

A refresh reads only new readings and overwrites the alert panel and counters. Chart data is not materialized: it
is queried for the requested time range from the stored readings, which are partitioned by day.

"Now" is the latest ingestion time, so sender clock skew can't affect it. Readings from the base source have no
ingestion time, so their event time is used instead, unless it is in the future.
"""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import EPOCH, HOUR, ONLINE_GAP, epoch_day_range
from pitmetry.operators.filters import filter_anomalous_readings, filter_recent_readings
from pitmetry.operators.monitoring import (
    RECENT_ALERT_WINDOW,
    active_alerts,
    dashboard_series,
    get_latest_timestamp,
    with_live_counters,
)
from pitmetry.schemas import INGESTED_READINGS, MACHINES, Table, define_derived_table
from pitmetry.sources.store import APPEND, Store
from pitmetry.sources.tables import empty_table, conform_to_schema

REFRESH_INTERVAL = timedelta(seconds=5)

# One row per active alert or counter. ``metric`` is the machine ID or the counter name.
_PANELS = define_derived_table(
    "dashboard",
    panel="string",
    metric="string",
    id="bigint",
    time="timestamp",
    value="double",
    alert_label="string",
)
_TOTALS = define_derived_table(
    "dashboard_totals", total_records="bigint", last_update="timestamp", now="timestamp"
)
# Faults from the last hour, plus the latest timestamp of each online machine (with null id and alert_label).
_RECENT_READINGS = define_derived_table(
    "dashboard_recent",
    id="bigint",
    timestamp="timestamp",
    machine_id="string",
    alert_label="string",
)


def run_refresh_loop(
    store: Store, ingest_query: StreamingQuery, every: timedelta = REFRESH_INTERVAL
) -> None:
    """Refresh the dashboard at the interval ``every`` until ``ingest_query`` terminates, then run a final refresh."""
    next_refresh = time.monotonic() + every.total_seconds()
    while not ingest_query.awaitTermination(
        max(next_refresh - time.monotonic(), 0.001)
    ):
        next_refresh = time.monotonic() + every.total_seconds()
        refresh_dashboard(store)
    refresh_dashboard(store)


def refresh_dashboard(store: Store) -> None:
    """Update the alert panel and counters to the same committed batch. Only the first call scans the full history."""
    high_water_mark = _get_last_write_number(store)
    previous_readings, new_readings = _read_since_refresh(
        store, _RECENT_READINGS, high_water_mark
    )
    store.replace(
        _TOTALS, _compute_totals(store, high_water_mark), f"upto-{high_water_mark}"
    )
    totals = store.read(_TOTALS)
    now = _get_dashboard_time(store)

    readings = previous_readings.union(
        conform_to_schema(new_readings, _RECENT_READINGS)
    )
    faults = filter_recent_readings(
        filter_anomalous_readings(readings), RECENT_ALERT_WINDOW, now
    )
    online = (
        filter_recent_readings(readings, ONLINE_GAP, now)
        .groupBy("machine_id")
        .agg(F.max("timestamp").alias("timestamp"))
    )
    store.replace(
        _RECENT_READINGS,
        faults.unionByName(online, allowMissingColumns=True),
        f"upto-{high_water_mark}",
    )

    recent_readings = store.read(_RECENT_READINGS)
    alerts = (
        active_alerts(recent_readings, now)
        .withColumnRenamed("machine_id", "metric")
        .withColumn("panel", F.lit("alerts"))
    )
    counters = totals.select(
        F.lit("counters").alias("panel"),
        F.col("last_update").alias("time"),
        "total_records",
    )
    counters = with_live_counters(counters, recent_readings, store.read(MACHINES), now)
    counters = counters.unpivot(["panel", "time"], None, "metric", "value")
    store.replace(_PANELS, alerts.unionByName(counters, allowMissingColumns=True))


def dashboard(
    store: Store, lookback: timedelta = HOUR, end: datetime | None = None
) -> DataFrame:
    """Return the last refresh's alerts and counters, plus chart points for ``lookback`` up to ``end`` (default: now)."""
    end = end or _get_dashboard_time(store)
    points = dashboard_series(
        store.read(INGESTED_READINGS, epoch_day_range(end - lookback, end)),
        end - lookback,
        end,
    )
    return store.read(_PANELS).unionByName(
        points.drop("point_no"), allowMissingColumns=True
    )


def get_reading_totals(store: Store) -> DataFrame:
    """Return one row with total_records and last_update. After a dashboard refresh, only newer readings are scanned."""
    return _compute_totals(store, _get_last_write_number(store)).drop("now")


def _get_last_write_number(store: Store) -> int:
    latest_write = store.last_write(INGESTED_READINGS.name)
    return latest_write.number if latest_write else 0


def _get_dashboard_time(store: Store) -> datetime:
    return get_latest_timestamp(store.read(_TOTALS), "now") or EPOCH


def _compute_totals(store: Store, high_water_mark: int) -> DataFrame:
    totals, new_readings = _read_since_refresh(store, _TOTALS, high_water_mark)
    arrival_time = F.coalesce(
        "ingested_at",
        F.when(F.col("timestamp") <= F.current_timestamp(), F.col("timestamp")),
    )
    partials = totals.union(
        new_readings.agg(F.count("*"), F.max("timestamp"), F.max(arrival_time))
    )
    return partials.agg(
        F.sum("total_records"), F.max("last_update"), F.max("now")
    ).toDF(*_TOTALS.columns)


def _read_since_refresh(
    store: Store, state_table: Table, high_water_mark: int
) -> tuple[DataFrame, DataFrame]:
    """Return the saved state and the readings appended since, up to write number ``high_water_mark``.

    On the first refresh, or after any change other than an append, return empty state and the full history.
    """
    last_refresh = store.last_write(state_table.name)
    new_writes = [
        write
        for write in store.writes(
            INGESTED_READINGS.name, last_refresh.batch if last_refresh else 0
        )
        if write.number <= high_water_mark
    ]
    if last_refresh and [write.mode for write in new_writes] == [APPEND] * (
        high_water_mark - last_refresh.batch
    ):
        return store.read_writes(state_table, [last_refresh]), store.read_writes(
            INGESTED_READINGS, new_writes
        )
    writes = [
        write
        for write in store.writes(INGESTED_READINGS.name)
        if write.number <= high_water_mark
    ]
    return empty_table(store.spark, state_table), store.read_as_of(
        INGESTED_READINGS, writes
    )
