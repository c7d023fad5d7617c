"""Streaming aggregates that stay exact regardless of how late a reading arrives.

These queries use no watermarks. Each micro-batch is reduced to partial aggregates, which are merged into tables
whose size is bounded by the fleet or the calendar. For other tables, they are appended and aggregated on read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import HOUR, ONLINE_GAP, time_window
from pitmetry.functions.labels import is_fault
from pitmetry.jobs.statistics import MODEL_STATS
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    filter_readings_with_machine_and_time,
)
from pitmetry.operators.joins import effective_temperature_limit, with_limits
from pitmetry.operators.messages import decode_messages
from pitmetry.operators.monitoring import ACTIVE_ALERT_WINDOW, status_board
from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.operators.statistics import add_model_sums, model_stats, with_model_means
from pitmetry.schemas import CONFIGS, MACHINES, READINGS, define_derived_table
from pitmetry.session import materialize
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.upserts import AggregateTable, sort_by_period, merge, with_period
from pitmetry.streaming.following import ReadingsStream
from pitmetry.streaming.runner import start

WINDOW_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}

ALERT_WINDOWS = AggregateTable(
    define_derived_table(
        "alert_windows",
        **WINDOW_COLUMNS,
        machine_id="string",
        alert_label="string",
        alerts="bigint",
        last_time="timestamp",
    ),
    keys=[*WINDOW_COLUMNS, "machine_id", "alert_label"],
    aggregates={"last_time": F.max},
)
MACHINE_ALERTS = AggregateTable(
    define_derived_table(
        "machine_alerts",
        machine_id="string",
        **dict.fromkeys(("readings", "new_readings", "faults", "overheats"), "bigint"),
        last_alert_at="timestamp",
    ),
    keys=["machine_id"],
    aggregates={"last_alert_at": F.max},
)
ONLINE_WINDOWS = AggregateTable(
    define_derived_table("online_windows", **WINDOW_COLUMNS, online_machines="bigint"),
    keys=list(WINDOW_COLUMNS),
)
ONLINE_MACHINES_BY_WINDOW = define_derived_table(
    "online_sightings", **WINDOW_COLUMNS, machine_id="string", period="bigint"
)
STATUS_BOARD = define_derived_table(
    "status_board",
    machine_id="string",
    delivery_id="bigint",
    received_at="timestamp",
    temp="double",
    speed="double",
    status="string",
    alert_label="string",
    temp_max="double",
)


def flatten_window(rows: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into window_start and window_end columns."""
    bounds = (
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )
    return rows.select(*bounds, *rows.drop("window").columns)


def hourly_alerts(keys: Sequence[str] = ()) -> AggregateTable:
    """Define the table of reading and alert counts grouped by hour and ``keys``, which are columns of the readings."""
    group_columns = {**WINDOW_COLUMNS, **{key: READINGS.columns[key] for key in keys}}
    name = "_by_".join(("hourly_alerts", *keys))
    table = define_derived_table(
        name,
        **group_columns,
        readings="bigint",
        alerts="bigint",
        last_update="timestamp",
    )
    return AggregateTable(table, list(group_columns), {"last_update": F.max})


HOURLY_ALERTS = hourly_alerts().table


def start_hourly_alerts(
    readings: ReadingsStream,
    store: Store,
    every: timedelta | None = None,
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that counts readings and alerts per hour, fleet-wide or grouped by ``keys`` such as the label."""
    aggregate_table = hourly_alerts(keys)
    required_columns = list(dict.fromkeys(("timestamp", "alert_label", *keys)))

    def process_batch(batch_df: DataFrame, label: str) -> None:
        hourly_df = batch_df.groupBy(time_window("timestamp", HOUR), *keys).agg(
            F.count("*").alias("readings"),
            F.count_if(is_fault()).alias("alerts"),
            F.max("timestamp").alias("last_update"),
        )
        aggregate_table.merge(store, flatten_window(hourly_df), label)

    return start(
        readings.transform(lambda df: df.select(required_columns)),
        store,
        aggregate_table.table.name,
        process_batch,
        every,
    )


def start_alert_windows(
    readings: ReadingsStream,
    store: Store,
    every: timedelta | None = None,
    length: timedelta = ACTIVE_ALERT_WINDOW,
    slide: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Start a query that counts faults per machine and alert label over sliding windows."""

    def select_faults(df: DataFrame) -> DataFrame:
        return filter_anomalous_readings(df).select(
            "timestamp", "machine_id", "alert_label"
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        counts_df = batch_df.groupBy(
            time_window("timestamp", length, slide), "machine_id", "alert_label"
        ).agg(F.count("*").alias("alerts"), F.max("timestamp").alias("last_time"))
        store.append(ALERT_WINDOWS.table, flatten_window(counts_df), label)

    return start(
        readings.transform(select_faults),
        store,
        ALERT_WINDOWS.table.name,
        process_batch,
        every,
    )


def start_online_machines(
    readings: ReadingsStream,
    store: Store,
    every: timedelta | None = None,
    length: timedelta = ONLINE_GAP,
) -> StreamingQuery:
    """Start a query that keeps an exact count of reporting machines per window by deduplicating across batches."""

    def select_machine_timestamps(df: DataFrame) -> DataFrame:
        return filter_readings_with_machine_and_time(df).select(
            "timestamp", "machine_id"
        )

    def exclude_existing_pairs(pairs_df: DataFrame) -> DataFrame:
        start_micros = F.unix_micros("window_start")
        periods, *bounds = pairs_df.agg(
            F.collect_set(PERIOD_COLUMN), F.min(start_micros), F.max(start_micros)
        ).first()
        in_batch_range = F.col("window_start").between(
            *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
        )
        existing_df = store.read(ONLINE_MACHINES_BY_WINDOW, periods).filter(
            in_batch_range
        )
        return materialize(
            pairs_df.join(existing_df, ["window_start", "machine_id"], "left_anti")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        pairs_df = batch_df.select(
            time_window("timestamp", length), "machine_id"
        ).distinct()
        pairs_df = materialize(with_period(flatten_window(pairs_df), "window_start"))
        new_df = (
            exclude_existing_pairs(pairs_df)
            if store.exists(ONLINE_MACHINES_BY_WINDOW)
            else pairs_df
        )
        store.append(
            ONLINE_WINDOWS.table,
            new_df.groupBy(*WINDOW_COLUMNS).agg(F.count("*").alias("online_machines")),
            label,
        )
        store.append(
            ONLINE_MACHINES_BY_WINDOW,
            sort_by_period(new_df, "window_start", "machine_id"),
            label,
        )

    return start(
        readings.transform(select_machine_timestamps),
        store,
        ONLINE_WINDOWS.table.name,
        process_batch,
        every,
    )


def start_machine_alerts(
    readings: ReadingsStream, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that counts readings, faults and overheats per machine.

    ``new_readings`` counts the readings ingested from messages. Each reading is evaluated against the fleet
    and the temperature limit as of processing time.
    """
    is_overheated = F.col("oil_temp_c") > effective_temperature_limit(
        F.col("temp_threshold_max")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df = with_limits(
            batch_df, store.read(MACHINES), store.read(CONFIGS), "temp_threshold_max"
        )
        # Grouping by a struct keeps the aggregate out of the join's stage, where it would prevent splitting skewed partitions.
        counts_df = enriched_df.groupBy(F.struct("machine_id").alias("machine")).agg(
            F.count("*").alias("readings"),
            F.count("ingested_at").alias("new_readings"),
            F.count_if(is_fault()).alias("faults"),
            F.count_if(is_overheated).alias("overheats"),
            F.max(F.when(is_fault() | is_overheated, F.col("timestamp"))).alias(
                "last_alert_at"
            ),
        )
        MACHINE_ALERTS.merge(
            store,
            counts_df.withColumn("machine_id", F.col("machine.machine_id")),
            label,
        )

    return start(readings, store, MACHINE_ALERTS.table.name, process_batch, every)


def start_model_stats(
    readings: ReadingsStream, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that maintains model statistics in place of the batch job. The first batch overwrites the job's table."""

    def merge_stats(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return with_model_means(
            add_model_sums(
                existing_df.union(new_df).drop("temp_moyenne", "vibration_moyenne")
            )
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        stats_df = model_stats(batch_df, store.read(MACHINES))
        if any(
            write.writer == MODEL_STATS.name
            for write in store.history(MODEL_STATS.name)
        ):
            merge(store, MODEL_STATS, stats_df, merge_stats, label)
        else:
            store.replace(MODEL_STATS, stats_df, label)

    measurements = readings.transform(
        lambda df: df["machine_id", "timestamp", "oil_temp_c", "vibration_rms_mm_s"]
    )
    return start(measurements, store, MODEL_STATS.name, process_batch, every)


def start_status_board(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a query that upserts one row per machine from its latest valid message. Older messages never overwrite it."""

    def get_latest_per_machine(df: DataFrame) -> DataFrame:
        return get_top_n_per_key(
            df, "machine_id", 1, F.desc("received_at"), F.desc("delivery_id")
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        latest_df = get_latest_per_machine(
            decode_messages(batch_df).filter(F.col("reason").isNull())
        )
        status_df = status_board(
            latest_df,
            store.read(MACHINES),
            store.read(CONFIGS),
            "delivery_id",
            "received_at",
        )
        merge(
            store,
            STATUS_BOARD,
            status_df,
            lambda existing_df, new_df: get_latest_per_machine(
                existing_df.union(new_df)
            ),
            label,
        )

    return start(messages, store, STATUS_BOARD.name, process_batch, every)
