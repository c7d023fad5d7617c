"""Streaming queries that process all available input and return their output table."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitmetry.jobs.statistics import MODEL_STATS
from pitmetry.plans.workspace import TableSourceLike, new_store, open_tables, stream
from pitmetry.schemas import MESSAGES, MACHINE_MODEL_KEYS, READINGS, REQUESTS, Table
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.streaming import (
    aggregates,
    dashboard,
    dedupe,
    ingest,
    repairs,
    scoring,
    transitions,
)
from pitmetry.streaming.following import StoredReadingsStream


def _run_stream_to_completion(
    spark: SparkSession,
    data: TableSourceLike,
    table: Table,
    start: Callable[[DataFrame, Store], StreamingQuery | None],
) -> Store:
    store = new_store(spark, data)
    query = start(stream(spark, data, table), store)
    if query is not None:
        query.awaitTermination()
    return store


def _run_ingestion(spark: SparkSession, data: TableSourceLike) -> Store:
    store = new_store(spark)
    ingest.start_ingest(
        stream(spark, data, MESSAGES), store, catalog=open_tables(spark, data)
    ).awaitTermination()
    return store


def telemetry_ingest_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Consume the queue and return the readings ingested from valid messages."""
    return ingest.read_ingested_readings(_run_ingestion(spark, data)).drop(
        "wear_metals_ppm", "ingested_at"
    )


def stream_quarantine(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Consume the queue and return the quarantined messages with their rejection reasons."""
    return _run_ingestion(spark, data).read(ingest.QUARANTINE)


def stream_event_time(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each message's event time (or arrival time, if unusable) and network latency."""
    return _run_stream_to_completion(
        spark, data, MESSAGES, ingest.start_event_times
    ).read(ingest.EVENT_TIMES)


def stream_dedupe(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Deduplicate messages by machine and event time, keeping the earliest delivery."""
    return (
        _run_stream_to_completion(spark, data, MESSAGES, dedupe.start_dedupe)
        .read(dedupe.UNIQUE_MESSAGES)
        .drop(PERIOD_COLUMN)
    )


def stream_latest_telemetry(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Build the status board of each machine's latest values directly from the queue."""
    return _run_stream_to_completion(
        spark, data, MESSAGES, aggregates.start_status_board
    ).read(aggregates.STATUS_BOARD)


def stream_similarity_alerts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Emit an alert for each message that matches a historical fault signature."""
    return _run_stream_to_completion(
        spark, data, MESSAGES, scoring.start_similarity_alerts
    ).read(scoring.SIMILARITY_ALERTS)


def stream_fault_scoring(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Score each valid message with the detector trained on historical readings."""
    return _run_stream_to_completion(
        spark, data, MESSAGES, scoring.start_fault_scoring
    ).read(scoring.MESSAGE_SCORES)


def stream_hourly_alerts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count fleet-wide readings and alerts per hour."""
    return _run_stream_to_completion(
        spark, data, READINGS, aggregates.start_hourly_alerts
    ).read(aggregates.HOURLY_ALERTS)


def stream_active_alert_windows(
    spark: SparkSession, data: TableSourceLike
) -> DataFrame:
    """Return the machines with active alerts in each 15-minute sliding window."""
    return aggregates.ALERT_WINDOWS.read(
        _run_stream_to_completion(spark, data, READINGS, aggregates.start_alert_windows)
    )


def stream_online_machines(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Count online machines in each two-minute window."""
    return aggregates.ONLINE_WINDOWS.read(
        _run_stream_to_completion(
            spark, data, READINGS, aggregates.start_online_machines
        )
    )


def stream_model_stats(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Incrementally update the statistics for each machine model."""
    stats = _run_stream_to_completion(
        spark, data, READINGS, aggregates.start_model_stats
    ).read(MODEL_STATS)
    return stats.select(
        *MACHINE_MODEL_KEYS,
        "total_releves",
        "temp_moyenne",
        "vibration_moyenne",
        "last_update",
    )


def stream_overheat_onsets(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Emit one alert each time a machine's oil temperature crosses its model's limit."""
    store = _run_stream_to_completion(
        spark, data, READINGS, transitions.start_overheat_onsets
    )
    return store.read(transitions.OVERHEAT_ONSETS).drop(PERIOD_COLUMN)


def stream_silence_alerts(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Return each machine's reporting outages longer than two minutes, with their recovery times."""
    return transitions.outages(
        _run_stream_to_completion(
            spark, data, READINGS, transitions.start_silence_alerts
        )
    )


def stream_faults_after_service(
    spark: SparkSession, data: TableSourceLike
) -> DataFrame:
    """Return maintenance reports followed by a fault on the same machine within a day."""
    store = new_store(spark, data)
    repairs.start_failed_repairs(
        stream(spark, data, REQUESTS), stream(spark, data, READINGS), store
    ).awaitTermination()
    return repairs.FAILED_REPAIRS.read(store)


def live_dashboard_refresh(
    spark: SparkSession,
    data: TableSourceLike,
    chart_hours: float = 1.0,
    chart_end: datetime | None = None,
) -> DataFrame:
    """Refresh the panels and counters every five seconds during ingestion and return the final state."""
    store = new_store(spark, data)
    dashboard.run_refresh_loop(
        store, ingest.start_ingest(stream(spark, data, MESSAGES), store)
    )
    return dashboard.dashboard(store, timedelta(hours=chart_hours), chart_end)


def ingest_to_alerts_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Stream from the store during ingestion and return reading, fault and overheat counts per machine."""
    store = new_store(spark, data)
    ingest_query = ingest.start_ingest(stream(spark, data, MESSAGES), store)
    aggregates.start_machine_alerts(
        StoredReadingsStream(store), store
    ).awaitTermination()
    ingest_query.awaitTermination()
    aggregates.start_machine_alerts(
        StoredReadingsStream(store), store
    ).awaitTermination()
    return store.read(aggregates.MACHINE_ALERTS.table)
