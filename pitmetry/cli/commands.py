"""Registry of CLI commands for jobs, streams and stored results, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitmetry import schemas
from pitmetry.cli.deployment import Deployment
from pitmetry.jobs import (
    exchange,
    housekeeping,
    intake,
    prediction,
    registration,
    signatures,
    statistics,
)
from pitmetry.jobs.compaction import compact_appends
from pitmetry.jobs.main_path import queue_to_statistics
from pitmetry.ml.detector import top_predicted_machines
from pitmetry.operators.estimates import reporting_machines
from pitmetry.operators.statistics import model_ranking, top_anomalies
from pitmetry.operators.summaries import hourly_means
from pitmetry.schemas import (
    BATCHES,
    BRANDS,
    FAN_READINGS,
    MACHINE_TYPES,
    READINGS,
    REQUESTS,
    Table,
)
from pitmetry.sources.archive import DatePartitionedArchive
from pitmetry.starter import build_starter_batches, build_starter_types
from pitmetry.streaming import (
    aggregates,
    changes,
    dashboard,
    dedupe,
    ingest,
    repairs,
    scoring,
    transitions,
)


class Command(NamedTuple):
    """A CLI command with its one-line help text and handler."""

    summary: str
    run: Callable[[Deployment], object]


def _register_configs(at: Deployment) -> None:
    batches = at.store.read(BATCHES)
    registration.create_lookups(at.store, batches)
    registration.register_named_brands(at.store, batches)
    registration.register_every_brand(at.store, batches)
    registration.add_named_configs(at.store, batches)


def _archive_readings(at: Deployment) -> None:
    for table in (READINGS, FAN_READINGS):
        DatePartitionedArchive(at.spark, at.store.root, table).write(
            at.tables.read(table)
        )


JOBS = {
    "starter": Command(
        "Reset the store to the small starter catalog",
        lambda at: registration.bootstrap(
            at.store, build_starter_batches(at.spark), build_starter_types(at.spark)
        ),
    ),
    "bootstrap": Command(
        "Reset the store and build its catalog from the registration batches",
        lambda at: registration.bootstrap(
            at.store, at.store.read(BATCHES), at.store.read(MACHINE_TYPES)
        ),
    ),
    "import_database": Command(
        "Replace the store's fleet tables by those of the database and print their names",
        lambda at: " ".join(exchange.copy_fleet_tables(at.database, at.store)),
    ),
    "register": Command(
        "Add the brands, sites, machines and configurations of the registration batches",
        _register_configs,
    ),
    "backfill_configs": Command(
        "Give unconfigured models the defaults of their type",
        lambda at: registration.backfill_configs(at.store),
    ),
    "requests": Command(
        "Apply the write requests that weren't applied yet",
        lambda at: intake.apply_requests(at.store, at.store.read(REQUESTS)),
    ),
    "statistics": Command(
        "Replace the fault counts and the model statistics",
        lambda at: statistics.refresh_statistics(at.tables, at.tables),
    ),
    "anomaly_details": Command(
        "Replace the fault counts with last time, worst vibration and status",
        lambda at: statistics.refresh_anomaly_details(at.tables, at.tables),
    ),
    "queue_to_statistics": Command(
        "Drain the queue, recompute the statistics and print the models",
        lambda at: queue_to_statistics(at.messages(), at.store),
    ),
    "predict": Command(
        "Train the detector, report its accuracy and judge the newest readings",
        lambda at: prediction.refresh_predictions(at.tables, at.tables),
    ),
    "score_history": Command(
        "Train and save the detector and score every reading",
        lambda at: prediction.score_history(at.store),
    ),
    "recall": Command(
        "Measure which faults the detector sees",
        lambda at: prediction.measure_recall(at.store),
    ),
    "tune": Command(
        "Cross-validate the detector's depth",
        lambda at: prediction.tune_detector(at.store),
    ),
    "rank_features": Command(
        "Rank the measures by importance", lambda at: prediction.rank_features(at.store)
    ),
    "wide_detector": Command(
        "Train on all measures before --split-time and score the later readings",
        lambda at: prediction.train_wide_detector(at.store, at.required("split_time")),
    ),
    "network_detector": Command(
        "Learn faults from the waiting messages and their timing, and weigh the groups of features",
        lambda at: prediction.train_network_detector(
            at.store.read(schemas.MESSAGES), at.store
        ),
    ),
    "classify": Command(
        "Learn the kinds of fault before --split-time and name the later ones",
        lambda at: prediction.classify_faults(at.store, at.required("split_time")),
    ),
    "forecast": Command(
        "Learn to warn of faults before --split-time and test on the later days",
        lambda at: prediction.forecast_faults(at.store, at.required("split_time")),
    ),
    "fault_hazard": Command(
        "Estimate the online hours to each machine's next fault",
        lambda at: prediction.estimate_fault_hazard(at.store),
    ),
    "remaining_life": Command(
        "Estimate the running hours that each machine has left",
        lambda at: prediction.estimate_remaining_life(at.store),
    ),
    "signatures": Command(
        "Rebuild the library of fault signatures",
        lambda at: signatures.rebuild_library(at.tables, at.store),
    ),
    "standardized_signatures": Command(
        "Rebuild the library that is scaled by the fleet's means and deviations",
        lambda at: signatures.rebuild_standardized_library(at.tables, at.store),
    ),
    "covering_signatures": Command(
        "Rebuild the small library that recognises all recorded faults",
        lambda at: signatures.rebuild_covering_library(at.tables, at.store),
    ),
    "clusters": Command(
        "Group the faults into families",
        lambda at: signatures.rebuild_clusters(at.tables, at.store),
    ),
    "publish": Command(
        "Write the readings as JSON messages in gzip files and print their folder",
        lambda at: exchange.publish_readings(at.tables, at.store, compress=True).folder,
    ),
    "export_configs": Command(
        "Write the configurations as JSON documents and print their folder",
        lambda at: exchange.export_configs(at.tables, at.store).folder,
    ),
    "load_files": Command(
        "Append the message files in --files to the history",
        lambda at: exchange.load_message_files(at.store, at.required("files")),
    ),
    "archive": Command(
        "Write the readings of machines and fans in one folder per day",
        _archive_readings,
    ),
    "compact": Command(
        "Merge the small files that streams have appended",
        lambda at: compact_appends(at.store),
    ),
    "remove_copies": Command(
        "Replace the history by one without stored copies",
        lambda at: housekeeping.deduplicate_history(at.store),
    ),
    "hourly_summary": Command(
        "Merge the new readings into the hourly summary",
        lambda at: housekeeping.merge_hourly_summary(at.store),
    ),
    "machine_sketches": Command(
        "Replace the hourly sketches of reporting machines",
        lambda at: housekeeping.refresh_machine_sketches(at.store),
    ),
    "health_report": Command(
        "Replace the report with one line per machine",
        lambda at: housekeeping.refresh_health_report(at.store),
    ),
    "config_history": Command(
        "Replace the versions that applied and pending requests give each model's limits",
        lambda at: housekeeping.refresh_config_history(at.store, at.store),
    ),
    "audit_links": Command(
        "Store the orphaned rows and count them",
        lambda at: housekeeping.audit_links(at.store),
    ),
}


def _stream_command(
    summary: str, start_stream: Callable[..., StreamingQuery | None], *readers: Callable
) -> Command:
    return Command(
        summary,
        lambda at: start_stream(
            *(reader(at) for reader in readers), at.store, every=at.every
        ),
    )


_MESSAGES = Deployment.messages
_READINGS = Deployment.readings
_REQUESTS = Deployment.requests

STREAMS = {
    "ingest": Command(
        "Store valid messages and quarantine the others",
        lambda at: ingest.start_ingest(
            at.messages(),
            at.store,
            every=at.every,
            trust_clocks=at.options.trust_clocks,
        ),
    ),
    "event_times": _stream_command(
        "Record each message's own time and delay", ingest.start_event_times, _MESSAGES
    ),
    "dedupe": _stream_command(
        "Keep one message per machine and instant", dedupe.start_dedupe, _MESSAGES
    ),
    "status_board": _stream_command(
        "Keep each machine's newest values", aggregates.start_status_board, _MESSAGES
    ),
    "similarity_alerts": _stream_command(
        "Flag messages that resemble past faults",
        scoring.start_similarity_alerts,
        _MESSAGES,
    ),
    "fault_scoring": _stream_command(
        "Score messages with the detector", scoring.start_fault_scoring, _MESSAGES
    ),
    "hourly_alerts": _stream_command(
        "Count readings and alerts per hour", aggregates.start_hourly_alerts, _READINGS
    ),
    "alert_windows": _stream_command(
        "Track alerts in sliding windows", aggregates.start_alert_windows, _READINGS
    ),
    "online_machines": _stream_command(
        "Count the machines online per window",
        aggregates.start_online_machines,
        _READINGS,
    ),
    "machine_alerts": _stream_command(
        "Count each machine's faults and overheats",
        aggregates.start_machine_alerts,
        _READINGS,
    ),
    "database_copy": _stream_command(
        "Append the readings to the database too",
        ingest.start_database_copy,
        _READINGS,
        lambda at: at.database,
    ),
    "model_stats": _stream_command(
        "Keep the model statistics current", aggregates.start_model_stats, _READINGS
    ),
    "overheat_onsets": _stream_command(
        "Alert when oil crosses its limit", transitions.start_overheat_onsets, _READINGS
    ),
    "outages": _stream_command(
        "Report machines that fall silent", transitions.start_silence_alerts, _READINGS
    ),
    "failed_repairs": _stream_command(
        "Flag faults soon after a repair",
        repairs.start_failed_repairs,
        _REQUESTS,
        _READINGS,
    ),
    "requests": _stream_command(
        "Apply write requests in order", changes.start_change_replay, _REQUESTS
    ),
}


def _view_command(
    summary: str, build_report: Callable[..., DataFrame], *tables: Table
) -> Command:
    return Command(summary, lambda at: build_report(*map(at.tables.read, tables)))


_JOB_MODULES = (housekeeping, intake, prediction, signatures, statistics)
_STREAM_MODULES = (aggregates, dedupe, ingest, repairs, scoring, transitions)

RESULTS = {
    "top_anomalies": _view_command(
        "The most frequent machine and fault pairs",
        top_anomalies,
        statistics.ANOMALY_COUNTS,
    ),
    "model_ranking": _view_command(
        "The models, hottest first",
        model_ranking,
        statistics.MODEL_STATS,
        MACHINE_TYPES,
        BRANDS,
    ),
    "top_predicted": _view_command(
        "Machines with most predicted faults",
        top_predicted_machines,
        prediction.PREDICTIVE_ALERTS,
    ),
    "hourly_means": _view_command(
        "The summary per machine and hour", hourly_means, housekeeping.HOURLY_SUMMARY
    ),
    "reporting_machines": _view_command(
        "Machines per hour, day and week",
        reporting_machines,
        housekeeping.MACHINE_SKETCHES,
    ),
    "request_outcomes": Command(
        "What became of each write request",
        lambda at: intake.request_outcomes(at.store),
    ),
    "outages": Command(
        "Past and open outages", lambda at: transitions.outages(at.store)
    ),
    "alert_windows": Command(
        "Faults in sliding windows", lambda at: aggregates.ALERT_WINDOWS.read(at.store)
    ),
    "online_windows": Command(
        "Machines online per window",
        lambda at: aggregates.ONLINE_WINDOWS.read(at.store),
    ),
    "machine_alerts": Command(
        "Faults and overheats per machine",
        lambda at: aggregates.MACHINE_ALERTS.read(at.store),
    ),
    "failed_repairs": Command(
        "Repairs that a fault followed",
        lambda at: repairs.FAILED_REPAIRS.read(at.store),
    ),
    "dashboard": Command(
        "The counters, the alerts and --hours of charts",
        lambda at: dashboard.dashboard(at.store, timedelta(hours=at.options.hours)),
    ),
    **{
        table.name: _view_command("Stored table", lambda df: df, table)
        for module in (schemas, *_JOB_MODULES, *_STREAM_MODULES)
        for name, table in vars(module).items()
        if isinstance(table, Table) and not name.startswith("_")
    },
}
