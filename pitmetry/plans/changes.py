"""Queries that apply logged write requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitmetry.jobs import intake
from pitmetry.jobs.housekeeping import CONFIG_HISTORY, refresh_config_history
from pitmetry.operators import requests
from pitmetry.plans.workspace import TableSourceLike, new_store, stream
from pitmetry.schemas import CONFIGS, MACHINES, MAINTENANCE_LOG, REQUESTS
from pitmetry.streaming.changes import start_change_replay


def brand_intake_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Add the requested brands, and return each request with its outcome and new id."""
    store = new_store(spark, data)
    intake.add_brands(store, store.read(REQUESTS))
    return store.read(intake.BRAND_LEDGER).select(
        "request_id", "name", "outcome", "brand_id"
    )


def machine_intake_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Add the requested machines, and return the fleet with each new machine's request id."""
    store = new_store(spark, data)
    intake.add_machines(store, store.read(REQUESTS))
    accepted_requests = store.read(intake.MACHINE_LEDGER).filter(requests.is_accepted())
    return store.read(MACHINES).join(
        accepted_requests.select("machine_id", "request_id"), "machine_id", "left"
    )


def config_update_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Apply the requested limits, and return each configuration with its latest applied request id."""
    store = new_store(spark, data)
    intake.update_configs(store, store.read(REQUESTS))
    latest_updates = requests.get_latest_config_updates(
        store.read(intake.CONFIG_LEDGER)
    )
    return store.read(CONFIGS).join(
        latest_updates.select("config_id", "request_id"), "config_id", "left"
    )


def maintenance_intake_job(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Record the reported interventions, and return the new log entries with their machine's status."""
    store = new_store(spark, data)
    intake.record_maintenance(store, store.read(REQUESTS))
    statuses = store.read(MACHINES).select(
        "machine_id", F.col("status").alias("machine_status")
    )
    return (
        store.read_writes(MAINTENANCE_LOG, store.writes(MAINTENANCE_LOG.name))
        .join(
            store.read(intake.MAINTENANCE_LEDGER).select("log_id", "request_id"),
            "log_id",
        )
        .join(statuses, "machine_id", "left")
        .select("request_id", *MAINTENANCE_LOG.columns, "machine_status")
    )


def machine_reactivation(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Reactivate serviced machines, and return every machine's old and new status."""
    store = new_store(spark, data)
    original_machines = store.read(MACHINES)
    decisions = requests.validate_maintenance_requests(
        store.read(REQUESTS), original_machines
    )
    store.replace(MACHINES, requests.reactivate_machines(original_machines, decisions))
    return (
        original_machines.select("machine_id", F.col("status").alias("old_status"))
        .join(store.read(MACHINES).select("machine_id", "status"), "machine_id")
        .join(requests.count_interventions_per_machine(decisions), "machine_id", "left")
        .fillna({"interventions": 0})
    )


def config_history(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Write and return the SCD Type 2 history of each model's adjustable limits."""
    store = new_store(spark, data)
    refresh_config_history(store.base, store)
    return store.read(CONFIG_HISTORY)


def change_log_replay(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Replay all four request types as one ordered stream, and return each request's outcome."""
    store = new_store(spark, data)
    start_change_replay(stream(spark, data, REQUESTS), store).awaitTermination()
    return intake.request_outcomes(store)
