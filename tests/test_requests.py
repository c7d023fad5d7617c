"""Tests for write requests and registrations: ordering, idempotency and crash recovery."""

from itertools import count

import pytest

from pitmetry.jobs import intake, registration
from pitmetry.jobs.housekeeping import deduplicate_history
from pitmetry.jobs.main_path import queue_to_statistics
from pitmetry.plans import changes, monitoring
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import (
    BATCHES,
    BRANDS,
    CONFIGS,
    MACHINE_TYPES,
    MACHINES,
    MAINTENANCE_LOG,
    MESSAGES,
    REQUESTS,
    SITES,
)
from pitmetry.sources.store import Store
from pitmetry.sources.tables import ParquetFolder
from pitmetry.starter import build_starter_batches, build_starter_types
from pitmetry.streaming.changes import start_change_replay
from tests.builders import (
    Crash,
    CrashingStore,
    make_body,
    make_deliveries,
    make_df,
    make_request,
    collect_sorted,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql

CHANGED_TABLES = (BRANDS, MACHINES, CONFIGS, MAINTENANCE_LOG)
VALID_DATES = ("2025-03-31", "2024-02-29", "2025-04-01")


def deduplicate_and_sort(requests):
    unique_requests = {row["request_id"]: row for row in requests}.values()
    return sorted(
        unique_requests, key=lambda row: (row["received_at"], row["request_id"])
    )


def apply_sequentially(rows_by_table):
    """Apply insert requests one at a time, as a web server would, and return the inserted keys by request ID."""
    keys = {
        table: {row[table.key] for row in rows_by_table[table]}
        for table in (*CHANGED_TABLES, MACHINE_TYPES, SITES)
    }
    brand_names = {row["name"] for row in rows_by_table[BRANDS]}
    inserted_keys = {}
    for row in deduplicate_and_sort(rows_by_table[REQUESTS]):
        lengths = {
            name: len(value or "")
            for name, value in row.items()
            if isinstance(value, str | None)
        }
        if row["route"] == "add_brand":
            table, key = BRANDS, max(keys[BRANDS]) + 1
            fields_valid = (
                0 < lengths["name"] <= 100
                and lengths["country"] <= 50
                and lengths["support_contact"] <= 100
            )
            accepted = fields_valid and row["name"] not in brand_names
            brand_names |= {row["name"]} if accepted else set()
        elif row["route"] == "add_machine":
            table, key = MACHINES, row["machine_id"]
            foreign_keys_valid = all(
                row[column] in keys[parent] | {None}
                for column, parent in MACHINES.links.items()
            )
            fields_valid = 0 < lengths["machine_id"] <= 50 and row["date_achat"] in (
                *VALID_DATES,
                None,
            )
            accepted = (
                fields_valid
                and foreign_keys_valid
                and row["type_id"] is not None
                and key not in keys[MACHINES]
            )
        elif row["route"] == "add_maintenance":
            table, key = MAINTENANCE_LOG, max(keys[MAINTENANCE_LOG]) + 1
            fields_valid = (
                row["date_intervention"] in VALID_DATES and lengths["technicien"] <= 100
            )
            accepted = (
                fields_valid
                and (row["cout"] or 0) < 99999999.995
                and row["machine_id"] in keys[MACHINES] | {None}
            )
        else:
            continue
        if accepted:
            keys[table].add(key)
            inserted_keys[row["request_id"]] = str(key)
    return inserted_keys


def test_replay_matches_sequential_execution(spark, awkward_dir, awkward_rows):
    outcomes_df = changes.change_log_replay(spark, awkward_dir)
    assert dict(
        collect_sorted(
            outcomes_df.filter("outcome = 'added'"), "request_id", "record_key"
        )
    ) == apply_sequentially(awkward_rows)
    expected_ids = {
        row["request_id"] for row in awkward_rows[REQUESTS] if row["route"] != "ping"
    }
    assert collect_sorted(outcomes_df, "request_id") == sorted(expected_ids)


def test_replay_orders_requests_across_backlog_of_over_1000_files(
    store, inbox, awkward_rows
):
    requests = awkward_rows[REQUESTS]
    for batch in (requests[::2], *[[]] * 1000, requests[1::2]):
        write_table(inbox.folder, REQUESTS, batch)
    start_change_replay(inbox.stream(REQUESTS), store).awaitTermination()
    added_df = intake.request_outcomes(store).filter("outcome = 'added'")
    assert dict(
        collect_sorted(added_df, "request_id", "record_key")
    ) == apply_sequentially(awkward_rows)


def test_jobs_sharing_a_store_produce_consistent_results(
    spark, store, inbox, awkward_dir
):
    intake.apply_requests(store, store.read(REQUESTS).filter("request_id % 3 > 0"))
    for query in (changes.config_history, monitoring.overheats_under_changing_limits):
        assert_same_rows(
            query(spark, store), run_sql(awkward_dir, get_statement(query.__name__))
        )

    machine_id = min(
        collect_sorted(
            store.read(MACHINES).join(store.read(MACHINE_TYPES), "type_id"),
            "machine_id",
        )
    )
    write_table(
        inbox.folder,
        MESSAGES,
        make_deliveries(
            make_body(machine_id=machine_id, oil_temp_c=temp) for temp in (1, 2, 2)
        ),
    )
    assert (
        sum(
            collect_sorted(
                queue_to_statistics(inbox.stream(MESSAGES), store), "new_releves"
            )
        )
        == 3
    )
    deduplicate_history(store)
    assert (
        sum(
            collect_sorted(
                queue_to_statistics(inbox.stream(MESSAGES), store), "new_releves"
            )
        )
        == 2
    )

    brand_request_df = make_df(
        spark, REQUESTS, [make_request(-1, "add_brand", name="Retour")]
    )
    intake.add_brands(store, brand_request_df)
    registration.bootstrap(
        store, build_starter_batches(spark), build_starter_types(spark)
    )
    assert intake.request_outcomes(store).isEmpty()
    intake.add_brands(store, brand_request_df)
    assert collect_sorted(store.read(BRANDS).filter("name = 'Retour'"), "brand_id") == [
        9
    ]


def test_replay_of_overlapping_batches_matches_single_batch(
    spark, store, awkward_rows, tmp_path
):
    requests = deduplicate_and_sort(awkward_rows[REQUESTS])
    inbox = ParquetFolder(spark, tmp_path / "inbox")
    for batch in (requests[:80], requests[70:]):
        write_table(inbox.folder, REQUESTS, batch)
        start_change_replay(inbox.stream(REQUESTS), store).awaitTermination()
    single_batch_store = Store(spark, tmp_path / "at_once", store.base)
    intake.apply_requests(single_batch_store, single_batch_store.read(REQUESTS))
    for table in CHANGED_TABLES:
        assert_same_rows(store.read(table), single_batch_store.read(table))


def test_request_can_only_reference_previously_created_records(spark, store):
    new_brand_id = max(collect_sorted(store.read(BRANDS), "brand_id")) + 1
    machine_fields = {"machine_id": "N1", "type_id": 0, "brand_id": new_brand_id}
    maintenance_fields = {"machine_id": "N1", "date_intervention": "2025-04-01"}
    requests = [
        make_request(1, "add_machine", **machine_fields),
        make_request(2, "add_brand", name="Neuf"),
        make_request(3, "add_maintenance", **maintenance_fields),
        make_request(4, "add_machine", **machine_fields),
        make_request(5, "add_maintenance", **maintenance_fields),
    ]
    intake.apply_requests(store, make_df(spark, REQUESTS, requests))
    outcomes = [
        outcome
        for _, outcome in collect_sorted(
            intake.request_outcomes(store), "request_id", "outcome"
        )
    ]
    assert outcomes == ["unknown_brand", "added", "unknown_machine", "added", "added"]


def test_late_request_does_not_overwrite_newer_thresholds(spark, store):
    for request_id, temp in [(2, 70), (1, 99)]:
        update = make_request(
            request_id, "update_config", config_id=1, limits={"temp": temp}
        )
        intake.update_configs(store, make_df(spark, REQUESTS, [update]))
    config_df = store.read(CONFIGS).filter("config_id = 1")
    assert collect_sorted(config_df, "temp_threshold_max", "idle_time_max_pct") == [
        (70, None)
    ]


def test_maintenance_intake_recovers_from_crash_after_each_write(
    store, awkward_dir, awkward_rows
):
    for crash_count in count():
        try:
            intake.record_maintenance(
                CrashingStore(store, writes=1), store.read(REQUESTS)
            )
            break
        except Crash:
            assert crash_count < 3
    assert crash_count == 3
    new_entry_count = run_sql(
        awkward_dir, get_statement("maintenance_intake_job")
    ).num_rows
    assert (
        store.read(MAINTENANCE_LOG).count()
        == len(awkward_rows[MAINTENANCE_LOG]) + new_entry_count
    )
    expected_statuses = run_sql(
        awkward_dir, get_statement("machine_reactivation")
    ).select(["machine_id", "status"])
    assert_same_rows(
        store.read(MACHINES).select("machine_id", "status"), expected_statuses
    )
    assert_same_rows(
        store.read(MACHINES).drop("status"), store.base.read(MACHINES).drop("status")
    )


@pytest.mark.parametrize(
    "job, inbox, table",
    [
        (intake.add_brands, REQUESTS, BRANDS),
        (intake.add_machines, REQUESTS, MACHINES),
        (registration.create_lookups, BATCHES, SITES),
        (registration.register_named_brands, BATCHES, MACHINES),
        (registration.register_every_brand, BATCHES, MACHINES),
        (registration.add_named_configs, BATCHES, CONFIGS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_preserves_existing_rows_and_is_idempotent(store, job, inbox, table):
    before_df = store.read(table)
    job(store, store.read(inbox))
    after_df = store.read(table)
    assert (
        before_df.exceptAll(after_df).isEmpty() and after_df.count() > before_df.count()
    )
    job(store, store.read(inbox))
    assert_same_rows(store.read(table), after_df)
