"""Test how each streaming query handles late, duplicate and invalid input."""

import shutil
from datetime import timedelta

import pytest

from pitmetry.jobs.compaction import compact_appends
from pitmetry.operators import monitoring
from pitmetry.plans import monitoring as views
from pitmetry.plans import streams
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import CONFIGS, MACHINES, MESSAGES, READINGS
from pitmetry.sources.queue import kafka_records_to_deliveries
from pitmetry.streaming import (
    aggregates,
    dashboard,
    dedupe,
    ingest,
    scoring,
    transitions,
)
from pitmetry.streaming.following import StoredReadingsStream
from tests.builders import (
    timestamp_at,
    make_body,
    make_deliveries,
    make_df,
    make_reading,
    collect_sorted,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.streams import deliver_and_process, drain_with_restarts


def test_ingest_stores_each_valid_delivery_once_with_a_new_id(
    store, inbox, awkward_rows, awkward_dir
):
    for batch_idx in range(3):
        write_table(inbox.folder, MESSAGES, awkward_rows[MESSAGES][batch_idx::3])
        drain_with_restarts(
            ingest.start_ingest, [inbox.stream(MESSAGES).repartition(3)], store
        )
        deliver_and_process(inbox, ingest.start_ingest, store, MESSAGES, [])

    valid_messages_sql = get_statement("parts/valid_messages")
    expected_sql = f"SELECT * EXCLUDE (message_time) RENAME (received_at AS timestamp) FROM ({valid_messages_sql})"
    ingested = ingest.read_ingested_readings(store)
    assert_same_rows(
        ingested.drop("id", "wear_metals_ppm", "ingested_at"),
        run_sql(awkward_dir, expected_sql),
    )
    ids = collect_sorted(ingested, "id")
    assert len(set(ids)) == len(ids) and min(ids) > max(
        row["id"] for row in awkward_rows[READINGS]
    )
    assert store.read(READINGS).count() == len(awkward_rows[READINGS]) + len(ids)


def test_ingest_and_dashboard_resume_after_compaction(
    store, inbox, awkward_rows, awkward_dir
):
    for batch_idx in range(4):
        deliver_and_process(
            inbox,
            ingest.start_ingest,
            store,
            MESSAGES,
            awkward_rows[MESSAGES][batch_idx::4],
        )
        assert compact_appends(store) == (4 if batch_idx == 2 else 0)
        dashboard.refresh_dashboard(store)

    valid_ids = run_sql(
        awkward_dir,
        f"SELECT delivery_id FROM ({get_statement('parts/valid_messages')})",
    )
    assert_same_rows(
        ingest.read_ingested_readings(store).select("delivery_id"), valid_ids
    )
    assert_same_rows(
        store.read(ingest.QUARANTINE),
        run_sql(awkward_dir, get_statement("stream_quarantine")),
    )
    total = collect_sorted(
        dashboard.dashboard(store).filter("metric = 'total_records'"), "value"
    )
    assert (
        total
        == [len(set(collect_sorted(store.read(READINGS), "id")))]
        == [len(awkward_rows[READINGS]) + len(valid_ids)]
    )


def test_ingest_does_not_reuse_deleted_reading_id(store, inbox):
    deliver_and_process(
        inbox, ingest.start_ingest, store, MESSAGES, make_deliveries([make_body()])
    )
    (deleted_id,) = collect_sorted(ingest.read_ingested_readings(store), "id")
    store.replace(READINGS, store.read(READINGS).filter(f"id < {deleted_id}"))
    deliver_and_process(
        inbox, ingest.start_ingest, store, MESSAGES, make_deliveries([make_body()])
    )
    assert max(collect_sorted(store.read(READINGS), "id")) > deleted_id


def test_trust_clocks_uses_event_time_and_falls_back_to_received_time(store, inbox):
    messages = [make_body(timestamp="2025-03-31T23:30:05"), make_body(timestamp="soon")]
    write_table(inbox.folder, MESSAGES, make_deliveries(messages, seconds=60))
    ingest.start_ingest(
        inbox.stream(MESSAGES), store, trust_clocks=True
    ).awaitTermination()
    assert collect_sorted(
        ingest.read_ingested_readings(store), "delivery_id", "timestamp"
    ) == [(0, timestamp_at(5)), (1, timestamp_at(60))]


def test_running_ingest_picks_up_new_machines(spark, store, inbox):
    write_table(
        inbox.folder,
        MESSAGES,
        [
            {
                "delivery_id": 1,
                "received_at": timestamp_at(0),
                "body": make_body(machine_id="new"),
            }
        ],
    )
    query = ingest.start_ingest(
        inbox.stream(MESSAGES), store, every=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        store.append(MACHINES, make_df(spark, MACHINES, [{"machine_id": "new"}]))
        write_table(
            inbox.folder,
            MESSAGES,
            [
                {
                    "delivery_id": 2,
                    "received_at": timestamp_at(1),
                    "body": make_body(machine_id="new"),
                }
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(store.read(ingest.QUARANTINE), "delivery_id", "reason") == [
        (1, "unknown_machine")
    ]
    assert collect_sorted(ingest.read_ingested_readings(store), "delivery_id") == [2]


def test_dedupe_quarantines_messages_without_a_valid_key(store, inbox):
    bodies = [make_body(), make_body(machine_id=7), make_body(timestamp="hier"), "PING"]
    deliver_and_process(
        inbox, dedupe.start_dedupe, store, MESSAGES, make_deliveries(bodies)
    )
    assert (
        collect_sorted(store.read(dedupe.UNIDENTIFIED_MESSAGES), "delivery_id", "body")
        == list(enumerate(bodies))[1:]
    )


def test_dedupe_handles_redeliveries_and_batches_without_valid_messages(store, inbox):
    bodies = [
        make_body(),
        make_body(oil_temp_c=2),
        make_body(machine_id=""),
        make_body(timestamp="9999-01-01T00:00:00"),
    ]
    invalid_bodies = [None, "", make_body(machine_id=None)]
    for batch in (
        [],
        make_deliveries(invalid_bodies),
        make_deliveries(bodies) * 2,
        make_deliveries(bodies),
    ):
        deliver_and_process(inbox, dedupe.start_dedupe, store, MESSAGES, batch)
    unique_messages = collect_sorted(
        store.read(dedupe.UNIQUE_MESSAGES), "delivery_id", "body"
    )
    assert unique_messages == [
        (delivery_id, bodies[delivery_id]) for delivery_id in (0, 2, 3)
    ]
    assert (
        collect_sorted(store.read(dedupe.UNIDENTIFIED_MESSAGES), "body")
        == invalid_bodies
    )


def test_late_reading_moves_onset_to_previous_day(store, inbox):
    deliver_and_process(
        inbox,
        transitions.start_overheat_onsets,
        store,
        READINGS,
        [make_reading(1, 3600, "quiet", oil_temp_c=200)],
    )
    assert collect_sorted(store.read(transitions.OVERHEAT_ONSETS), "id") == [1]
    deliver_and_process(
        inbox,
        transitions.start_overheat_onsets,
        store,
        READINGS,
        [make_reading(2, 0, "quiet", oil_temp_c=200)],
    )
    assert collect_sorted(store.read(transitions.OVERHEAT_ONSETS), "id") == [2]


def test_late_readings_shorten_then_retract_outage(store, inbox):
    def process_and_get_outages(*rows):
        deliver_and_process(
            inbox, transitions.start_silence_alerts, store, READINGS, rows
        )
        return collect_sorted(transitions.outages(store), "last_seen", "back_at")

    assert process_and_get_outages(make_reading(1, 0), make_reading(2, 360, "B")) == [
        (timestamp_at(0), None)
    ]
    assert process_and_get_outages(make_reading(3, 360)) == [
        (timestamp_at(0), timestamp_at(360))
    ]
    assert process_and_get_outages(
        make_reading(4, 120), make_reading(0, 360), make_reading(9, 360)
    ) == [(timestamp_at(120), timestamp_at(360))]
    assert process_and_get_outages(make_reading(5, 240)) == []


def test_scoring_reuses_original_model_after_restart(spark, store, inbox):
    message = {"received_at": timestamp_at(0), "body": make_body(vibration_rms_mm_s=85)}
    write_table(inbox.folder, MESSAGES, [{"delivery_id": 1, **message}])
    drain_with_restarts(scoring.start_fault_scoring, [inbox.stream(MESSAGES)], store)
    store.replace(
        READINGS, make_df(spark, READINGS, [make_reading(i) for i in range(200)])
    )
    deliver_and_process(
        inbox,
        scoring.start_fault_scoring,
        store,
        MESSAGES,
        [{"delivery_id": 2, **message}],
    )
    (_, first_score), (_, second_score) = collect_sorted(
        store.read(scoring.MESSAGE_SCORES), "delivery_id", "probability"
    )
    assert first_score == second_score > 0


def test_dashboard_reflects_ingested_and_replaced_readings(
    spark, store, inbox, awkward_rows
):
    def refresh_and_assert_matches_batch():
        dashboard.refresh_dashboard(store)
        panels = dashboard.dashboard(store, timedelta(days=3))
        readings = store.read(READINGS)
        now = monitoring.get_latest_timestamp(readings)
        counters = (
            monitoring.global_monitoring(readings, store.read(MACHINES), now)
            .drop("last_update")
            .first()
        )
        assert (
            dict(collect_sorted(panels.filter("panel = 'counters'"), "metric", "value"))
            == counters.asDict()
        )
        assert collect_sorted(
            panels.filter("panel = 'alerts'"), "id"
        ) == collect_sorted(monitoring.active_alerts(readings, now), "id")
        points = monitoring.dashboard_series(
            readings, now - timedelta(days=3), now
        ).drop("point_no")
        assert_same_rows(
            panels.filter(panels["panel"].isin(*monitoring.PANELS)).drop("alert_label"),
            points,
        )

    refresh_and_assert_matches_batch()
    for batch_idx in range(2):
        deliver_and_process(
            inbox,
            ingest.start_ingest,
            store,
            MESSAGES,
            awkward_rows[MESSAGES][batch_idx::2],
        )
        refresh_and_assert_matches_batch()
    store.replace(
        READINGS, make_df(spark, READINGS, [make_reading(1, alert_label="Fuite")])
    )
    refresh_and_assert_matches_batch()


def test_future_timestamp_does_not_empty_dashboard(store, inbox):
    messages = [
        make_body(timestamp="2025-05-01T00:00:00", alert_label="Fuite"),
        make_body(timestamp="2035-01-01T00:00:00"),
    ]
    for message in messages:
        write_table(
            inbox.folder,
            MESSAGES,
            make_deliveries([message], seconds=30 * 86_400 + 1860),
        )
        ingest.start_ingest(
            inbox.stream(MESSAGES), store, trust_clocks=True
        ).awaitTermination()
        dashboard.refresh_dashboard(store)
        panel_names = collect_sorted(
            dashboard.dashboard(store).filter("panel <> 'counters'"), "panel"
        )
        assert panel_names == ["alerts", "fuel", "oil_temp", "vibration"]


def test_time_range_queries_prune_date_partitions(spark, store, inbox):
    offset_seconds = 30 * 86_400
    messages = make_deliveries([make_body()]) + make_deliveries(
        [make_body(alert_label="x")], offset_seconds
    )
    deliver_and_process(inbox, ingest.start_ingest, store, MESSAGES, messages)
    dashboard.refresh_dashboard(store)
    total = store.read(READINGS).count()
    # Corrupt the first day's file so the queries fail unless that partition is pruned.
    with open(
        min(ingest.read_ingested_readings(store).inputFiles()).removeprefix("file:"),
        "wb",
    ) as file:
        file.write(b"not parquet")
    assert (
        views.dashboard_series(
            spark,
            store,
            timestamp_at(offset_seconds),
            timestamp_at(offset_seconds + 60),
        ).count()
        == 3
    )
    assert collect_sorted(
        views.active_alerts(spark, store, timestamp_at(offset_seconds)), "alert_label"
    ) == ["x"]
    assert collect_sorted(
        views.global_monitoring(spark, store), "total_records", "recent_alerts"
    ) == [(total, 1)]


def test_stored_readings_stream_counts_each_reading_exactly_once(
    spark, store, inbox, awkward_rows, awkward_dir
):
    for batch_idx in range(4):
        deliver_and_process(
            inbox,
            ingest.start_ingest,
            store,
            MESSAGES,
            awkward_rows[MESSAGES][batch_idx::4],
        )
        compact_appends(store)
        for folder in store.superseded(READINGS):
            shutil.rmtree(folder)
        if batch_idx != 1:
            drain_with_restarts(
                aggregates.start_machine_alerts, [StoredReadingsStream(store)], store
            )
    aggregates.start_machine_alerts(
        StoredReadingsStream(store), store
    ).awaitTermination()
    assert_same_rows(
        aggregates.MACHINE_ALERTS.read(store),
        run_sql(awkward_dir, get_statement("ingest_to_alerts_job")),
    )
    reading_count = sum(
        collect_sorted(streams.stream_hourly_alerts(spark, store), "readings")
    )
    assert reading_count == store.read(READINGS).filter("timestamp IS NOT NULL").count()


def test_stored_readings_stream_joins_with_file_stream(spark, store, awkward_dir):
    expected = run_sql(awkward_dir, get_statement("stream_faults_after_service"))
    assert_same_rows(streams.stream_faults_after_service(spark, store), expected)


def test_machine_added_mid_stream_triggers_overheat_alert(spark, store, inbox):
    store.replace(READINGS, make_df(spark, READINGS, []))
    query = transitions.start_overheat_onsets(
        StoredReadingsStream(store), store, every=timedelta(milliseconds=200)
    )

    def wait_for_batches():
        target_batch_id = (query.lastProgress or {"batchId": -1})["batchId"] + 2
        while (query.lastProgress or {"batchId": -1})["batchId"] < target_batch_id:
            assert not query.awaitTermination(0.1)

    try:
        wait_for_batches()
        join_keys = {"type_id": 77, "brand_id": 77}
        store.append(
            MACHINES, make_df(spark, MACHINES, [{"machine_id": "new", **join_keys}])
        )
        store.append(
            CONFIGS,
            make_df(
                spark,
                CONFIGS,
                [{"config_id": 777, "temp_threshold_max": 40, **join_keys}],
            ),
        )
        deliver_and_process(
            inbox,
            ingest.start_ingest,
            store,
            MESSAGES,
            make_deliveries([make_body(machine_id="new", oil_temp_c=50)]),
        )
        wait_for_batches()
    finally:
        query.stop()
    assert collect_sorted(
        store.read(transitions.OVERHEAT_ONSETS), "machine_id", "temp_max"
    ) == [("new", 40)]


def test_database_copy_writes_each_reading_exactly_once(store, inbox, database):
    database.append(READINGS, store.read(READINGS).filter("id % 2 = 0"))
    for _ in range(2):
        deliver_and_process(
            inbox, ingest.start_ingest, store, MESSAGES, make_deliveries([make_body()])
        )
        ingest.start_database_copy(
            StoredReadingsStream(store), database, store
        ).awaitTermination()
    assert_same_rows(database.read(READINGS), store.read(READINGS))


def test_hourly_counts_by_label_include_late_readings(store, inbox):
    for seconds, label in [
        (0, "Fuite"),
        (9 * 86_400, None),
        (1, "Fuite"),
        (2, "Normal"),
    ]:
        write_table(
            inbox.folder, READINGS, [make_reading(seconds, seconds, alert_label=label)]
        )
    readings = inbox.stream(READINGS, files_per_batch=1)
    aggregates.start_hourly_alerts(
        readings, store, keys=["alert_label"]
    ).awaitTermination()
    hourly_counts = aggregates.hourly_alerts(["alert_label"]).read(store)
    assert collect_sorted(hourly_counts, "alert_label", "readings", "alerts") == [
        (None, 1, 0),
        ("Fuite", 2, 2),
        ("Normal", 1, 0),
    ]


def test_kafka_records_convert_to_deliveries_with_unique_ids(spark):
    records = spark.sql("""
        SELECT partition, CAST(5 AS BIGINT) AS offset, current_timestamp() AS timestamp, encode('é', 'UTF-8') AS value
        FROM VALUES (0), (1) AS topic (partition)
        """)
    deliveries = kafka_records_to_deliveries(records)
    assert deliveries.dtypes == list(MESSAGES.columns.items())
    assert collect_sorted(deliveries, "delivery_id", "body") == [
        (5, "é"),
        (2**48 + 5, "é"),
    ]
