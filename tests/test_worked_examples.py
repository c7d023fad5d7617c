"""Test reports on small inputs against hand-calculated results."""

from datetime import date

from pitmetry.operators import availability, limits, network, quality, ventilation
from pitmetry.schemas import (
    CONFIGS,
    FAN_READINGS,
    MACHINES,
    MAINTENANCE_LOG,
    MESSAGES,
    READINGS,
    STATUS_LOG,
)
from tests.builders import (
    timestamp_at,
    make_body,
    make_df,
    make_reading,
    collect_sorted,
)

MARCH, APRIL = date(2025, 3, 31), date(2025, 4, 1)


def make_single_machine_df(spark):
    return make_df(
        spark,
        MACHINES,
        [{"machine_id": "A", "type_id": 1, "brand_id": 2, "localisation_id": 3}],
    )


def make_messages_df(spark, time_offsets):
    """Build a DataFrame with one delivery per (sent, received) pair of offsets in seconds."""
    messages = [
        (
            make_body(timestamp=f"{timestamp_at(sent):%Y-%m-%dT%H:%M:%S}"),
            timestamp_at(received),
        )
        for sent, received in time_offsets
    ]
    rows = [
        {"delivery_id": i, "body": body, "received_at": received_at}
        for i, (body, received_at) in enumerate(messages)
    ]
    return make_df(spark, MESSAGES, rows)


def test_zeros_count_as_false_alarms_but_do_not_affect_suggested_limit(spark):
    rows = [
        make_reading(i, tbn_value=value) for i, value in enumerate([0, 5, 7, 9, None])
    ]
    readings = make_df(
        spark, READINGS, [*rows, make_reading(9, tbn_value=1, alert_label="Fuite")]
    )
    lookup_dfs = make_single_machine_df(spark), make_df(
        spark, CONFIGS, [{"config_id": 1, "type_id": 1, "brand_id": 2, "tbn_min": 6}]
    )
    review = limits.review_limits(readings, *lookup_dfs)
    assert collect_sorted(
        review, "measure", "normal_values", "false_alarms", "suggested_limit"
    ) == [("tbn_value", 4, 2, 1.0)]
    assert (
        limits.threshold_breaches(
            readings.filter("alert_label = 'Normal'"), *lookup_dfs
        ).count()
        == 2
    )


def test_delay_uses_first_delivery_and_excludes_skewed_clocks(spark):
    messages = make_messages_df(
        spark, [(0, 10), (0, 500), (10, 120), (20, 230), (900, 0)]
    )
    report = network.compute_delivery_quality(messages, make_single_machine_df(spark))
    assert collect_sorted(report, *report.columns) == [
        (3, 4, 1, 1, 1, 110.0, 100.0, 210.0)
    ]


def test_gap_and_jitter_are_relative_to_previously_received_delivery(spark):
    timings = network.compute_delivery_timing(
        make_messages_df(spark, [(0, 1), (10, 40), (20, 23)])
    )
    expected_seconds = [(1, None, None), (30, -10, 27), (3, 20, 2)]
    expected = [
        (i, *(value and value * 10**6 for value in row))
        for i, row in enumerate(expected_seconds)
    ]
    assert (
        collect_sorted(timings, "delivery_id", "delay_us", "gap_us", "jitter_us")
        == expected
    )


def test_lost_reports_are_counted_only_while_machine_is_online(spark):
    readings = make_df(
        spark,
        READINGS,
        [make_reading(i, seconds) for i, seconds in enumerate([0, 10, 41, 1790, 1810])],
    )
    report = network.estimate_lost_reports(readings, make_single_machine_df(spark))
    assert collect_sorted(report, "reading_date", "stored", "lost", "loss_rate") == [
        (MARCH, 4, 2, 1 / 3),
        (APRIL, 1, 1, 0.5),
    ]


def test_meter_drop_of_at_least_one_hour_is_a_reset(spark):
    meter_values = [100, 99.5, 0, None, 3, 4, 3]
    readings = make_df(
        spark,
        READINGS,
        [make_reading(i, i, hours_hmr=hours) for i, hours in enumerate(meter_values)],
    )
    assert collect_sorted(
        quality.find_meter_resets(readings), "id", "hours_before", "hours_after"
    ) == [(4, 99.5, 3), (6, 4, 3)]


def test_duplicate_intervention_detection_is_null_safe(spark):
    entry = {"machine_id": "A", "date_intervention": MARCH}
    log = [
        {"log_id": i, "cout_pieces": cost, **entry}
        for i, cost in enumerate([None, 10, None, 11, None])
    ]
    duplicates = quality.find_duplicate_interventions(
        make_df(spark, MAINTENANCE_LOG, log)
    )
    assert collect_sorted(duplicates, "log_id", "original_id") == [(2, 0), (4, 0)]


def test_fan_stoppage_continues_until_nonzero_speed(spark):
    speeds = enumerate([900, 0, None, 0, 900, 0])
    rows = [
        {
            "log_id": i,
            "timestamp": timestamp_at(i),
            "fan_id": "F",
            "vitesse_rotation_rpm": rpm,
        }
        for i, rpm in speeds
    ]
    stoppages = ventilation.find_fan_stoppages(make_df(spark, FAN_READINGS, rows))
    assert collect_sorted(stoppages, "started_at", "ended_at", "readings") == [
        (timestamp_at(1), timestamp_at(3), 2),
        (timestamp_at(5), timestamp_at(5), 1),
    ]


def test_status_spans_midnight_and_repeated_breakdown_counts_once(spark):
    statuses = ["Actif", "En panne", "En panne", None, "actif", "Actif", "Réformé"]
    changes = zip([-1, 0, 1, 1.25, 1.5, 2, 5], statuses)
    log = [
        {
            "change_id": i,
            "machine_id": "A",
            "changed_at": timestamp_at(hours * 3600),
            "status": status,
        }
        for i, (hours, status) in enumerate(changes)
    ]
    report = availability.compute_daily_availability(
        make_df(spark, STATUS_LOG, log),
        make_single_machine_df(spark),
        timestamp_at(5 * 3600),
    )
    assert collect_sorted(report, *report.columns) == [
        (3, 1, MARCH, 1, 0.5, 0, 1, 2 / 3),
        (3, 1, APRIL, 3, 1, 0.5, 0, 0.75),
    ]
