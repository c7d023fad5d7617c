"""Tests for decoding and publishing JSON messages. The malformed bodies are synthetic test data."""

import gzip
import json
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitmetry.jobs.exchange import load_message_files, publish_readings
from pitmetry.operators.messages import (
    MESSAGE_KEYS,
    decode_messages,
    profile_message_keys,
)
from pitmetry.plans import history
from pitmetry.schemas import MACHINES, MEASURES, MESSAGES, READINGS
from pitmetry.sources.store import Store
from pitmetry.sources.tables import ParquetFolder
from pitmetry.streaming.ingest import QUARANTINE, read_ingested_readings
from tests.builders import (
    make_body,
    with_read_counter,
    make_deliveries,
    make_df,
    make_reading,
    collect_sorted,
    write_table,
)
from tests.comparison import assert_same_rows, run_sql


def make_messages_df(spark, bodies):
    return make_df(spark, MESSAGES, make_deliveries(bodies))


def decode_bodies(spark, bodies, *columns):
    rows = collect_sorted(
        decode_messages(make_messages_df(spark, bodies)), "delivery_id", *columns
    )
    return [tuple(values) for _, *values in rows]


def test_only_strict_json_objects_are_accepted(spark):
    malformed_bodies = [
        make_body().replace('"', "'"),
        make_body() + "}",
        make_body() + "]",
        make_body() + ",1",
        make_body() + ",null]} rest",
        make_body() + ',{}],"more":[1',
        make_body() + " // note",
        "﻿" + make_body(),
        make_body({"extra": "01"}),
        make_body({"extra": "+1"}),
        make_body({"extra": "-Infinity"}),
        make_body({"extra": '{"deep": [NaN]}'}),
        make_body({"alert_label": '"tab\tinside"'}),
        make_body({"extra": '"tab\tinside"'}),
        make_body({"extra": r'"\x41"'}),
        '"text"',
        make_body()[:-1] + ", 1: 2}",
        make_body({"extra": "1."}),
    ]
    assert decode_bodies(spark, malformed_bodies, "reason") == [("malformed",)] * len(
        malformed_bodies
    )


def test_extreme_exponents_decode_without_hanging(spark):
    literals = [
        "1e-99999999",
        '"1e-99999999"',
        "1e99999999",
        '"1e99999999"',
        '"12500e-00004"',
    ]
    actual = decode_bodies(
        spark,
        [make_body({"oil_temp_c": text}) for text in literals],
        "oil_temp_c",
        "reason",
    )
    assert actual == [
        (0, None),
        (0, None),
        (None, "overflow"),
        (None, "overflow"),
        (Decimal("1.25"), None),
    ]


def test_fast_path_matches_full_parser(spark, awkward_rows):
    bodies = [row["body"] for row in awkward_rows[MESSAGES] if row["body"]]
    suffixes = [
        ', "idle_time_pct": 1000}',
        ', "idle_time_pct": 2}',
        ', "_corrupt": 1}',
        ', "extra": 1.2.3}',
    ]
    bodies += [make_body()[:-1] + suffix for suffix in suffixes] + [
        make_body({"amperage": "1."}),
        make_body({"amperage": "-0.00004"}),
    ]
    # A leading space is insignificant in JSON but bypasses the fast path.
    original_df, padded_df = (
        decode_messages(make_messages_df(spark, [prefix + text for text in bodies]))
        for prefix in ("", " ")
    )
    assert_same_rows(original_df.drop("body"), padded_df.drop("body"))


def test_duplicate_key_uses_last_value_even_when_escaped(spark):
    bodies = [
        make_body(oil_temp_c="n/a")[:-1] + r', "oil_temp_c": 70}',
        make_body()[:-1] + ', "oil_temp_c": null}',
        make_body({"extra": '{"a": 1, "a": 2}'}),
    ]
    assert decode_bodies(spark, bodies, "reason", "oil_temp_c") == [
        (None, 70),
        (None, None),
        (None, 1.5),
    ]
    profile = profile_message_keys(make_messages_df(spark, bodies)).filter(
        "key_name IN ('oil_temp_c', 'extra')"
    )
    expected = [
        ("extra", "object", 1),
        ("oil_temp_c", "null", 1),
        ("oil_temp_c", "number", 2),
    ]
    assert collect_sorted(profile, "key_name", "value_kind", "deliveries") == expected


def test_numbers_are_rounded_from_exact_decimal_literals(spark):
    cases = {
        "1.005": (None, Decimal("1.01")),
        "-1.005": (None, Decimal("-1.01")),
        "1.00499999999999999999": (None, Decimal("1.00")),
        "1005e-3": (None, Decimal("1.01")),
        "1e-400": (None, 0),
        "99999999.994999999999": (None, Decimal("99999999.99")),
        "99999999.995": ("overflow", None),
        "1e400": ("overflow", None),
        "9" * 60: ("overflow", None),
        '"1e400"': ("overflow", None),
        '"NaN"': ("bad_number", None),
        '"Infinity"': ("bad_number", None),
        '"0x10"': ("bad_number", None),
        "{}": ("bad_number", None),
    }
    bodies = [make_body({"oil_temp_c": text}) for text in cases]
    assert decode_bodies(spark, bodies, "reason", "oil_temp_c") == list(cases.values())


def test_long_numbers_keep_precision_on_both_decode_paths(spark):
    long_literal = "1.004" + "9" * 45
    cases = [
        (
            {"idle_time_pct": "1.00499999999999999999e0"},
            (Decimal("1.00"), "Normal", "A"),
        ),
        (
            {"idle_time_pct": "9.9999499999999999999e2"},
            (Decimal("999.99"), "Normal", "A"),
        ),
        ({"idle_time_pct": long_literal}, (Decimal("1.00"), "Normal", "A")),
        (
            {"idle_time_pct": long_literal, "alert_label": "null"},
            (Decimal("1.00"), None, "A"),
        ),
        (
            {"idle_time_pct": "0e99", "alert_label": "1.50", "machine_id": "1e3"},
            (0, "1.50", "1e3"),
        ),
        (
            {"alert_label": r'"a\" 1.50 \\"', "extra": str(list(range(20_000)))},
            (1.5, 'a" 1.50 \\', "A"),
        ),
    ]
    bodies = [prefix + make_body(raw) for prefix in ("", " ") for raw, _ in cases]
    actual = decode_bodies(
        spark, bodies, "reason", "idle_time_pct", "alert_label", "machine_id"
    )
    assert actual == [(None, *values) for _, values in cases] * 2


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.decimals(-1100, 1100, places=3) | st.decimals(-1100, 1100, places=22),
        min_size=50,
        max_size=200,
    )
)
def test_rounding_and_overflow_match_decimal_arithmetic(spark, numbers):
    rounded = [number.quantize(Decimal("0.01"), ROUND_HALF_UP) for number in numbers]
    expected = [
        (None, value) if abs(value) < 1000 else ("overflow", None) for value in rounded
    ]
    bodies = [make_body({"idle_time_pct": f"{number:f}"}) for number in numbers]
    assert decode_bodies(spark, bodies, "reason", "idle_time_pct") == expected


def test_published_readings_round_trip_for_machines_with_known_type(store, awkward_dir):
    export = publish_readings(store, store)
    expected_sql = f"""
        SELECT id, machine_id, name AS type_name, timestamp AS message_time, alert_label, {", ".join(MEASURES)}
        FROM sensor_data JOIN machines USING (machine_id) JOIN machine_types USING (type_id)
    """
    decoded_df = (
        decode_messages(export.rows).filter("reason IS NULL").drop("body", "reason")
    )
    assert_same_rows(decoded_df, run_sql(awkward_dir, expected_sql))

    lines = [
        line
        for file in Path(export.folder).glob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(lines) == collect_sorted(export.rows, "body")
    assert {tuple(json.loads(line)) for line in lines} == {MESSAGE_KEYS}


def test_publish_job_writes_compressed_files_that_ingest_can_load(
    spark, sample, tmp_path, monkeypatch
):
    store = Store(spark, tmp_path, sample)
    monkeypatch.setattr(history, "new_store", lambda *_: store)
    bodies = collect_sorted(history.telemetry_publish_job(spark, sample), "body")
    outbox_dir = store.path("outbox", store.last_write("outbox"))
    files = [file.read_bytes() for file in Path(outbox_dir).glob("part-*")]

    assert sum(map(len, files)) < sum(map(len, bodies)) / 5
    assert (
        sorted(
            line.decode()
            for file in files
            for line in gzip.decompress(file).splitlines()
        )
        == bodies
    )
    assert sum(
        collect_sorted(load_message_files(store, outbox_dir), "new_rows")
    ) == len(bodies)


def test_loading_files_is_idempotent(store, tmp_path):
    backlog_dir = tmp_path / "backlog"
    backlog_dir.mkdir()

    def write_and_load(filename, *lines):
        (backlog_dir / filename).write_text("\n".join(lines))
        report = load_message_files(store, str(backlog_dir))
        assert report.filter("distinct_ids <> old_rows + new_rows").isEmpty()
        return collect_sorted(
            report.filter("new_rows > 0"), "machine_id", "new_rows", "new_faults"
        )

    assert write_and_load(
        "1.json", make_body(), make_body(), "PING", make_body(alert_label="Fuite")
    ) == [("A", 3, 1)]
    assert write_and_load("2.json", make_body(machine_id=None)) == [(None, 1, 0)]
    assert write_and_load("2.json", make_body(machine_id=None)) == []
    assert collect_sorted(store.read(QUARANTINE), "body") == ["PING"]
    is_recent = F.col("timestamp") > F.current_timestamp() - F.expr("INTERVAL 1 HOUR")
    assert (
        read_ingested_readings(store)
        .filter(is_recent & F.col("wear_metals_ppm").isNull())
        .count()
        == 4
    )
    assert (
        store.read(READINGS).select("id").distinct().count()
        == store.base.read(READINGS).count() + 4
    )


@pytest.fixture
def backlog(tmp_path):
    """Return a directory with one file containing a duplicated message, another machine's fault and two invalid lines."""
    backlog_dir = tmp_path / "files"
    backlog_dir.mkdir()
    lines = [
        make_body(),
        make_body(),
        "",
        "PING",
        make_body(machine_id="B", alert_label="Fuite", oil_temp_c=None),
    ]
    (backlog_dir / "1.json").write_text("\n".join(lines))
    return str(backlog_dir)


def make_store(spark, base_dir, readings):
    write_table(base_dir, MACHINES, [{"machine_id": "A"}, {"machine_id": "B"}])
    write_table(base_dir, READINGS, readings)
    return Store(spark, base_dir / "store", ParquetFolder(spark, base_dir))


def test_loading_files_scans_history_once(spark, tmp_path, backlog, monkeypatch):
    store = make_store(
        spark, tmp_path, [make_reading(reading_id) for reading_id in range(50)]
    )
    rows_read = spark.sparkContext.accumulator(0)
    read_table = store.base.read
    tables = {
        READINGS: with_read_counter(read_table(READINGS), rows_read),
        MACHINES: read_table(MACHINES),
    }
    monkeypatch.setattr(store.base, "read", tables.get)

    assert collect_sorted(
        load_message_files(store, backlog), "old_rows", "distinct_ids"
    ) == [(0, 1), (50, 52)]
    assert rows_read.value == 50


def test_loading_files_reports_duplicate_ids_and_null_keys_in_history(
    spark, tmp_path, backlog
):
    hot_fault = make_reading(7, alert_label="Fuite", oil_temp_c=99)
    edge_case_rows = [
        hot_fault,
        hot_fault,
        make_reading(None),
        make_reading(7, machine_id="gone"),
        make_reading(90, machine_id=None),
    ]
    store = make_store(spark, tmp_path, edge_case_rows)
    store.append(READINGS, make_df(spark, READINGS, [make_reading(500, machine_id="")]))

    report = load_message_files(store, backlog)
    assert collect_sorted(report, *report.columns) == [
        (None, 1, 0, 0, None, 1),
        ("", 1, 0, 0, None, 1),
        ("A", 3, 2, 0, Decimal("3.00"), 3),
        ("B", 0, 1, 1, None, 1),
        ("gone", 1, 0, 0, None, 1),
    ]
    assert (
        min(
            collect_sorted(
                store.read_writes(READINGS, [store.last_write(READINGS.name)]), "id"
            )
        )
        > 500
    )


def test_loading_files_does_not_reuse_deleted_reading_ids(spark, tmp_path, backlog):
    store = make_store(spark, tmp_path, [make_reading(1), make_reading(90)])
    store.replace(READINGS, store.read(READINGS).filter("id = 1"))

    assert collect_sorted(
        load_message_files(store, backlog), "old_rows", "new_rows"
    ) == [(0, 1), (1, 2)]
    assert collect_sorted(store.read(READINGS).filter("id <= 90"), "id") == [1]
