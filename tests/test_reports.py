"""Tests for report and batch job behaviour not covered by the default query results."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitmetry.functions import clock, fleet, numbers
from pitmetry.jobs import housekeeping
from pitmetry.jobs.exchange import export_configs
from pitmetry.jobs.main_path import queue_to_statistics
from pitmetry.jobs.prediction import PREDICTIVE_ALERTS
from pitmetry.ml.detector import top_predicted_machines
from pitmetry.operators import catalog, filters, monitoring, quality, summaries
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import BRANDS, MACHINE_TYPES, MACHINES, MESSAGES, READINGS, SITES
from tests.builders import (
    Crash,
    CrashingStore,
    timestamp_at,
    make_df,
    make_reading,
    collect_sorted,
)
from tests.comparison import assert_same_rows, run_sql


def evaluate(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def test_rounded_mean_avoids_double_rounding(spark):
    def mean(total, count):
        return numbers.rounded_mean(F.lit(Decimal(total)), F.lit(count), places=2)

    just_under_half = mean("10049999999.99", 10**10)
    assert evaluate(
        spark, just_under_half, mean("4.25", 2), mean("-4.25", 2), mean("0", 0)
    ) == [
        Decimal("1.00"),
        Decimal("2.13"),
        Decimal("-2.13"),
        None,
    ]


def test_formats_percentages_machine_ids_and_timestamps(spark):
    assert evaluate(
        spark,
        numbers.format_percent(F.lit(0.99865)),
        numbers.format_percent(F.lit(1.0)),
        fleet.format_machine_id(F.lit("Écluvarn"), F.lit("PO"), F.lit(7)),
        fleet.format_machine_id(F.lit("Xq"), F.lit("PO"), F.lit(1234)),
        clock.iso_timestamp(
            clock.timestamp_literal(datetime(2025, 11, 2, 4, 0, 0, 600))
        ),
        clock.iso_timestamp(
            clock.timestamp_literal(datetime(1969, 12, 31, 23, 59, 59))
        ),
    ) == [
        "99.87%",
        "100.00%",
        "ÉCL-PO-007",
        "XQ-PO-1234",
        "2025-11-02T04:00:00.000600+00:00",
        "1969-12-31T23:59:59+00:00",
    ]


def test_recent_filter_includes_cutoff_and_defaults_to_current_time(spark):
    now = datetime.now(timezone.utc)
    rows = [
        make_reading(1, -60.000001),
        make_reading(2, -60),
        make_reading(3, 5),
        make_reading(4, None),
        make_reading(5) | {"timestamp": now},
    ]
    readings_df = make_df(spark, READINGS, rows)
    assert collect_sorted(
        filters.filter_recent_readings(
            readings_df, timedelta(minutes=1), timestamp_at(0)
        ),
        "id",
    ) == [2, 3, 5]
    assert collect_sorted(
        filters.filter_recent_readings(readings_df, timedelta(hours=1)), "id"
    ) == [5]


def test_machine_details_are_empty_for_unknown_machine(awkward):
    assert monitoring.build_machine_details(awkward.read(READINGS), "nobody").isEmpty()
    assert collect_sorted(
        monitoring.build_machine_details(awkward.read(READINGS), "A "), "machine_id"
    ) == ["A "]


@pytest.mark.parametrize("per_page", [5, 6000])
def test_pages_match_full_catalog_and_are_empty_past_last_page(awkward, per_page):
    input_dfs = [
        awkward.read(table) for table in (MACHINES, MACHINE_TYPES, BRANDS, SITES)
    ]
    catalog_df = catalog.paginate_fleet_catalog(*input_dfs, per_page)
    total_pages = catalog_df.first().total_pages
    for page in range(1, total_pages + 2):
        assert_same_rows(
            catalog.paginate_fleet_catalog(*input_dfs, per_page, page),
            catalog_df.filter(F.col("page") == page),
        )
    assert catalog_df.filter(F.col("page") > total_pages).isEmpty()
    with pytest.raises(ValueError):
        catalog.paginate_fleet_catalog(*input_dfs, per_page, page=0)


def test_main_pipeline_writes_no_duplicates_after_crashes(store, awkward_dir):
    for writes_before_crash in (2, 1):
        with pytest.raises(Exception, match="stopped after writing"):
            queue_to_statistics(
                store.base.stream(MESSAGES), CrashingStore(store, writes_before_crash)
            )
    statistics_df = queue_to_statistics(store.base.stream(MESSAGES), store)
    assert_same_rows(
        statistics_df, run_sql(awkward_dir, get_statement("queue_to_statistics_job"))
    )


def test_hourly_summary_resumes_without_reprocessing_merged_loads(store, awkward_dir):
    readings_df = store.read(READINGS)
    store.replace(READINGS, readings_df.filter("id <= 3000"))
    with pytest.raises(Crash):
        housekeeping.merge_hourly_summary(CrashingStore(store, writes=2), loads=3)
    housekeeping.merge_hourly_summary(store)
    # Drop the already merged readings so the test fails if a later run needs to reread them.
    store.replace(READINGS, readings_df.filter("id > 3000"))
    for _ in range(2):
        housekeeping.merge_hourly_summary(store)
    summary_df = summaries.hourly_means(store.read(housekeeping.HOURLY_SUMMARY))
    assert_same_rows(
        summary_df, run_sql(awkward_dir, get_statement("hourly_rollup_merge"))
    )


def test_deduplicate_history_removes_duplicates_and_preserves_other_rows(store):
    history_df = store.read(READINGS)
    housekeeping.deduplicate_history(store)
    removed_df = history_df.join(
        store.read(housekeeping.REMOVED_DUPLICATES), "id", "left_semi"
    )
    assert_same_rows(store.read(READINGS).unionByName(removed_df), history_df)
    assert (
        not removed_df.isEmpty()
        and quality.find_duplicate_readings(store.read(READINGS)).isEmpty()
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [
        make_reading(1, silicon_ppm=5),
        make_reading(2, water_ppm=5),
        make_reading(3, 120, water_ppm=5),
    ]
    readings_df = make_df(spark, READINGS, rows)
    assert collect_sorted(
        quality.find_duplicate_readings(readings_df), "id", "original_id"
    ) == [(3, 2)]


def test_foreign_key_audit_counts_match_stored_orphans(store):
    orphan_counts_df = housekeeping.audit_links(store).filter("orphan_rows > 0")
    orphans_df = store.read(housekeeping.ORPHANED_ROWS)
    group_columns = ("child_table", "column_name")
    assert collect_sorted(
        orphans_df.groupBy(*group_columns).count(), *group_columns, "count"
    ) == collect_sorted(orphan_counts_df, *group_columns, "orphan_rows")
    assert all(
        str(json.loads(row.record)[row.column_name]) == row.missing_key
        for row in orphans_df.collect()
    )


def test_configs_are_exported_as_nested_json(store):
    (part_file,) = Path(export_configs(store, store).folder).glob("part-*")
    document = json.loads(part_file.read_text("utf-8").splitlines()[0])
    assert {group: list(document[group]) for group in catalog.CONFIG_GROUPS} == {
        "perf": ["fuel", "amp", "idle"],
        "mech": ["temp", "vib_v", "vib_a", "cycle"],
        "fluid": ["visc_min", "visc_max", "si", "water", "tbn"],
        "thermal": ["oil_p", "sys_p", "exhaust", "turbo", "filter"],
    }
