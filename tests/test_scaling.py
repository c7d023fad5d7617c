"""Tests for physical plan properties that matter at scale, such as pushdown, shuffles and skew handling."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitmetry.operators.joins import with_machine
from pitmetry.operators.slicing import MIN_SLICE_ROWS, SLICE_COLUMN, slice_skewed_keys
from pitmetry.plans.index import discover_queries
from pitmetry.schemas import READINGS
from pitmetry.sources.store import PERIOD_COLUMN
from pitmetry.sources.tables import ParquetFolder
from pitmetry.sources.upserts import sort_by_period
from tests.builders import make_arrow_table, with_read_counter, collect_sorted

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, settings, sample_dir, capsys):
    """Provide a function that returns the physical plan of a named query as text."""
    settings("spark.sql.maxMetadataStringLength", 10_000)

    def explain(name):
        QUERIES[name](spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def find_reading_scans(plan_text):
    return [
        line
        for line in plan_text.splitlines()
        if "FileScan" in line and "sensor_data" in line
    ]


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("machine_history", "EqualTo(machine_id,"),
        ("active_alerts", "GreaterThanOrEqual(timestamp,"),
        ("dashboard_series", "LessThanOrEqual(timestamp,"),
        ("anomaly_counts", "Not(EqualTo(alert_label,Normal))"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    scans = find_reading_scans(plan(name))
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("model_stats", {"machine_id", "oil_temp_c", "vibration_rms_mm_s"}),
        ("site_fault_rollup", {"machine_id", "alert_label"}),
        ("machine_sessions", {"machine_id", "timestamp", "alert_label"}),
    ],
)
def test_aggregates_use_single_pruned_scan_and_partial_aggregation(plan, name, columns):
    plan_text = plan(name)
    (scan,) = find_reading_scans(plan_text)
    assert set(re.findall(r"[<,](\w+):", scan.partition("ReadSchema")[2])) == columns
    first_stage = plan_text.partition(scan)[0].rpartition("Exchange")[2]
    assert "partial_" in first_stage


@pytest.mark.parametrize("name", ["latest_telemetry", "machine_recent_alerts"])
def test_latest_row_queries_apply_window_group_limit_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "threshold_breaches",
        "readings_since_service",
        "maintenance_effect",
        "decode_messages",
        "global_monitoring",
    ],
)
def test_large_fleet_plans_avoid_broadcasts_cross_joins_and_python_udfs(
    plan, settings, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search("Broadcast|CartesianProduct|Python", plan(name))


def test_decode_messages_parses_json_at_most_twice(plan):
    assert plan("decode_messages").count("from_json(") <= 2


@pytest.mark.parametrize("rows_per_group, is_shuffled", [(1000, True), (1, False)])
def test_read_repartitions_only_files_with_few_row_groups(
    spark, awkward_rows, tmp_path, capsys, rows_per_group, is_shuffled
):
    parquet_path = tmp_path / f"{READINGS.name}.parquet"
    pq.write_table(
        make_arrow_table(READINGS, awkward_rows[READINGS]),
        parquet_path,
        row_group_size=rows_per_group,
    )
    ParquetFolder(spark, tmp_path).read(READINGS, spread=True).explain()
    assert ("Exchange" in capsys.readouterr().out) == is_shuffled


def make_skewed_df(spark, hot_key_interval):
    """Build rows where one in ``hot_key_interval`` shares a machine and timestamp and the rest span 1000 machines."""
    is_hot_key = F.col("id") % hot_key_interval == 0
    return spark.range(60_000).withColumns(
        {
            "machine": F.when(is_hot_key, "busy").otherwise(
                F.pmod(F.hash("id"), F.lit(1000)).cast("string")
            ),
            "time": F.when(is_hot_key, 0).otherwise(F.col("id")),
        }
    )


def test_hot_key_with_tied_timestamps_is_sliced_evenly(spark, settings):
    settings(MIN_SLICE_ROWS.name, 1000)
    sliced_df, is_hot_key = slice_skewed_keys(
        make_skewed_df(spark, 3), ["machine"], ["time", "id"]
    )
    assert (
        sliced_df.groupBy("machine", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 6000
    )
    assert sliced_df.filter(is_hot_key).count() == 20_000


def test_shuffle_join_with_machines_splits_skewed_partition(spark, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    for size_setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        settings(f"spark.sql.adaptive.{size_setting}", "16k")
    settings("spark.sql.shuffle.partitions", 40)
    readings_df = make_skewed_df(spark, 3).withColumnRenamed("machine", "machine_id")
    joined_df = with_machine(
        readings_df,
        spark.range(1000).selectExpr("string(id) AS machine_id"),
        how="left",
    )
    assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_evenly_distributed_keys_are_not_sliced(spark, settings):
    settings(MIN_SLICE_ROWS.name, 1000)
    assert (
        slice_skewed_keys(
            make_skewed_df(spark, 1000), ["machine"], ["time", "id"]
        ).is_busy
        is None
    )


def test_sort_by_period_reads_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    df = with_read_counter(
        spark.range(100).withColumn(PERIOD_COLUMN, F.col("id") % 7), rows_read
    )
    assert collect_sorted(sort_by_period(df, "id"), "id") == list(range(100))
    assert rows_read.value == 100


def test_only_skewed_period_is_split_across_tasks(spark, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    settings("spark.sql.shuffle.partitions", 200)
    df = spark.range(60_000, numPartitions=8).withColumn(
        PERIOD_COLUMN, F.greatest(F.col("id") % 100 - 96, F.lit(0))
    )
    task_assignments = (
        sort_by_period(df, "id")
        .select(PERIOD_COLUMN, F.spark_partition_id().alias("task"), "id")
        .collect()
    )
    tasks_per_period = Counter(
        period for period, _ in {row[:2] for row in task_assignments}
    )
    assert tasks_per_period.pop(0) >= 4 and tasks_per_period == {1: 1, 2: 1, 3: 1}
