"""Check that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitmetry.operators import estimates
from pitmetry.plans import statistics
from pitmetry.schemas import MACHINES, MEASURES
from tests.builders import make_df, collect_sorted
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantiles(row, sorted_values):
    """Assert that each quantile estimate occurs in ``sorted_values`` within the allowed rank error."""
    assert row["value_count"] == len(sorted_values)
    for name, quantile in estimates.QUANTILES.items():
        min_rank = np.searchsorted(sorted_values, row[name]) + 1
        max_rank = np.searchsorted(sorted_values, row[name], side="right")
        tolerance = 0.002 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )
    assert row["p01"] <= row["p50"] <= row["p95"] <= row["p99"]


def test_healthy_ranges_are_observed_values_within_rank_error(spark, folder):
    groups = run_sql(
        folder,
        f"""
        SELECT type_id, brand_id, measure, list(value::DOUBLE ORDER BY value) AS sorted
        FROM (SELECT * FROM sensor_data JOIN machines USING (machine_id) WHERE alert_label = 'Normal')
            UNPIVOT (value FOR measure IN ({", ".join(MEASURES)}))
        WHERE value <> 0
        GROUP BY ALL
        """,
    )
    exact = {
        (row["type_id"], row["brand_id"], row["measure"]): row["sorted"]
        for row in groups.to_pylist()
    }
    estimated = {
        tuple(row[:3]): row
        for row in statistics.approx_measure_percentiles(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert_near_quantiles(row, exact[key])


def test_healthy_ranges_stay_accurate_when_merged_across_partitions(spark):
    value = (F.pmod(F.col("id") * F.col("id"), F.lit(1_000_003)) + 1) / 100
    readings = spark.range(0, 60_000, numPartitions=24).select(
        F.lit("A").alias("machine_id"),
        F.lit("Normal").alias("alert_label"),
        *(
            (value if name == "water_ppm" else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in MEASURES.items()
        ),
    )
    (row,) = estimates.estimate_healthy_ranges(
        readings, make_df(spark, MACHINES, [{"machine_id": "A"}])
    ).collect()
    assert_near_quantiles(row, np.sort((np.arange(60_000) ** 2 % 1_000_003 + 1) / 100))


def test_reporting_machine_counts_are_exact_for_small_fleet(spark, folder):
    exact_sql = """
        WITH placed AS (SELECT * FROM sensor_data WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL),
        periods (grain, period_start, hours) AS (
            SELECT 'hour', date_trunc('hour', timestamp), 1 FROM placed
            UNION SELECT 'day', date_trunc('day', timestamp), 24 FROM placed
            UNION SELECT 'week', date_trunc('day', timestamp) - INTERVAL 6 DAY, 168 FROM placed
        )
        SELECT grain, period_start, count(*) AS readings, count(DISTINCT machine_id) AS machines
        FROM periods JOIN placed ON timestamp >= period_start AND timestamp < period_start + to_hours(hours)
        GROUP BY ALL
    """
    assert_same_rows(
        statistics.approx_reporting_machines(spark, folder), run_sql(folder, exact_sql)
    )


def test_large_fleet_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    readings = spark.range(120_000).select(
        (F.col("id") % 90_000).cast("string").alias("machine_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 60_000) * 3600).alias("timestamp"),
    )
    sketches = estimates.build_hourly_machine_sketches(readings)
    assert (
        max(collect_sorted(sketches.select(F.length("sketch").alias("size")), "size"))
        < 70_000
    )

    estimated = collect_sorted(
        estimates.reporting_machines(sketches), "grain", "period_start", "machines"
    )
    assert [machines for *_, machines in estimated] == pytest.approx(
        [90_000, 60_000, 60_000, 90_000], rel=0.05
    )
    sketches_with_duplicates = estimates.build_hourly_machine_sketches(
        readings.union(readings).repartition(3)
    )
    assert (
        collect_sorted(
            estimates.reporting_machines(sketches_with_duplicates),
            "grain",
            "period_start",
            "machines",
        )
        == estimated
    )


def assert_frequent_items(rows, exact_counts):
    total = sum(exact_counts.values())
    rows_by_pair = {(row.machine_id, row.alert_label): row for row in rows}
    assert len(rows_by_pair) == len(rows)
    assert {
        pair for pair, count in exact_counts.items() if count >= 0.002 * total
    } <= rows_by_pair.keys()
    for pair, row in rows_by_pair.items():
        assert exact_counts[pair] >= 0.001 * total
        assert abs(row.alerts - exact_counts[pair]) <= 0.001 * total
        assert row.total_faults == total


def test_frequent_faults_include_all_heavy_hitters(spark, folder):
    exact_sql = """
        SELECT machine_id, alert_label, count(*) FROM sensor_data
        WHERE alert_label <> 'Normal' AND machine_id IS NOT NULL GROUP BY ALL
    """
    counts = {
        (machine_id, label): count
        for machine_id, label, count in zip(
            *run_sql(folder, exact_sql).to_pydict().values()
        )
    }
    assert_frequent_items(
        statistics.approx_frequent_faults(spark, folder).collect(), counts
    )


def test_frequent_faults_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    frequent_id = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 300 == 1, "warm")
        .when(row_id % 1200 == 2, "mild")
    )
    machine_col = frequent_id.otherwise(row_id.cast("string")).alias("machine_id")
    readings = spark.range(0, 150_000, numPartitions=3).select(
        machine_col, F.lit("Fuite").alias("alert_label")
    )
    exact = readings.groupBy(*readings.columns).count().collect()
    counts = {(machine_id, label): count for machine_id, label, count in exact}
    assert_frequent_items(
        estimates.estimate_frequent_faults(readings).collect(), counts
    )
