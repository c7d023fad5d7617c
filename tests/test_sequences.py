"""Tests that sliced window computations match native window functions regardless of slice boundaries."""

from datetime import timedelta
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from pitmetry.operators import sequences, slicing
from pitmetry.schemas import READINGS
from tests.builders import make_df, make_reading, collect_sorted
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("min_rows", [1, 40, 10_000])
@pytest.mark.parametrize("keys", [[], ["machine_id"], ["alert_label", "amperage"]])
def test_window_steps_match_native_window_functions(awkward, settings, keys, min_rows):
    settings(slicing.MIN_SLICE_ROWS.name, min_rows)
    readings_df = awkward.read(READINGS)
    order_by = ["timestamp", "id"]
    value = F.col("tbn_value")
    window = Window.partitionBy(*keys).orderBy(*order_by)
    cases = {
        "number": (sequences.row_number(), F.count("*")),
        "total": (
            sequences.running_total(value.cast("int")),
            F.sum(F.coalesce(value.cast("int"), F.lit(0))),
        ),
        "least": (sequences.running_min(value), F.min(value)),
        "before": (sequences.lag(value), F.lag(value)),
        "after": (sequences.lead(value), F.lead(value)),
        "known": (
            sequences.forward_fill(F.when(value > 90, value)),
            F.last(F.when(value > 90, value), ignorenulls=True),
        ),
    }
    actual_df = sequences.apply_window_steps(
        readings_df, keys, order_by, **{name: step for name, (step, _) in cases.items()}
    )
    assert_same_rows(
        actual_df,
        readings_df.withColumns(
            {name: native_expr.over(window) for name, (_, native_expr) in cases.items()}
        ),
    )


@pytest.mark.parametrize("min_rows", [1, 40, 10_000])
@pytest.mark.parametrize("keys", [[], ["machine"]])
def test_cumulative_sums_include_all_rows_with_tied_timestamps(
    spark, settings, keys, min_rows
):
    settings(slicing.MIN_SLICE_ROWS.name, min_rows)
    df = spark.range(900).selectExpr(
        "id",
        "nullif(least(id % 7, 2), 1) AS machine",
        "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 30 WHEN 2 THEN 31 ELSE id div 15 END AS time",
        "nullif(id % 11 - 4, 3) AS amount",
    )
    expected_sum = F.zeroifnull(
        F.sum("amount").over(Window.partitionBy(*keys).orderBy("time"))
    )
    assert_same_rows(
        sequences.compute_cumulative_sums(df, keys, "time", "id", ["amount"]),
        df.withColumn("amount", expected_sum),
    )


def test_skewed_timestamp_is_split_into_dedicated_slices(spark):
    df = spark.range(30_000).selectExpr(
        "id", "1 AS machine", "if(id % 3 = 0, 15000, id) AS time"
    )
    sliced_df = slicing.slice_skewed_keys(
        df, ["machine"], ["time", "id"], ties_apart=True
    ).rows
    slice_counts = (
        sliced_df.groupBy(slicing.SLICE_COLUMN)
        .agg(F.count("*"), F.count_if(F.col("time") == 15_000))
        .collect()
    )
    assert all(
        row_count < 3000 and tied_count in (0, row_count)
        for _, row_count, tied_count in slice_counts
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, 1, 2]),
            st.sampled_from([0, 10, 11]),
            st.integers(1, 25),
        ),
        min_size=3,
        max_size=12,
    )
)
def test_runs_are_merged_across_slice_boundaries(spark, segments):
    rows, seconds, run_id = [], 0, 0
    for value, gap_seconds, length in segments:
        seconds += gap_seconds
        run_id += gap_seconds > 10 or (bool(rows) and rows[-1]["oil_temp_c"] != value)
        for _ in range(length):
            rows.append(make_reading(len(rows), seconds, oil_temp_c=value, run=run_id))
    expected_runs = [
        list(run_rows) for _, run_rows in groupby(rows, key=lambda row: row["run"])
    ]

    readings_df = make_df(spark, READINGS, rows)
    runs_df = sequences.aggregate_runs(
        readings_df,
        F.col("oil_temp_c"),
        timedelta(seconds=10),
        keep=F.col("readings") > 2,
    )
    assert collect_sorted(runs_df, "first_id", "readings") == [
        (run[0]["id"], len(run)) for run in expected_runs if len(run) > 2
    ]
