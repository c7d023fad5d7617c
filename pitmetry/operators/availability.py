"""Uptime and downtime metrics derived from the machine status log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitmetry.functions.clock import DAY, HOUR, timestamp_literal, to_micros
from pitmetry.functions.numbers import floor_div, safe_divide
from pitmetry.operators.joins import with_machine
from pitmetry.operators.sequences import lead, apply_window_steps, lag
from pitmetry.schemas import ACTIVE, STATUS_BROKEN_DOWN


def compute_daily_availability(
    status_log: DataFrame, machines: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute active, down and other hours and the breakdown count per site, machine type and day.

    A status is valid until the machine's next entry, or until ``as_of`` for the latest one. Time before a machine's
    first entry is excluded. Consecutive broken-down entries count as one breakdown. ``availability`` is
    ``active / (active + down)``, so planned overhauls don't lower it.
    """
    status, day = F.col("status"), F.col("day")
    status_changes = status_log.filter(
        status.isNotNull() & (F.col("changed_at") < timestamp_literal(as_of))
    )
    intervals = apply_window_steps(
        status_changes,
        ["machine_id"],
        ["changed_at", "change_id"],
        was=lag(status),
        until=lead(F.col("changed_at")),
    )
    start = F.unix_micros("changed_at")
    end = F.unix_micros(F.coalesce("until", timestamp_literal(as_of)))
    first_day = floor_div(start, to_micros(DAY))
    last_day = floor_div(F.greatest(start, end - 1), to_micros(DAY))

    def sum_duration_if(condition: Column) -> Column:
        overlap_micros = F.least(end, (day + 1) * to_micros(DAY)) - F.greatest(
            start, day * to_micros(DAY)
        )
        return F.sum(F.when(condition, overlap_micros).otherwise(0))

    is_new_breakdown = (
        (status == STATUS_BROKEN_DOWN)
        & ~F.col("was").eqNullSafe(STATUS_BROKEN_DOWN)
        & (day == first_day)
    )
    machine_totals = (
        intervals.withColumn("day", F.explode(F.sequence(first_day, last_day)))
        .groupBy("machine_id", "day")
        .agg(
            sum_duration_if(status == ACTIVE).alias("active"),
            sum_duration_if(status == STATUS_BROKEN_DOWN).alias("down"),
            sum_duration_if(~status.isin(ACTIVE, STATUS_BROKEN_DOWN)).alias("other"),
            F.count_if(is_new_breakdown).alias("breakdowns"),
        )
    )
    return (
        with_machine(machine_totals, machines, "localisation_id", "type_id")
        .groupBy(
            "localisation_id",
            "type_id",
            F.date_from_unix_date(day.cast("int")).alias("status_date"),
        )
        .agg(
            *(
                (F.sum(name) / to_micros(HOUR)).alias(f"{name}_hours")
                for name in ("active", "down", "other")
            ),
            F.sum("breakdowns").alias("breakdowns"),
            safe_divide(F.sum("active"), F.sum("active") + F.sum("down")).alias(
                "availability"
            ),
        )
    )
