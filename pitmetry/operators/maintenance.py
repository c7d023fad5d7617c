"""Maintenance analytics: intervention costs, effectiveness and due dates."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.functions.clock import (
    DAY,
    ONLINE_GAP,
    cutoff,
    iso_date,
    to_micros,
    utc_date,
)
from pitmetry.functions.labels import is_fault
from pitmetry.functions.numbers import to_double, safe_divide
from pitmetry.functions.strict_json import (
    deduplicate_entries,
    parse_object_map,
    value_kind,
)
from pitmetry.operators.activity import apply_machine_windows
from pitmetry.operators.filters import (
    filter_anomalous_readings,
    filter_readings_with_machine_and_time,
)
from pitmetry.operators.joins import with_machine
from pitmetry.operators.ranking import get_top_n
from pitmetry.operators.sequences import (
    apply_window_steps,
    forward_fill,
    lag,
    running_total,
)
from pitmetry.schemas import MACHINE_MODEL_KEYS
from pitmetry.session import materialize


def _amount_or_zero(total: Column) -> Column:
    """Cast a cost or meter-hour total to decimal, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast("decimal(28,2)")


def get_recent_maintenance(log: DataFrame, count: int = 20) -> DataFrame:
    """Return the latest ``count`` interventions across the fleet. Null costs are reported as 0."""
    return get_top_n(log, count, F.desc("date_intervention"), F.desc("log_id")).select(
        "log_id",
        "rank_no",
        "machine_id",
        iso_date(F.col("date_intervention")).alias("date_text"),
        "technicien",
        to_double(F.col("cout_pieces")).alias("cout"),
        "observations",
    )


def health_report(
    machines: DataFrame,
    readings: DataFrame,
    log: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per machine with its status, connectivity, fault and maintenance statistics."""
    label_stats = readings.groupBy("machine_id", "alert_label").agg(
        F.count("*").alias("seen"), F.max("timestamp").alias("last_seen")
    )
    most_frequent_fault = F.min(
        F.when(is_fault(), F.struct((-F.col("seen")).alias("rarity"), "alert_label"))
    )
    telemetry_stats = label_stats.groupBy("machine_id").agg(
        F.sum("seen").alias("readings"),
        F.sum(F.when(is_fault(), F.col("seen"))).alias("faults"),
        F.max("last_seen").alias("last_seen"),
        most_frequent_fault["alert_label"].alias("top_fault"),
    )
    maintenance_stats = log.groupBy("machine_id").agg(
        F.count("*").alias("interventions"),
        F.max("date_intervention").alias("last_service"),
        F.sum("cout_pieces").alias("total_cost"),
    )
    return (
        machines.join(telemetry_stats, "machine_id", "left")
        .join(maintenance_stats, "machine_id", "left")
        .fillna(0, ["readings", "faults", "interventions"])
        .select(
            "machine_id",
            "status",
            "readings",
            "faults",
            "last_seen",
            F.coalesce(
                F.col("last_seen") >= cutoff(as_of, ONLINE_GAP), F.lit(False)
            ).alias("online"),
            "top_fault",
            "interventions",
            "last_service",
            _amount_or_zero(F.col("total_cost")).alias("total_cost"),
        )
    )


def with_last_service(df: DataFrame, log: DataFrame) -> DataFrame:
    """As-of join each row to its machine's previous service, adding log_id, service_date and days_since.

    Same-day services are excluded because their time of day is unknown. The lookup is computed once
    per machine and day and joined back on those keys, so the window sorts days rather than all rows.
    """
    dated_df = df.withColumn("day", utc_date(F.col("timestamp")))
    services = log.select(
        "machine_id", F.col("date_intervention").alias("day"), "log_id"
    )
    machine_days = (
        services.unionByName(
            dated_df.select("machine_id", "day"), allowMissingColumns=True
        )
        .dropna(subset=["machine_id", "day"])
        .groupBy("machine_id", "day")
        .agg(
            F.max("log_id").alias("log_id"),
            F.bool_or(F.col("log_id").isNull()).alias("is_asked"),
        )
    )
    service = F.when(
        F.col("log_id").isNotNull(),
        F.struct("log_id", F.col("day").alias("service_date")),
    )
    preceding_window = (
        Window.partitionBy("machine_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_services = (
        machine_days.withColumn(
            "last", F.last(service, ignorenulls=True).over(preceding_window)
        )
        .filter("is_asked")
        .select(
            "machine_id",
            "day",
            "last.*",
            F.datediff("day", "last.service_date").alias("days_since"),
        )
    )
    joined_df = dated_df.join(last_services, ["machine_id", "day"], "left")
    return joined_df.select(*df.columns, "log_id", "service_date", "days_since")


def maintenance_effect(log: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Compute fault rates in the ``days`` before and after each intervention with readings in either period."""
    dated_readings = filter_readings_with_machine_and_time(readings).select(
        "machine_id",
        utc_date(F.col("timestamp")).alias("date_intervention"),
        "id",
        "alert_label",
    )
    daily_counts = (
        dated_readings.unionByName(
            log.select("machine_id", "date_intervention", "log_id"),
            allowMissingColumns=True,
        )
        .groupBy("machine_id", "date_intervention")
        .agg(
            F.count("id").alias("readings"),
            F.count_if(is_fault()).alias("faults"),
            F.count("log_id").alias("visits"),
        )
    )
    day_window = Window.partitionBy("machine_id").orderBy(
        F.unix_date("date_intervention")
    )
    frames = {
        "before": day_window.rangeBetween(-days, -1),
        "after": day_window.rangeBetween(1, days),
    }
    counts = {
        f"{metric}_{period}": F.coalesce(F.sum(metric).over(frame), F.lit(0))
        for period, frame in frames.items()
        for metric in ("readings", "faults")
    }
    effects = daily_counts.withColumns(counts).filter(
        (F.col("visits") > 0) & (F.col("readings_before") + F.col("readings_after") > 0)
    )
    rates = (
        safe_divide(F.col(f"faults_{period}"), F.col(f"readings_{period}")).alias(
            f"rate_{period}"
        )
        for period in frames
    )
    return log.join(effects, ["machine_id", "date_intervention"]).select(
        "log_id", "machine_id", "date_intervention", *counts, *rates
    )


def find_faults_after_service(
    reports: DataFrame, readings: DataFrame, within: timedelta = DAY
) -> DataFrame:
    """Return the fault count and first fault for reports with faults in ``(received_at, received_at + within]``.

    To avoid a range join, faults and interval boundaries are unioned and scanned in reverse time
    order. The fault count is the running total at the interval's start minus the total at its end.
    Forward-filling in that order gives the first fault after each report.
    """
    faults = filter_anomalous_readings(
        filter_readings_with_machine_and_time(readings)
    ).select(
        "machine_id",
        (-F.unix_micros("timestamp")).alias("countdown"),
        F.bitwise_not("id").alias("tie"),
        F.struct("id", "timestamp", "alert_label").alias("fault"),
    )
    start_us = F.unix_micros("received_at")
    bounds = F.array(
        F.struct((-start_us).alias("countdown"), F.lit(1).alias("sign")),
        F.struct(
            (-start_us - to_micros(within)).alias("countdown"), F.lit(-1).alias("sign")
        ),
    )
    boundary_events = reports.select(
        "machine_id",
        "request_id",
        "received_at",
        F.col("request_id").alias("tie"),
        F.inline(bounds),
    )
    timeline = faults.unionByName(boundary_events, allowMissingColumns=True).withColumn(
        "is_fault", F.col("sign").isNull()
    )
    running_counts = apply_window_steps(
        timeline,
        ["machine_id"],
        ["countdown", "is_fault", "tie"],
        later=running_total(F.col("is_fault").cast("int")),
        next=forward_fill(F.col("fault")),
    )
    return (
        running_counts.filter(~F.col("is_fault"))
        .groupBy("request_id", "machine_id", "received_at")
        .agg(
            F.sum(F.col("sign") * F.col("later")).alias("faults"),
            F.max(F.when(F.col("sign") == 1, F.col("next"))).alias("first"),
        )
        .filter(F.col("faults") > 0)
        .withColumns(
            {
                "first_fault_id": F.col("first.id"),
                "first_fault_at": F.col("first.timestamp"),
                "first_label": F.col("first.alert_label"),
            }
        )
        .drop("first")
    )


def compute_service_due(
    plan: DataFrame,
    machines: DataFrame,
    log: DataFrame,
    readings: DataFrame,
    today: date,
) -> DataFrame:
    """Flag planned tasks that are due, based on days or meter hours since the last service.

    Machines with no service history fall back to their purchase date. Operating hours sum only
    positive hour-meter deltas, so the drop from a meter replacement is ignored.
    """
    last_services = log.groupBy("machine_id").agg(
        F.max("date_intervention").alias("last_service")
    )
    baseline_dates = machines.join(last_services, "machine_id", "left").select(
        "machine_id", F.coalesce("last_service", "date_achat").alias("since_date")
    )

    meter_readings = apply_machine_windows(
        readings.filter(F.col("hours_hmr") > 0),
        before=lag(F.struct("timestamp", "hours_hmr")),
    )
    hours_delta = F.col("hours_hmr") - F.col("before.hours_hmr")
    daily_hours = (
        meter_readings.filter(hours_delta > 0)
        .groupBy("machine_id", utc_date(F.col("before.timestamp")).alias("from_date"))
        .agg(F.sum(hours_delta).alias("rise"))
    )
    is_after_baseline = F.col("since_date").isNull() | (
        F.col("from_date") > F.col("since_date")
    )
    usage = materialize(
        baseline_dates.join(daily_hours, "machine_id", "left")
        .groupBy("machine_id", "since_date")
        .agg(
            _amount_or_zero(F.sum(F.when(is_after_baseline, F.col("rise")))).alias(
                "hours_run"
            )
        )
    )

    interval_days = F.col("intervalle_jours")
    interval_hours = F.col("intervalle_heures")
    due_date = F.when(interval_days > 0, F.date_add("since_date", interval_days))
    is_due = (due_date <= F.lit(today)) | (
        (interval_hours > 0) & (F.col("hours_run") >= interval_hours)
    )
    return plan.join(usage, "machine_id").select(
        "plan_id",
        "machine_id",
        F.coalesce("est_critique", F.lit(False)).alias("est_critique"),
        "since_date",
        due_date.alias("due_date"),
        "hours_run",
        F.coalesce(is_due, F.lit(False)).alias("due"),
    )


def compute_cost_by_model(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate spare parts cost by model and month, with a running total and a rank within each month."""
    month = F.trunc("date_intervention", "month").alias("month_start")
    machine_costs = log.groupBy("machine_id", month).agg(
        F.count("*").alias("visits"), F.sum("cout_pieces").alias("spent")
    )
    model_costs = (
        with_machine(machine_costs, machines, *MACHINE_MODEL_KEYS)
        .groupBy(*MACHINE_MODEL_KEYS, "month_start")
        .agg(
            F.sum("visits").alias("interventions"),
            F.count("*").alias("machines"),
            _amount_or_zero(F.sum("spent")).alias("cost"),
        )
    )
    return model_costs.withColumns(
        {
            "cumulative_cost": _amount_or_zero(
                F.sum("cost").over(
                    Window.partitionBy(*MACHINE_MODEL_KEYS).orderBy("month_start")
                )
            ),
            "cost_rank": F.rank().over(
                Window.partitionBy("month_start").orderBy(F.desc("cost"))
            ),
        }
    )


def summarise_wear_metals(readings: DataFrame) -> DataFrame:
    """Compute oil sample count and mean, max and latest ppm per machine and metal, ignoring non-numeric values."""
    oil_samples = readings.filter(
        F.col("machine_id").isNotNull() & F.col("wear_metals_ppm").isNotNull()
    )
    ppm = F.col("value").try_cast("double")
    return (
        oil_samples.select(
            "*", parse_object_map(F.col("wear_metals_ppm")).alias("analysis")
        )
        .select(
            "machine_id",
            "timestamp",
            "id",
            F.inline(deduplicate_entries(F.col("analysis"))),
        )
        .filter(value_kind(F.col("value")) == "number")
        .groupBy("machine_id", F.col("key").alias("metal"))
        .agg(
            F.count("*").alias("samples"),
            F.avg(ppm).alias("mean_ppm"),
            F.max(ppm).alias("max_ppm"),
            F.max_by(ppm, F.struct("timestamp", "id")).alias("latest_ppm"),
        )
    )
