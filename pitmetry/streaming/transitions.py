"""Alerts that depend on a machine's previous reading: overheating onsets and outages.

A late reading can fall between two that were already evaluated, so an alert may have to be inserted,
updated or retracted afterwards. Keyed state can't do that without holding a machine's full history
in one task. :class:`SampleHistory` stores it in tables instead and reads only the partitions a batch needs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import DAY, HOUR, ONLINE_GAP, period_index, add_duration
from pitmetry.operators.filters import filter_readings_with_machine_and_time
from pitmetry.operators.joins import effective_temperature_limit, with_limits
from pitmetry.operators.ranking import get_top_n_per_key
from pitmetry.operators.sequences import apply_window_steps, lag
from pitmetry.schemas import CONFIGS, MACHINES, Table, define_derived_table
from pitmetry.session import materialize
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.tables import conform_to_schema
from pitmetry.sources.upserts import sort_by_period, merge, collect_periods, with_period
from pitmetry.streaming.following import ReadingsStream
from pitmetry.streaming.runner import start

OVERHEAT_ONSETS = define_derived_table(
    "overheat_onsets",
    id="bigint",
    machine_id="string",
    timestamp="timestamp",
    oil_temp_c="decimal(10,2)",
    previous_temp="decimal(10,2)",
    temp_max="decimal(10,2)",
    period="bigint",
)

_OUTAGE_COLUMNS = {
    "machine_id": "string",
    "last_seen": "timestamp",
    "offline_at": "timestamp",
    "back_at": "timestamp",
}
PAST_OUTAGES = define_derived_table("past_outages", **_OUTAGE_COLUMNS, period="bigint")
OPEN_OUTAGES = define_derived_table("open_outages", **_OUTAGE_COLUMNS)


class SampleHistory:
    """A stream's per-machine sample history, persisted in three state tables.

    - ``newest`` holds the latest sample per machine, which is sufficient for in-order batches.
    - ``samples`` is partitioned by hour. A partition is read only if a late sample falls in it.
    - ``bridges`` holds the first sample per machine and hour with its predecessor, partitioned by day. It is used
      to look up a late sample's neighbours in other hours, regardless of the gap between them.
    """

    def __init__(self, name: str, **value_columns: str):
        self._fields = {"timestamp": "timestamp", "id": "bigint", **value_columns}
        sample_type = (
            "struct<"
            + ", ".join(
                f"{field}: {data_type}" for field, data_type in self._fields.items()
            )
            + ">"
        )
        self.newest = define_derived_table(
            f"{name}_newest", machine_id="string", **self._fields
        )
        self.samples = define_derived_table(
            name, **self.newest.columns, period="bigint"
        )
        self.bridges = define_derived_table(
            f"{name}_bridges", **self.samples.columns, before=sample_type
        )

    def add(
        self,
        store: Store,
        samples: DataFrame,
        label: str,
        update_alerts: Callable[[DataFrame], None],
    ) -> None:
        """Store a batch of samples and call ``update_alerts`` with all samples that have a new predecessor.

        These are the batch's samples, flagged ``is_new``, and their immediate successors. The predecessor is in the
        ``before`` column. ``update_alerts`` must write under ``label``, so that its write is skipped if the batch is
        replayed after the state tables have been updated.
        """
        batch = materialize(conform_to_schema(samples, self.newest))
        timeline = batch.withColumn("is_new", F.lit(True))
        if store.exists(self.newest):
            timeline = timeline.union(
                materialize(self._around(store, batch)).withColumn(
                    "is_new", F.lit(False)
                )
            )
        previous_sample = lag(F.struct(*self._fields, "is_new"))
        transitions = apply_window_steps(
            timeline, ["machine_id"], ["timestamp", "id"], before=previous_sample
        )
        transitions = materialize(
            with_period(transitions.filter("is_new OR before.is_new"), "timestamp")
        )
        update_alerts(transitions)

        first_in_hour = transitions.filter(
            ~period_index(F.col("before.timestamp"), HOUR).eqNullSafe(
                F.col(PERIOD_COLUMN)
            )
        )
        bridges = with_period(
            first_in_hour.withColumn("before", F.col("before").dropFields("is_new")),
            "timestamp",
            DAY,
        )
        store.append(self.bridges, bridges.hint("rebalance"), label)
        store.append(
            self.samples,
            sort_by_period(with_period(batch, "timestamp"), "machine_id", "id"),
            label,
        )
        merge(
            store,
            self.newest,
            _newest(batch),
            lambda existing, incoming: _newest(existing.union(incoming)),
            label,
        )

    def _around(self, store: Store, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored predecessors and successors of the samples in ``batch``."""
        latest = store.read(self.newest)
        batch_hours = (
            with_period(batch, "timestamp")
            .groupBy("machine_id", PERIOD_COLUMN)
            .agg(F.min("timestamp").alias("earliest"))
        )
        late_arrivals = materialize(
            batch_hours.join(latest, "machine_id").filter(
                F.col("earliest") <= F.col("timestamp")
            )
        )
        latest_for_batch = latest.join(
            batch.select("machine_id").distinct(), "machine_id", "left_semi"
        )
        affected_hours, latest_day = late_arrivals.agg(
            F.collect_set(PERIOD_COLUMN), period_index(F.max("timestamp"), DAY)
        ).first()
        if not affected_hours:
            return latest_for_batch

        same_hour_samples = store.read(self.samples, affected_hours).join(
            late_arrivals, ["machine_id", PERIOD_COLUMN], "left_semi"
        )
        bridges = store.read(
            self.bridges, range(min(affected_hours) * HOUR // DAY, latest_day + 1)
        )
        bridges = bridges.filter(
            F.col("timestamp")
            >= F.timestamp_seconds(F.lit(min(affected_hours) * HOUR.seconds))
        )
        endpoints = F.inline(
            F.array_compact(F.array("before", F.struct(*self._fields)))
        )
        boundary_samples = bridges.join(
            late_arrivals, "machine_id", "left_semi"
        ).select("machine_id", endpoints)
        return (
            latest_for_batch.union(same_hour_samples.drop(PERIOD_COLUMN))
            .union(boundary_samples)
            .distinct()
        )


HEARTBEATS = SampleHistory("heartbeats")
OIL_SAMPLES = SampleHistory(
    "oil_samples", oil_temp_c="decimal(10,2)", temp_max="decimal(10,2)"
)


def _newest(samples: DataFrame) -> DataFrame:
    return get_top_n_per_key(
        samples, "machine_id", 1, F.desc("timestamp"), F.desc("id")
    )


def _upsert_alerts(
    store: Store,
    table: Table,
    updates: DataFrame,
    keys: list[str],
    may_exist: Column,
    label: str,
) -> None:
    """Delete the stored alerts that match ``updates`` on ``keys``, then append the updates where ``is_alert`` is true.

    Only partitions with an update that satisfies ``may_exist`` are read, and only those with a match are rewritten.
    """
    if store.has_write(table.name, label):
        return
    if store.exists(table) and (
        candidate_periods := collect_periods(updates.filter(may_exist))
    ):
        if stale_periods := collect_periods(
            store.read(table, candidate_periods).join(updates, keys, "left_semi")
        ):
            store.replace(
                table,
                store.read(table, stale_periods).join(updates, keys, "left_anti"),
                periods=stale_periods,
            )
    store.append(table, sort_by_period(updates.filter("is_alert"), *keys), label)


def start_overheat_onsets(
    readings: ReadingsStream, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain one alert for each time a machine's oil temperature rises above its model's limit.

    Each reading is evaluated against the machine and config tables as of processing time.
    """
    was_overheated = F.coalesce(
        F.col("before.oil_temp_c") > F.col("before.temp_max"), F.lit(False)
    )
    is_onset = (F.col("oil_temp_c") > F.col("temp_max")) & ~was_overheated

    def select_oil_samples(df: DataFrame) -> DataFrame:
        return df.select("id", "machine_id", "timestamp", "oil_temp_c").dropna()

    def process_batch(batch: DataFrame, label: str) -> None:
        def update_alerts(transitions: DataFrame) -> None:
            updates = transitions.withColumns(
                {"previous_temp": F.col("before.oil_temp_c"), "is_alert": is_onset}
            )
            _upsert_alerts(
                store, OVERHEAT_ONSETS, updates, ["id"], ~F.col("is_new"), label
            )

        enriched = with_limits(
            batch, store.read(MACHINES), store.read(CONFIGS), "temp_threshold_max"
        )
        samples = enriched.withColumn(
            "temp_max", effective_temperature_limit(F.col("temp_threshold_max"))
        )
        OIL_SAMPLES.add(store, samples, label, update_alerts)

    return start(
        readings.transform(select_oil_samples),
        store,
        OVERHEAT_ONSETS.name,
        process_batch,
        every,
    )


def start_silence_alerts(
    readings: ReadingsStream,
    store: Store,
    every: timedelta | None = None,
    max_gap: timedelta = ONLINE_GAP,
) -> StreamingQuery:
    """Track outages, defined as gaps longer than ``max_gap`` in a machine's readings. See :func:`outages`."""
    offline_at = add_duration(F.col("last_seen"), max_gap)

    def select_heartbeats(df: DataFrame) -> DataFrame:
        return filter_readings_with_machine_and_time(df).select(
            "id", "machine_id", "timestamp"
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        def update_alerts(transitions: DataFrame) -> None:
            gaps = (
                transitions.withColumns(
                    {
                        "last_seen": F.col("before.timestamp"),
                        "back_at": F.col("timestamp"),
                    }
                )
                .filter(F.col("last_seen") < F.col("back_at"))
                .withColumns(
                    {
                        "offline_at": offline_at,
                        "is_alert": offline_at < F.col("back_at"),
                    }
                )
            )
            # Check every key: a new heartbeat can have the same timestamp as the stored one that ended an outage.
            _upsert_alerts(
                store, PAST_OUTAGES, gaps, ["machine_id", "back_at"], F.lit(True), label
            )

        # An outage cannot fit in a time bucket of length ``max_gap``, so each bucket's min and max timestamps suffice.
        buckets = batch.groupBy(
            "machine_id", period_index(F.col("timestamp"), max_gap)
        ).agg(
            F.min("id").alias("id"),
            F.array_distinct(F.array(F.min("timestamp"), F.max("timestamp"))).alias(
                "ends"
            ),
        )
        HEARTBEATS.add(
            store,
            buckets.select("machine_id", "id", F.explode("ends").alias("timestamp")),
            label,
            update_alerts,
        )

        machines = store.read(HEARTBEATS.newest).withColumnRenamed(
            "timestamp", "last_seen"
        )
        machines = machines.withColumns(
            {"offline_at": offline_at, "back_at": F.lit(None)}
        )
        latest_timestamp = machines.agg(F.max("last_seen")).scalar()
        store.replace(
            OPEN_OUTAGES, machines.filter(F.col("offline_at") < latest_timestamp), label
        )

    return start(
        readings.transform(select_heartbeats), store, "outages", process_batch, every
    )


def outages(store: Store) -> DataFrame:
    """Return all outages. ``back_at`` is null if the machine is still offline as of the fleet's latest reading."""
    return store.read(PAST_OUTAGES).drop(PERIOD_COLUMN).union(store.read(OPEN_OUTAGES))
