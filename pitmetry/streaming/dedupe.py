"""Streaming deduplication of messages by machine and event time, with no limit on late arrivals.

Each batch is deduplicated against the stored table. A watermark would evict old keys, and one sender
with a clock set in the future would advance it past the messages of all other senders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import HOUR, period_index
from pitmetry.operators.messages import with_message_identifiers
from pitmetry.operators.ranking import get_first_per_key
from pitmetry.schemas import MESSAGES, define_derived_table
from pitmetry.session import cached, materialize
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.sources.tables import conform_to_schema
from pitmetry.sources.upserts import sort_by_period, collect_periods
from pitmetry.streaming.runner import start

UNIQUE_MESSAGES = define_derived_table(
    "unique_messages",
    machine_id="string",
    event_time="timestamp",
    **MESSAGES.columns,
    period="bigint",
)
UNIDENTIFIED_MESSAGES = define_derived_table(
    "unidentified_messages", **MESSAGES.columns
)

_DEDUPE_KEYS = ["machine_id", "event_time"]
_ARRIVAL_ORDER = ["received_at", "delivery_id"]

# Senders set the event time, so hourly partitions wrap around. Otherwise a faulty clock could create millions.
_HOUR_CYCLE = 2**14


def start_dedupe(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate messages by machine and event time, keeping the earliest delivery.

    Deliveries missing either key are written to ``UNIDENTIFIED_MESSAGES``.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        has_keys = F.col("machine_id").isNotNull() & F.col("event_time").isNotNull()
        with cached(
            with_message_identifiers(batch).withColumnRenamed(
                "message_time", "event_time"
            )
        ) as parsed:
            store.append(
                UNIDENTIFIED_MESSAGES, parsed.filter(~has_keys).hint("rebalance"), label
            )
            period = F.pmod(period_index(F.col("event_time"), HOUR), F.lit(_HOUR_CYCLE))
            incoming = conform_to_schema(
                parsed.filter(has_keys).withColumn(PERIOD_COLUMN, period),
                UNIQUE_MESSAGES,
            )
            incoming = materialize(
                get_first_per_key(incoming, _DEDUPE_KEYS, _ARRIVAL_ORDER)
            )
        new_messages = (
            _deduplicate_against_store(store, incoming)
            if store.exists(UNIQUE_MESSAGES)
            else incoming
        )
        store.append(
            UNIQUE_MESSAGES,
            sort_by_period(new_messages, "event_time", "machine_id"),
            label,
        )

    return start(messages, store, UNIQUE_MESSAGES.name, process_batch, every)


def _deduplicate_against_store(store: Store, incoming: DataFrame) -> DataFrame:
    """Return the deliveries whose keys are not yet stored.

    A delivery received earlier than its stored duplicate replaces it, which rewrites that hourly partition.
    """
    event_time_us = F.unix_micros("event_time")
    hours, *bounds = incoming.agg(
        F.collect_set(PERIOD_COLUMN), F.min(event_time_us), F.max(event_time_us)
    ).first()
    in_range = F.col("event_time").between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    )
    existing = (
        store.read(UNIQUE_MESSAGES, hours)
        .filter(in_range)
        .select(*_DEDUPE_KEYS, F.struct(*_ARRIVAL_ORDER).alias("kept"))
    )
    joined = materialize(incoming.join(existing, _DEDUPE_KEYS, "left"))
    replacements = joined.filter(F.struct(*_ARRIVAL_ORDER) < F.col("kept")).drop("kept")
    if affected_periods := collect_periods(replacements):
        unchanged = store.read(UNIQUE_MESSAGES, affected_periods).join(
            replacements, _DEDUPE_KEYS, "left_anti"
        )
        store.replace(
            UNIQUE_MESSAGES,
            unchanged.unionByName(replacements),
            periods=affected_periods,
        )
    return joined.filter(F.col("kept").isNull())
