"""Telemetry queue consumer that stores or quarantines each delivery exactly once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitmetry.operators.constraints import apply_defaults, get_max_id
from pitmetry.operators.messages import stamp_event_time, validate_messages
from pitmetry.schemas import INGESTED_READINGS, MACHINES, READINGS, define_derived_table
from pitmetry.session import cached, materialize
from pitmetry.sources.database import Database
from pitmetry.sources.store import REPLACE, Store
from pitmetry.sources.tables import TableSource
from pitmetry.streaming.following import ReadingsStream
from pitmetry.streaming.runner import start, start_append_stream

QUARANTINE = define_derived_table(
    "quarantine",
    delivery_id="bigint",
    received_at="timestamp",
    reason="string",
    body="string",
)

EVENT_TIMES = define_derived_table(
    "event_times",
    delivery_id="bigint",
    event_time="timestamp",
    ingested_at="timestamp",
    time_source="string",
    delay_us="bigint",
    late="boolean",
)

_STREAM_PREFIX = "ingest_"
_ROW_BITS = 33


def start_ingest(
    messages: DataFrame,
    store: Store,
    catalog: TableSource | None = None,
    every: timedelta | None = None,
    feed: str = "queue",
    trust_clocks: bool = False,
    highest_stored_id: int | None = None,
) -> StreamingQuery:
    """Append valid messages to the readings table and quarantine the rest with a rejection reason.

    Args:
        catalog: source of the machines table, which is reloaded for each batch. Defaults to the store.
        feed: name of this message source. Each feed has its own checkpoint.
        trust_clocks: use the message time, when valid, as the reading's timestamp instead of the arrival time.
        highest_stored_id: maximum reading id in the store, used to avoid another scan. Pass it only if
            the caller has just read the table and there are no other writers until the stream ends.
    """
    timestamp = (
        F.coalesce("message_time", "received_at")
        if trust_clocks
        else F.col("received_at")
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        is_rejected = F.col("reason").isNotNull()
        validated = validate_messages(batch, (catalog or store).read(MACHINES))
        with cached(
            validated.withColumns(
                {"body": F.when(is_rejected, F.col("body")), "timestamp": timestamp}
            )
        ) as validated:
            store.append(
                QUARANTINE, validated.filter(is_rejected).hint("rebalance"), label
            )
            readings = _with_ids(
                validated.filter(~is_rejected),
                _get_max_reading_id(store, highest_stored_id),
            )
            readings = readings.withColumnRenamed("received_at", "ingested_at")
            store.append(
                INGESTED_READINGS, apply_defaults(readings, INGESTED_READINGS), label
            )

    return start(messages, store, _STREAM_PREFIX + feed, process_batch, every)


def start_database_copy(
    readings: ReadingsStream,
    database: Database,
    store: Store,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Replicate readings to a relational database, skipping ids that already exist there."""

    def process_batch(batch: DataFrame, _label: str) -> None:
        min_id, max_id = batch.agg(F.min("id"), F.max("id")).first()
        if min_id is not None and database.exists(READINGS):
            existing = database.read(READINGS).filter(
                F.col("id").between(min_id, max_id)
            )
            batch = materialize(batch.join(existing, "id", "left_anti"))
        database.append(READINGS, batch)

    return start(readings, store, "database_copy", process_batch, every)


def read_ingested_readings(store: Store) -> DataFrame:
    """Return the readings written to this store, excluding the history inherited from its base."""
    return store.read_writes(INGESTED_READINGS, store.writes(INGESTED_READINGS.name))


def _get_max_reading_id(store: Store, highest_stored_id: int | None) -> int:
    """Return the maximum id stored, inherited or assigned by ingest, even if its row has since been deleted.

    Ids increase across batches, so a full scan is needed only after another writer has modified the table.
    """
    last_ingested_id, only_ingest_writes = 0, True
    for write in store.history(READINGS.name):
        if not write.writer.startswith(_STREAM_PREFIX):
            only_ingest_writes = False
        elif last_ingested_id := get_max_id(
            store.read_writes(READINGS, [write]), READINGS.key
        ):
            break
    if (last_ingested_id and only_ingest_writes) or not store.exists(READINGS):
        return last_ingested_id
    writes = store.writes(READINGS.name)
    # An overwrite hides the inherited readings from the caller, but their ids remain reserved.
    if highest_stored_id is not None and all(write.mode != REPLACE for write in writes):
        return max(last_ingested_id, highest_stored_id)
    all_readings = store.read_as_of(READINGS, []).union(
        store.read_writes(READINGS, writes)
    )
    return max(last_ingested_id, get_max_id(all_readings, READINGS.key))


def _with_ids(readings: DataFrame, last_id: int) -> DataFrame:
    """Assign unique ids above ``last_id`` without a shuffle: each of n partitions uses every n-th id.

    A retried task reuses the same id sequence, so it cannot collide with another task.
    """
    num_partitions = readings.select(F.lit(0)).rdd.getNumPartitions()
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    ordered = readings.sortWithinPartitions("timestamp", "delivery_id")
    return ordered.withColumn(
        "id", row_index * num_partitions + F.spark_partition_id() + (last_id + 1)
    )


def start_event_times(
    messages: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Record the event time and network delay of every JSON message. Late messages are not dropped."""
    return start_append_stream(messages, store, EVENT_TIMES, stamp_event_time, every)
