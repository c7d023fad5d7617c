"""Shared helpers for starting streaming queries with idempotent writes.

Spark replays any batch it has not committed. Each batch therefore labels its writes with the stream
name and batch id, and the store skips labels it has already committed. A batch that writes several
tables writes its results before updating the state they were computed from, so a replay finds either
the committed results or the unchanged state.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pitmetry.functions.clock import to_interval_string
from pitmetry.schemas import Table
from pitmetry.session import temporary_intermediates
from pitmetry.sources.store import Store
from pitmetry.streaming.following import StoredReadingsStream


def start(
    stream: DataFrame | StoredReadingsStream,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch, label)`` for each micro-batch, resuming from the checkpoint for ``name``.

    The query triggers at the interval ``every`` until stopped. If ``every`` is None, it processes the
    available data and terminates. Apply projections and filters to ``stream``: those in ``process_batch``
    are not pushed down to the source.
    """
    is_stored_stream = isinstance(stream, StoredReadingsStream)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        df = (
            stream.batch(batch, batch_id, store, f"_streams/{name}/taken")
            if is_stored_stream
            else batch
        )
        if df is not None:
            with temporary_intermediates(store.spark):
                process_batch(df, f"{name}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": to_interval_string(every)}
    )
    return (
        (stream.trigger() if is_stored_stream else stream)
        .writeStream.option("checkpointLocation", store.checkpoint_path(name))
        .foreachBatch(on_batch)
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    stream: DataFrame,
    store: Store,
    table: Table,
    transform: Callable[[DataFrame], DataFrame],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append ``transform(batch)`` to ``table``, exactly once for each batch."""
    return start(
        stream,
        store,
        table.name,
        lambda batch, label: store.append(table, transform(batch), label),
        every,
    )
