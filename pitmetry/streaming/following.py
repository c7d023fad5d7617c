"""Streaming source over a store's readings: an initial snapshot, then incremental reads of ingested rows.

Spark's file source is unsuitable because it would also read uncommitted writes and files rewritten by compaction.
Instead, a rate source triggers the micro-batches, and each reads the ids above the previous high-water mark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.schemas import INGESTED_READINGS
from pitmetry.sources.store import Store


class _Progress(NamedTuple):
    """Offset after ``batch``: ids up to ``last_id`` are consumed, and writes up to ``write`` contain no higher id."""

    batch: int = -1
    write: int = 0
    last_id: int = -(2**63)


@dataclass(frozen=True)
class StoredReadingsStream:
    """Substitute for a streaming DataFrame of readings, supporting only the operations this package uses.

    Each reading is emitted exactly once, even across restarts, compactions and cleanups. Deletes are not propagated.
    """

    store: Store
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()
    beside: DataFrame | None = None

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> StoredReadingsStream:
        """Return a stream that applies ``step`` to each batch."""
        return replace(self, steps=(*self.steps, step))

    def union(self, other: DataFrame) -> StoredReadingsStream:
        """Return a stream that unions each batch with the rows of ``other`` after applying all steps."""
        return replace(self, beside=other)

    def trigger(self) -> DataFrame:
        """Return a stream that always triggers another batch but emits only the rows of ``beside``."""
        rate_stream = (
            self.store.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        empty_stream = rate_stream.filter("value < 0").select()
        return (
            empty_stream
            if self.beside is None
            else empty_stream.unionByName(self.beside, allowMissingColumns=True)
        )

    def batch(
        self,
        trigger_batch: DataFrame,
        batch_id: int,
        offset_store: Store,
        offset_log: str,
    ) -> DataFrame | None:
        """Return the rows of a batch, or None if there is no new data.

        The end offset is recorded in ``offset_store``, so a replayed batch reads the same rows.
        """
        offsets = [
            _Progress(*map(int, write.label.split("_")))
            for write in islice(offset_store.history(offset_log), 2)
        ]
        end = offsets.pop(0) if offsets and offsets[0].batch == batch_id else None
        start = offsets[0] if offsets else _Progress()
        writes = self.store.writes(INGESTED_READINGS.name, after=start.write)
        if (
            offsets
            and not (end or writes)
            and (self.beside is None or trigger_batch.isEmpty())
        ):
            return None

        readings = (self.store.read_writes if offsets else self.store.read_as_of)(
            INGESTED_READINGS, writes
        )
        if end is None:
            (last_id,) = readings.agg(
                F.greatest(F.max("id"), F.lit(start.last_id))
            ).first()
            end = _Progress(
                batch_id, writes[-1].number if writes else start.write, last_id
            )
            offset_store.note(offset_log, "_".join(map(str, end)))
        new_readings = readings.filter(
            (F.col("id") > start.last_id) & (F.col("id") <= end.last_id)
        )
        transformed = reduce(lambda df, step: step(df), self.steps, new_readings)
        return transformed if self.beside is None else transformed.union(trigger_batch)


ReadingsStream = DataFrame | StoredReadingsStream
