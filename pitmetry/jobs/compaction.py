"""Compaction of many small streaming appends into a few large, sorted files."""

from __future__ import annotations

import logging
from operator import methodcaller

from pitmetry.schemas import INGESTED_READINGS
from pitmetry.sources.store import PERIOD_COLUMN, Store
from pitmetry.streaming.aggregates import (
    ALERT_WINDOWS,
    ONLINE_MACHINES_BY_WINDOW,
    ONLINE_WINDOWS,
)
from pitmetry.streaming.dedupe import UNIDENTIFIED_MESSAGES, UNIQUE_MESSAGES
from pitmetry.streaming.ingest import EVENT_TIMES, QUARANTINE
from pitmetry.streaming.repairs import FAILED_REPAIRS, REPAIR_FAULTS, REPAIR_REPORTS
from pitmetry.streaming.scoring import MESSAGE_SCORES, SIMILARITY_ALERTS
from pitmetry.streaming.transitions import (
    HEARTBEATS,
    OIL_SAMPLES,
    OVERHEAT_ONSETS,
    PAST_OUTAGES,
)

logger = logging.getLogger(__name__)

# Sort keys for tables that receive one append per micro-batch, chosen so that readers can skip most files.
_SORT_KEYS = {
    INGESTED_READINGS: ("timestamp", "machine_id", "id"),
    QUARANTINE: ("received_at", "delivery_id"),
    EVENT_TIMES: ("event_time", "delivery_id"),
    UNIQUE_MESSAGES: (PERIOD_COLUMN, "event_time", "machine_id"),
    UNIDENTIFIED_MESSAGES: ("delivery_id",),
    SIMILARITY_ALERTS: ("delivery_id",),
    MESSAGE_SCORES: ("delivery_id",),
    ONLINE_MACHINES_BY_WINDOW: (PERIOD_COLUMN, "window_start", "machine_id"),
    PAST_OUTAGES: (PERIOD_COLUMN, "machine_id", "back_at"),
    REPAIR_REPORTS: (PERIOD_COLUMN, "machine_id", "request_id"),
    **dict.fromkeys(
        (HEARTBEATS.samples, OIL_SAMPLES.samples),
        (PERIOD_COLUMN, "machine_id", "timestamp", "id"),
    ),
    **dict.fromkeys(
        (HEARTBEATS.bridges, OIL_SAMPLES.bridges), (PERIOD_COLUMN, "timestamp", "id")
    ),
    **dict.fromkeys(
        (OVERHEAT_ONSETS, REPAIR_FAULTS), (PERIOD_COLUMN, "timestamp", "id")
    ),
}

_COMPACTION_TRANSFORMS = {
    **{
        table: methodcaller("orderBy", *sort_keys)
        for table, sort_keys in _SORT_KEYS.items()
    },
    **{
        aggregate.table: aggregate.add_up
        for aggregate in (ALERT_WINDOWS, ONLINE_WINDOWS, FAILED_REPAIRS)
    },
}


def compact_appends(store: Store) -> int:
    """Compact the streaming appends made since the last run and return how many were compacted.

    Intended to run hourly or daily while the streams are active. Each row is rewritten at most once.
    """
    total = 0
    for table, transform in _COMPACTION_TRANSFORMS.items():
        if append_count := store.compact(table, transform):
            logger.info("Compacted %d appends to %s", append_count, table.name)
            total += append_count
    return total
