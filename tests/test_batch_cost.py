"""Check that a small micro-batch reads and writes about as many rows with a day of history as with an hour."""

import pytest

from pitmetry.schemas import MACHINES, MESSAGES, READINGS, REQUESTS
from pitmetry.sources.store import Store
from pitmetry.streaming.dashboard import refresh_dashboard
from tests.builders import (
    timestamp_at,
    make_body,
    make_df,
    make_reading,
    make_request,
    write_table,
)

MACHINE_IDS = ["A", "B", "7"]
STATEFUL_STREAMS = [
    "stream_active_alert_windows",
    "stream_online_machines",
    "stream_dedupe",
    "stream_overheat_onsets",
    "stream_silence_alerts",
    "stream_faults_after_service",
]


class RowCountingStore(Store):
    """Store that counts all rows written and all rows in the directories it scans, ignoring predicate pushdown."""

    rows = 0

    def _scan(self, table, paths):
        df = super()._scan(table, paths)
        self.rows += df.count()
        return df

    def _save(self, table, df, write, periods=()):
        self.rows += df.count()
        super()._save(table, df, write, periods)


def make_traffic(offsets):
    """Build readings and messages at these offsets, in seconds past the hour. All readings are faults, and every other one overheats."""
    events = [
        (offset * 10 + index, offset + 1800, machine_id)
        for offset in offsets
        for index, machine_id in enumerate(MACHINE_IDS)
    ]
    return {
        READINGS: [
            make_reading(*event, alert_label="Fuite", oil_temp_c=event[0] // 10 % 360)
            for event in events
        ],
        MESSAGES: [
            {
                "delivery_id": event_id,
                "received_at": timestamp_at(0),
                "body": make_body(
                    machine_id=machine_id, timestamp=f"{timestamp_at(seconds):%FT%T}"
                ),
            }
            for event_id, seconds, machine_id in events
        ],
        REQUESTS: [
            make_request(events[0][0], "add_maintenance", events[0][1], machine_id="A")
        ],
    }


def history(hours):
    return make_traffic(range(3600 - hours * 3600, 3000, 180))


SMALL_BATCH = make_traffic([2610, 3060])


def test_dashboard_refresh_cost_does_not_scale_with_history(spark, tmp_path):
    def measure_cost(hours):
        store = RowCountingStore(spark, tmp_path / str(hours))
        store.append(
            MACHINES,
            make_df(
                spark,
                MACHINES,
                [{"machine_id": machine_id} for machine_id in MACHINE_IDS],
            ),
        )
        for batch in (history(hours), SMALL_BATCH):
            store.append(READINGS, make_df(spark, READINGS, batch[READINGS]))
            store.rows = 0
            refresh_dashboard(store)
        return store.rows

    assert measure_cost(24) < 1.5 * measure_cost(1)
