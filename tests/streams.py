"""Helpers for feeding input to the streams under test and injecting crashes."""

from itertools import count

from pyspark.errors import StreamingQueryException
from pitmetry.schemas import MESSAGES, READINGS, REQUESTS
from pitmetry.streaming import aggregates
from tests.builders import Crash, CrashingStore, write_table


def make_table_reader(table):
    return lambda store: store.read(table)


def drain_with_restarts(start_query, streams, store):
    """Crash and restart a streaming query after every write until it completes. Return the number of crashes."""
    for crashes in count():
        try:
            start_query(*streams, CrashingStore(store, writes=1)).awaitTermination()
            return crashes
        except (Crash, StreamingQueryException) as error:
            assert "stopped after writing" in str(error) and crashes < 8


def deliver_and_process(inbox, start_query, store, table, rows):
    """Write ``rows`` as a new input file and run the streaming query to completion."""
    write_table(inbox.folder, table, rows)
    start_query(inbox.stream(table), store).awaitTermination()
