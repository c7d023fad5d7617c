"""Tests for recovery from crashes between writes and from task failures."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pitmetry.operators.activity import rolling_trends
from pitmetry.plans.sql import get_statement
from pitmetry.schemas import MESSAGES, READINGS
from pitmetry.session import CHECKPOINT_SETTING, get_shared_dir
from pitmetry.sources.store import CheckpointLostError
from pitmetry.sources.tables import empty_table
from pitmetry.streaming.ingest import QUARANTINE, read_ingested_readings, start_ingest
from tests.builders import collect_sorted, write_table
from tests.comparison import assert_same_rows, run_sql


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_sliced_windows_recover_from_task_failures(awkward, awkward_dir):
    trends_df = rolling_trends(
        fail_first_attempt(awkward.read(READINGS).repartition(3))
    )
    assert_same_rows(trends_df, run_sql(awkward_dir, get_statement("rolling_trends")))


def test_ingest_recovers_from_task_failures(store, inbox, awkward_rows):
    write_table(inbox.folder, MESSAGES, awkward_rows[MESSAGES])
    start_ingest(
        fail_first_attempt(inbox.stream(MESSAGES).repartition(3)), store
    ).awaitTermination()

    delivery_id_by_reading = dict(
        collect_sorted(read_ingested_readings(store), "id", "delivery_id")
    )
    processed_ids = [
        *delivery_id_by_reading.values(),
        *collect_sorted(store.read(QUARANTINE), "delivery_id"),
    ]
    assert sorted(processed_ids) == sorted(
        message["delivery_id"] for message in awkward_rows[MESSAGES]
    )


def test_stream_fails_to_start_when_checkpoint_is_lost(spark, store, inbox):
    store.append(QUARANTINE, empty_table(spark, QUARANTINE), "ingest_queue-0")
    write_table(inbox.folder, MESSAGES, [])
    with pytest.raises(CheckpointLostError):
        start_ingest(inbox.stream(MESSAGES), store)
    start_ingest(inbox.stream(MESSAGES), store, feed="other").awaitTermination()


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch"}))
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_cluster_session({}))
