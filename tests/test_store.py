"""Test the read and write guarantees of the store, the archive and the database."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pitmetry.schemas import BRANDS, FANS, MACHINES, READINGS, define_derived_table
from pitmetry.session import materialize, get_shared_dir, temporary_intermediates
from pitmetry.sources.archive import DatePartitionedArchive
from pitmetry.sources.files import FileSystem
from pitmetry.sources.store import APPEND, COMPACT, MissingTableError, Store, Write
from pitmetry.sources.upserts import AggregateTable
from tests.builders import timestamp_at, make_df, make_reading, collect_sorted
from tests.comparison import assert_same_rows

NOTES = define_derived_table("notes", text="string")
TOTALS = define_derived_table("tallies", name="string", total="bigint", period="bigint")


def make_notes_df(spark, *texts):
    return make_df(spark, NOTES, [{"text": text} for text in texts])


def make_totals_df(spark, *rows):
    return make_df(spark, TOTALS, [dict(zip(TOTALS.columns, row)) for row in rows])


def by_text(rows):
    return rows.orderBy("text")


def test_unwritten_derived_table_is_empty_but_missing_input_raises(store):
    assert (
        store.read(NOTES).dtypes == [("text", "string")] and store.read(NOTES).isEmpty()
    )
    with pytest.raises(MissingTableError):
        store.read(FANS)


def test_append_extends_base_table_and_replace_shadows_it(spark, store):
    base_ids = collect_sorted(store.base.read(BRANDS), "brand_id")
    store.append(BRANDS, make_df(spark, BRANDS, [{"brand_id": 100}]))
    assert collect_sorted(store.read(BRANDS), "brand_id") == [*base_ids, 100]
    store.replace(BRANDS, store.read(BRANDS).filter("brand_id = 100"))
    store.append(BRANDS, make_df(spark, BRANDS, [{"brand_id": 101}]))
    assert collect_sorted(store.read(BRANDS), "brand_id") == [100, 101]
    assert collect_sorted(store.base.read(BRANDS), "brand_id") == base_ids


def test_append_is_idempotent_per_label(spark, tmp_path):
    store = Store(spark, tmp_path / "odd [name] {1}")
    for text, label in [("first", "load.1"), ("again", "load.1"), ("second", "load.2")]:
        store.append(NOTES, make_notes_df(spark, text), label)
    assert collect_sorted(store.read(NOTES), "text") == ["first", "second"]


def test_failed_write_leaves_table_unchanged(spark, store):
    store.replace(NOTES, make_notes_df(spark, "old"))
    with pytest.raises(Exception, match="disk on fire"):
        store.replace(
            NOTES,
            spark.range(1).select(F.raise_error("disk on fire").alias("text")),
            "try",
        )
    assert collect_sorted(store.read(NOTES), "text") == ["old"]
    store.replace(NOTES, make_notes_df(spark, "new"), "try")
    assert collect_sorted(store.read(NOTES), "text") == ["new"]


def test_merge_rewrites_only_affected_partitions(spark, store):
    totals_table = AggregateTable(TOTALS, ["name", "period"])
    totals_table.merge(
        store, make_totals_df(spark, ("a", 1, -1), ("a", 1, 2), (None, 1, 2)), "1"
    )
    unaffected_files = store.read(TOTALS, [-1]).inputFiles()
    for _ in range(2):
        totals_table.merge(store, make_totals_df(spark, (None, 5, 2), ("b", 1, 3)), "2")
    assert store.read(TOTALS, [-1]).inputFiles() == unaffected_files
    merged = collect_sorted(store.read(TOTALS), "period", "name", "total")
    assert merged == [(-1, "a", 1), (2, None, 6), (2, "a", 1), (3, "b", 1)]

    store.replace(TOTALS, make_totals_df(spark), periods=[2])
    assert collect_sorted(store.read(TOTALS), "period") == [-1, 3]


def test_cleanup_removes_only_directories_from_current_run(spark, tmp_path):
    Store(spark, tmp_path).replace(NOTES, make_notes_df(spark, "earlier run"))
    store = Store(spark, tmp_path, grace=timedelta(0))
    for text in ("one", "two", "three"):
        store.replace(NOTES, make_notes_df(spark, text))
    assert [write.number for write in store.history(NOTES.name)] == [4, 1]
    assert [Path(folder).name[:10] for folder in store.superseded(NOTES)] == [
        "0000000001"
    ]


def test_compaction_preserves_rows_and_rewrites_each_append_once(spark, store):
    store.replace(NOTES, make_notes_df(spark, "start"))
    for batch_id, text in enumerate("cabe"):
        store.append(NOTES, make_notes_df(spark, text), f"feed-{batch_id}")
    assert store.compact(NOTES, by_text) == 3
    store.append(NOTES, make_notes_df(spark, "repeated"), "feed-2")
    assert store.compact(NOTES, by_text) == 0
    for batch_id, text in enumerate("df", start=4):
        store.append(NOTES, make_notes_df(spark, text), f"feed-{batch_id}")
    assert store.compact(NOTES, by_text) == 2

    assert collect_sorted(store.read(NOTES), "text") == [*"abcdef", "start"]
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 4
    assert [folder.rpartition(".")[2] for folder in store.superseded(NOTES)] == [
        f"feed-{n}" for n in range(5)
    ]


def test_compaction_preserves_concurrent_append(spark, store):
    def append_during_compaction(rows):
        Store(spark, store.root).append(NOTES, make_notes_df(spark, "d"))
        return rows

    for text in "abc":
        store.append(NOTES, make_notes_df(spark, text))
    assert store.compact(NOTES, append_during_compaction) == 2
    assert collect_sorted(store.read(NOTES), "text") == [*"abcd"]


def test_compacted_partition_can_be_replaced(spark, store):
    for name in "abc":
        store.append(TOTALS, make_totals_df(spark, (name, 1, 1), (name, 1, 2)))
    assert store.compact(TOTALS, lambda rows: rows) == 2
    store.replace(TOTALS, make_totals_df(spark, ("d", 1, 2)))
    assert collect_sorted(store.read(TOTALS), "period", "name") == [
        (1, "a"),
        (1, "b"),
        (1, "c"),
        (2, "d"),
    ]


def test_compacts_appends_before_and_after_partition_replace(spark, store):
    store.append(TOTALS, make_totals_df(spark, ("a", 1, 1), ("a", 1, 2)))
    store.replace(TOTALS, make_totals_df(spark, ("b", 1, 2)))
    for name in "cd":
        store.append(TOTALS, make_totals_df(spark, (name, 1, 2)))
    assert store.compact(TOTALS, lambda rows: rows) == 2
    assert collect_sorted(store.read(TOTALS), "period", "name") == [
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (2, "d"),
    ]
    assert len(store.superseded(TOTALS)) == 3


def test_file_listing_cost_stays_bounded_as_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    listed_paths, original_glob = [], FileSystem.glob

    def glob_spy(*args):
        listed_paths.extend(paths := original_glob(*args))
        return paths

    def measure_listing_cost(num_batches):
        store = Store(spark, tmp_path / str(num_batches))
        # Simulate earlier batches with commit markers and no data files.
        prior_writes = [
            Write(number, "0", APPEND, f"feed-{number}")
            for number in range(1, num_batches + 1)
        ]
        for write in [*prior_writes, Write(num_batches - 1, "1", COMPACT, "1")]:
            Path(store.path(NOTES.name, write)).mkdir(parents=True)
            Path(store.path(NOTES.name, write), "_COMMITTED").touch()
        listed_paths.clear()
        store.append(NOTES, make_notes_df(spark, "new"), f"feed-{num_batches + 1}")
        assert collect_sorted(store.read(NOTES), "text") == ["new"]
        return len(listed_paths)

    monkeypatch.setattr(FileSystem, "glob", glob_spy)
    assert measure_listing_cost(20_150) < 2 * measure_listing_cost(150)


def test_replace_retains_latest_stream_label(spark, store):
    for batch_id in range(2):
        store.append(NOTES, make_notes_df(spark, "streamed"), f"feed-{batch_id}")
    store.replace(NOTES, make_notes_df(spark, "cleaned"))
    assert [folder.rpartition(".")[2] for folder in store.superseded(NOTES)] == [
        "feed-0"
    ]


def test_existing_reader_keeps_its_snapshot_after_replace(spark, store):
    store.replace(NOTES, make_notes_df(spark, "old"))
    snapshot = store.read(NOTES)
    store.replace(NOTES, make_notes_df(spark, "new"))
    assert collect_sorted(snapshot, "text") == ["old"]


def test_intermediates_are_written_to_shared_dir_and_deleted_on_exit(spark):
    with temporary_intermediates(spark):
        (file,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file:"))
        assert path.exists() and path.is_relative_to(
            get_shared_dir(spark).removeprefix("file:")
        )
    assert not path.parent.exists()


def test_archive_round_trips_rows_and_writes_sorted_files(spark, awkward, tmp_path):
    archive = DatePartitionedArchive(spark, tmp_path, READINGS)
    archive.write(awkward.read(READINGS))
    assert_same_rows(archive.read().drop("reading_date"), awkward.read(READINGS))
    for file in Path(archive.path).glob("*/*.parquet"):
        rows = pq.ParquetFile(file).read(["timestamp", "machine_id"]).to_pylist()
        sort_keys = [
            (
                timestamp_at(0) - (row["timestamp"] or timestamp_at(0)),
                row["machine_id"] is not None,
                row["machine_id"],
            )
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys)


def test_archive_reads_and_overwrites_individual_date_partitions(spark, tmp_path):
    archive = DatePartitionedArchive(spark, tmp_path, READINGS)
    archive.write(
        make_df(
            spark,
            READINGS,
            [
                make_reading(1, 0),
                make_reading(2, 1800),
                make_reading(3, 1801),
                make_reading(4, None),
            ],
        )
    )
    archive.write(make_df(spark, READINGS, [make_reading(5, 1)]))
    assert collect_sorted(archive.read(), "id") == [2, 3, 4, 5]

    # Corrupt a file in another date partition so the read fails unless that partition is pruned.
    next(Path(archive.path).glob("reading_date=2025-03-31/*.parquet")).write_bytes(
        b"not parquet"
    )
    assert collect_sorted(
        archive.read_between(timestamp_at(1800), timestamp_at(1800)), "id"
    ) == [2]


def test_database_round_trips_rows_with_range_partitioned_reads(awkward, database):
    readings = awkward.read(READINGS)
    database.append(READINGS, readings.filter("id < 1000"))
    database.append(READINGS, readings.filter("id >= 1000"))
    assert database.read(READINGS).rdd.getNumPartitions() == 8
    assert_same_rows(database.read(READINGS), readings)
