"""Property tests for the Hilbert curve and round-trip tests for shards."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from pitmetry.llm import queries
from pitmetry.llm.sharding import (
    PART_BYTES,
    hilbert_index,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, year int"


def assert_shards_balanced_and_ordered(rows, num_shards):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = Counter(row.shard for row in rows)
    assert [(row.shard, row.slot) for row in sorted_rows] == [
        (n, slot) for n in range(num_shards) for slot in range(sizes[n])
    ]
    assert np.ptp([sizes[n] for n in range(num_shards)]) <= 1
    assert [row.curve for row in sorted_rows] == sorted(row.curve for row in rows)


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    output_dir = str(tmp_path)
    rows = [(n, "text", f"l{n % 32:02}", 2000 + n // 32) for n in range(1024)]
    write_shards(make_df(spark, rows, SCHEMA), output_dir, ["lang", "year"])
    bounds = {"lang": ("l09", "l12"), "year": (2017, 2020)}
    assert [
        len(find_overlapping_shards(spark, output_dir, {name: bounds[name]}))
        for name in bounds
    ] == [4, 4]
    assert len(find_overlapping_shards(spark, output_dir, bounds)) == 1
    assert read_shards(spark, output_dir, bounds).count() == 16


@pytest.mark.parametrize("copies", [0, 200])
def test_shards_stay_balanced_with_edge_case_rows_and_skew(spark, tmp_path, copies):
    rows = [
        (None, None, None, None),
        (1, "", "de", 3),
        (1, random_text(1, 100_000), None, -1),
        *[(2, "x", "en", 3)] * copies,
    ]
    docs = with_colliding_columns(make_df(spark, rows, SCHEMA)).selectExpr(
        "*", "'old' AS shard", "'old' AS slot"
    )
    write_shards(docs, str(tmp_path), ["lang", "year"])
    stored = read_shards(spark, str(tmp_path)).collect()
    assert Counter(row[:4] for row in stored) == Counter(
        rows
    ) and colliding_columns_preserved(stored)
    assert_shards_balanced_and_ordered(stored, 16)


def test_clustered_long_texts_are_split_into_part_files_by_byte_size(
    spark, settings, tmp_path
):
    rows = [
        (n - 300, "x" * size, "en", size)
        for n, size in enumerate([10] * 560 + [5000] * 40)
    ]
    docs = make_df(
        spark, [*rows, *rows[:30], (None, "a", None, 1), (None, "b", None, 1)], SCHEMA
    )
    write_shards(docs, str(tmp_path / "whole"), ["lang", "year"], shards=2)
    settings(PART_BYTES.name, 20_000)
    write_shards(docs, str(tmp_path / "parts"), ["lang", "year"], shards=2)

    files = [
        pq.ParquetFile(path).read().to_pydict()
        for path in tmp_path.glob("parts/documents/*/*.parquet")
    ]
    assert max(sum(map(len, file["text"])) for file in files) <= 20_000 + 5000
    assert all((np.diff(file["slot"]) == 1).all() for file in files)
    unsplit_rows, split_rows = (
        read_shards(spark, str(tmp_path / name)).collect()
        for name in ("whole", "parts")
    )
    assert Counter(split_rows) == Counter(unsplit_rows)
    assert_shards_balanced_and_ordered(split_rows, 2)


def test_empty_table(spark, tmp_path):
    write_shards(make_df(spark, [], SCHEMA), str(tmp_path), ["lang", "year"])
    assert (
        read_shards(spark, str(tmp_path), {"year": (0, 1)})
        .select("shard", "slot")
        .collect()
        == []
    )


def test_sample_shards_contain_every_document(spark, sample_dir):
    texts = {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_shards_balanced_and_ordered(rows, 16)
