"""Test suffix sorting and repeated-substring removal against brute-force implementations."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitmetry.llm import queries, repeats
from pitmetry.llm.anchors import iter_anchor_runs
from pitmetry.llm.common.hashing import BASE
from pitmetry.llm.repeats import find_repeats, remove_repeats
from pitmetry.llm.suffix_sort import SuffixArray
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_df,
    random_text,
    read_sample_rows,
    with_colliding_columns,
)


def brute_force_repeats(texts, min_bytes):
    """Map each text to its repeated spans and the bytes outside those spans."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(data[start : start + min_bytes])
        for data in encoded
        for start in range(len(data) - min_bytes + 1)
    )
    results = {}
    for text, data in zip(texts, encoded):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[start : start + min_bytes])] > 1:
                repeat_mask[start : start + min_bytes] = b"x" * min_bytes
        retained_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"[^x]+", repeat_mask)
        )
        results[text] = [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], retained_bytes
    return results


def assert_matches_brute_force(spark, rows, **options):
    actual = find_repeats(
        with_colliding_columns(make_df(spark, rows)), **options
    ).collect()
    expected = brute_force_repeats(
        [text for _, text in rows], options.get("min_bytes", 200)
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        rows
    ) and colliding_columns_preserved(actual)
    for row in actual:
        assert (list(map(tuple, row.spans)), bytes(row.kept)) == expected[row.text]


# Base 1 reduces the hash to a sum of bytes, which forces frequent collisions.
@pytest.mark.parametrize("base", [BASE, 1])
@settings(deadline=None)
@given(text=st.text("\0ab", min_size=1, max_size=70), data=st.data())
def test_suffixes_are_sorted_even_if_hashes_collide(base, text, data):
    starts = np.arange(len(text) + 1)
    split_index = data.draw(st.integers(1, len(text)))
    offsets = np.array([0, split_index, len(starts)])
    suffix_array = SuffixArray(
        np.frombuffer(text.encode(), np.uint8),
        starts,
        len(text) - starts,
        offsets,
        base,
    )
    expected = [
        start
        for group in np.split(starts, [split_index])
        for start in sorted(group, key=lambda n: text[n:])
    ]
    assert suffix_array.order.tolist() == expected
    for index in range(len(expected)):
        lcp_length = len(
            os.path.commonprefix([text[expected[index - 1] :], text[expected[index] :]])
        )
        assert suffix_array.common[index] == (-1 if index in offsets else lcp_length)


def test_periodic_text_produces_few_anchor_runs():
    data = np.frombuffer(b"la " * 100_000, np.uint8)
    assert (
        sum(
            len(runs["row"])
            for runs in iter_anchor_runs(data, np.array([0, len(data)]), 200, 50)
        )
        < 20
    )


def test_handles_edge_case_rows_and_repeats_near_min_length(spark):
    passage = random_text(1, 200)
    split_text = random_text(2, 80)
    long_text = random_text(3, 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{passage[:199]}>",
        f"[{passage[:199]}]",
        f"<{passage[300:500]}>",
        f"[{passage[300:500]}]",
        split_text,
        split_text[:150],
        split_text[150:300],
        "a" * 200,
        "b" * 201,
        f"{random_text(4, 50)} {'tick tock ' * 9000}{random_text(5, 50)}",
        f"{long_text} {long_text[65_400:65_700]}",
        f"é{passage[600:900]}ä",
        f"©{passage[600:900]}ö",
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), *[(None, random_text(6, 60))] * 3, (1, random_text(7, 60))],
    )


def test_finds_all_repeats_with_skewed_anchors(spark):
    shared_text = random_text(1, 30)
    texts = [
        f"{random_text(n, 12, 'ab')}{shared_text[n % 40 : n % 40 + 20 + n % 50]}{random_text(-n, 12, 'abc')}"
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts + texts[:1] * 100)), min_bytes=32, bucket_rows=12
    )


def test_removal_preserves_character_boundaries_and_clean_documents(spark):
    passage = random_text(1, 60)
    clean_text = random_text(2, 60)
    docs_df = with_colliding_columns(
        make_df(
            spark,
            [
                (1, f"aé{passage}äb"),
                (2, f"©{passage}ö "),
                (3, clean_text),
                (4, None),
                (5, ""),
            ],
        )
    )
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert {row.doc_id: row.text for row in cleaned_df.collect()} == {
        1: "ab",
        3: clean_text,
        4: None,
        5: "",
    }


def test_empty_table(spark):
    assert find_repeats(make_df(spark, [])).collect() == []


def test_sample_matches_brute_force(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    results = brute_force_repeats(list(texts.values()), 200)
    expected = []
    for doc_id, text in texts.items():
        (spans, retained_bytes), num_bytes = results[text], len((text or "").encode())
        expected.append(
            (
                doc_id,
                num_bytes,
                num_bytes - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, queries.repeated_passages(spark, sample_dir).collect())
    ) == sorted(expected)


def test_heavily_duplicated_row_does_not_skew_buckets(spark, settings, monkeypatch):
    max_bucket_sizes = []
    original_map_batches = repeats.map_batches

    def map_batches_spy(df, *args):
        if "bucket" in df.columns:
            max_bucket_sizes.append(
                df.groupBy("bucket").count().groupBy().max("count").first()[0] or 0
            )
        return original_map_batches(df, *args)

    monkeypatch.setattr(repeats, "map_batches", map_batches_spy)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    duplicate_text = random_text(70, 120)
    unique_text = random_text(71, 120)
    docs_df = make_df(
        spark,
        [
            *[(1, duplicate_text)] * 3000,
            (2, f"<{duplicate_text[100:350]}>"),
            (3, unique_text),
        ],
    )
    actual = (
        find_repeats(docs_df)
        .groupBy("doc_id", "kept")
        .count()
        .orderBy("doc_id")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, b"", 3000),
        (2, b"<>", 1),
        (3, unique_text.encode(), 1),
    ]
    assert 0 < max(max_bucket_sizes) < 20
