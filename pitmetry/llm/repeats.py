"""Exact substring deduplication using distributed suffix arrays.

A suffix array of the whole corpus would be eight times its size. Instead, windows are partitioned into buckets by
anchor (see :mod:`pitmetry.llm.anchors`), and windows with a unique anchor are never shuffled. Each bucket builds two
suffix arrays from the anchor positions, one over the text and one over the reversed text. Two windows are equal
if they share long enough prefixes in both arrays.

Skewed anchors are salted across several buckets. Each bucket finds its local repeats and passes one copy of every
context to the next round, which searches them again with longer anchors. No window is ever skipped.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitmetry.llm.anchors import MAX_WINDOW, iter_anchor_runs
from pitmetry.llm.common.batches import Columns, map_batches, align_batches_to_groups
from pitmetry.llm.common.ragged import (
    blocks,
    group_offsets,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    element_row_indices,
    unpack_bytes,
)
from pitmetry.llm.common.rows import ROW_KEY, join_on_row_key, row_key
from pitmetry.llm.common.scratch import SaveFn, scratch_tables
from pitmetry.llm.common.spans import bytes_outside_spans, remove_spans, empty_spans
from pitmetry.llm.suffix_sort import SuffixArray
from pitmetry.session import materialize

_KEY_SCHEMA = "row_id long, row_hash long"
_PIECE_KEY = [*ROW_KEY, "origin"]
_RUNS_SCHEMA = f"{_KEY_SCHEMA}, origin int, start int, size int, lead int, anchor long, periodic int"
_CONTEXTS_SCHEMA = (
    f"{_KEY_SCHEMA}, origin int, lead int, bucket long, crowded boolean, data binary"
)
_MATCHES_SCHEMA = f"{_KEY_SCHEMA}, start long, stop long, origin int, data binary"
_CHUNK_BYTES = 2**21


def find_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = 512
) -> DataFrame:
    """Annotate each document (doc_id, text) with the byte ranges covered by repeated substrings of ``min_bytes``.

    A substring is repeated if it also starts at another position in any text, including overlapping positions. Every
    occurrence counts, including the first, and matches never cross document boundaries. Texts are compared as UTF-8
    bytes without truncation, and null is treated as empty. Ids may be null or duplicated, duplicate rows count as
    repeats, and empty input returns an empty result.

    Adds or replaces two columns: ``spans``, the sorted maximal covered byte ranges, and ``kept``, the remaining
    bytes. ``bucket_rows`` is a soft limit on the number of suffixes sorted together.
    """
    docs, repeats_col = join_on_row_key(
        docs, _find_repeated_spans(docs, min_bytes, bucket_rows)
    )
    spans = F.coalesce(F.col(repeats_col)["spans"], empty_spans())
    return docs.withColumns(
        {"spans": spans, "kept": bytes_outside_spans(F.col("text"), spans)}
    ).drop(repeats_col)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_rows: int = 512
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, leaving other columns unchanged.

    Characters partly covered by a span are removed entirely, and documents reduced to whitespace are dropped.
    Documents without repeats are kept, even if empty or null.
    """
    docs, repeats_col = join_on_row_key(
        docs, _find_repeated_spans(docs, min_bytes, bucket_rows)
    )
    return remove_spans(docs, F.col(repeats_col)["spans"]).drop(repeats_col)


def _find_repeated_spans(docs: DataFrame, window: int, bucket_rows: int) -> DataFrame:
    if not 2 <= window <= MAX_WINDOW or bucket_rows < 2:
        raise ValueError(
            f"min_bytes must lie between 2 and {MAX_WINDOW}, and bucket_rows be at least 2"
        )
    pieces = docs.select(
        *row_key(), F.lit(0).alias("origin"), F.col("text").cast("binary").alias("data")
    )
    # Once the anchor covers the whole window, each bucket carries over only one context, so the loop terminates.
    anchor_widths = itertools.chain(
        (max(window // 4, 1), window - window // 8), itertools.repeat(window)
    )
    with scratch_tables(docs.sparkSession) as save:
        spans = []
        for width in anchor_widths:
            runs = save(map_batches(pieces, _list_runs, _RUNS_SCHEMA, window, width))
            matches = _search(pieces, runs, window, bucket_rows, save)
            start = (F.col("origin") + F.col("start")).cast("long")
            spans.append(
                matches.where("start < stop").select(*ROW_KEY, "start", "stop")
            )
            spans.append(
                runs.where("periodic > 0").select(
                    *ROW_KEY, start, start + F.col("periodic")
                )
            )
            carryover_contexts = matches.where("data IS NOT NULL")
            if carryover_contexts.where("stop - start < length(data)").count() == 0:
                return materialize(_merge_spans(reduce(DataFrame.union, spans)))
            pieces = carryover_contexts.select(*_PIECE_KEY, "data")


def _search(
    pieces: DataFrame, runs: DataFrame, window: int, bucket_rows: int, save: SaveFn
) -> DataFrame:
    """Partition the contexts of non-unique anchors into buckets and suffix-sort each bucket to find repeats."""
    # Materialize the counts first: AQE can only split the join on a skewed anchor once the aggregation has finished.
    shared_anchors = save(runs.groupBy("anchor").count().where("count > 1"))
    num_buckets = F.ceil(F.col("count") / bucket_rows)
    salted_bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*_PIECE_KEY, "start"), num_buckets)
    )
    run_struct = F.struct(
        "start",
        "size",
        "lead",
        salted_bucket.alias("bucket"),
        (num_buckets > 1).alias("crowded"),
    )
    candidate_runs = save(
        runs.join(shared_anchors, "anchor")
        .groupBy(_PIECE_KEY)
        .agg(F.collect_set(run_struct).alias("runs"))
    )
    contexts = map_batches(
        pieces.join(candidate_runs, _PIECE_KEY), _cut_contexts, _CONTEXTS_SCHEMA
    )
    return save(
        map_batches(
            contexts.repartition("bucket").sortWithinPartitions("bucket"),
            _judge,
            _MATCHES_SCHEMA,
            window,
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into a sorted list of disjoint ranges."""
    span_window = Window.partitionBy(ROW_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("apart", F.col("start") > prev_max_stop)
    group_id = F.count_if("apart").over(
        span_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = flagged.withColumn("number", group_id).groupBy(*ROW_KEY, "number")
    merged = merged.agg(
        F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
            "span"
        )
    )
    return merged.groupBy(ROW_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _list_runs(
    batches: Iterable[pa.RecordBatch], window: int, width: int
) -> Iterator[Columns]:
    for batch in batches:
        if run_chunks := list(
            iter_anchor_runs(*unpack_bytes(batch["data"]), window, width)
        ):
            runs = {
                name: np.concatenate([chunk[name] for chunk in run_chunks])
                for name in run_chunks[0]
            }
            yield {name: batch[name].take(runs["row"]) for name in _PIECE_KEY} | runs


def _keep_first_two_copies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep a task's first two copies of each piece: two detect the repeat, and salting can't separate the rest."""
    duplicate_keys = []
    for batch in batches:
        keys = pd.concat(
            [*duplicate_keys, *duplicate_keys, batch.select(_PIECE_KEY).to_pandas()],
            ignore_index=True,
        )
        prior_counts = keys.groupby(_PIECE_KEY, sort=False).cumcount().to_numpy()
        duplicate_keys = [keys[prior_counts == 1]]
        if len(
            filtered_batch := batch.filter(prior_counts[len(keys) - len(batch) :] < 2)
        ):
            yield filtered_batch


def _cut_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in _keep_first_two_copies(batches):
        data, offsets = unpack_bytes(batch["data"])
        all_runs = batch["runs"].flatten()
        parent_indices = batch["runs"].value_parent_indices().to_numpy()
        for block in blocks(lengths_to_offsets(all_runs.field("size")), _CHUNK_BYTES):
            runs, row_indices = all_runs[block], parent_indices[block]
            starts = runs.field("start").to_numpy()
            sizes = runs.field("size").to_numpy()
            yield {
                **{name: batch[name].take(row_indices) for name in ROW_KEY},
                **{name: runs.field(name) for name in ("lead", "bucket", "crowded")},
                "origin": batch["origin"].to_numpy()[row_indices] + starts,
                "data": pack_bytes(
                    data[concat_ranges(offsets[row_indices] + starts, sizes)],
                    lengths_to_offsets(sizes),
                ),
            }


def _judge(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[Columns]:
    """Yield each context's repeated span, plus the distinct contexts of salted buckets for the next round."""
    for batch in align_batches_to_groups(batches, "bucket"):
        bucket_offsets = group_offsets(batch["bucket"].to_numpy())
        for block in blocks(
            unpack_bytes(batch["data"])[1][bucket_offsets], _CHUNK_BYTES
        ):
            contexts = batch[bucket_offsets[block.start] : bucket_offsets[block.stop]]
            block_bucket_offsets = group_offsets(contexts["bucket"].to_numpy())
            origins = contexts["origin"].to_numpy()
            starts, stops = _find_covered_ranges(
                *unpack_bytes(contexts["data"]),
                contexts["lead"].to_numpy(),
                block_bucket_offsets,
                window,
            )
            dedup_keys = (
                element_row_indices(block_bucket_offsets) * len(contexts)
                + contexts["data"].dictionary_encode().indices.to_numpy()
            )
            carryover_mask = (
                np.asarray(contexts["crowded"]) & ~pd.Index(dedup_keys).duplicated()
            )
            row_indices = np.flatnonzero(carryover_mask | (starts < stops))
            yield {
                **{name: contexts[name].take(row_indices) for name in _PIECE_KEY},
                "start": (origins + starts)[row_indices],
                "stop": (origins + stops)[row_indices],
                "data": contexts["data"].take(
                    pa.array(row_indices, mask=~carryover_mask[row_indices])
                ),
            }


def _find_covered_ranges(
    data: np.ndarray,
    offsets: np.ndarray,
    prefix_lengths: np.ndarray,
    bucket_offsets: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range covered by each context's repeated windows. All contain the anchor, so it is contiguous."""
    anchor_positions = offsets[:-1] + prefix_lengths
    suffix_lengths = offsets[1:] - anchor_positions
    forward_suffixes = SuffixArray(
        data, anchor_positions, suffix_lengths, bucket_offsets
    )
    reverse_suffixes = SuffixArray(
        data[::-1], len(data) - anchor_positions, prefix_lengths, bucket_offsets
    )
    starts = np.zeros(len(prefix_lengths), np.int64)
    stops = np.zeros(len(prefix_lengths), np.int64)
    for anchor_offset in range(prefix_lengths.max() + 1):
        row_indices = np.flatnonzero(
            (prefix_lengths >= anchor_offset)
            & (suffix_lengths >= window - anchor_offset)
        )
        window_keys = reverse_suffixes.classes(anchor_offset, row_indices) * (
            len(prefix_lengths) + 1
        ) + forward_suffixes.classes(window - anchor_offset, row_indices)
        row_indices = row_indices[pd.Index(window_keys).duplicated(keep=False)]
        starts[row_indices] = prefix_lengths[row_indices] - anchor_offset
        stops[row_indices] = np.maximum(
            stops[row_indices], starts[row_indices] + window
        )
    return starts, stops
