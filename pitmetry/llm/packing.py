"""Pack documents into training sequences with the Harmonic bin packing algorithm of Lee and Lee (1985).

A piece with a length between capacity / (k + 1) and capacity / k belongs to size class k, and any k pieces of that
class form a sequence. Pieces never need to be compared, so each task packs its own documents without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitmetry.llm.common.batches import Columns, map_batches
from pitmetry.llm.common.ragged import (
    group_offsets,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    concat_ranges,
    positions_to_rows,
)
from pitmetry.llm.common.tokens import TOKEN_DTYPE, Encoder, TokenizerSpec

_PIECE_TYPE = (
    "struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>"
)


def pack_sequences(
    docs: DataFrame,
    vocabulary: TokenizerSpec,
    end_id: int,
    capacity: int = 1024,
    slack: int = 16,
) -> DataFrame:
    """Tokenize documents (doc_id, text), append ``end_id`` to each, and pack every token into exactly one sequence.

    - ``sequence_id``: unique but not consecutive;
    - ``ids``: little-endian uint32 token ids, padded to ``capacity`` with ``end_id`` unless the token count is a
      power of two;
    - ``n_tokens``: the token count before padding;
    - ``pieces``: each piece's ``doc_id``, ``start`` in the document, ``length``, document token count
      (``doc_tokens``) and ``offset`` in the sequence.

    Each document is split into full sequences and a remainder. A remainder that would leave more than ``slack`` tokens
    of its slot unused is split again to fill a slot of the next size class. ``slack=capacity`` disables this at the
    cost of more padding. Leftover pieces from all classes are packed first-fit decreasing at the end of each task.

    Null text is treated as empty and encodes to just ``end_id``. Rows with null or duplicate ids are packed normally.
    Other columns are ignored, and empty input returns no sequences.
    """
    if capacity < 1 or slack < 0:
        raise ValueError("capacity must be at least 1, and slack at least 0")
    # Sort so that packing is deterministic across task retries, regardless of input row order.
    sorted_docs = docs.select(
        F.col("doc_id").cast("long"), "text"
    ).sortWithinPartitions("doc_id", "text")
    schema = f"ids binary, n_tokens long, pieces array<{_PIECE_TYPE}>"
    sequences = map_batches(
        sorted_docs, _pack, schema, vocabulary, end_id, capacity, slack
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _pack(
    batches: Iterable[pa.RecordBatch],
    vocabulary: TokenizerSpec,
    end_id: int,
    capacity: int,
    slack: int,
) -> Iterator[Columns]:
    encoder, pending = Encoder(vocabulary, end_id), []
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"])
        pieces = pa.concat_batches(
            [*pending, _pieces(batch["doc_id"], token_ids, offsets, capacity, slack)]
        )
        bins = _harmonic_bins(pieces["length"].to_numpy(), capacity)
        pending = [pieces.filter(bins < 0)]
        yield from _build_sequences(pieces, bins, capacity, end_id)
    for pieces in pending:
        yield from _build_sequences(
            pieces,
            _first_fit_bins(pieces["length"].to_numpy(), capacity),
            capacity,
            end_id,
        )


def _pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    slack: int,
) -> pa.RecordBatch:
    full_counts, remainders = np.divmod(np.diff(offsets), capacity)
    boundaries = [
        offsets,
        np.repeat(offsets[:-1], full_counts)
        + capacity * concat_ranges(np.ones_like(full_counts), full_counts),
    ]
    doc_ends = offsets[1:][remainders > 0]
    remainders = remainders[remainders > 0]
    while (
        exceeds_slack := capacity // (capacity // remainders) - remainders > slack
    ).any():
        doc_ends = doc_ends[exceeds_slack]
        remainders = remainders[exceeds_slack]
        remainders = remainders - capacity // (capacity // remainders + 1)
        boundaries.append(doc_ends - remainders)
    boundaries = np.unique(np.concatenate(boundaries))
    row_indices = positions_to_rows(offsets, boundaries[:-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "start": boundaries[:-1] - offsets[row_indices],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(offsets)[row_indices],
            "ids": pack_bytes(token_ids, boundaries),
        }
    )


def _harmonic_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin, or -1 if too few pieces remain in its size class to fill another bin."""
    size_classes = capacity // lengths
    bins = np.full(len(lengths), -1)
    for pieces_per_bin in np.unique(size_classes):
        piece_indices = np.flatnonzero(size_classes == pieces_per_bin)
        full_bins = piece_indices[
            : len(piece_indices) - len(piece_indices) % pieces_per_bin
        ].reshape(-1, pieces_per_bin)
        bins[full_bins] = full_bins[:, :1]
    return bins


def _first_fit_bins(lengths: np.ndarray, capacity: int) -> np.ndarray:
    bins = np.zeros(len(lengths), np.int64)
    remaining_capacity = np.full(len(lengths), capacity)
    for piece_index in np.argsort(-lengths, kind="stable"):
        bins[piece_index] = np.argmax(remaining_capacity >= lengths[piece_index])
        remaining_capacity[bins[piece_index]] -= lengths[piece_index]
    return bins


def _build_sequences(
    pieces: pa.RecordBatch, bins: np.ndarray, capacity: int, pad_id: int
) -> Iterator[Columns]:
    """Concatenate the pieces in each bin into a sequence, skipping unassigned pieces."""
    order = np.argsort(bins, kind="stable")[np.count_nonzero(bins < 0) :]
    if not len(order):
        return
    pieces = pieces.take(order)
    bin_offsets = group_offsets(bins[order])
    token_offsets = lengths_to_offsets(pieces["length"])
    token_counts = np.diff(token_offsets[bin_offsets])
    token_ids = pack_bytes(
        np.frombuffer(pieces["ids"].buffers()[2], TOKEN_DTYPE, token_offsets[-1]),
        token_offsets[bin_offsets],
    )
    pad_token = pa.scalar(np.array(pad_id, TOKEN_DTYPE).tobytes(), token_ids.type)
    separator = pa.scalar(b"", token_ids.type)
    padding = pc.binary_repeat(
        pad_token,
        np.where(np.bitwise_count(token_counts) == 1, 0, capacity - token_counts),
    )
    offsets_in_sequence = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], np.diff(bin_offsets)
    )
    piece_metadata = (
        pieces.drop_columns("ids")
        .append_column("offset", pa.array(offsets_in_sequence))
        .to_struct_array()
    )
    padded_ids = pc.binary_join_element_wise(token_ids, padding, separator)
    yield {
        "ids": padded_ids,
        "n_tokens": token_counts,
        "pieces": pack_lists(piece_metadata, bin_offsets),
    }
