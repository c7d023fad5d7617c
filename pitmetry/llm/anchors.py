"""Anchors (minimizers) for grouping identical text windows without enumerating every window.

A window's anchor is its fixed-width substring with the smallest hash, with ties broken by leftmost position. It
depends only on the window's bytes, so identical windows have the same anchor at the same offset. Adjacent windows
usually share an anchor. Such windows form a *run*, and the bytes they span are the run's *context*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pitmetry.llm.common.hashing import PrefixHashes
from pitmetry.llm.common.ragged import blocks, positions_to_rows, find_true_runs

MAX_WINDOW = 2**16

_BLOCK_WINDOWS = 2**16
_POSITION_BITS = 17


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_width: int
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the anchor runs of the texts delimited by ``offsets``, one block at a time.

    Each run has its text's ``row``, its context's ``start`` and ``size`` within that text, the anchor's offset from
    that start (``lead``), and the ``anchor`` hash. In periodic text, the same context repeats and only its first run
    is emitted. ``periodic`` is then the byte length from that run's start to the end of the last repeat, otherwise 0.
    """
    text_boundaries = np.sort(np.concatenate((offsets, offsets - window_size + 1)))
    for block_start, block_stop in _iter_block_ranges(offsets, window_size):
        block = data[block_start:block_stop]
        hashes = PrefixHashes(block)
        candidates = hashes.windows(anchor_width)
        sort_keys = candidates >> _POSITION_BITS << _POSITION_BITS | np.arange(
            len(candidates), dtype=np.uint64
        )
        min_keys = _sliding_minimum(sort_keys, window_size - anchor_width + 1)

        boundaries = np.ones(len(min_keys) + 1, bool)
        boundaries[1:-1] = min_keys[1:] != min_keys[:-1]
        boundaries[
            text_boundaries[
                slice(
                    *np.searchsorted(
                        text_boundaries, (block_start, block_start + len(min_keys))
                    )
                )
            ]
            - block_start
        ] = True
        boundaries = np.flatnonzero(boundaries)
        starts = boundaries[:-1]
        stops = boundaries[1:] + window_size - 1
        rows = positions_to_rows(offsets, block_start + starts)
        within_text = block_start + stops <= offsets[rows + 1]
        starts = starts[within_text]
        stops = stops[within_text]
        rows = rows[within_text]

        keep_mask, periodic_lengths = _collapse_periodic_runs(
            block, starts, stops, hashes.of(starts, stops), rows
        )
        starts = starts[keep_mask]
        stops = stops[keep_mask]
        rows = rows[keep_mask]
        anchor_positions = (min_keys[starts] % 2**_POSITION_BITS).astype(np.int64)
        yield {
            "row": rows,
            "start": block_start + starts - offsets[rows],
            "size": stops - starts,
            "lead": anchor_positions - starts,
            "anchor": candidates[anchor_positions].view(np.int64),
            "periodic": periodic_lengths[keep_mask],
        }


def _iter_block_ranges(
    offsets: np.ndarray, window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield byte ranges covering each window once. Only long texts are split, so identical texts get identical runs."""
    for text_slice in blocks(offsets, _BLOCK_WINDOWS):
        for block_start in range(
            offsets[text_slice.start],
            offsets[text_slice.stop] - window_size + 1,
            _BLOCK_WINDOWS,
        ):
            yield block_start, min(
                block_start + _BLOCK_WINDOWS + window_size - 1, offsets[text_slice.stop]
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _collapse_periodic_runs(
    block: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    context_hashes: np.ndarray,
    rows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask that drops consecutive duplicate runs, and the length of each periodic span.

    Hash matches are verified against the actual bytes.
    """
    keep_mask = np.ones(len(starts), bool)
    periodic_lengths = np.zeros(len(starts), np.int64)
    is_repeat = (context_hashes[1:] == context_hashes[:-1]) & (rows[1:] == rows[:-1])
    for first_run, last_run in zip(*find_true_runs(is_repeat, np.zeros(1, np.int64))):
        span = block[starts[first_run] : stops[last_run]]
        period = starts[first_run + 1] - starts[first_run]
        if stops[last_run] - stops[first_run] >= period and np.array_equal(
            span[period:], span[:-period]
        ):
            keep_mask[first_run + 1 : last_run + 1], periodic_lengths[first_run] = (
                False,
                len(span),
            )
    return keep_mask, periodic_lengths
