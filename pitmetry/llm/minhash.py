"""Word shingling, MinHash signatures, and incremental Bayesian pruning of candidate pairs (BayesLSH)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitmetry.llm.common.hashing import BASE, PrefixHashes, mix64
from pitmetry.llm.common.ragged import (
    blocks,
    group_offsets,
    lengths_to_offsets,
    pack_bytes,
    concat_ranges,
    element_row_indices,
    unpack_bytes,
)
from pitmetry.llm.common.text import BLOCK_BYTES, Words, byte_class, decode_texts

# Each band packs four MinHash values, truncated to 16 bits, into one 64-bit integer.
ROWS_PER_BAND = 4
EXTRA_BANDS = 4

_BANDS_PER_ROUND = 8
_WORD_BYTES = byte_class(rb"\S")
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: texts match if their word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a single
    shingle, and one with no words never matches. Each hash-based step has a false negative rate of about ``tolerance``
    for pairs exactly at the threshold. No step can add false positives to the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0.3 <= self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "expected at least 1 word, a threshold from 0.3 to 1 and a tolerance between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed for near-duplicates to match in more than ``EXTRA_BANDS``, within ``tolerance``."""
        return next(
            num_bands
            for num_bands in itertools.count(_BANDS_PER_ROUND, _BANDS_PER_ROUND)
            if _binomial_cdf(num_bands, self.threshold**ROWS_PER_BAND)[EXTRA_BANDS]
            <= self.tolerance
        )

    @property
    def fewest_matches(self) -> list[int]:
        """Minimum cumulative number of matching MinHash values a pair needs to pass each pruning round.

        With a uniform prior, m matches in n values give the posterior Beta(m + 1, n - m + 1). Its mass above the
        threshold equals the probability of at most m successes in n + 1 trials with p = threshold.
        """
        band_counts = range(_BANDS_PER_ROUND, self.bands + 1, _BANDS_PER_ROUND)
        posteriors = (
            _binomial_cdf(num_bands * ROWS_PER_BAND + 1, self.threshold)[:-2]
            for num_bands in band_counts
        )
        return [
            int(np.searchsorted(posterior, self.tolerance)) for posterior in posteriors
        ]


def compute_signatures(
    texts: pa.Array, shingle_words: int, num_bands: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return banded MinHash signatures for texts with at least one word, and a mask selecting those texts."""
    words = _split_words(texts)
    data, offsets = unpack_bytes(words.values)
    hashes = np.zeros(len(words.values), np.uint64)
    for block in blocks(offsets, BLOCK_BYTES):
        block_offsets = offsets[block.start : block.stop + 1]
        hashes[block] = PrefixHashes(data[block_offsets[0] : block_offsets[-1]]).of(
            block_offsets[:-1] - block_offsets[0], block_offsets[1:] - block_offsets[0]
        )
    columns, offsets = _build_shingles(mix64(hashes), words.offsets, shingle_words)
    shingles = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        shingles = (shingles + column) * BASE
    shingles = (shingles >> 32).astype(np.uint32)
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    minhashes = np.empty((len(starts), num_bands * ROWS_PER_BAND), np.uint16)
    for column, multiplier in zip(
        minhashes.T, mix64(np.arange(1, minhashes.shape[1] + 1)).astype(np.uint32) | 1
    ):
        column[:] = np.minimum.reduceat(shingles * multiplier, starts)
    return minhashes.view(np.int64), non_empty


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches_per_round: list[int],
) -> np.ndarray:
    """Return the indices of candidate pairs that pass every pruning round (Satuluri and Parthasarathy, 2012)."""
    pair_indices = np.arange(len(left))
    match_counts = np.zeros(len(left), np.int64)
    for round_index, min_matches in enumerate(min_matches_per_round):
        minhashes = (
            signatures[
                :, round_index * _BANDS_PER_ROUND : (round_index + 1) * _BANDS_PER_ROUND
            ]
            .copy()
            .view(np.uint16)
        )
        is_match = minhashes.take(left[pair_indices], axis=0) == minhashes.take(
            right[pair_indices], axis=0
        )
        match_counts += np.bitwise_count(np.packbits(is_match).view(np.uint32))
        pair_indices = pair_indices[match_counts >= min_matches]
        match_counts = match_counts[match_counts >= min_matches]
    return pair_indices


def exact_jaccard(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of texts from their word shingles rather than hashes."""
    words = _split_words(texts)
    word_ids = words.values.dictionary_encode().indices.to_numpy() + 1
    columns, offsets = _build_shingles(word_ids, words.offsets, shingle_words)
    shingles = pack_bytes(
        np.column_stack(list(columns)).ravel(),
        np.arange(offsets[-1] + 1) * shingle_words,
    )
    intersections = pairwise_intersection_sizes(shingles, offsets)
    return intersections[left, right] / (
        intersections[left, left]
        + intersections[right, right]
        - intersections[left, right]
    )


def pairwise_intersection_sizes(elements: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of set intersection sizes for every pair of lists delimited by ``offsets``."""
    num_sets = len(offsets) - 1
    flat_indices = np.sort(
        elements.dictionary_encode().indices.to_numpy() * np.int64(num_sets)
        + element_row_indices(offsets)
    )
    columns, rows = np.divmod(flat_indices[group_offsets(flat_indices)[:-1]], num_sets)
    set_sizes = np.bincount(rows, minlength=num_sets)
    frequencies = np.bincount(columns)
    rows = rows[frequencies[columns] > 1]
    column_offsets = lengths_to_offsets(frequencies[frequencies > 1])
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(column_offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = column_offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((num_sets, len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            element_row_indices(batch_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections


def _split_words(texts: pa.Array) -> Words:
    return Words.split(
        pa.array(
            [text.lower().encode() for text in decode_texts(texts)], pa.large_binary()
        ),
        _WORD_BYTES,
    )


def _build_shingles(
    words: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[Iterator[np.ndarray], np.ndarray]:
    """Return the shingles as one array per word position, and their per-text offsets. Short texts are zero-padded."""
    word_counts = np.diff(offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_words - word_counts, 0), 0)
    words, word_counts = (
        np.insert(words, np.repeat(offsets[1:], padding), 0),
        word_counts + padding,
    )
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    return (
        words[position:][starts] for position in range(shingle_words)
    ), lengths_to_offsets(shingle_counts)


def _binomial_cdf(trials: int, success_prob: float) -> np.ndarray:
    """Return the probability of at most k successes for k = 0, 1, ..., ``trials``."""
    successes = np.arange(trials + 1)
    log_factorials = np.cumsum(np.log(np.maximum(successes, 1)))
    log_coefficients = log_factorials[-1] - log_factorials - log_factorials[::-1]
    log_failure_prob = math.log(max(1 - success_prob, math.ulp(0)))
    return np.cumsum(
        np.exp(
            log_coefficients
            + successes * math.log(success_prob)
            + (trials - successes) * log_failure_prob
        )
    )
