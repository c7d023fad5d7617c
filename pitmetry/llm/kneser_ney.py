"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted arrays of hashes.

Each n-gram packs up to four 16-bit symbols into a 64-bit integer, with the first symbol in the lowest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pitmetry.llm.common.hashing import mix64
from pitmetry.llm.common.text import SPACE, ALPHABET_SIZE, encode_letters, chunk_texts

ORDER = 4

_SYMBOL_BITS = 16


def extract_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-gram ending at each symbol and the per-text offsets. Each text is left-padded with spaces."""
    symbols, offsets = encode_letters(texts)
    padded = np.concatenate((np.full(ORDER, SPACE, np.uint16), symbols))
    ngrams = sliding_window_view(padded, ORDER).view(np.uint64)[1:, 0].copy()
    for position in range(ORDER - 1):
        boundary_indices = offsets[:-1][np.diff(offsets) > position] + position
        overlap_bits = _SYMBOL_BITS * (ORDER - 1 - position)
        ngrams[boundary_indices] = (
            ngrams[boundary_indices] >> overlap_bits << overlap_bits
        )
    return ngrams, offsets


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 4-grams and their counts. Requires at least one text."""
    ngrams, counts = zip(
        *(
            np.unique_counts(extract_char_ngrams(chunk)[0])
            for _, chunk in chunk_texts(texts)
        )
    )
    unique_ngrams, inverse_indices = np.unique_inverse(np.concatenate(ngrams))
    return unique_ngrams, np.bincount(inverse_indices, np.concatenate(counts)).astype(
        np.int64
    )


@dataclass(frozen=True)
class HashArray:
    """A map from hashes to floats with binary search lookup. Uses 12 bytes per entry."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, parts: Sequence[tuple[np.ndarray, np.ndarray]]) -> HashArray:
        """Build a map from (keys, values) array pairs."""
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys)
        return cls(keys[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Look up each key, returning ``default`` for missing keys."""
        if not len(self.keys):
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(
            self.keys[indices] == keys, self.values[indices], np.float64(default)
        )


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with interpolated Kneser-Ney smoothing.

    P(c | context) = shares[context + c] + backoffs[context] * P(c | context without its first symbol).

    The empty context backs off to a uniform distribution. ``letter_entropy`` is the unigram entropy of the
    training text, in bits per symbol.
    """

    shares: HashArray
    backoffs: HashArray
    letter_entropy: float

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct 4-grams and their counts."""
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        entropy = _entropy(
            np.bincount((ngrams >> _SYMBOL_BITS * (ORDER - 1)).astype(np.intp), counts)
        )
        discounted_probs, backoffs = [], []
        for order in range(ORDER, 0, -1):
            contexts, context_indices, num_successors = np.unique(
                _ngram_context(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discount = _estimate_discount(counts)
            discounted_probs.append(
                (
                    _ngram_key(ngrams, order),
                    (counts - discount) / totals[context_indices],
                )
            )
            backoffs.append(
                (_ngram_key(contexts, order), discount * num_successors / totals)
            )
            # Lower orders use continuation counts: the number of distinct symbols preceding each n-gram.
            ngrams, counts = np.unique_counts(ngrams >> _SYMBOL_BITS)
        return cls(HashArray.of(discounted_probs), HashArray.of(backoffs), entropy)


def ngram_probabilities(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of every 4-gram's last symbol given its first three."""
    lookups = []
    for order in range(1, ORDER + 1):
        suffixes, suffix_indices = np.unique_inverse(
            ngrams >> _SYMBOL_BITS * (ORDER - order)
        )
        lookups.append(
            (
                _ngram_key(suffixes, order),
                _ngram_key(_ngram_context(suffixes, order), order),
                suffix_indices,
            )
        )
    for model in models:
        probs = 1 / ALPHABET_SIZE
        for suffixes, contexts, suffix_indices in lookups:
            probs = (
                model.shares.get(suffixes, 0.0)[suffix_indices]
                + model.backoffs.get(contexts, 1.0)[suffix_indices] * probs
            )
        yield probs


def cross_entropies(
    models: Sequence[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (texts, models) matrix of full-text cross-entropies in bits per symbol, and each text's symbol count."""
    total_bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for rows, chunk in chunk_texts(texts):
        ngrams, offsets = extract_char_ngrams(chunk)
        np.add.at(lengths, rows, np.diff(offsets))
        non_empty = np.flatnonzero(np.diff(offsets))
        encoded = pa.array(ngrams).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        for model_bits, probs in zip(
            total_bits.T, ngram_probabilities(models, encoded.dictionary.to_numpy())
        ):
            np.subtract.at(
                model_bits,
                rows[non_empty],
                np.add.reduceat(np.log2(probs)[ngram_indices], offsets[non_empty]),
            )
    return total_bits / np.maximum(lengths, 1)[:, None], lengths


def _ngram_context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (2 ** (_SYMBOL_BITS * (order - 1)) - 1)


def _ngram_key(ngrams: np.ndarray, order: int) -> np.ndarray:
    return mix64(ngrams) + order


def _estimate_discount(counts: np.ndarray) -> float:
    """Compute Ney's discount estimate from the n-grams seen once and twice, clipped to [0.1, 0.9]."""
    singletons = np.count_nonzero(counts == 1)
    doubletons = np.count_nonzero(counts == 2)
    return float(
        np.clip((singletons + 1) / (singletons + 2 * doubletons + 2), 0.1, 0.9)
    )


def _entropy(counts: np.ndarray) -> float:
    probs = counts[counts > 0] / counts.sum()
    return float(-(probs * np.log2(probs)).sum())
