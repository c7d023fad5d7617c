"""Vectorised 64-bit hashing of integers and substrings."""

from __future__ import annotations

import math

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of each value with the SplitMix64 finaliser. Distinct inputs never collide."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


class PrefixHashes:
    """Polynomial prefix hashes of ``data``, for hashing any substring in constant time.

    Arithmetic is modulo 2**64, and ``base`` must be odd. Equal substrings have equal hashes regardless of position.
    """

    def __init__(self, data: np.ndarray, base: int = BASE):
        self._sums = _powers(base, len(data) + 1)
        self._sums[0] = 0
        self._sums[1:] *= data
        np.cumsum(self._sums, out=self._sums)
        self._shifts = _powers(pow(base, -1, 2**64), len(data) + 1)

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the hash of each ``data[start:stop]``."""
        return (self._sums[stops] - self._sums[starts]) * self._shifts[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` bytes, in order."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 0`` to ``base ** (count - 1)``. An outer product is faster than one long cumulative product."""
    block_size = math.isqrt(count) + 1
    factors = np.repeat(
        np.array([[pow(base, block_size, 2**64)], [base]], np.uint64),
        block_size,
        axis=1,
    )
    factors[:, 0] = 1
    return np.outer(*np.cumprod(factors, axis=1)).ravel()[:count]
