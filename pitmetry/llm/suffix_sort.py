"""Sort suffixes with mergesort, using prefix hashes to compare them in logarithmic time."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitmetry.llm.common.hashing import BASE, PrefixHashes
from pitmetry.llm.common.ragged import concat_ranges

ExtensionFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class SuffixArray:
    """The suffixes ``data[start : start + length]``, sorted within each bucket delimited by ``offsets``.

    Hashes can collide, so the order is verified by comparing the bytes of all adjacent suffixes. If verification
    fails, the suffixes are re-sorted using byte comparisons only. The result is therefore always exact.

    Attributes:
        order: the suffix indices in sorted order.
        common: the longest common prefix (LCP), in bytes, of each sorted suffix and its predecessor, or -1 at the
            start of a bucket.
    """

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        offsets: np.ndarray,
        base: int = BASE,
    ):
        self._starts = starts
        self._lengths = lengths
        self._width = int(lengths.max(initial=0)) + 1
        self._data = np.concatenate((data, np.zeros(self._width, np.uint8)))
        self._hashes = PrefixHashes(data, base)
        self._places = concat_ranges(
            np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
        )
        for lcp_fn in (self._hashed_extension, self._exact_extension):
            self.order = self._mergesort(lcp_fn)
            if self._verify():
                break
        self._ranks = np.argsort(self.order)

    def classes(self, prefix_length: int, suffixes: np.ndarray) -> np.ndarray:
        """Return a class id per suffix, shared by those with the same bucket and first ``prefix_length`` bytes."""
        return np.cumsum(self.common < prefix_length)[self._ranks[suffixes]]

    def _mergesort(self, lcp_fn: ExtensionFn) -> np.ndarray:
        """Merge all pairs of runs at once, binary-searching each left run for the suffixes of its right run."""
        order = np.arange(len(self._places))
        run_length = 1
        while run_length <= self._places.max(initial=0):
            in_right = (self._places & run_length) > 0
            right = np.flatnonzero(in_right)
            index_in_run = self._places[right] % run_length
            low = right - index_in_run - run_length
            high = right - index_in_run
            while len(active := np.flatnonzero(low < high)):
                mid = (low[active] + high[active]) // 2
                suffixes = order[right[active]]
                pivots = order[mid]
                precedes = self._precedes(suffixes, pivots, lcp_fn(suffixes, pivots))
                high[active[precedes]], low[active[~precedes]] = (
                    mid[precedes],
                    mid[~precedes] + 1,
                )
            # The running maximum is a no-op unless a hash collision made two comparisons inconsistent.
            from_right = np.zeros(len(order), bool)
            from_right[np.maximum.accumulate(low) + index_in_run] = True
            order[from_right], order[~from_right] = order[in_right], order[~in_right]
            run_length *= 2
        return order

    def _verify(self) -> bool:
        """Compute ``common`` from the raw bytes and return whether all adjacent suffixes are in order."""
        positions = np.flatnonzero(self._places)
        current = self.order[positions]
        previous = self.order[positions - 1]
        self.common = np.full(len(self.order), -1, np.int32)
        self.common[positions] = self._exact_extension(current, previous)
        return not self._precedes(current, previous, self.common[positions]).any()

    def _hashed_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair by binary search on hashes, trying the full length first."""
        high = np.minimum(self._lengths[first], self._lengths[second])
        low = np.zeros_like(high)
        active = np.arange(len(high))
        probe = high.copy()
        starts_a = self._starts[first]
        starts_b = self._starts[second]
        while len(active):
            equal = self._hashes.of(starts_a, starts_a + probe) == self._hashes.of(
                starts_b, starts_b + probe
            )
            lows = np.where(equal, probe, low[active])
            highs = np.where(equal, high[active], probe - 1)
            low[active], high[active] = lows, highs
            keep = np.flatnonzero(lows < highs)
            active = active[keep]
            starts_a = starts_a[keep]
            starts_b = starts_b[keep]
            probe = (lows + highs + 1)[keep] // 2
        return low

    def _exact_extension(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self._data, self._width)
        mismatches = windows[self._starts[first]] != windows[self._starts[second]]
        mismatches[:, -1] = True
        return np.minimum(
            mismatches.argmax(axis=1),
            np.minimum(self._lengths[first], self._lengths[second]),
        )

    def _precedes(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        return self._byte_at(first, lcp) < self._byte_at(second, lcp)

    def _byte_at(self, suffixes: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return np.where(
            offset < self._lengths[suffixes],
            self._data[self._starts[suffixes] + offset],
            np.int16(-1),
        )
