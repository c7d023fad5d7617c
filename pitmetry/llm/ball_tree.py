"""Exact maximum inner product search (MIPS) within one shard, using branch and bound (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

NO_SCORE = -(2**63) + 1
SENTINEL_ID = 2**63 - 1

# Bounds are padded by this fraction of the largest possible inner product, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _BallNode:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    least_id: int
    halves: tuple[_BallNode, ...]


class BallTree:
    """Ball tree over integer vectors. Scores within a node are bounded above by ``q . centre + |q| * radius``.

    Attributes:
        products: number of inner products computed across all searches so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 128):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._enclose(np.argsort(ids), leaf_rows)
        self.products = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        last_ids: np.ndarray | int = SENTINEL_ID,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` scores at or above its minimum score, padded with ``NO_SCORE``, and their ids.

        Ties go to the smaller id, so a score equal to the minimum qualifies only if its id is at most the query's
        ``last_ids`` entry. Vectors with the query's own id are excluded. Nodes are visited best-first by upper bound,
        and are pruned for any query whose current kth result they cannot beat.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        max_product = norms.max() * self._longest * (1 + _ROUNDING_TOLERANCE)
        if max_product >= 2**63:
            raise OverflowError(
                "inner products of these vectors may not fit into 64 bits"
            )
        # Floating-point products are much faster, and are exact below 2**53.
        left, right = (
            (points, self._points) if max_product < 2**53 else (queries, self._vectors)
        )
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        min_scores = np.maximum(min_scores, NO_SCORE + 1)
        last_ids = np.full(len(queries), last_ids)
        heap = [
            (
                0.0,
                0,
                0,
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[
                bounds >= min_scores[active] + (node.least_id > last_ids[active])
            ]
            if not len(active):
                continue
            for child in node.halves:
                bounds = points[active] @ child.centre + norms[active] * (
                    child.radius + _ROUNDING_TOLERANCE * self._longest
                )
                heapq.heappush(
                    heap,
                    (
                        -bounds.max(),
                        child.least_id,
                        child.rows[0],
                        child,
                        active,
                        bounds,
                    ),
                )
            if not node.halves:
                leaf_scores = (left[active] @ right[node.rows].T).astype(np.int64)
                leaf_ids = self._ids[node.rows]
                thresholds = min_scores[active, None] + (
                    leaf_ids > last_ids[active, None]
                )
                leaf_scores[
                    (leaf_scores < thresholds) | (query_ids[active, None] == leaf_ids)
                ] = NO_SCORE
                self.products += leaf_scores.size
                improved = (leaf_scores > NO_SCORE).any(axis=1)
                _update_top_k(
                    scores, ids, active[improved], leaf_scores[improved], leaf_ids
                )
                filled = active[scores[active, -1] > NO_SCORE]
                min_scores[filled], last_ids[filled] = (
                    scores[filled, -1],
                    ids[filled, -1],
                )
        return scores, ids

    def _enclose(self, rows: np.ndarray, leaf_rows: int) -> _BallNode:
        """Build a subtree, splitting at the median of the axis from the outermost vector to the one farthest from it."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        splits = []
        if len(rows) > leaf_rows:
            outermost = points[distances.argmax()]
            direction = (
                points[np.linalg.norm(points - outermost, axis=1).argmax()] - outermost
            )
            splits = np.array_split(
                rows[np.argsort(points @ direction, kind="stable")], 2
            )
        children = tuple(self._enclose(child_rows, leaf_rows) for child_rows in splits)
        return _BallNode(rows, centre, distances.max(), self._ids[rows].min(), children)


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    rows: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    all_scores = np.hstack((scores[rows], new_scores))
    all_ids = np.hstack((ids[rows], np.broadcast_to(new_ids, new_scores.shape)))
    top_k = np.lexsort((all_ids, -all_scores))[:, : scores.shape[1]]
    scores[rows], ids[rows] = np.take_along_axis(
        all_scores, top_k, 1
    ), np.take_along_axis(all_ids, top_k, 1)
