"""NumPy and Arrow routines that each task runs on its partition of a similarity search."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are cosine similarities rounded to nine decimal places, stored as fixed-point integers at this scale.
_SCORE_SCALE = 10**9
_NO_MATCH = np.iinfo(np.int64).min
_MAX_POSITIONS = 2**31

_TILE_ROWS = 128
_MAX_SCORES_PER_BATCH = 2**17


@dataclass(frozen=True)
class MatchCondition:
    """A join predicate of the form ``compare(query[query_column], signature[signature_column])``."""

    query_column: str
    compare: Callable[[np.ndarray, np.ndarray], np.ndarray]
    signature_column: str


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of vectors to a matrix of L2-normalized rows. Zero vectors stay zero."""
    if len(vectors) == 0:
        return np.zeros((0, 1))
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def score_to_max_distance(score: np.ndarray) -> np.ndarray:
    """Return an upper bound on the Euclidean distance between unit vectors whose rounded cosine is ``score``."""
    return np.sqrt(2 - 2 * (np.minimum(score, 1.0) - 1 / _SCORE_SCALE))


def get_cutoff_scores(matches: pa.Table, count: int, threshold: float) -> np.ndarray:
    """For each row from :meth:`Matcher.match`, return its query's score at rank ``count``, or ``threshold`` if none."""
    ranks = matches["rank_no"].to_numpy()
    query_indices = np.cumsum(ranks == 1) - 1
    is_last_rank = ranks == count
    cutoffs = np.full(len(matches), threshold)
    cutoffs[query_indices[is_last_rank]] = (
        matches["score"].fill_null(threshold).to_numpy()[is_last_rank]
    )
    return cutoffs[query_indices]


def _quantize_cosines(cosines: np.ndarray) -> np.ndarray:
    return np.floor(cosines * _SCORE_SCALE + 0.5)


def _group_by_tile(
    rows: np.ndarray, tiles: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(tiles, kind="stable")
    unique_tiles, starts = np.unique(tiles[order], return_index=True)
    return zip(unique_tiles.tolist(), np.split(rows[order], starts[1:]))


def select_dissimilar_points(points: np.ndarray, threshold: float) -> list[int]:
    """Greedily select, in order, the indices of points scoring below ``threshold`` against all selected so far."""
    selected, candidates = [], np.arange(len(points))
    while len(candidates):
        selected.append(int(candidates[0]))
        remaining = candidates[1:]
        candidates = remaining[
            _quantize_cosines(points[remaining] @ points[selected[-1]])
            < round(threshold * _SCORE_SCALE)
        ]
    return selected


class Tiling:
    """A k-d tree that splits ``points`` at medians to partition space into ``2 ** depth`` balanced tiles (leaves)."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.size = depth, 2**depth
        self._axis = np.zeros(self.size, dtype=int)
        self._cut = np.full(self.size, np.inf)
        self._low = np.full((2 * self.size, points.shape[1]), np.inf)
        self._high = -self._low
        points_by_node = {1: points}
        for node in range(1, self.size):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self._axis[node] = node_points.var(axis=0).argmax()
                values = np.sort(node_points[:, self._axis[node]])
                last_below_max = max(np.searchsorted(values, values[-1]) - 1, 0)
                self._cut[node] = values[min((len(values) - 1) // 2, last_below_max)]
            above_split = node_points[:, self._axis[node]] > self._cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~above_split],
                node_points[above_split],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return each point's home tile, i.e. the tile that contains it."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axis[nodes]] > self._cut[nodes])
        return nodes - self.size

    def enclose(
        self, tiles: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
    ) -> None:
        """Expand the bounding boxes of the given tiles and their ancestors, for use by :meth:`near`."""
        np.minimum.at(self._low, tiles + self.size, lower_bounds)
        np.maximum.at(self._high, tiles + self.size, upper_bounds)
        for level in reversed(range(self.depth)):
            nodes = np.arange(2**level, 2 ** (level + 1))
            self._low[nodes] = np.minimum(
                self._low[2 * nodes], self._low[2 * nodes + 1]
            )
            self._high[nodes] = np.maximum(
                self._high[2 * nodes], self._high[2 * nodes + 1]
            )

    def near(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (row, tile) index arrays for every tile whose bounding box is within a point's radius."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), dtype=int)
        for level in range(self.depth + 1):
            if level:
                rows = np.tile(rows, 2)
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            coords = points[rows]
            axis_distances = np.maximum(
                np.maximum(self._low[nodes] - coords, coords - self._high[nodes]), 0
            )
            within_radius = (
                np.einsum("ij,ij->i", axis_distances, axis_distances)
                <= radius[rows] ** 2
            )
            rows = rows[within_radius]
            nodes = nodes[within_radius]
        return rows, nodes - self.size

    def others_near(
        self, points: np.ndarray, radius: np.ndarray, excluded_tiles: Sequence[int]
    ) -> pa.ListArray:
        """List the tiles :meth:`near` each point, except ``excluded_tiles``. A zero vector gets an empty list."""
        rows, tiles = self.near(points, radius)
        selected = np.flatnonzero(
            ~np.isin(tiles, excluded_tiles) & points.any(axis=1)[rows]
        )
        selected = selected[np.argsort(rows[selected], kind="stable")]
        return pa.ListArray.from_arrays(
            np.searchsorted(rows[selected], np.arange(len(points) + 1)), tiles[selected]
        )


class Matcher:
    """An in-memory index of one task's signatures, tiled so that a query is scored only against nearby ones."""

    def __init__(
        self, signatures: pa.Table, count: int, rules: Sequence[MatchCondition]
    ):
        signatures = signatures.sort_by("signature_id").combine_chunks()
        self._count, self._rules = count, rules
        self._payload = signatures.drop_columns("signature_vector")
        self._points = normalize_vectors(signatures["signature_vector"])
        self._tiling = Tiling(
            self._points, math.ceil(math.log2(max(len(signatures) / _TILE_ROWS, 1)))
        )
        tiles = self._tiling.home(self._points)
        self._tiling.enclose(tiles, self._points, self._points)
        self._members = dict(_group_by_tile(np.arange(len(tiles)), tiles))

    def match(self, queries: pa.Table, min_score: np.ndarray | float) -> pa.Table:
        """Left join each query to its top signatures scoring at least ``min_score``, or to one null row if none."""
        top_matches = self._search(
            queries, np.round(np.broadcast_to(min_score, len(queries)) * _SCORE_SCALE)
        )
        is_match = top_matches != _NO_MATCH
        rows, ranks = np.nonzero(is_match | (np.arange(self._count) == 0))
        scores, inverted_positions = np.divmod(top_matches[rows, ranks], _MAX_POSITIONS)
        null_mask = ~is_match[rows, ranks]
        left = queries if self._count == 1 else queries.take(rows)
        right = self._payload.take(
            pa.array(_MAX_POSITIONS - 1 - inverted_positions, mask=null_mask)
        )
        return pa.table(
            [
                *left.columns,
                *right.columns,
                pa.array(scores / _SCORE_SCALE, mask=null_mask),
                (ranks + 1).astype(np.int32),
            ],
            names=[*left.column_names, *right.column_names, "score", "rank_no"],
        )

    def _search(self, queries: pa.Table, min_scores: np.ndarray) -> np.ndarray:
        """Return the top matches per query, each packed into one integer: score, then inverted signature position."""
        points = normalize_vectors(queries["vector"])
        conditions = [
            (rule.compare, *self._comparable(queries, rule)) for rule in self._rules
        ]
        top_matches = np.full((len(points), self._count), _NO_MATCH)

        def score_tiles(rows: np.ndarray, tiles: np.ndarray) -> None:
            for tile, query_rows in _group_by_tile(rows, tiles):
                signature_rows = self._members.get(tile)
                if signature_rows is None:
                    continue
                for chunk in np.array_split(
                    query_rows,
                    math.ceil(
                        len(query_rows) * len(signature_rows) / _MAX_SCORES_PER_BATCH
                    ),
                ):
                    cosines = points[chunk] @ self._points[signature_rows].T
                    for compare, query_values, signature_values in conditions:
                        cosines[
                            ~compare(
                                query_values[chunk, None],
                                signature_values[signature_rows],
                            )
                        ] = -2.0
                    merged = np.hstack(
                        [
                            top_matches[chunk],
                            self._leaders(cosines, signature_rows, min_scores[chunk]),
                        ]
                    )
                    top_matches[chunk] = np.sort(merged)[:, ::-1][:, : self._count]

        # Search the home tile first to get a cutoff score that prunes all but a few other tiles.
        nonzero_rows = np.flatnonzero(points.any(axis=1))
        home_tiles = self._tiling.home(points[nonzero_rows])
        score_tiles(nonzero_rows, home_tiles)
        cutoffs = (
            np.maximum(
                top_matches[nonzero_rows, -1] // _MAX_POSITIONS,
                min_scores[nonzero_rows],
            )
            / _SCORE_SCALE
        )
        rows, tiles = self._tiling.near(
            points[nonzero_rows], score_to_max_distance(cutoffs)
        )
        is_other_tile = tiles != home_tiles[rows]
        score_tiles(nonzero_rows[rows[is_other_tile]], tiles[is_other_tile])
        return top_matches

    def _leaders(
        self, cosines: np.ndarray, signature_rows: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        top_matches = np.empty((len(cosines), self._count), dtype=np.int64)
        for rank in range(self._count):
            max_cosines = cosines.max(axis=1)
            scores = _quantize_cosines(max_cosines)
            # Signatures are sorted by id, so taking the first that rounds to the top score breaks ties by lowest id.
            best_indices = (
                cosines
                >= np.minimum((scores - 0.5) / _SCORE_SCALE, max_cosines)[:, None]
            ).argmax(axis=1)
            packed = scores.astype(np.int64) * _MAX_POSITIONS + (
                _MAX_POSITIONS - 1 - signature_rows[best_indices]
            )
            top_matches[:, rank] = np.where(scores >= min_scores, packed, _NO_MATCH)
            cosines[np.arange(len(cosines)), best_indices] = -2.0
        return top_matches

    def _comparable(
        self, queries: pa.Table, rule: MatchCondition
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both operands of a rule as integers. Strings are dictionary-encoded, preserving equality but not order."""
        operands = queries[rule.query_column], self._payload[rule.signature_column]
        if pa.types.is_string(operands[1].type) or pa.types.is_large_string(
            operands[1].type
        ):
            dictionary = pc.unique(operands[1])
            return tuple(
                pc.index_in(operand, dictionary).fill_null(-1).to_numpy()
                for operand in operands
            )
        return tuple(operand.cast(pa.int64()).to_numpy() for operand in operands)


def rebatch_to_tables(
    batches: Iterator[pa.RecordBatch], target_rows: int = 50_000
) -> Iterator[pa.Table]:
    """Combine Arrow batches into tables of about ``target_rows`` rows, to amortize per-tile work over many queries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer).combine_chunks()
