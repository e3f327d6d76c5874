"""R-trees over labelled integer vectors, for maximum inner product search within score windows.

Trees are packed by Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). A bounding box
bounds each coordinate's contribution to an inner product, and summing those bounds gives lower and
upper bounds on the score of every row in the box. The search is exact.
"""

from __future__ import annotations

import heapq
import io
import math
from dataclasses import dataclass

import numpy as np

from pairfold.llm.runs import differs_from_previous, positions_in_runs

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
LEAF_ROWS = 128
FANOUT = 16


def _tile_order(points: np.ndarray, capacity: int) -> np.ndarray:
    """Return the indices that sort the points into consecutive tiles of size `capacity`.

    Points are sorted along one axis and split into slabs, then each slab along the next axis. Axes
    are used in order of decreasing variance, since there may be too many to split on all of them.
    """

    def split_into_tiles(rows: np.ndarray, axes: np.ndarray) -> list[np.ndarray]:
        n_tiles = math.ceil(len(rows) / capacity)
        if n_tiles <= 1 or not len(axes):
            return [rows]
        sorted_rows = rows[np.argsort(points[rows, axes[0]], kind="stable")]
        slab_size = capacity * math.ceil(
            n_tiles / math.ceil(n_tiles ** (1 / len(axes)))
        )
        slabs = np.split(sorted_rows, range(slab_size, len(rows), slab_size))
        return [tile for slab in slabs for tile in split_into_tiles(slab, axes[1:])]

    axes_by_variance = np.argsort(-points.var(axis=0), kind="stable")
    return np.concatenate(split_into_tiles(np.arange(len(points)), axes_by_variance))


def _downcast(values: np.ndarray) -> np.ndarray:
    magnitude = max(-int(values.min(initial=0)), int(values.max(initial=0)) + 1)
    return values.astype(np.min_scalar_type(-magnitude))


@dataclass(frozen=True)
class RTree:
    """A packed R-tree. Rows are stored in tile order, and nodes from the leaves to the root.

    `spans` holds the index range of each node's entries: rows for a leaf, child nodes otherwise.
    `low` and `high` are the corners of its bounding box, and `label_ranges` bounds its labels.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    spans: np.ndarray
    low: np.ndarray
    high: np.ndarray
    label_ranges: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> RTree:
        """Bulk-load a tree level by level from the leaves up. Requires at least one row."""
        order = _tile_order(vectors, LEAF_ROWS)
        ids = ids[order]
        labels = labels[order]
        vectors = _downcast(vectors[order])
        low = vectors
        high = vectors
        label_ranges = np.column_stack([labels, labels])
        capacity, offset, levels = LEAF_ROWS, 0, []
        while not levels or len(low) > 1:
            starts = np.arange(0, len(low), capacity)
            spans = offset + np.column_stack([starts, np.append(starts[1:], len(low))])
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            min_labels = np.minimum.reduceat(label_ranges[:, 0], starts)
            label_ranges = np.column_stack(
                [min_labels, np.maximum.reduceat(label_ranges[:, 1], starts)]
            )
            order = _tile_order(low / 2 + high / 2, FANOUT)
            low = low[order]
            high = high[order]
            label_ranges = label_ranges[order]
            capacity = FANOUT
            offset = sum(len(level[0]) for level in levels)
            levels.append((spans[order], low, high, label_ranges))
        return cls(ids, labels, vectors, *map(np.concatenate, zip(*levels)))

    @property
    def n_leaves(self) -> int:
        return math.ceil(len(self.ids) / LEAF_ROWS)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> RTree:
        return cls(**np.load(io.BytesIO(content)))


class Search:
    """Tracks the top `k` rows per query and score window across any number of trees.

    `windows[query, window]` holds the inclusive minimum and maximum score. A row's id must differ
    from the query's, and its label must match if `same_label` is true and differ otherwise. Rows
    rank by descending score, then ascending id. `n_scored` counts the inner products computed
    after pruning.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        windows: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self._ids = ids
        self._labels = labels
        self._vectors = _downcast(vectors)
        self._k, self._same_label = k, same_label
        # A window's lower bound tightens to its k-th best score. Empty windows match no score.
        is_empty = windows[..., 0] > windows[..., 1]
        self._floors = np.where(is_empty, HIGHEST, windows[..., 0])
        self._ceilings = np.where(is_empty, LOWEST, windows[..., 1])
        self._scores = np.full((self._floors.size, k), LOWEST)
        self._found = np.zeros_like(self._scores)
        self.n_scored = 0

    def _exact_factors(self, tree: RTree) -> np.ndarray:
        """Pad or truncate the queries to the tree's dimension, using the fastest exact dtype."""
        n_dims = tree.vectors.shape[1]
        truncated = self._vectors[:, :n_dims]
        queries = np.pad(truncated, [(0, 0), (0, n_dims - truncated.shape[1])])
        max_abs_coords = np.abs([tree.low[-1], tree.high[-1]], dtype=float).max(axis=0)
        score_bound = (np.abs(queries, dtype=float) @ max_abs_coords).max()
        for dtype, bits in (np.float32, 23), (np.float64, 52), (np.int64, 62):
            if score_bound <= 1 << bits:
                return queries.astype(dtype)
        raise OverflowError("inner products may not fit 64 bits; use a smaller scale")

    def _reaches(
        self, queries: np.ndarray, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        """Check, per query and box, whether the score bounds overlap any window's current range."""
        min_scores = self._floors[queries].T
        max_scores = self._ceilings[queries].T
        return (
            (upper >= min_scores[..., None]) & (lower <= max_scores[..., None])
        ).any(axis=0)

    def _may_have_label(
        self, queries: np.ndarray, label_ranges: np.ndarray
    ) -> np.ndarray:
        query_labels, (min_labels, max_labels) = (
            self._labels[queries, None],
            label_ranges.T,
        )
        if self._same_label:
            return (min_labels <= query_labels) & (query_labels <= max_labels)
        return (min_labels != query_labels) | (max_labels != query_labels)

    def visit(self, tree: RTree) -> None:
        """Traverse a tree best-first, ordering nodes by their highest upper bound for any query."""
        factors, heap = self._exact_factors(tree), []

        def enqueue(start: int, stop: int, queries: np.ndarray) -> None:
            low, high = (
                side[start:stop].T.astype(factors.dtype)
                for side in (tree.low, tree.high)
            )
            positive = np.maximum(factors[queries], 0)
            negative = np.minimum(factors[queries], 0)
            lower = (positive @ low + negative @ high).astype(np.int64)
            upper = (positive @ high + negative @ low).astype(np.int64)
            is_candidate = self._reaches(queries, lower, upper)
            is_candidate &= self._may_have_label(queries, tree.label_ranges[start:stop])
            for box in np.flatnonzero(is_candidate.any(axis=0)):
                mask = is_candidate[:, box]
                bounds = lower[mask, box, None], upper[mask, box, None]
                heapq.heappush(
                    heap, (-bounds[1].max(), start + box, queries[mask], bounds)
                )

        enqueue(len(tree.spans) - 1, len(tree.spans), np.arange(len(factors)))
        while heap:
            _, node, queries, bounds = heapq.heappop(heap)
            queries = queries[self._reaches(queries, *bounds)[:, 0]]
            if len(queries) and node >= tree.n_leaves:
                enqueue(*tree.spans[node], queries)
            elif len(queries):
                rows = slice(*tree.spans[node])
                scores = factors[queries] @ tree.vectors[rows].T.astype(factors.dtype)
                self._offer(
                    queries, scores.astype(np.int64), tree.ids[rows], tree.labels[rows]
                )

    def _offer(
        self,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
    ) -> None:
        self.n_scored += scores.size
        lower = self._floors[queries]
        upper = self._ceilings[queries]
        in_range = (scores >= lower.min(1)[:, None]) & (scores <= upper.max(1)[:, None])
        pos, row = np.nonzero(in_range)
        query = queries[pos]
        score = scores[pos, row, None]
        is_valid = (self._labels[query] == labels[row]) == self._same_label
        is_valid &= self._ids[query] != ids[row]
        hit, window = np.nonzero(
            is_valid[:, None] & (score >= lower[pos]) & (score <= upper[pos])
        )
        if len(hit):
            self._keep_best(
                query[hit] * lower.shape[1] + window, score[hit, 0], ids[row[hit]]
            )

    def _keep_best(
        self, windows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        changed = np.unique(windows)
        windows = np.concatenate([windows, np.repeat(changed, self._k)])
        scores = np.concatenate([scores, self._scores[changed].ravel()])
        ids = np.concatenate([ids, self._found[changed].ravel()])
        order = np.lexsort((ids, ~scores, windows))
        top_k = order[
            positions_in_runs(differs_from_previous(windows[order])) < self._k
        ]
        top_k = top_k.reshape(-1, self._k)
        self._scores[changed], self._found[changed] = scores[top_k], ids[top_k]
        self._floors.flat[changed] = np.maximum(
            self._floors.flat[changed], scores[top_k[:, -1]]
        )

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, window index, row id and score of each match as parallel arrays."""
        is_found = self._scores != LOWEST
        query, window = np.divmod(np.nonzero(is_found)[0], self._floors.shape[1])
        return self._ids[query], window, self._found[is_found], self._scores[is_found]
