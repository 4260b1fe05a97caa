"""R-tree over labelled vectors, bulk-loaded with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997).

In packed order, every `LEAF_SIZE` vectors form a leaf and every `FANOUT` nodes share a parent, so the tree needs no
pointers. A node's minimum bounding box bounds each coordinate's contribution to an inner product, and summing
these bounds gives a lower and an upper bound on the score of every vector in its subtree.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128
FANOUT = 16


def _tiles(
    points: np.ndarray, rows: np.ndarray, dimensions: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Yield tiles of at most `capacity` rows by recursively sorting and splitting into slabs along each dimension."""
    if len(rows) <= capacity:
        yield rows
        return
    n_tiles = math.ceil(len(rows) / capacity)
    slab_size = (
        math.ceil(n_tiles / math.ceil(n_tiles ** (1 / len(dimensions)))) * capacity
    )
    sorted_rows = rows[np.argsort(points[rows, dimensions[0]], kind="stable")]
    for slab in np.split(sorted_rows, range(slab_size, len(rows), slab_size)):
        yield from _tiles(points, slab, dimensions[1:], capacity)


def _label_slabs(
    labels: np.ndarray, values: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Sort row indices by label and split them into slabs, giving each tile that spans a label boundary its own slab.

    The sort direction of `values` alternates between labels, which keeps the bounding box of such a tile narrow.
    """
    is_descending = np.unique(labels, return_inverse=True)[1] % 2
    sorted_rows = np.lexsort((np.where(is_descending, -values, values), labels))
    boundaries = np.flatnonzero(np.diff(labels[sorted_rows])) + 1
    return np.split(
        sorted_rows,
        np.union1d(boundaries // capacity, -(-boundaries // capacity)) * capacity,
    )


def packed_order(labels: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return row indices in leaf order, partitioning by label and then by dimension, widest range first."""
    if len(points) <= LEAF_SIZE:
        return np.arange(len(points))
    capacity = LEAF_SIZE
    while capacity * FANOUT < len(points):
        capacity *= FANOUT
    dimensions = np.argsort(points.min(axis=0) / 2 - points.max(axis=0) / 2)
    slabs = _label_slabs(labels, points[:, dimensions[0]], capacity)
    children = (
        tile for slab in slabs for tile in _tiles(points, slab, dimensions, capacity)
    )
    return np.concatenate(
        [child[packed_order(labels[child], points[child])] for child in children]
    )


class Boxes(NamedTuple):
    """Bounding boxes: the minimum and maximum coordinates and labels in each node's subtree."""

    low: np.ndarray
    high: np.ndarray
    low_label: np.ndarray
    high_label: np.ndarray

    def enclosed(self, n_children: int) -> "Boxes":
        """Return the parent bounding box of every `n_children` consecutive boxes."""
        offsets = np.arange(0, len(self.low), n_children)
        return Boxes(
            *(
                ufunc.reduceat(bounds, offsets)
                for ufunc, bounds in zip([np.minimum, np.maximum] * 2, self)
            )
        )

    def score_intervals(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each vector with any point in each box."""
        positive = np.maximum(vectors, 0)
        negative = np.minimum(vectors, 0)
        return (
            positive @ self.low.T + negative @ self.high.T,
            positive @ self.high.T + negative @ self.low.T,
        )


class RTree:
    """R-tree over one or more vectors in packed order. `levels` is ordered from the leaves to the root."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        self.ids = ids
        self.labels = labels
        self.points = points
        self.levels = [Boxes(points, points, labels, labels).enclosed(LEAF_SIZE)]
        while len(self.levels[-1].low) > 1:
            self.levels.append(self.levels[-1].enclosed(FANOUT))


class ProbeBatch:
    """Top-k search state for a batch of anchors, each limited to a score range and to its own label or all others.

    The probes traverse a tree together, so a node costs one matrix product, but each prunes subtrees independently.
    Results accumulate across trees and are used to prune the next tree, starting at its root.
    """

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
        same_label: bool,
    ):
        self.own_ids = ids
        self.labels = labels
        self.vectors = vectors
        self.same_label = same_label
        min_scores, self.ceilings = score_ranges.astype(vectors.dtype).T
        # Empty slots hold the minimum score, so the last slot is always the pruning threshold.
        self.scores = min_scores[:, None].repeat(k, axis=1)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.is_free = np.ones((len(ids), k), bool)
        self.n_scored = 0

    def search(self, tree: RTree) -> None:
        """Run a best-first search, pruning nodes outside the score range or strictly below the k-th score."""
        queue = list(
            self._hopeful(tree, len(tree.levels) - 1, 0, np.arange(len(self.ids)))
        )
        while queue:
            _, level, node, probes, upper_bounds = heapq.heappop(queue)
            probes = probes[upper_bounds >= self.scores[probes, -1]]
            if len(probes) and level:
                for entry in self._hopeful(tree, level - 1, node * FANOUT, probes):
                    heapq.heappush(queue, entry)
            elif len(probes):
                self._scan(
                    tree, slice(node * LEAF_SIZE, (node + 1) * LEAF_SIZE), probes
                )

    def _hopeful(
        self, tree: RTree, level: int, start: int, probes: np.ndarray
    ) -> Iterator[tuple]:
        """Yield a queue entry for each unpruned sibling from `start`, with its active probes and their upper bounds."""
        boxes = Boxes(*(field[start : start + FANOUT] for field in tree.levels[level]))
        labels = self.labels[probes, None]
        lower, upper = boxes.score_intervals(self.vectors[probes])
        upper = np.minimum(upper, self.ceilings[probes, None])
        if self.same_label:
            has_label = (boxes.low_label <= labels) & (labels <= boxes.high_label)
        else:
            has_label = (boxes.low_label != labels) | (labels != boxes.high_label)
        is_active = has_label & (lower <= upper) & (upper >= self.scores[probes, -1:])
        for child in np.flatnonzero(is_active.any(axis=0)).tolist():
            upper_bounds = upper[is_active[:, child], child]
            yield -upper_bounds.max(), level, start + child, probes[
                is_active[:, child]
            ], upper_bounds

    def _scan(self, tree: RTree, leaf: slice, probes: np.ndarray) -> None:
        scores = self.vectors[probes] @ tree.points[leaf].T
        self.n_scored += scores.size
        rows, columns = np.nonzero(
            (scores >= self.scores[probes, -1:])
            & (scores <= self.ceilings[probes, None])
        )
        probes = probes[rows]
        ids = tree.ids[leaf][columns]
        scores = scores[rows, columns]
        is_eligible = (
            tree.labels[leaf][columns] == self.labels[probes]
        ) == self.same_label
        is_better = (
            self.is_free[probes, -1]
            | (scores > self.scores[probes, -1])
            | (ids < self.ids[probes, -1])
        )
        if (is_hit := is_eligible & is_better & (ids != self.own_ids[probes])).any():
            self._take(probes[is_hit], ids[is_hit], scores[is_hit])

    def _take(self, probes: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        changed, k = np.unique(probes), self.ids.shape[1]
        probe_indices = np.concatenate([probes, changed.repeat(k)])
        is_free = np.concatenate(
            [np.zeros(len(probes), bool), self.is_free[changed].ravel()]
        )
        ids = np.append(ids, self.ids[changed])
        scores = np.append(scores, self.scores[changed])
        order = np.lexsort((ids, is_free, -scores, probe_indices))
        top_k = order[
            np.searchsorted(probe_indices[order], changed)[:, None] + np.arange(k)
        ]
        self.scores[changed], self.ids[changed], self.is_free[changed] = (
            scores[top_k],
            ids[top_k],
            is_free[top_k],
        )
