"""A balanced kd-tree with vectorized operations."""

import math
from collections.abc import Callable, Iterator

import numpy as np

from sectorlink.llm.arrays import lengths_to_offsets, concat_ranges


class KdTree:
    """A kd-tree over ``points`` with at least ``min_leaves`` leaves.

    Each node splits at the median of its highest-variance axis. Nodes use 1-based heap indexing.
    A point equal to the split value goes to the left child.
    """

    def __init__(self, points: np.ndarray, min_leaves: float):
        self.depth = math.ceil(math.log2(max(min_leaves, 1)))
        self.n_leaves = 1 << self.depth
        self._axes, self._cuts = np.zeros(self.n_leaves, np.intp), np.zeros(
            self.n_leaves
        )
        node_points = {1: points}
        for node in range(1, self.n_leaves):
            subset = node_points.pop(node)
            if len(subset):
                self._axes[node] = subset.var(axis=0).argmax()
                self._cuts[node] = np.median(subset[:, self._axes[node]])
            is_right = subset[:, self._axes[node]] > self._cuts[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - self.n_leaves

    def leaves_within(
        self, point: np.ndarray, radius_sq: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaves within a squared radius and their squared distances, nearest first."""
        nodes = np.ones(1, np.int64)
        axis_dists = np.zeros((1, len(point)))
        for _ in range(self.depth):
            axes = self._axes[nodes]
            split_deltas = point[axes] - self._cuts[nodes]
            near_children = 2 * nodes + (split_deltas > 0)
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(nodes)), axes] = split_deltas**2
            in_range = far_axis_dists.sum(axis=1) <= radius_sq
            nodes = np.concatenate([near_children, near_children[in_range] ^ 1])
            axis_dists = np.concatenate([axis_dists, far_axis_dists[in_range]])
        distances = axis_dists.sum(axis=1)
        order = np.argsort(distances, kind="stable")
        return nodes[order] - self.n_leaves, distances[order]


class PointIndex:
    """An index of points bucketed by kd-tree leaf, for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray, leaf_points: int = 64):
        self._tree = KdTree(points, len(points) / leaf_points)
        leaves = self._tree.leaf_of(points)
        self._order = np.argsort(leaves, kind="stable")
        self._points = points[self._order]
        self._counts = np.bincount(leaves, minlength=self._tree.n_leaves)
        self._offsets = lengths_to_offsets(self._counts)

    def nearest_first(
        self, point: np.ndarray, radius_sq_fn: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield batches of point indices, with the batches ordered by distance from ``point``.

        The search stops at the squared radius returned by ``radius_sq_fn``, which may shrink
        between batches. Leaves are visited nearest first, twice as many on each iteration, and a
        point is yielded once no unvisited leaf can contain a closer one.
        """
        leaves, bounds = self._tree.leaves_within(point, radius_sq_fn())
        pending = np.empty(0, np.int64)
        distances = np.empty(0)
        n_visited = 0
        while n_visited < len(leaves) and bounds[n_visited] <= radius_sq_fn():
            end = min(
                2 * n_visited + 1, np.searchsorted(bounds, radius_sq_fn(), "right")
            )
            leaf_batch, n_visited = leaves[n_visited:end], end
            candidates = concat_ranges(
                self._offsets[leaf_batch], self._counts[leaf_batch]
            )
            deltas = self._points.take(candidates, axis=0) - point
            pending = np.concatenate([pending, candidates])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", deltas, deltas)]
            )
            next_bound = bounds[n_visited] if n_visited < len(leaves) else np.inf
            is_ready = distances <= min(next_bound, radius_sq_fn())
            if is_ready.any():
                yield self._order[pending[is_ready]]
            still_pending = ~is_ready & (distances <= radius_sq_fn())
            pending = pending[still_pending]
            distances = distances[still_pending]
