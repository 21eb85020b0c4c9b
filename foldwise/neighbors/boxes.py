"""A k-d tree with median splits and bounding boxes (Friedman, Bentley and Finkel, 1977).

Splits learned from a sample assign rows to tasks. Each task then builds a finer tree over its own rows
to prune distance computations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldwise.functions.arrays import group_indices_by_code
from foldwise.neighbors.distance import QueryBatch

MIN_LEAF_SIZE = 128
# Number of queries per leaf scan, small enough to keep the distance matrix in the CPU cache.
SCAN_ROWS = 400


class BoundingBox(NamedTuple):
    """The count, bounds and shared tag bits of the candidates in one leaf."""

    leaf: int
    size: int
    low: np.ndarray
    high: np.ndarray
    common_tags: int


class SplitNode(NamedTuple):
    """A k-d tree node with children at `first_child` and `first_child + 1`. For a leaf, `first_child` is 0."""

    first_child: int
    axis: int
    threshold: float
    center: np.ndarray


def build_median_splits(
    points: np.ndarray, scales: np.ndarray, leaf_size: int
) -> list[SplitNode]:
    """Split at the median until no leaf has more than `leaf_size` distinct points. Node 0 is the root."""
    points_by_node, nodes = [points], []
    while len(nodes) < len(points_by_node):
        node_points, points_by_node[len(nodes)] = points_by_node[len(nodes)], None
        split = (
            _find_best_split(node_points, scales)
            if len(node_points) > leaf_size
            else None
        )
        center = node_points.sum(axis=0) / max(len(node_points), 1)
        nodes.append(
            SplitNode(len(points_by_node), *split, center)
            if split
            else SplitNode(0, 0, 0.0, center)
        )
        if split:
            is_above = node_points[:, split[0]] > split[1]
            points_by_node += [node_points[~is_above], node_points[is_above]]
    return nodes


class BoxTree:
    """A k-d tree that stores the bounding box of the candidates under each node."""

    def __init__(self, cuts: Sequence[SplitNode]):
        self.first_child, self.axis, self.threshold, self.center = map(
            np.array, zip(*cuts)
        )
        self.size = np.zeros(len(cuts), dtype=np.int64)
        self.common_tags = np.full(len(cuts), -1, dtype=np.int64)
        self.low = np.full(self.center.shape, np.inf)
        self.high = -self.low

    @property
    def has_cuts(self) -> bool:
        return len(self.size) > 1

    def enclose(self, boxes: Iterable[BoundingBox]) -> BoxTree:
        """Set the leaf bounding boxes and merge them bottom-up into the internal nodes."""
        for leaf, size, low, high, tags in boxes:
            self.size[leaf], self.low[leaf], self.high[leaf], self.common_tags[leaf] = (
                size,
                low,
                high,
                tags,
            )
        for node in np.flatnonzero(self.first_child)[::-1]:
            left = self.first_child[node]
            right = self.first_child[node] + 1
            self.size[node] = self.size[left] + self.size[right]
            self.low[node] = np.minimum(self.low[left], self.low[right])
            self.high[node] = np.maximum(self.high[left], self.high[right])
            self.common_tags[node] = self.common_tags[left] & self.common_tags[right]
        return self

    def _descend(self, n_rows: int, should_go_right) -> np.ndarray:
        nodes = np.zeros(n_rows, dtype=np.int32)
        rows = np.arange(n_rows)
        while len(rows := rows[self.first_child[nodes[rows]] > 0]):
            nodes[rows] = self.first_child[nodes[rows]] + should_go_right(
                rows, nodes[rows]
            )
        return nodes

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each candidate point."""
        return self._descend(
            len(points),
            lambda rows, nodes: points[rows, self.axis[nodes]] > self.threshold[nodes],
        )

    def home_of(self, queries: QueryBatch) -> np.ndarray:
        """Choose the leaf to search first for each query.

        Traversal follows the splits but avoids subtrees excluded by the query's tags. If the query is missing the
        split column, it takes the child with the nearer centroid. At a missing-value split, it takes the larger child.
        """

        def should_go_right(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            batch = queries.take(rows)
            left = self.first_child[nodes]
            right = self.first_child[nodes] + 1
            left_dist, right_dist = (
                batch.lower_bounds(self.center[n], self.center[n], self.common_tags[n])
                for n in (left, right)
            )
            value = queries.points[rows, self.axis[nodes]]
            threshold = self.threshold[nodes]
            conditions = [
                np.isinf(left_dist + right_dist),
                np.isinf(threshold),
                np.isnan(value),
            ]
            return np.select(
                conditions,
                [
                    right_dist < left_dist,
                    self.size[right] > self.size[left],
                    right_dist < left_dist,
                ],
                value > threshold,
            )

        return self._descend(len(queries), should_go_right)

    def within_reach(
        self, queries: QueryBatch, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (leaf, query indices, lower bounds) for leaves within `radius`, which the caller may shrink."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            bounds = queries.take(rows).lower_bounds(
                self.low[node], self.high[node], self.common_tags[node]
            )
            in_range = (bounds <= radius[rows]) & (bounds < np.inf)
            rows = rows[in_range]
            if len(rows) and self.first_child[node]:
                stack += [
                    (self.first_child[node], rows),
                    (self.first_child[node] + 1, rows),
                ]
            elif len(rows):
                yield node, rows, bounds[in_range]


def _find_best_split(
    points: np.ndarray, scales: np.ndarray
) -> tuple[int, float] | None:
    """Choose a split axis and threshold. Rows with missing values are split off first, as they weaken the bounds."""
    missing_counts = np.isnan(points).sum(axis=0) % len(points)
    if missing_counts.any():
        return int(missing_counts.argmax()), -np.inf
    spread = np.nan_to_num((points - points[0]).std(axis=0) * scales)
    if not spread.any():
        return None
    # Standardised columns have equal spread, so use a tolerance to stop floating-point noise from picking the axis.
    axis = int(np.argmax(spread >= spread.max() * (1 - 1e-9)))
    values = np.sort(points[:, axis])
    largest_below_max = values[np.searchsorted(values, values[-1]) - 1]
    return axis, min(values[(len(values) - 1) // 2], largest_below_max)


class CandidateBlock:
    """A search index over one task's candidates. Distance ties are broken by the lower row index."""

    def __init__(
        self, points: np.ndarray, tags: np.ndarray, scales: np.ndarray, k: int
    ):
        self.points, self.tags, self.k = points, tags, k
        self.tree = BoxTree(
            build_median_splits(points, scales, max(MIN_LEAF_SIZE, 3 * k))
        )
        self.members = dict(group_indices_by_code(self.tree.leaf_of(points)))
        self.tree.enclose(
            BoundingBox(
                leaf,
                len(rows),
                points[rows].min(0),
                points[rows].max(0),
                np.bitwise_and.reduce(tags[rows]),
            )
            for leaf, rows in self.members.items()
        )

    def nearest(
        self, queries: QueryBatch, radius: np.ndarray, slack: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ascending distances and row indices of each query's `k` nearest neighbours within its radius.

        If fewer than `k` are found, the remaining distances are infinite.
        """
        distances = np.full((len(queries), self.k), np.inf)
        indices = np.zeros((len(queries), self.k), dtype=np.int32)
        radius = radius.copy()
        pruning_radius = radius / (1 + slack)

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            leaf_rows = self.members[leaf]
            leaf_distances = queries.take(rows).distances(
                self.points[leaf_rows], self.tags[leaf_rows]
            )
            in_range = leaf_distances.min(axis=1) <= radius[rows]
            rows = rows[in_range]
            leaf_distances = leaf_distances[in_range]
            distances[rows], indices[rows] = _select_k_nearest(
                np.hstack([distances[rows], leaf_distances]),
                np.hstack(
                    [
                        indices[rows],
                        np.broadcast_to(
                            leaf_rows.astype(np.int32), leaf_distances.shape
                        ),
                    ]
                ),
                self.k,
            )
            radius[rows] = np.minimum(radius[rows], distances[rows, -1])
            pruning_radius[rows] = radius[rows] / (1 + slack)

        for leaf, rows in self._visits(queries, pruning_radius):
            for start in range(0, len(rows), SCAN_ROWS):
                scan_leaf(leaf, rows[start : start + SCAN_ROWS])
        distances[distances > radius[:, None]] = np.inf
        order = np.lexsort((indices, distances))
        return np.take_along_axis(distances, order, 1), np.take_along_axis(
            indices, order, 1
        )

    def _visits(
        self, queries: QueryBatch, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf, query indices): home leaves, then those within half the radius, then the rest still in range."""
        home_leaves = self.tree.home_of(queries)
        yield from group_indices_by_code(home_leaves)
        half_radius = radius / 2
        for inner_radius, outer_radius in (
            (np.full(len(queries), -np.inf), half_radius),
            (half_radius, radius),
        ):
            for leaf, rows, bounds in self.tree.within_reach(queries, outer_radius):
                yield leaf, rows[
                    (home_leaves[rows] != leaf)
                    & (bounds > inner_radius[rows])
                    & (bounds <= radius[rows])
                ]


def _select_k_nearest(
    distances: np.ndarray, indices: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the `k` smallest (distance, index) pairs in each row, unsorted except that the farthest is last."""
    top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
    kth_distance = np.take_along_axis(distances, top_k[:, -1:], 1)
    has_ties = ((distances <= kth_distance).sum(axis=1) > k) & (
        kth_distance[:, 0] < np.inf
    )
    top_k[has_ties] = np.lexsort((indices[has_ties], distances[has_ties]))[:, :k]
    return np.take_along_axis(distances, top_k, 1), np.take_along_axis(
        indices, top_k, 1
    )
