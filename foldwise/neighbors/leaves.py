"""Exact k-nearest-neighbour search within a task, using a k-d tree with small leaves.

Small leaves avoid most distance computations, but there are too many to loop over. Each step is therefore
vectorised over a batch of (query, bounding box) pairs, and arrays are transposed to one row per data column.

In high dimensions, small boxes prune too little to justify their cost. Manhattan and Gower searches then stop at
blocks of many leaves, prefilter those, and compute exact distances only for the few remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from foldwise.functions.arrays import group_indices_by_code
from foldwise.neighbors.distance import GOWER_DECIMALS, DISTANCE_TOLERANCE, QueryBatch
from foldwise.neighbors.sieve import find_candidate_pairs

LEAF_ROWS = 16
# Minimum number of nearby rows used to estimate a query's initial radius.
SEED_ROWS = 128
# Limits on the queries, pairs and unsorted matches processed at once. These bound the memory usage of a search.
QUERY_ROWS = 1024
BOX_PAIRS = 8192
LEAF_PAIRS = 2048
MAX_UNSORTED_MATCHES = 200_000
# Prefilter settings: minimum column count to enable it, leaves per block, and queries per batch.
PREFILTER_COLUMNS = 6
PREFILTER_LEAVES = 64
PREFILTER_QUERY_ROWS = 20_000


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based offset within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class BoxHierarchy:
    """A tree of bounding boxes.

    A column's bounds are NaN if any row in the box is missing it. Its bit in `present` is set if any row has a value.
    """

    def __init__(
        self,
        first_child: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        common_tags: np.ndarray,
        present: np.ndarray,
    ):
        self.first_child = first_child
        self.common_tags = common_tags
        self.present = present
        self.low = np.ascontiguousarray(low)
        self.high = np.ascontiguousarray(high)


class BoxPruner:
    """Prunes the bounding boxes outside each query's radius.

    Distances are compared as totals: sums over the columns, before any root or mean is taken.
    """

    def __init__(self, boxes: BoxHierarchy, queries: QueryBatch):
        self.boxes, self.queries = boxes, queries
        self.points = np.ascontiguousarray(queries.points.T)
        self.scales = np.ascontiguousarray(queries.scales.T)
        self.present = np.packbits(np.isfinite(self.points), axis=0)
        self.same_scales = (self.scales == self.scales[:, :1]).all()

    def shared_columns(
        self, rows: np.ndarray, present: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Count the columns that are non-missing in both each query and its corresponding entry in `present`."""
        shared_bits = (
            left.take(rows) & right.take(indices)
            for left, right in zip(self.present, present)
        )
        return sum(np.bitwise_count(bits).astype(float) for bits in shared_bits)

    def least_totals(self, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return a lower bound on the total for each (query, box) pair, or infinity if tags exclude the whole box."""
        points = self.points.take(rows, 1, mode="wrap")
        diffs = self.boxes.low.take(nodes, 1, mode="wrap")
        np.fmin(
            np.fmax(diffs, points, out=diffs),
            self.boxes.high.take(nodes, 1, mode="wrap"),
            out=diffs,
        )
        diffs -= points
        diffs *= self.scales[:, :1] if self.same_scales else self.scales.take(rows, 1)
        np.fmax(np.abs(diffs, out=diffs), np.zeros(len(rows)), out=diffs)
        for axis in self.queries.nominal:
            np.minimum(diffs[axis], 1, out=diffs[axis])
        totals = self.queries.raised(diffs).sum(axis=0)
        totals[(self.queries.barred[rows] & self.boxes.common_tags[nodes]) != 0] = (
            np.inf
        )
        return totals

    def most_totals(
        self, radius: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return, for each (query, box) pair, an upper bound on the total of any row within the query's radius."""
        limits = radius[rows] * (1 + DISTANCE_TOLERANCE)
        if not self.queries.gower:
            return self.queries.raised(limits)
        shared = self.shared_columns(rows, self.boxes.present, nodes)
        return np.where(
            shared > 0,
            self.queries.raised((limits + DISTANCE_TOLERANCE) * np.maximum(shared, 1)),
            -1,
        )

    def leaves(
        self, radius: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query rows, leaf nodes, lower bounds) for the leaves within each query's radius.

        The caller may shrink `radius` in place between batches.
        """
        stack = [(rows, np.zeros_like(rows))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > BOX_PAIRS:
                half = len(rows) // 2
                stack += [(rows[half:], nodes[half:]), (rows[:half], nodes[:half])]
                continue
            totals = self.least_totals(rows, nodes)
            children = self.boxes.first_child[nodes]
            in_range = (totals <= self.most_totals(radius, rows, nodes)) & (
                totals < np.inf
            )
            if len(internal := np.flatnonzero(in_range & (children > 0))):
                stack.append(
                    (
                        np.tile(rows[internal], 2),
                        np.append(children[internal], children[internal] + 1),
                    )
                )
            if len(leaf_pairs := np.flatnonzero(in_range & (children == 0))):
                yield rows[leaf_pairs], nodes[leaf_pairs], totals[leaf_pairs]


class LeafIndex:
    """A k-d tree of candidates, stored by leaf. Distance ties are broken by the lower row index."""

    def __init__(self, points: np.ndarray, tags: np.ndarray, scales: np.ndarray):
        columns = np.ascontiguousarray(points.T)
        order, levels = _build_tree_levels(columns, scales)
        starts, ends = map(np.concatenate, zip(*levels))
        is_internal = ends - starts > LEAF_ROWS
        leaves = np.flatnonzero(~is_internal)[np.argsort(starts[~is_internal])]
        self.first_leaf, self.end_leaf = (
            np.searchsorted(starts[leaves], offsets) for offsets in (starts, ends)
        )

        # Pad a partially filled leaf by repeating its last row, and mark the padding with row index -1.
        positions = starts[leaves] + np.arange(LEAF_ROWS)[:, None]
        leaf_rows = order[np.minimum(positions, ends[leaves] - 1)]
        self.numbers = (
            np.where(positions < ends[leaves], leaf_rows, -1).astype(np.int32).ravel()
        )
        self.columns = columns.take(leaf_rows, 1)
        self.tags = tags[leaf_rows].ravel()
        present = np.isfinite(self.columns)
        self.present = np.packbits(present.reshape(len(columns), -1), axis=0)
        self.complete = present.all(axis=(1, 2))

        first_child = np.where(is_internal, 2 * np.cumsum(is_internal) - 1, 0)
        depths = np.repeat(np.arange(len(levels)), [len(level) for level, _ in levels])
        parents = [
            np.flatnonzero(is_internal & (depths == depth))
            for depth in reversed(range(len(levels)))
        ]

        def reduce_subtrees(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
            nodes = np.zeros((*values.shape[:-2], len(starts)), values.dtype)
            nodes[..., leaves] = combine.reduce(values, axis=-2)
            for level in parents:
                nodes[..., level] = combine(
                    nodes[..., first_child[level]], nodes[..., first_child[level] + 1]
                )
            return nodes

        bounds = reduce_subtrees(np.minimum, self.columns), reduce_subtrees(
            np.maximum, self.columns
        )
        any_present = reduce_subtrees(np.bitwise_or, np.packbits(present, axis=0))
        self.boxes = BoxHierarchy(
            first_child,
            *bounds,
            reduce_subtrees(np.bitwise_and, tags[leaf_rows]),
            any_present,
        )

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the points and tags in their original order."""
        slots = np.argsort(self.numbers)[np.count_nonzero(self.numbers < 0) :]
        return (
            np.ascontiguousarray(self.columns.reshape(len(self.columns), -1).T[slots]),
            self.tags[slots],
        )

    def nearest(
        self, queries: QueryBatch, radius: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's `k` nearest neighbours within its radius.

        Results are sorted by ascending distance. Unfilled entries have an infinite distance.
        """
        distances = np.full((len(queries), k), np.inf)
        indices = np.zeros((len(queries), k), dtype=np.int32)
        prefilter = (
            queries.power == 1
            and not queries.nominal
            and len(self.columns) >= PREFILTER_COLUMNS
        )
        search_cls, batch_size = (
            (_PrefilteredSearch, PREFILTER_QUERY_ROWS)
            if prefilter
            else (_LeafSearch, QUERY_ROWS)
        )
        for start in range(0, len(queries), batch_size):
            batch = slice(start, start + batch_size)
            search_cls(
                self,
                queries.take(batch),
                radius[batch].copy(),
                distances[batch],
                indices[batch],
            ).run()
        return distances, indices


def _build_tree_levels(
    columns: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return a row order that keeps each node contiguous, and the nodes' start and end offsets at each tree level.

    A node is split on its highest-variance column. Rows with missing values are split off first, because they would
    loosen its bounds.
    """
    n, missing = columns.shape[1], np.isnan(columns)
    ranks = np.array(
        [
            np.unique(values, return_inverse=True)[1]
            for values in np.where(missing, -np.inf, columns)
        ]
    )
    scaled = np.nan_to_num(columns * scales[:, None])
    order = np.arange(n)
    levels = [(np.array([0]), np.array([n]))]
    check_nans = True
    while (needs_split := levels[-1][1] - levels[-1][0] > LEAF_ROWS).any():
        starts, ends = (bounds[needs_split] for bounds in levels[-1])
        sizes = ends - starts
        offsets = np.cumsum(sizes) - sizes
        positions = starts.repeat(sizes) + positions_within_runs(sizes)
        rows = order[positions]
        values = scaled.take(rows, 1)
        values -= values[:, offsets].repeat(sizes, axis=1)
        sums = np.add.reduceat(values, offsets, axis=1)
        axes = (
            np.add.reduceat(np.square(values, out=values), offsets, axis=1)
            - sums * sums / sizes
        ).argmax(axis=0)
        nan_split = np.zeros(len(sizes), dtype=bool)
        if check_nans:
            nan_counts = (
                np.add.reduceat(missing.take(rows, 1), offsets, axis=1, dtype=np.int32)
                % sizes
            )
            nan_split = nan_counts.any(axis=0)
            axes = np.where(nan_split, nan_counts.argmax(axis=0), axes)
            check_nans = nan_split.any()
        keys = np.minimum(
            ranks.take((axes * n).repeat(sizes) + rows),
            np.where(nan_split, 1, n).repeat(sizes),
        )
        keys += (offsets * n).repeat(sizes)
        key_order = np.argsort(keys)
        order[positions], keys = rows[key_order], keys[key_order]

        # Split large nodes between distinct values, and small nodes so that their leaves are full.
        mids = offsets + (sizes + LEAF_ROWS - 1) // (2 * LEAF_ROWS) * LEAF_ROWS
        tie_starts, tie_ends = (
            np.searchsorted(keys, keys[mids], side) for side in ("left", "right")
        )
        boundary = np.where(
            tie_starts - offsets >= offsets + sizes - tie_ends, tie_starts, tie_ends
        )
        splits = (
            np.where(
                (boundary > offsets) & (nan_split | (sizes > 8 * LEAF_ROWS)),
                boundary,
                mids,
            )
            - offsets
            + starts
        )
        levels.append(
            (
                np.column_stack([starts, splits]).ravel(),
                np.column_stack([splits, ends]).ravel(),
            )
        )
    return order, levels


class _LeafSearch:
    """Searches one batch of queries, writing the neighbours' distances and row indices in place."""

    def __init__(
        self,
        leaves: LeafIndex,
        queries: QueryBatch,
        radius: np.ndarray,
        distances: np.ndarray,
        indices: np.ndarray,
    ):
        self.leaves = leaves
        self.queries = queries
        self.radius = radius
        self.distances = distances
        self.numbers = indices
        self.k = distances.shape[1]
        self.reach = BoxPruner(leaves.boxes, queries)
        self.complete = np.isfinite(self.reach.points).all(axis=1) & leaves.complete
        self.finds, self.unsorted = [], 0

    def run(self) -> None:
        """Run the search. Unbounded queries first get an estimated radius and tighten it on the nearest leaves."""
        unbounded = np.isinf(self.radius)
        inner_radius = np.zeros(len(self.radius))
        if len(seed_rows := np.flatnonzero(unbounded)):
            self._seed(seed_rows)
            inner_radius[seed_rows] = self.radius[seed_rows] / 3
            for rows, nodes, _ in self.reach.leaves(inner_radius, seed_rows):
                self._scan(rows, nodes)
            self._sort_finds()
        for rows, nodes, totals in self.reach.leaves(
            self.radius, np.arange(len(inner_radius))
        ):
            unvisited = ~unbounded[rows] | (
                totals > self.reach.most_totals(inner_radius, rows, nodes)
            )
            self._scan(rows[unvisited], nodes[unvisited])
        self._sort_finds()

    def _seed(self, rows: np.ndarray) -> None:
        """Initialise each query's radius to the k-th smallest distance within a contiguous span of nearby leaves."""
        first = self.leaves.first_leaf
        end = self.leaves.end_leaf
        first_child = self.leaves.boxes.first_child
        span = min(-(-max(SEED_ROWS, 3 * self.k) // LEAF_ROWS), end[0])
        if span * LEAF_ROWS < self.k:
            return
        nodes, starts, active, sizes = (
            np.zeros_like(rows),
            np.zeros_like(rows),
            np.arange(len(rows)),
            end - first,
        )
        while len(active := active[sizes[nodes[active]] > span]):
            child = first_child[nodes[active]]
            left_bound, right_bound = (
                self.reach.least_totals(rows[active], side)
                for side in (child, child + 1)
            )
            go_right = np.where(
                left_bound == right_bound,
                sizes[child + 1] > sizes[child],
                right_bound < left_bound,
            )
            nodes[active], starts[active] = child + go_right, np.where(
                go_right, end[child + 1] - span, first[child]
            )
        for batch in np.array_split(
            np.arange(len(rows)), 1 + len(rows) * span // LEAF_PAIRS
        ):
            query_rows = rows[batch].repeat(span)
            leaves = (starts[batch, None] + np.arange(span)).ravel()
            slots = leaves + end[0] * np.arange(LEAF_ROWS)[:, None]
            dists = self._distances(
                self._totals(query_rows, leaves), query_rows, slots
            ).T.reshape(-1, span * LEAF_ROWS)
            self.radius[rows[batch]] = np.partition(dists, self.k - 1, axis=1)[
                :, self.k - 1
            ]

    def _totals(self, rows: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return distance totals with one row per position in a leaf and one column per (query, leaf) pair."""
        totals = np.zeros((LEAF_ROWS, len(rows)))
        zeros = np.zeros(len(rows))
        diffs = np.empty_like(totals)
        for axis, candidate_values in enumerate(self.leaves.columns):
            candidate_values.take(leaves, 1, diffs, "wrap")
            diffs -= self.reach.points[axis][rows]
            diffs *= self.reach.scales[axis][rows]
            np.abs(diffs, out=diffs)
            if not self.complete[axis]:
                np.fmax(diffs, zeros, out=diffs)
            if axis in self.queries.nominal:
                np.minimum(diffs, zeros + 1, out=diffs)
            totals += self.queries.raised(diffs)
        return totals

    def _distances(
        self, totals: np.ndarray, rows: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Convert totals to distances that exactly match `QueryBatch.distances`."""
        totals **= 1 / self.queries.power
        if self.queries.gower:
            shared = self.reach.shared_columns(rows, self.leaves.present, slots)
            totals = np.where(
                shared > 0,
                (totals / np.maximum(shared, 1)).round(GOWER_DECIMALS),
                np.inf,
            )
        excluded = (self.queries.barred[rows] & self.leaves.tags[slots]) != 0
        totals[excluded | (self.leaves.numbers[slots] < 0)] = np.inf
        return totals

    def _scan(self, all_rows: np.ndarray, all_nodes: np.ndarray) -> None:
        for start in range(0, len(all_rows), LEAF_PAIRS):
            rows = all_rows[start : start + LEAF_PAIRS]
            nodes = all_nodes[start : start + LEAF_PAIRS]
            leaves = self.leaves.first_leaf[nodes]
            totals = self._totals(rows, leaves)
            in_range = np.flatnonzero(
                totals <= self.reach.most_totals(self.radius, rows, nodes)
            )
            positions = in_range // len(rows)
            pairs = in_range - positions * len(rows)
            self._keep(
                totals.take(in_range),
                rows[pairs],
                leaves[pairs] + self.leaves.end_leaf[0] * positions,
            )

    def _keep(self, totals: np.ndarray, rows: np.ndarray, slots: np.ndarray) -> None:
        distances = self._distances(totals, rows, slots)
        matches = np.flatnonzero(
            (distances <= self.radius[rows]) & (distances < np.inf)
        )
        self.finds.append(
            (
                rows[matches].astype(np.uint16),
                distances[matches],
                self.leaves.numbers[slots[matches]],
            )
        )
        self.unsorted += len(matches)
        if self.unsorted > MAX_UNSORTED_MATCHES:
            self._sort_finds()

    def _sort_finds(self) -> None:
        """Merge the buffered matches into each query's top k and shrink its radius.

        Queries with similar match counts are sorted together in one padded matrix.
        """
        matches, self.finds, self.unsorted, k = self.finds, [], 0, self.k
        if not matches:
            return
        query_rows, match_distances, match_indices = map(np.concatenate, zip(*matches))
        order = np.argsort(query_rows, kind="stable")
        counts = np.bincount(query_rows)
        starts = np.cumsum(counts) - counts
        matched_rows = np.flatnonzero(counts)
        for _, bucket in group_indices_by_code(
            np.frexp(counts[matched_rows] + k - 1)[1]
        ):
            rows = matched_rows[bucket]
            lengths = counts[rows]
            width = k + counts[rows].max()
            offsets = np.arange(len(rows)) * width
            positions = positions_within_runs(lengths)
            src = order[starts[rows].repeat(lengths) + positions]
            dst = (offsets + k).repeat(lengths) + positions
            distances = np.full((len(rows), width), np.inf)
            indices = np.zeros((len(rows), width), dtype=np.int32)
            distances[:, :k], indices[:, :k] = self.distances[rows], self.numbers[rows]
            distances.ravel()[dst], indices.ravel()[dst] = (
                match_distances[src],
                match_indices[src],
            )
            top = np.argsort(distances, axis=1)[:, : k + 1]
            nearest = distances.take(top + offsets[:, None])
            tied = (
                (nearest[:, 1:] == nearest[:, :-1]) & (nearest[:, 1:] < np.inf)
            ).any(axis=1)
            top[tied] = np.lexsort((indices[tied], distances[tied]))[:, : k + 1]
            self.distances[rows], self.numbers[rows] = nearest[:, :k], indices.take(
                top[:, :k] + offsets[:, None]
            )
        np.minimum(self.radius, self.distances[:, -1], out=self.radius)


class _PrefilteredSearch(_LeafSearch):
    """Search with a quantized prefilter, for metrics that sum absolute differences.

    Such a distance decomposes into the distance to a box's nearest point plus the distance from there to the candidate.
    """

    def run(self) -> None:
        """Run the search. Unbounded queries first get an estimated radius and tighten it on their enclosing blocks."""
        unbounded = np.isinf(self.radius)
        if len(seed_rows := np.flatnonzero(unbounded)):
            self._seed(seed_rows)
            self._sieve_blocks(seed_rows, np.full(len(unbounded), -1), 0)
        self._sieve_blocks(
            np.arange(len(unbounded)), np.where(unbounded, 0, -1), np.finfo(float).max
        )

    def _sieve_blocks(
        self, rows: np.ndarray, min_totals: np.ndarray, max_total: float
    ) -> None:
        """Search the blocks within each query's radius whose lower bound is in (`min_totals`, `max_total`]."""
        leaves, stack = self.leaves, [(0, rows)]
        while stack:
            node, rows = stack.pop()
            nodes = np.full(len(rows), node)
            lower = self.reach.least_totals(rows, nodes)
            upper = self.reach.most_totals(self.radius, rows, nodes)
            in_range = lower <= np.minimum(upper, max_total)
            if not self._is_block(node):
                stack += [
                    (leaves.boxes.first_child[node] + side, rows[in_range])
                    for side in (0, 1)
                    if in_range.any()
                ]
            elif len(
                unvisited := np.flatnonzero(in_range & (lower > min_totals[rows]))
            ):
                self._sieve(node, rows[unvisited], upper[unvisited] - lower[unvisited])
        self._sort_finds()

    def _is_block(self, node: int) -> bool:
        """Return whether the node is small enough to prefilter as one block.

        The prefilter is less selective when rows are missing different columns, so those blocks are smaller.
        """
        leaves, boxes = self.leaves, self.leaves.boxes
        mixed = (
            np.bitwise_count(boxes.present[:, node]).sum()
            > np.isfinite(boxes.low[:, node]).sum()
        )
        return leaves.end_leaf[node] - leaves.first_leaf[node] <= (
            PREFILTER_LEAVES // 4 if mixed else PREFILTER_LEAVES
        )

    def _sieve(self, node: int, query_rows: np.ndarray, limits: np.ndarray) -> None:
        leaves, scales = self.leaves, self.reach.scales
        first = leaves.first_leaf[node]
        end = leaves.end_leaf[node]
        slots = (
            np.arange(first, end) + leaves.end_leaf[0] * np.arange(LEAF_ROWS)[:, None]
        ).ravel()
        block = leaves.columns[:, :, first:end].reshape(len(scales), -1)
        points = self.reach.points.take(query_rows, 1, mode="wrap")
        scales = scales[:, :1] if self.reach.same_scales else scales.take(query_rows, 1)
        for query_indices, candidate_indices in find_candidate_pairs(
            block, points, np.abs(scales).min(axis=1), limits
        ):
            totals, zeros = np.zeros((2, len(query_indices)))
            for candidate_values, query_values, scale in zip(block, points, scales):
                diffs = (
                    candidate_values[candidate_indices] - query_values[query_indices]
                )
                diffs *= scale if self.reach.same_scales else scale[query_indices]
                totals += np.fmax(np.abs(diffs, out=diffs), zeros, out=diffs)
            self._keep(totals, query_rows[query_indices], slots[candidate_indices])
