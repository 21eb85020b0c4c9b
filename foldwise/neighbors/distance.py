"""Compute distances from batches of query rows to candidate rows and their bounding boxes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Gower distances are rounded to this many decimals so that near-equal values tie.
GOWER_DECIMALS = 12
# Lower bounds are reduced by this tolerance so that floating-point error never prunes a true neighbour.
DISTANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class DistanceMetric:
    """A query row's distance function and candidate exclusion mask.

    Differences are multiplied by `scales` and combined using the Minkowski `power`; columns missing from either
    row are skipped. With `gower`, the result is divided by the number of columns present in both rows
    (Gower, 1971). A candidate is excluded if its tags overlap the `barred` bitmask. The columns at the
    `nominal` indices hold category codes, whose differences are capped at 1.
    """

    scales: Sequence[float]
    power: float = 2
    gower: bool = False
    barred: int = 0
    nominal: tuple[int, ...] = ()


@dataclass(frozen=True)
class QueryBatch:
    """Query rows that share a distance formula. Each has its own point, scales and exclusion mask."""

    points: np.ndarray
    scales: np.ndarray
    barred: np.ndarray
    power: float
    gower: bool
    nominal: tuple[int, ...]

    def __len__(self) -> int:
        return len(self.points)

    def take(self, rows: np.ndarray | slice) -> QueryBatch:
        return QueryBatch(
            self.points[rows],
            self.scales[rows],
            self.barred[rows],
            self.power,
            self.gower,
            self.nominal,
        )

    def distances(self, points: np.ndarray, tags: np.ndarray) -> np.ndarray:
        """Return query-by-candidate distances: infinite if a candidate is excluded or, for Gower, shares no column."""
        total = np.zeros((len(self), len(points)))
        for axis, (query_coords, scale, candidate_coords) in enumerate(
            zip(self.points.T, self.scales.T, points.T.copy())
        ):
            diffs = query_coords[:, None] - candidate_coords
            diffs *= scale[:, None]
            np.fmax(np.abs(diffs, out=diffs), 0, out=diffs)
            total += self.raised(
                np.minimum(diffs, 1) if axis in self.nominal else diffs
            )
        total **= 1 / self.power
        if self.gower:
            n_shared = np.isfinite(self.points).astype(float) @ np.isfinite(points).T
            total = np.where(
                n_shared > 0,
                (total / np.maximum(n_shared, 1)).round(GOWER_DECIMALS),
                np.inf,
            )
        total[(self.barred[:, None] & tags) != 0] = np.inf
        return total

    def lower_bounds(
        self, low: np.ndarray, high: np.ndarray, common_tags: np.ndarray
    ) -> np.ndarray:
        """Return lower bounds on the distance to a box's candidates. Columns with missing values have NaN limits."""
        diffs = np.fmax(np.fmax(low - self.points, self.points - high), 0) * self.scales
        for axis in self.nominal:
            diffs[:, axis] = np.minimum(diffs[:, axis], 1)
        bounds = self.raised(diffs).sum(axis=1) ** (1 / self.power) * (
            1 - DISTANCE_TOLERANCE
        )
        if self.gower:
            n_present = np.isfinite(self.points).sum(axis=1)
            bounds = np.where(
                n_present > 0,
                bounds / np.maximum(n_present, 1) - DISTANCE_TOLERANCE,
                np.inf,
            )
        return np.where((self.barred & common_tags) != 0, np.inf, bounds)

    def raised(self, diffs: np.ndarray) -> np.ndarray:
        if self.power != 1:
            diffs **= self.power
        return diffs


def group_queries_by_formula(
    points: np.ndarray, metric_ids: np.ndarray, metrics: Sequence[DistanceMetric]
) -> Iterator[tuple[np.ndarray, QueryBatch]]:
    """Group query rows by distance formula, yielding each group's row indices and query batch."""
    scales = np.array([metric.scales for metric in metrics], dtype=float)
    exclusion_masks = np.array([metric.barred for metric in metrics], dtype=np.int64)
    formulas = [(metric.power, metric.gower, metric.nominal) for metric in metrics]
    for formula in sorted(set(formulas)):
        rows = np.flatnonzero(
            np.array([other == formula for other in formulas])[metric_ids]
        )
        batch_metric_ids = metric_ids[rows]
        yield rows, QueryBatch(
            points[rows],
            scales[batch_metric_ids],
            exclusion_masks[batch_metric_ids],
            *formula,
        )
