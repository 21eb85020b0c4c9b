"""Tests for high-dimensional nearest-neighbor search with Manhattan and Gower distances."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.neighbors.distance import DistanceMetric, group_queries_by_formula
from foldwise.neighbors.leaves import LeafIndex, BoxPruner


@settings(deadline=None, derandomize=True, database=None, max_examples=100)
@given(
    st.integers(0, 2**32 - 1),
    st.sampled_from([6, 10, 17, 63]),
    st.booleans(),
    st.sampled_from([0, 0.01, 0.3]),
)
def test_pruned_search_is_exact_with_ties_nans_outliers_and_mixed_scales(
    seed, n_features, gower, missing_rate
):
    rng = np.random.default_rng(seed)
    n = rng.choice([1, 9, 300, 3000])
    k = int(rng.integers(1, 12))
    points = (rng.standard_t(2, (n + 60, 3)) @ rng.normal(size=(3, n_features))).round(
        rng.integers(-1, 3)
    )
    points[::7], points[:, 0] = points[0], points[:, 0] + rng.choice([0, 1e15])
    points[rng.integers(0, n + 60, 3), 1] = rng.choice([0, 1e-300, 1e13, -1e200])
    points[rng.random(points.shape) < missing_rate] = np.nan
    tags = 1 << rng.integers(0, 3, n)
    scales = rng.choice([0, 0.3, 2], (4, n_features), p=[0.1, 0.5, 0.4])
    scales[: rng.choice([1, 4])] = scales[0]
    metrics = [
        DistanceMetric(scale, 1, gower, exclusion_mask)
        for scale, exclusion_mask in zip(scales, (0, 1, 6, 7))
    ]
    ((_, queries),) = group_queries_by_formula(points[n:], np.arange(60) % 4, metrics)
    distance_matrix = queries.distances(points[:n], tags)
    radius = np.where(
        np.arange(60) < 30, np.inf, np.sort(distance_matrix)[:, min(n - 1, k // 2)]
    )
    neighbor_distances, neighbor_indices = LeafIndex(
        points[:n], tags, scales[0]
    ).nearest(queries, radius, k)
    for row, distances in enumerate(distance_matrix):
        nearest = np.argsort(distances, kind="stable")[:k]
        expected = nearest[
            (distances[nearest] <= radius[row]) & (distances[nearest] < np.inf)
        ]
        assert (
            neighbor_indices[row][neighbor_distances[row] < np.inf].tolist()
            == expected.tolist()
        )
        assert (
            neighbor_distances[row][: len(expected)].tolist()
            == distances[expected].tolist()
        )


def test_ten_dimensional_search_visits_few_bounding_boxes(monkeypatch):
    points = np.random.default_rng(1).normal(size=(20_200, 10))
    visit_counts = []
    least_totals = BoxPruner.least_totals
    points[:200, 0] = np.nan

    def least_totals_spy(pruner, rows, nodes):
        visit_counts.append(len(rows))
        return least_totals(pruner, rows, nodes)

    monkeypatch.setattr(BoxPruner, "least_totals", least_totals_spy)
    ((_, queries),) = group_queries_by_formula(
        points[:200], np.zeros(200, dtype=int), [DistanceMetric(np.ones(10), 1, True)]
    )
    distances, _ = LeafIndex(
        points[200:], np.zeros(20_000, dtype=int), np.ones(10)
    ).nearest(queries, np.full(200, np.inf), 3)
    assert np.isfinite(distances).all() and sum(visit_counts) < 200 * 150
