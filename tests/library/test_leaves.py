"""Tests for exact nearest-neighbor search within a task and the cost of shuffling candidates to it."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.neighbors import search
from foldwise.neighbors.distance import DistanceMetric, group_queries_by_formula
from foldwise.neighbors.leaves import LeafIndex
from tests.support.events import executed_plans, find_plan_nodes


@settings(deadline=None, derandomize=True, database=None, max_examples=200)
@given(
    st.integers(0, 2**32 - 1),
    st.integers(1, 6000),
    st.integers(1, 11),
    st.sampled_from([1, 2, 3, "gower"]),
)
def test_leaf_index_matches_brute_force_search(seed, n, n_features, metric_type):
    rng = np.random.default_rng(seed)
    is_gower = metric_type == "gower"
    points = rng.normal(0, 3, (n + 60, n_features)).round(rng.integers(0, 3))
    if is_gower:
        points[rng.random(points.shape) < 0.15] = np.nan
    tags = 1 << rng.integers(0, 3, n)
    k = int(rng.integers(1, 80))
    scales = rng.choice([0, 0.3, 2], (4, n_features))
    nominal = (0,) if is_gower else ()
    metrics = [
        DistanceMetric(
            scale, 1 if is_gower else metric_type, is_gower, excluded_tags, nominal
        )
        for scale, excluded_tags in zip(scales, (0, 1, 6, 7))
    ]
    ((_, queries),) = group_queries_by_formula(points[n:], np.arange(60) % 4, metrics)
    distance_matrix = queries.distances(points[:n], tags)
    radius = np.where(
        np.arange(60) < 40, np.inf, np.sort(distance_matrix)[:, min(n - 1, k // 2)]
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


def test_search_shuffles_packed_cells_instead_of_individual_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "CELL_ROWS", 1000)
    df = spark.range(4000).selectExpr("id", "sin(id) AS x", "cos(id * id) AS y")
    index = search.NeighborIndex(df, "id", ["x", "y"], [1, 1], k=3)
    query_df = spark.range(40).selectExpr("cos(id) AS x", "sin(3 * id) AS y")
    with executed_plans(spark) as plans:
        assert (
            len(
                index.search(query_df, [DistanceMetric([1, 1])])
                .filter("size(neighbors) = 3")
                .collect()
            )
            == 40
        )
    assert max(node["rows"] for node in find_plan_nodes(plans)) < 400
