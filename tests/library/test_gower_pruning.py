"""Tests for bounding-box pruning under Gower distance when queries have missing values."""

import numpy as np

from foldwise.neighbors.distance import DistanceMetric, group_queries_by_formula
from foldwise.neighbors.leaves import LeafIndex, BoxPruner


def test_pruning_uses_only_columns_present_in_both_box_and_query():
    index = LeafIndex(
        np.array([[1.0, np.nan, 5.0]]), np.zeros(1, dtype=int), np.ones(3)
    )
    metrics = [DistanceMetric(np.ones(3), power=1, gower=True)]
    ((row_indices, queries),) = group_queries_by_formula(
        np.array([[0.0, 5.0, np.nan]] * 2), np.zeros(2, dtype=int), metrics
    )
    candidate_leaves = BoxPruner(index.boxes, queries).leaves(
        np.array([0.9, 1.0]), row_indices
    )
    assert [query_indices.tolist() for query_indices, _, _ in candidate_leaves] == [[1]]
