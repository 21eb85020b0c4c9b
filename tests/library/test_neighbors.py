"""The neighbour join, with cells so small that a few hundred rows behave like a large table."""

import inspect

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from foldwise.neighbors import cells, search
from foldwise.neighbors.boxes import CandidateBlock
from foldwise.neighbors.distance import DistanceMetric, group_queries_by_formula


def shrink_cells(monkeypatch):
    for name, value in dict(
        CELL_ROWS=40, TILE_NEIGHBORS=4000, SMALLEST_TILE=10
    ).items():
        monkeypatch.setattr(search, name, value)
    monkeypatch.setattr(cells, "FAN_OUT", 3)


@settings(deadline=None, derandomize=True, database=None, max_examples=60)
@given(
    st.integers(0, 2**32 - 1),
    st.integers(1, 1200),
    st.integers(1, 5),
    st.sampled_from([1, 2, 3, "gower"]),
)
def test_pruning_inside_a_task_never_changes_the_answer(seed, n, width, kind):
    random = np.random.default_rng(seed)
    points = random.normal(0, 3, (n + 40, width)).round(random.integers(0, 3))
    if kind == "gower":
        points[random.random(points.shape) < 0.15] = np.nan
    tags = 1 << random.integers(0, 3, n)
    scales = random.choice([0, 0.5, 2], width)
    k = int(random.integers(1, 30))
    metrics = [
        DistanceMetric(scales, 1 if kind == "gower" else kind, kind == "gower", barred)
        for barred in (0, 1, 6, 7)
    ]
    ((_, queries),) = group_queries_by_formula(points[n:], np.arange(40) % 4, metrics)
    found, numbers = CandidateBlock(points[:n], tags, scales, k).nearest(
        queries, np.full(40, np.inf), 0
    )
    for row, everything in enumerate(queries.distances(points[:n], tags)):
        expected = [
            number
            for number in np.argsort(everything, kind="stable")[:k]
            if everything[number] < np.inf
        ]
        assert numbers[row][found[row] < np.inf].tolist() == expected


def test_search_across_cells_is_exact_with_ties_copies_outliers_and_text_keys(
    spark, monkeypatch
):
    shrink_cells(monkeypatch)
    random = np.random.default_rng(5)
    points = random.integers(0, 25, (900, 2)).astype(float)
    points[::3], points[1] = [12, 12], [1e6, -1e6]
    rows = pd.DataFrame(
        dict(name=[f"row {n:03d}" for n in range(900)], x=points[:, 0], y=points[:, 1])
    )
    table = spark.createDataFrame(rows.sample(frac=1, random_state=0))
    index = search.NeighborIndex(table, "name", ["x", "y"], [1, 1], k=35)
    sizes = index.cells.size[index.cells.first_child == 0]
    assert len(sizes) > 5 * cells.FAN_OUT and sizes.max() <= search.CELL_ROWS
    assert index.candidates.count() < 650

    found = dict(
        index.search(table, [DistanceMetric([1, 2], power=1)])
        .select("name", "neighbors.key")
        .collect()
    )
    nearest = np.argsort(
        np.abs(points[:, None] - points) @ [1, 2], axis=1, kind="stable"
    )[:, :35]
    assert found == dict(zip(rows.name, rows.name.to_numpy()[nearest].tolist()))
