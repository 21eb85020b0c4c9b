"""Partition candidate rows into spatial cells and route query rows to the cells they need to search."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from foldwise.functions.arrays import lists_to_matrix, split_into_lists, to_vector
from foldwise.functions.columns import nested_literal
from foldwise.neighbors.boxes import (
    BoundingBox,
    BoxTree,
    SplitNode,
    build_median_splits,
)
from foldwise.neighbors.distance import (
    DistanceMetric,
    QueryBatch,
    group_queries_by_formula,
)
from foldwise.neighbors.leaves import (
    BoxHierarchy,
    LeafIndex,
    BoxPruner,
    positions_within_runs,
)
from foldwise.runtime import materialize, choose_num_partitions

# Approximate limit on the subcells created per oversized cell in one pass, and the rows sampled per subcell.
FAN_OUT = 1024
SAMPLE_ROWS_PER_CELL = 64
# Routing batches are sized to produce at most about this many (row, cell) pairs.
ROUTING_BATCH_PAIRS = 1_000_000


@dataclass(frozen=True)
class Cell:
    """One cell's candidates, sorted by key and indexed for search."""

    leaves: LeafIndex
    keys: pa.Array
    values: pa.Array


def group_by_cell(df: DataFrame, tree: BoxTree) -> GroupedData:
    n_cells = int(np.count_nonzero(tree.first_child == 0))
    return df.repartitionById(
        min(n_cells, choose_num_partitions(df.sparkSession, n_cells)), "cell"
    ).groupBy("cell")


def pack_cells(
    candidates_df: DataFrame, tree: BoxTree, scales: np.ndarray
) -> DataFrame:
    """Serialise each `cell` into one row, so its candidates are sorted and indexed once and reused across searches."""

    def pack_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        leaf_index = LeafIndex(
            lists_to_matrix(table["point"], len(scales)).T,
            to_vector(table["tags"]),
            scales,
        )
        content = cloudpickle.dumps(
            (leaf_index, table["key"].combine_chunks(), table["value"].combine_chunks())
        )
        return pa.table({"cell": table["cell"][:1], "content": [content]})

    return materialize(
        group_by_cell(candidates_df, tree).applyInArrow(
            pack_cell, "cell int, content binary"
        )
    )


def unpack_cells(packed_cells: pa.Table) -> Iterator[tuple[int, Cell]]:
    for cell_id, content in zip(packed_cells["cell"], packed_cells["content"]):
        yield cell_id.as_py(), Cell(*cloudpickle.loads(content.as_buffer()))


def iter_query_batches(
    points: pa.Array, metric_lists: pa.Array, metrics: Sequence[DistanceMetric]
) -> Iterator[tuple[np.ndarray, np.ndarray, QueryBatch]]:
    """Explode rows by metric and yield (flattened list indices, row indices, queries) per distance formula."""
    rows = np.repeat(np.arange(len(points)), to_vector(metric_lists.value_lengths()))
    matrix = lists_to_matrix(points, len(metrics[0].scales)).T[rows]
    for flat_indices, queries in group_queries_by_formula(
        matrix, to_vector(metric_lists.flatten()), metrics
    ):
        yield flat_indices, rows[flat_indices], queries


def find_home_cell(
    tree: BoxTree, metrics: Sequence[DistanceMetric], point_col: str, metrics_col: str
) -> Column:
    """Return the cell to search first for each query row."""

    @F.arrow_udf("int")
    def home_cell_udf(points: pa.Array, metric_lists: pa.Array) -> pa.Array:
        cells = np.zeros(len(points), dtype=np.int32)
        for _, rows, queries in iter_query_batches(points, metric_lists, metrics):
            cells[rows] = tree.home_of(queries)
        return pa.array(cells)

    return (
        home_cell_udf(point_col, F.slice(metrics_col, 1, 1))
        if tree.has_cuts
        else F.lit(0)
    )


class CellRouter:
    """Finds the cells whose bounding box is within a query row's search radius under any of its metrics."""

    def __init__(self, tree: BoxTree, metrics: Sequence[DistanceMetric], slack: float):
        presence_mask = np.packbits(np.ones(tree.low.T.shape, dtype=bool), axis=0)
        self.boxes = BoxHierarchy(
            tree.first_child, tree.low.T, tree.high.T, tree.common_tags, presence_mask
        )
        self.metrics, self.slack = metrics, slack
        self.step = max(
            64, ROUTING_BATCH_PAIRS // np.count_nonzero(tree.first_child == 0)
        )

    def next_cells(
        self,
        points: pa.Array,
        metric_lists: pa.Array,
        radii: pa.Array,
        visited: pa.Array,
        max_cells: int,
    ) -> pa.Array:
        """Return up to `max_cells` unvisited cells for each row, nearest first."""
        columns = (points, metric_lists, radii, visited)
        offsets = range(0, max(len(points), 1), self.step)
        batches = (
            [array.slice(offset, self.step) for array in columns] for offset in offsets
        )
        return pa.concat_arrays([self._route(*batch, max_cells) for batch in batches])

    def _route(
        self,
        points: pa.Array,
        metric_lists: pa.Array,
        radii: pa.Array,
        visited: pa.Array,
        max_cells: int,
    ) -> pa.Array:
        pruning_radii = to_vector(radii.flatten()) / (1 + self.slack)
        n_nodes = len(self.boxes.first_child)
        pair_ids = [np.zeros(0, dtype=int)]
        lower_bounds = [np.zeros(0)]
        for flat_indices, rows, queries in iter_query_batches(
            points, metric_lists, self.metrics
        ):
            for query_indices, cells, bounds in BoxPruner(self.boxes, queries).leaves(
                pruning_radii[flat_indices], np.arange(len(rows))
            ):
                pair_ids.append(rows[query_indices] * n_nodes + cells)
                lower_bounds.append(bounds)
        pair_ids = np.concatenate(pair_ids)
        lower_bounds = np.concatenate(lower_bounds)
        pair_ids, first_indices = np.unique(pair_ids, return_index=True)
        visited_ids = np.arange(len(points)).repeat(
            to_vector(visited.value_lengths())
        ) * n_nodes + to_vector(visited.flatten())
        is_unvisited = ~np.isin(pair_ids, visited_ids, assume_unique=True)
        rows, cells = np.divmod(pair_ids[is_unvisited], n_nodes)
        counts = np.bincount(rows, minlength=len(points))
        selected = np.lexsort((lower_bounds[first_indices[is_unvisited]], rows))[
            positions_within_runs(counts) < max_cells
        ]
        return split_into_lists(
            pa.array(cells[selected].astype(np.int32)), np.minimum(counts, max_cells)
        )


def partition_into_cells(
    candidates_df: DataFrame, scales: np.ndarray, max_cell_rows: int
) -> tuple[DataFrame, BoxTree]:
    """Assign each candidate (`key`, `point`, `tags`) to a `cell`, which is a leaf of the returned tree.

    Starting from a single cell, cells larger than `max_cell_rows` are split on the executors until the only
    oversized ones left are mostly duplicates of one point. The driver collects one bounding box per cell.
    Boxes are computed from all rows, so the samples used to choose splits cannot affect an exact search.
    Sampling is deterministic given the keys.
    """
    nodes = [SplitNode(0, 0, 0.0, np.zeros(len(scales)))]
    processed_cells = set()
    assigned_df = candidates_df.withColumn("cell", F.lit(0))
    while True:
        assigned_df = materialize(assigned_df)
        boxes = _compute_bounding_boxes(assigned_df, len(scales))
        oversized = {
            box.leaf: box.size
            for box in boxes
            if box.size > max_cell_rows and box.leaf not in processed_cells
        }
        if not oversized:
            return assigned_df, BoxTree(nodes).enclose(boxes)
        for cell, subtree in _split_oversized_cells(
            assigned_df, oversized, scales, max_cell_rows
        ):
            offset = len(nodes) - 1
            nodes[cell], *new_nodes = (
                SplitNode(node[0] and node[0] + offset, *node[1:]) for node in subtree
            )
            nodes += new_nodes
            processed_cells.add(cell)
        assigned_df = assigned_df.withColumn(
            "cell", _assign_cell(BoxTree(nodes), len(scales))
        )


def _compute_bounding_boxes(assigned_df: DataFrame, width: int) -> list[BoundingBox]:
    def build_bounds_expr(agg_func: str) -> Column:
        exprs = (
            f"if(count(point[{i}]) = count(*), {agg_func}(point[{i}]), double('NaN'))"
            for i in range(width)
        )
        return F.expr(f"array({', '.join(exprs)})")

    boxes_df = assigned_df.groupBy("cell").agg(
        F.count("*"),
        build_bounds_expr("min"),
        build_bounds_expr("max"),
        F.bit_and("tags"),
    )
    return [BoundingBox(*box) for box in boxes_df.collect()]


def _split_oversized_cells(
    assigned_df: DataFrame,
    cell_sizes: dict[int, int],
    scales: np.ndarray,
    max_cell_rows: int,
) -> list[tuple[int, list]]:
    def split_cell(sample: pa.Table) -> pa.Table:
        points = lists_to_matrix(sample["point"], len(scales))
        nodes = build_median_splits(
            points.T[np.lexsort(points)],
            scales,
            min(SAMPLE_ROWS_PER_CELL * 5 // 4, max_cell_rows),
        )
        rows = [[*node[:3], *node.center] for node in nodes]
        return pa.table(
            {
                "cell": sample["cell"][:1],
                "cuts": pa.array([rows], pa.list_(pa.list_(pa.float64()))),
            }
        )

    sample_fractions = [0.0] * (max(cell_sizes) + 1)
    for cell, size in cell_sizes.items():
        sample_fractions[cell] = (
            min(math.ceil(2 * size / max_cell_rows), FAN_OUT)
            * SAMPLE_ROWS_PER_CELL
            / size
        )
    uniform_hash = F.pmod(F.xxhash64("key", "cell"), 2**53) / 2**53
    sample_df = assigned_df.filter(
        uniform_hash < F.get(nested_literal(sample_fractions, "array<double>"), "cell")
    )
    subtrees = (
        sample_df.groupBy("cell")
        .applyInArrow(split_cell, "cell int, cuts array<array<double>>")
        .collect()
    )
    return [
        (cell, [(int(n[0]), int(n[1]), n[2], np.array(n[3:])) for n in nodes])
        for cell, nodes in sorted(subtrees)
    ]


def _assign_cell(tree: BoxTree, width: int) -> Column:
    @F.arrow_udf("int")
    def assign_cell_udf(points: pa.Array) -> pa.Array:
        return pa.array(tree.leaf_of(lists_to_matrix(points, width).T))

    return assign_cell_udf("point")
