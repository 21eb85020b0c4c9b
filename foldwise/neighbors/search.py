"""Exact k-nearest-neighbour join.

1. Among candidates at the same point, keep the `k` with the lowest keys, since no others can be selected.
2. Partition the candidates into spatial cells that each fit in a task.
3. Search each query's home cell. The k-th distance found there bounds the remaining search radius.
4. Search the other cells within that radius in rounds, nearest first, shrinking the radius each round.

Cells that receive many queries are replicated across tasks, so skewed queries do not create hot spots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from foldwise.functions.arrays import split_into_lists, to_vector
from foldwise.functions.columns import column, nested_literal, finite, quoted
from foldwise.neighbors.boxes import CandidateBlock
from foldwise.neighbors.cells import (
    CellRouter,
    partition_into_cells,
    find_home_cell,
    pack_cells,
    iter_query_batches,
    unpack_cells,
)
from foldwise.neighbors.distance import DistanceMetric
from foldwise.runtime import (
    materialize,
    choose_num_partitions,
    get_parallelism,
    union_all,
)

# Cells with more candidates than this are split.
CELL_ROWS = 50_000
# Number of other cells a query visits in the first round, and the growth factor for each later round.
VISITS = 4
# A tile is a batch of queries searched against one cell in one call. These bound its query and neighbour counts.
SMALLEST_TILE = 500
MAX_TILE_ROWS = 40_000
TILE_NEIGHBORS = 500_000
# Tags are bits of a 64-bit integer.
TAG_BITS = 63


def assemble_point(columns: Sequence[str]) -> Column:
    return F.array(*map(finite, columns))


class NeighborIndex:
    """A spatial index of candidate rows for k-nearest-neighbour search. Ties are broken by the lower `key`.

    `value` is the payload returned with each neighbour, such as its outcome. `tags` is a bitmask that a
    `DistanceMetric` can use to exclude candidates. `scales` should be close to those of the metrics; they affect
    performance only, as does the number of `concurrent_searches` that will share the cluster.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        columns: Sequence[str],
        scales: Sequence[float],
        k: int,
        value: Column | int = 0,
        tags: Column | int = 0,
        concurrent_searches: int = 1,
    ):
        self.slots = math.ceil(get_parallelism(df.sparkSession) / concurrent_searches)
        self.columns = list(columns)
        self.scales = np.asarray(scales, dtype=float)
        self.k = k
        axes = [f"x{position}" for position in range(len(columns))]
        selected_df = df.select(
            column(key), F.lit(value), F.lit(tags).cast("bigint"), *map(finite, columns)
        )
        # Put the hash first: it distinguishes points in a single comparison, which makes the sort much faster.
        window = Window.partitionBy(F.xxhash64(*axes), *axes, "tags").orderBy("key")
        ranked_df = selected_df.toDF("key", "value", "tags", *axes).withColumn(
            "copy_no", F.row_number().over(window)
        )
        point = F.array(*axes).alias("point")
        candidates_df = ranked_df.filter(f"copy_no <= {k}").select(
            "key", point, "value", "tags"
        )
        self.cell_rows = CELL_ROWS
        self.candidates, self.cells = partition_into_cells(
            candidates_df, self.scales, self.cell_rows
        )
        self.packed = pack_cells(self.candidates, self.cells, self.scales)

    def search(
        self,
        queries: DataFrame,
        metrics: Sequence[DistanceMetric],
        metric_index: Column | int = 0,
        slack: float = 0.0,
    ) -> DataFrame:
        """Add a `neighbors` column with up to `k` structs of `distance`, `key` and `value`, nearest first.

        `metric_index` selects each row's metric. A positive `slack` makes the search approximate: it prunes
        boxes that cannot reduce the k-th distance by a factor of `1 + slack` (Arya et al., 1998).
        """
        result_df = self.search_many(
            queries, metrics, F.array(F.lit(metric_index)), slack
        )
        return result_df.withColumn("neighbors", F.col("neighbor_lists")[0]).drop(
            "neighbor_lists"
        )

    def search_many(
        self,
        queries: DataFrame,
        metrics: Sequence[DistanceMetric],
        metric_indices: Column,
        slack: float = 0.0,
    ) -> DataFrame:
        """Add `neighbor_lists`, with one neighbour list for each of a row's `metric_indices`, in a single search."""
        keep_cols = list(map(quoted, queries.columns))
        routed_df = self.at_home(queries, metrics, metric_indices, keep_cols)
        router = CellRouter(self.cells, metrics, slack)
        max_visits = VISITS
        if self.cells.has_cuts:
            # Every round shuffles the cells, so use fewer, larger rounds when there are few queries.
            max_visits = max(
                VISITS, int(self.cells.size[0]) // max(routed_df.count(), 1)
            )
        result_df, finished_dfs = self._visit_home(routed_df, router, max_visits), []
        while self.cells.has_cuts:
            result_df = materialize(result_df)
            pending_df = result_df.filter("size(_next) > 0")
            if pending_df.isEmpty():
                break
            finished_dfs.append(result_df.filter("size(_next) = 0"))
            result_df, max_visits = (
                self._visit_next_cells(pending_df, router, max_visits),
                max_visits * VISITS,
            )
        return union_all(
            df.select(*keep_cols, "neighbor_lists") for df in [*finished_dfs, result_df]
        )

    def at_home(
        self,
        df: DataFrame,
        metrics: Sequence[DistanceMetric],
        metric_indices: Column,
        keep_cols: Sequence[Column | str],
    ) -> DataFrame:
        """Select `keep_cols` and add each query's `_point`, `_metrics`, home `_cell` and unique `_query` ID."""
        query_df = df.select(
            *keep_cols,
            assemble_point(self.columns).alias("_point"),
            metric_indices.alias("_metrics"),
        )
        home_cell = find_home_cell(self.cells, metrics, "_point", "_metrics")
        # Checkpoint to keep the query IDs stable; they would otherwise change when a task is retried.
        return materialize(
            query_df.withColumns(
                {"_cell": home_cell, "_query": F.monotonically_increasing_id()}
            )
        )

    def _lists_field(self) -> StructField:
        payload_fields = [
            StructField(name, self.candidates.schema[name].dataType)
            for name in ("key", "value")
        ]
        neighbors_type = ArrayType(
            StructType([StructField("distance", DoubleType()), *payload_fields])
        )
        return StructField("neighbor_lists", ArrayType(neighbors_type))

    def _visit_home(
        self, df: DataFrame, router: CellRouter, max_visits: int
    ) -> DataFrame:
        """Search each query's home cell, adding `neighbor_lists`, `_radii`, and the `_visited` and `_next` cells.

        One UDF both searches and routes, because a second UDF in the same stage would double the Python workers.
        """
        scales, k = self.scales, self.k

        def search_cell(tile: pa.Table, packed: pa.Table) -> pa.Table:
            points, metric_lists, cell_ids = (
                tile[name].combine_chunks() for name in ("_point", "_metrics", "_cell")
            )
            initial_radii = np.full(len(metric_lists.flatten()), np.inf)
            lists, distances = _search_tile(
                tile, packed, initial_radii, router, scales, k, lists_type
            )
            radii = split_into_lists(
                pa.array(distances[:, -1]), to_vector(metric_lists.value_lengths())
            )
            visited = split_into_lists(cell_ids, np.ones(len(tile), dtype=int))
            next_cells = router.next_cells(
                points, metric_lists, radii, visited, max_visits
            )
            return pa.table(
                [*tile.select(names).columns, lists, radii, visited, next_cells],
                schema.names,
            )

        names = df.columns
        lists_type = to_arrow_type(self._lists_field().dataType)
        ids_type = ArrayType(IntegerType())
        schema = StructType([*df.schema, self._lists_field()])
        schema.add("_radii", ArrayType(DoubleType())).add("_visited", ids_type).add(
            "_next", ids_type
        )
        return self.meet_cells(df, self.packed, search_cell, schema, k)

    def _visit_next_cells(
        self, df: DataFrame, router: CellRouter, max_visits: int
    ) -> DataFrame:
        """Search each query's `_next` cells (at most `max_visits`), merge the results, and route the next round."""
        scales = self.scales
        k = self.k
        lists_type = to_arrow_type(self._lists_field().dataType)

        def search_cell(tile: pa.Table, packed: pa.Table) -> pa.Table:
            radii = tile["_radii"].combine_chunks()
            lists, distances = _search_tile(
                tile, packed, to_vector(radii.flatten()), router, scales, k, lists_type
            )
            query_rows = np.arange(len(tile)).repeat(to_vector(radii.value_lengths()))
            matched_rows = np.unique(query_rows[distances[:, 0] < np.inf])
            return (
                tile.select(["_query"])
                .append_column("neighbor_lists", lists)
                .take(matched_rows)
            )

        @F.arrow_udf("array<int>")
        def next_cells(
            points: pa.Array, metric_lists: pa.Array, radii: pa.Array, visited: pa.Array
        ) -> pa.Array:
            return router.next_cells(
                points, metric_lists, radii, visited, max_visits * VISITS
            )

        routed = df.select(
            "_query", "_point", "_metrics", "_radii", F.explode("_next").alias("_cell")
        )
        matches = self.meet_cells(
            routed,
            self.packed,
            search_cell,
            StructType([routed.schema["_query"], self._lists_field()]),
            k,
        )
        new_neighbors = matches.groupBy("_query").agg(
            F.collect_list("neighbor_lists").alias("_further")
        )
        concat_sql = "concat(near, flatten(transform(_further, lists -> lists[i])))"
        top_k_sql = f"transform(neighbor_lists, (near, i) -> nvl(slice(sort_array({concat_sql}), 1, {k}), near))"
        updates = {
            "neighbor_lists": F.expr(top_k_sql),
            "_visited": F.concat("_visited", "_next"),
        }
        radii = F.expr(
            f"transform(neighbor_lists, near -> nvl(get(near, {k - 1}).distance, double('inf')))"
        )
        df = (
            df.join(new_neighbors, "_query", "left")
            .withColumns(updates)
            .drop("_further")
            .withColumn("_radii", radii)
        )
        # A query with fewer than `max_visits` cells has searched every cell within its radius, so stop routing it.
        routing_args = (
            F.expr(f"if(size(_next) < {max_visits}, array(), {name})")
            for name in ("_metrics", "_radii")
        )
        return df.withColumn("_next", next_cells("_point", *routing_args, "_visited"))

    def meet_cells(
        self,
        query_df: DataFrame,
        cells_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        neighbors_per_query: int = 1,
    ) -> DataFrame:
        """Split the queries for each `_cell` into tiles, cogroup each tile with its packed cell, and apply `func`."""
        spark = query_df.sparkSession
        query_counts = np.zeros(len(self.cells.size))
        for cell, count in (
            query_df.groupBy("_cell").agg(F.sum(F.size("_metrics"))).collect()
        ):
            query_counts[cell] = count
        tile_counts = _tiles_per_cell(
            query_counts,
            min(MAX_TILE_ROWS, TILE_NEIGHBORS / neighbors_per_query),
            self.slots,
        )
        num_partitions = min(
            choose_num_partitions(spark, int(tile_counts.sum())),
            max(self.slots, int(tile_counts.sum())),
        )
        tile_offsets = nested_literal(
            np.cumsum([0, *tile_counts]).tolist(), "array<int>"
        )

        def group_by_tile(df: DataFrame, cell_col: str, tile_sql: str) -> GroupedData:
            bounds = {
                "_first": tile_offsets[F.col(cell_col)],
                "_end": tile_offsets[F.col(cell_col) + 1],
            }
            tiled = (
                df.withColumns(bounds)
                .filter("_end > _first")
                .withColumn("_tile", F.expr(tile_sql))
                .drop(*bounds)
            )
            return tiled.repartitionById(num_partitions, "_tile").groupBy("_tile")

        left = group_by_tile(
            query_df, "_cell", "_first + pmod(hash(_query), _end - _first)"
        )
        return left.cogroup(
            group_by_tile(cells_df, "cell", "explode(sequence(_first, _end - 1))")
        ).applyInArrow(func, schema)


def _tiles_per_cell(
    query_counts: np.ndarray, max_tile_size: float, slots: int
) -> np.ndarray:
    """Allocate enough tiles that none exceeds `max_tile_size` queries, then add more to fill the last wave of tasks."""
    tile_counts = np.ceil(query_counts / max_tile_size).astype(int)
    for _ in range(-tile_counts.sum() % slots):
        tile_sizes = query_counts / np.maximum(tile_counts, 1)
        if tile_sizes.max() >= 2 * SMALLEST_TILE:
            tile_counts[tile_sizes.argmax()] += 1
    return tile_counts


def _search_tile(
    tile: pa.Table,
    packed: pa.Table,
    radius: np.ndarray,
    router: CellRouter,
    scales: np.ndarray,
    k: int,
    kind: pa.DataType,
) -> tuple[pa.Array, np.ndarray]:
    """Return each query's neighbour lists as Arrow type `kind`, and a distance matrix with one row per list."""
    points = tile["_point"].combine_chunks()
    metric_lists = tile["_metrics"].combine_chunks()
    distances = np.full((len(radius), k), np.inf)
    indices = np.zeros((len(radius), k), dtype=np.int32)
    neighbors = pa.array([], kind.value_type.value_type)
    for _, cell in unpack_cells(packed):
        # Approximate search relies on fully scanning large leaves for its recall.
        block = CandidateBlock(*cell.leaves.rows(), scales, k) if router.slack else None
        for positions, _, queries in iter_query_batches(
            points, metric_lists, router.metrics
        ):
            if block:
                distances[positions], indices[positions] = block.nearest(
                    queries, radius[positions], router.slack
                )
            else:
                distances[positions], indices[positions] = cell.leaves.nearest(
                    queries, radius[positions], k
                )
        is_match = distances < np.inf
        payload = [
            values.take(indices[is_match]) for values in (cell.keys, cell.values)
        ]
        neighbors = pa.StructArray.from_arrays(
            [distances[is_match], *payload], ["distance", "key", "value"]
        )
    lists = split_into_lists(neighbors, (distances < np.inf).sum(axis=1))
    return split_into_lists(lists, to_vector(metric_lists.value_lengths())), distances
