"""Tiled pairwise comparison within buckets of any size, without a row per pair or a whole bucket in one task."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.llm.tasks import slice_by_weight
from foldwise.llm.text import expand_runs
from foldwise.runtime import materialize, get_parallelism

BYTES_PER_TASK = 16 << 20
PAIR_BATCH_SIZE = 50_000

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def compare_in_tiles(
    members: DataFrame,
    payload: DataFrame,
    tile_side_bytes: int,
    filter_pairs: Callable[[pa.Table, PairBatches], PairBatches],
) -> DataFrame:
    """Return the id pairs (a, b) that `filter_pairs` selects from each bucket's candidate pairs.

    `members` has the columns `bucket`, `id`, `outsider`, `bytes` (the size of the id's row in `payload`), and the
    per-bucket totals `outsider_bytes` and `bucket_bytes`. Every candidate pair has at least one member flagged as
    `outsider`, so the cost of a large, already resolved group is linear in its rows. Each bucket is split into
    tiles that compare about `tile_side_bytes` of outsiders against as many bytes of all members. `filter_pairs`
    receives the rows of one or more tiles joined to their payload, and bounded batches of row index pairs.
    """
    grid_df = members.filter("outsider_bytes > 0").selectExpr(
        "*",
        f"ceil(outsider_bytes / {tile_side_bytes}) AS rows",
        f"ceil(bucket_bytes / {tile_side_bytes}) AS columns",
        "if(outsider, pmod(xxhash64(id), rows), -1) AS row",
        "pmod(hash(id), columns) AS column",
    )
    # Replicate each member to every tile in its column as a target, and each outsider across its row as a probe.
    column_tiles = "transform(sequence(0, rows - 1), r -> struct(r AS r, column AS c))"
    row_tiles = "transform(sequence(0, columns - 1), c -> struct(row AS r, c AS c))"
    in_one_tile = F.expr("rows = 1 AND (columns = 1 OR NOT outsider)")
    tile_coords = F.inline(
        F.expr(
            f"if(outsider, array_union({column_tiles}, {row_tiles}), {column_tiles})"
        )
    )
    tiles = grid_df.filter(~in_one_tile).select("*", tile_coords)
    tiles = tiles.union(
        grid_df.filter(in_one_tile).selectExpr("*", "0 AS r", "column AS c")
    )
    tile_exprs = (
        "xxhash64(bucket, r, c) AS tile",
        "r = row AS seeks",
        "c = column AS sought",
    )
    tiles = materialize(
        tiles.selectExpr("bucket", "id", "outsider", "bytes", *tile_exprs)
    )

    total_bytes = tiles.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = max(
        get_parallelism(members.sparkSession), math.ceil(total_bytes / BYTES_PER_TASK)
    )
    joined_df = tiles.drop("bytes").join(payload.hint("merge"), "id")
    partitioned_df = joined_df.withColumn(
        "task", F.pmod("tile", num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")

    def select_id_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        pair_indices = np.hstack(
            [np.empty((2, 0), int), *filter_pairs(table, _pairs(table))]
        )
        return pa.table(list(to_vector(table["id"])[pair_indices]), ["a", "b"])

    return partitioned_df.groupBy("task").applyInArrow(
        select_id_pairs, "a long, b long"
    )


def _pairs(table: pa.Table) -> PairBatches:
    tile_ids, ids, is_outsider = (
        to_vector(table[name]) for name in ("tile", "id", "outsider")
    )
    probes, targets = (
        np.flatnonzero(to_vector(table[role])) for role in ("seeks", "sought")
    )
    starts, ends = (
        np.searchsorted(tile_ids[targets], tile_ids[probes], side)
        for side in ("left", "right")
    )
    for probe_slice in slice_by_weight(ends - starts, PAIR_BATCH_SIZE):
        probe_indices, target_offsets = expand_runs(
            ends[probe_slice] - starts[probe_slice]
        )
        a = probes[probe_slice][probe_indices]
        b = targets[starts[probe_slice][probe_indices] + target_offsets]
        dedup_mask = ~is_outsider[b] | (ids[a] > ids[b])
        yield a[dedup_mask], b[dedup_mask]
