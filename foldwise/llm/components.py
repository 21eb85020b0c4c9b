"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.operators.joins import salted_join
from foldwise.runtime import materialize

EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "id long, root long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (id, root) for each non-root node, where `root` is the smallest id in its component.

    `edges` must have two columns. Each iteration merges edges locally within each task, then applies the
    large-star and small-star steps of Kiveris et al. (2014) to merge across partitions. The result converges to a
    star forest in about log n iterations.
    """
    edges = materialize(edges.toDF("id", "root"))
    while True:
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / edges_per_task)))
        edges = materialize(
            coalesced.mapInArrow(
                lambda batches: _merge_partition_edges(batches, edges_per_task),
                _EDGE_SCHEMA,
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= flush_threshold:
            yield _build_star_forest(buffer)
            buffer = []
    if buffer:
        yield _build_star_forest(buffer)


def _build_star_forest(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        [to_vector(col) for col in pa.Table.from_batches(batches).columns],
        return_inverse=True,
    )
    root = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = ids[root] != ids
    return pa.record_batch({"id": ids[is_non_root], "root": ids[root[is_non_root]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id has at most one root and no root has a root of its own."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "id")).alias("has_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()


def _find_min_roots(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("id").alias(join_key)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest root of its current root, if there is one."""
    joined = salted_join(edges, _find_min_roots(edges, "root"), "root", "id", "left")
    return joined.select("id", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each id and its other roots to its smallest root."""
    joined = salted_join(edges, _find_min_roots(edges, "id"), "id", "root")
    return joined.selectExpr(
        "if(root = smallest, id, root) AS id", "smallest AS root"
    ).distinct()
