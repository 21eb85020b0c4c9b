"""Size-balanced sharding that co-locates identical texts, using only built-in DataFrame functions.

Identical texts form groups, which are ordered by hash and split by minimax contiguous partitioning. A binary
search finds the smallest capacity at which greedy packing fits the groups into the requested number of shards,
and that packing defines the shard boundaries. Only the groups near a boundary are needed on the driver, so the
rest stay on the executors.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import column, nested_literal
from foldwise.llm.tasks import hash_range_index
from foldwise.operators.joins import unique_column_name
from foldwise.runtime import materialize, get_shuffle_partitions
from foldwise.sources.store import Store

RECORD_OVERHEAD = 8
# A hash range that contains a shard boundary is refined by splitting it into 2 ** SPLIT_BITS subranges.
SPLIT_BITS = 12
BYTES_PER_TASK = 128 << 20


class HashRange(NamedTuple):
    """An inclusive range of text hashes and its size in bytes. It holds a single group if `first == last`."""

    first: int
    last: int
    size: int


def assign_shards(
    docs: DataFrame, num_shards: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add `size` (UTF-8 text bytes plus 8), `shard` and `slot` (row index within the shard), both zero-based.

    The largest shard is as small as any contiguous partitioning allows. A group that exceeds the capacity needed
    by the other shards gets its own shard, and a shard is empty only if there are too few groups. Slots are
    ordered by a hash of the key and text, which spreads duplicate texts across their shard and across the tasks
    that assign its slots. The result is independent of the input partitioning.

    Null text is treated as empty. Null keys are allowed, duplicate rows get adjacent slots, and empty input
    produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    content = F.coalesce(column(text), F.lit(""))
    hash_col, sort_col, partition_col = (
        unique_column_name(docs, prefix) for prefix in ("group", "draw", "block")
    )
    size = F.octet_length(content).cast("long") + RECORD_OVERHEAD
    hashed_df = docs.withColumns(
        {
            hash_col: F.xxhash64(content),
            sort_col: F.xxhash64(column(key), content),
            "size": size,
        }
    )
    sizes_df = materialize(hashed_df.select(hash_col, sort_col, "size"))
    upper_bounds, max_shard_bytes = _find_shard_boundaries(
        sizes_df.select(hash_col, "size").toDF("hash", "size"), num_shards
    )

    partitions_per_shard = max(
        math.ceil(max_shard_bytes / BYTES_PER_TASK),
        math.ceil(get_shuffle_partitions(docs.sparkSession) / num_shards),
    )
    partition_id = _search_sorted(
        F.col(hash_col), upper_bounds
    ) * partitions_per_shard + hash_range_index(F.col(sort_col), partitions_per_shard)
    row_counts = dict(sizes_df.groupBy(partition_id).count().collect())
    row_offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(num_shards * partitions_per_shard)
        ),
    ]
    slot_offsets = [
        start - row_offsets[i - i % partitions_per_shard]
        for i, start in enumerate(row_offsets)
    ]
    row_index = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(sort_col)) - 1
    )
    partitioned_df = hashed_df.withColumn(partition_col, partition_id).repartitionById(
        num_shards * partitions_per_shard, partition_col
    )
    slot = (
        nested_literal(slot_offsets, "array<bigint>")[F.col(partition_col)] + row_index
    )
    shard = F.floor(F.col(partition_col) / partitions_per_shard).cast("int")
    return partitioned_df.withColumns({"shard": shard, "slot": slot}).drop(
        hash_col, sort_col, partition_col
    )


def write_shards(
    docs: DataFrame,
    num_shards: int,
    store: Store,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Write the output of `assign_shards` to the `shards` table, partitioned by shard, and read it back."""
    return store.table("shards").write(
        assign_shards(docs, num_shards, key, text), partition_by=["shard"]
    )


def _search_sorted(value: Column, ascending: list[int]) -> Column:
    """Count the elements of `ascending` that are less than `value`, using a single binary search expression."""
    steps = [1 << power for power in reversed(range(len(ascending).bit_length()))]
    sorted_values = nested_literal(ascending, "array<bigint>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_values, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.aggregate(nested_literal(steps, "array<int>"), F.lit(0), advance)


def _find_shard_boundaries(
    sizes_df: DataFrame, num_shards: int
) -> tuple[list[int], int]:
    """Return the maximum hash of each shard except the last, and the size of the largest shard in bytes.

    The search relaxes the problem by allowing a multi-group range to be cut at any byte, so the capacity it finds
    is a lower bound. Once no cut falls inside a range, the cuts are valid and therefore optimal. Until then, each
    iteration runs one aggregation to split the ranges that contain a cut.
    """
    ranges = _split_hash_ranges(sizes_df, [HashRange(-(2**63), 2**63 - 1, 0)])
    while ranges:
        ends = list(accumulate(hash_range.size for hash_range in ranges))
        capacity = _find_min_capacity(ranges, ends, num_shards)
        cuts = _split_largest_shards(
            ranges, ends, _walk(ranges, ends, capacity, num_shards), num_shards
        )
        range_indices = [bisect_left(ends, cut) for cut in cuts]
        ranges_to_split = sorted(
            {ranges[i] for i, cut in zip(range_indices, cuts) if ends[i] != cut}
        )
        if not ranges_to_split:
            return [ranges[i].last for i in range_indices[:-1]], max(
                end - start for start, end in pairwise([0, *cuts])
            )
        ranges = sorted(
            {*ranges} - {*ranges_to_split}
            | {*_split_hash_ranges(sizes_df, ranges_to_split)}
        )
    return [], 0


def _split_hash_ranges(sizes_df: DataFrame, ranges: list[HashRange]) -> list[HashRange]:
    shifts = [
        max(0, (hash_range.last - hash_range.first).bit_length() - SPLIT_BITS)
        for hash_range in ranges
    ]
    indexed_df = sizes_df.withColumn(
        "at", _search_sorted(F.col("hash"), [hash_range.last for hash_range in ranges])
    )
    in_range_df = indexed_df.filter(
        F.get(nested_literal([r.first for r in ranges], "array<bigint>"), "at")
        <= F.col("hash")
    )
    subrange_id = F.call_function(
        "shiftright", F.col("hash"), F.get(nested_literal(shifts, "array<int>"), "at")
    )
    subranges_df = in_range_df.groupBy("at", subrange_id).agg(
        F.min("hash"), F.max("hash"), F.sum("size")
    )
    return sorted(HashRange(*row[2:]) for row in subranges_df.collect())


def _find_shard_end(
    ranges: list[HashRange], ends: list[int], start: int, capacity: int
) -> int:
    """Return the end offset of the shard at `start`. It includes at least one group, even if over capacity."""
    limit = min(start + capacity, ends[-1])
    index = bisect_left(ends, limit)
    if ends[index] == limit or ranges[index].first != ranges[index].last:
        return limit
    range_start = ends[index] - ranges[index].size
    return range_start if range_start > start else ends[index]


def _find_min_capacity(
    ranges: list[HashRange], ends: list[int], num_shards: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        return _walk(ranges, ends, capacity, num_shards)[-1] == ends[-1]

    return bisect_left(range(ends[-1]), True, lo=1, key=is_feasible)


def _walk(
    ranges: list[HashRange], ends: list[int], capacity: int, num_shards: int
) -> list[int]:
    cuts = [0]
    while len(cuts) <= num_shards and cuts[-1] < ends[-1]:
        cuts.append(_find_shard_end(ranges, ends, cuts[-1], capacity))
    return cuts[1:]


def _split_largest_shards(
    ranges: list[HashRange], ends: list[int], cuts: list[int], num_shards: int
) -> list[int]:
    """Halve the largest splittable shards to reach `num_shards`, since ties can make greedy packing use fewer."""
    while len(cuts) < num_shards:
        splits = [
            (
                end - start,
                _find_shard_end(ranges, ends, start, (end - start + 1) // 2),
                end,
            )
            for start, end in pairwise([0, *cuts])
        ]
        valid_splits = [
            (size, midpoint) for size, midpoint, end in splits if midpoint < end
        ]
        if not valid_splits:
            break
        cuts.insert(bisect_right(cuts, max(valid_splits)[1]), max(valid_splits)[1])
    return cuts
