"""Multi-index hashing over b-bit signatures to find all pairs within a Hamming distance.

Signatures are split into chunks. By the pigeonhole principle, two signatures that differ in at most
`max_distance` symbols must have a chunk with at most `chunk_errors` differences. Each chunk is indexed once for
every way of omitting that many symbols, so such a pair always shares at least one bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import matrix_to_lists, to_vector
from foldwise.llm.tasks import flat_map
from foldwise.llm.tiles import PairBatches, compare_in_tiles
from foldwise.runtime import materialize

# Sample one in `SAMPLE_STEP` signatures to detect skewed buckets, which are then spread across all tasks.
SAMPLE_STEP = 64
MAX_SKEWED_BUCKETS = 100_000
TILE_SIZE = 512
# A signature that shares more buckets is fewer edits away from the rest of its cluster.
CENTRALITY_COLUMNS = ("n_shared", "id")


@dataclass(frozen=True)
class MultiIndex:
    """Chunk layout of a signature, which stores one symbol of `bits` bits per byte."""

    chunks: int = 27
    chunk_length: int = 6
    chunk_errors: int = 1
    bits: int = 8

    def __post_init__(self):
        key_bits = (
            self.bits * (self.chunk_length - self.chunk_errors)
            + len(self.probes).bit_length()
        )
        if not (
            1 <= self.bits <= 8
            and 0 <= self.chunk_errors < self.chunk_length
            and key_bits < 64
        ):
            raise ValueError(
                "Symbols have 1 to 8 bits, and those compared in a chunk must fit a 64-bit key."
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @cached_property
    def probes(self) -> np.ndarray:
        """Symbol positions that must match, with one row per chunk and combination of omitted positions."""
        chunks = np.arange(self.length).reshape(self.chunks, -1)
        return np.array(
            [
                positions
                for chunk in chunks
                for positions in combinations(chunk, len(chunk) - self.chunk_errors)
            ]
        )

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(to_vector(signatures)), np.uint8).reshape(
            -1, self.length
        )

    def buckets(self, symbols: np.ndarray) -> np.ndarray:
        """Return an integer bucket key per signature and probe, packing the probed symbols and the probe index."""
        keys = np.zeros((len(symbols), len(self.probes)), np.int64)
        for positions in self.probes.T:
            keys = keys << self.bits | symbols[:, positions]
        return keys * len(self.probes) + np.arange(len(self.probes))


def find_shared_buckets(signatures_df: DataFrame, index: MultiIndex) -> DataFrame:
    """Return `bucket` and `id` for buckets with multiple members, plus each id's count of such buckets, `n_shared`.

    `signatures_df` must have a unique `id` and a `signature`. Skewed buckets are detected by sampling and flagged
    as `crowded`, which affects only how the work is partitioned.
    """

    def explode_buckets(df: DataFrame) -> DataFrame:
        def compute_buckets(signatures: pa.Array, ids: pa.Array) -> list:
            return [ids, matrix_to_lists(index.buckets(index.symbols(signatures)))]

        bucket_lists = flat_map(
            df,
            compute_buckets,
            "id long, buckets array<long>",
            F.col("signature"),
            F.col("id"),
        )
        return bucket_lists.select(F.explode("buckets").alias("bucket"), "id")

    sample = explode_buckets(
        signatures_df.filter(F.pmod(F.xxhash64("id"), SAMPLE_STEP) == 0)
    )
    skewed_buckets = (
        sample.groupBy("bucket")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "bucket")
    )
    members = explode_buckets(signatures_df).join(
        F.broadcast(skewed_buckets.limit(MAX_SKEWED_BUCKETS)), "bucket", "left"
    )
    members = members.select(
        "bucket", "id", F.when(F.isnotnull("count"), F.col("id")).alias("lane")
    )
    is_shared = F.isnotnull("lane") | (
        F.count("*").over(Window.partitionBy("bucket", "lane")) > 1
    )
    shared = members.withColumn("is_shared", is_shared).filter("is_shared")
    n_shared = F.count("*").over(Window.partitionBy("id")).alias("n_shared")
    return materialize(
        shared.select("bucket", "id", F.isnotnull("lane").alias("crowded"), n_shared)
    )


def with_bucket_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add per-bucket aggregates to each member in one shuffle.

    Regular buckets use a window function. Skewed buckets, whose number is bounded, are pre-aggregated and
    broadcast so that their members do not end up in a single partition.
    """
    stats = F.struct(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).alias("figures")
    joined = members.join(
        F.broadcast(members.filter("crowded").groupBy("bucket").agg(stats)),
        "bucket",
        "left",
    )
    window = Window.partitionBy("bucket", "lane")
    agg_columns = {
        name: F.coalesce(F.col("figures")[name], aggregate.over(window))
        for name, aggregate in aggregates.items()
    }
    return (
        joined.withColumn("lane", F.expr("if(crowded, id, NULL)"))
        .withColumns(agg_columns)
        .drop("figures", "lane")
    )


def find_close_pairs(
    members: DataFrame,
    signatures_df: DataFrame,
    index: MultiIndex,
    settled_by: Sequence[str],
) -> DataFrame:
    """Return each id pair (a, b) within `max_distance` once, excluding pairs that match on any `settled_by` column.

    `members` is the output of `find_shared_buckets`. `signatures_df` must have `id`, `signature` and the
    `settled_by` columns. Each bucket picks the column on which the most members match its most central member,
    and skips all comparisons among those members.
    """
    members = members.join(signatures_df.select("id", *settled_by).hint("merge"), "id")
    aggregates = {
        f"leading_{name}": F.max_by(name, F.struct(*CENTRALITY_COLUMNS))
        for name in settled_by
    }
    aggregates |= {
        f"{func}_{name}": F.expr(f"{func}({name})")
        for name in settled_by
        for func in ("min", "max")
    }
    candidates = with_bucket_aggregates(members, **aggregates).filter(
        " AND ".join(f"min_{n} < max_{n}" for n in settled_by)
    )
    mismatch_exprs = [f"{name} != leading_{name} AS {name}" for name in settled_by]
    candidates = materialize(
        candidates.selectExpr("bucket", "id", "crowded", *mismatch_exprs)
    )

    with_counts = with_bucket_aggregates(
        candidates,
        n=F.count("*"),
        **{f"n_{name}": F.count_if(name) for name in settled_by},
    )
    choices = ", ".join(
        f"struct(n_{name} AS n, {i} AS place, {name} AS apart)"
        for i, name in enumerate(settled_by)
    )
    size_exprs = (
        f"{index.length} AS bytes",
        "best.n * bytes AS outsider_bytes",
        "n * bytes AS bucket_bytes",
    )
    members = with_counts.withColumn("best", F.expr(f"array_min(array({choices}))"))
    members = members.selectExpr("bucket", "id", "best.apart AS outsider", *size_exprs)

    def select_pairs(table: pa.Table, pairs: PairBatches) -> PairBatches:
        symbols = index.symbols(table["signature"])
        probe = to_vector(table["bucket"]) % len(index.probes)
        for a, b in filter_by_distance(table, pairs, index, settled_by):
            # A pair can share many buckets. Deduplicate by emitting it only for its first matching probe.
            mismatches = np.ascontiguousarray((symbols[a] != symbols[b]).T)
            is_first_match = (
                mismatches[index.probes].any(axis=1).argmin(axis=0) == probe[a]
            )
            yield a[is_first_match], b[is_first_match]

    return compare_in_tiles(
        members,
        signatures_df.select("id", "signature", *settled_by),
        TILE_SIZE * index.length,
        select_pairs,
    )


def filter_by_distance(
    table: pa.Table, pairs: PairBatches, index: MultiIndex, settled_by: Sequence[str]
) -> PairBatches:
    """Yield the row pairs that differ in every `settled_by` column and have signatures within `max_distance`."""
    symbols = index.symbols(table["signature"])
    labels = [to_vector(table[name]) for name in settled_by]
    for a, b in pairs:
        labels_differ = np.all([label[a] != label[b] for label in labels], axis=0)
        a, b = a[labels_differ], b[labels_differ]
        within_distance = (symbols[a] != symbols[b]).sum(
            axis=1, dtype=np.uint16
        ) <= index.max_distance
        yield a[within_distance], b[within_distance]
