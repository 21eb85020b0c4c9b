"""Resampling plans: v-fold, Monte Carlo and leave-one-out cross-validation, and the bootstrap."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from foldwise.functions.arrays import matrix_to_lists
from foldwise.functions.columns import nested_literal
from foldwise.operators.splits import repeated_splits, seeded_digest
from foldwise.runtime import choose_num_partitions, get_shuffle_partitions

# Maximum number of bucket offsets to broadcast, across all repetitions.
MAX_RANK_BUCKETS = 2**21
# Rows per bootstrap sampling block. Changing it changes the samples drawn for a given seed.
BOOTSTRAP_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Resamples:
    """A collection of training/holdout splits of `rows`.

    `membership` contains each row once per repetition, with `rep` and its holdout `fold`. Both are 1-based;
    fold 0 marks rows that are never held out. Resample `(rep, fold)` trains on the other rows of its repetition.
    """

    rows: DataFrame
    membership: DataFrame
    key: str
    repeats: int
    folds: int
    stored_holdout: DataFrame | None = None

    @property
    def ids(self) -> Iterator[tuple[int, int]]:
        return (
            (rep, fold)
            for rep in range(1, self.repeats + 1)
            for fold in range(1, self.folds + 1)
        )

    @property
    def holdout(self) -> DataFrame:
        return (
            self.membership.filter("fold > 0")
            if self.stored_holdout is None
            else self.stored_holdout
        )


def with_seeded_rank(
    df: DataFrame, key: str, seed: int, reps: Sequence[int]
) -> DataFrame:
    """Replicate each row per repetition, adding `rep` and its 1-based `rank` in that repetition's random order.

    Rows are bucketed evenly by digest prefix, with several buckets per shuffle partition. A row's rank
    is its row number within its bucket plus the total size of the preceding buckets.
    """
    target_length = math.ceil(math.log(8 * get_shuffle_partitions(df.sparkSession), 16))
    prefix_length = max(
        1, min(target_length, math.floor(math.log(MAX_RANK_BUCKETS / len(reps), 16)))
    )
    digest = seeded_digest(key, seed, F.col("rep"))
    replicated = df.select(
        "*", F.explode(nested_literal(list(reps), "array<int>")).alias("rep")
    )
    bucketed = replicated.withColumn("_bucket", F.substring(digest, 1, prefix_length))
    offsets = (
        bucketed.groupBy("_bucket", "rep")
        .count()
        .selectExpr(
            "_bucket",
            "rep",
            "sum(count) OVER (PARTITION BY rep ORDER BY _bucket) - count AS _earlier",
        )
    )
    # Recompute the digest after the shuffle; as a column it would dominate the shuffle size.
    row_number = F.row_number().over(
        Window.partitionBy("_bucket", "rep").orderBy(digest, key)
    )
    numbered = bucketed.repartition("_bucket", "rep").withColumn("_place", row_number)
    ranked = numbered.join(F.broadcast(offsets), ["_bucket", "rep"], "left")
    return ranked.select(*df.columns, "rep", F.expr("_earlier + _place AS rank"))


def vfold_cv(
    df: DataFrame, key: str, seed: int, folds: int = 10, repeats: int = 1
) -> Resamples:
    """Assign rows to folds round-robin, in a new random order per repetition. Fold sizes differ by at most one."""
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}.")
    ranked = with_seeded_rank(df, key, seed, range(1, repeats + 1))
    membership = ranked.withColumn(
        "fold", F.expr(f"int((rank - 1) % {folds} + 1)")
    ).drop("rank")
    return Resamples(df, membership, key, repeats, folds)


def monte_carlo_cv(
    df: DataFrame, key: str, seed: int, train_fraction: float, times: int
) -> Resamples:
    """Create independent splits, each sampling `floor(train_fraction * n)` training rows without replacement."""
    split_dfs = repeated_splits(df, key, train_fraction, seed, range(1, times + 1))
    membership, holdout = (
        part.withColumn("fold", F.expr("int(NOT is_train)")).drop("is_train")
        for part in split_dfs
    )
    return Resamples(df, membership, key, times, 1, holdout)


def validation_split(
    df: DataFrame, key: str, seed: int, train_fraction: float = 0.75
) -> Resamples:
    """Split the training data once into training and validation sets."""
    return monte_carlo_cv(df, key, seed, train_fraction, times=1)


def leave_one_out(df: DataFrame, key: str, seed: int) -> Resamples:
    """Create one fold per row. The plan contains each row once; the training sets are never materialized."""
    membership = with_seeded_rank(df, key, seed, [1]).withColumnRenamed("rank", "fold")
    return Resamples(df, membership, key, 1, df.count())


def bootstrap(df: DataFrame, key: str, seed: int, times: int) -> DataFrame:
    """Return each row once per resample, with `rep` and `weight`, its count in exactly n draws with replacement."""
    weighted = with_bootstrap_weights(df, key, seed, times)
    exploded = weighted.select(
        *df.columns, F.posexplode("weights").alias("rep", "weight")
    )
    return exploded.withColumn("rep", F.col("rep") + 1)


def with_bootstrap_weights(df: DataFrame, key: str, seed: int, times: int) -> DataFrame:
    """Add `weights`, an array with the row's bootstrap weight in each resample.

    Only the n input rows are shuffled, not the draws. Each block of rows derives its number of draws per
    resample from the seed alone, then distributes those draws across its own rows.
    """
    n = df.count()
    ranked = with_seeded_rank(df, key, seed, [0]).drop("rep")
    blocked = ranked.withColumn(
        "_block", F.expr(f"int((rank - 1) div {BOOTSTRAP_BLOCK_ROWS})")
    )

    def append_weights(block: pa.Table) -> pa.Table:
        weights = compute_block_weights(n, block["_block"][0].as_py(), seed, times)
        return block.sort_by("rank").append_column("weights", matrix_to_lists(weights))

    schema = StructType(
        [*blocked.schema, StructField("weights", ArrayType(IntegerType()))]
    )
    num_partitions = choose_num_partitions(
        df.sparkSession, math.ceil(n / BOOTSTRAP_BLOCK_ROWS)
    )
    weighted = (
        blocked.repartitionById(num_partitions, "_block")
        .groupBy("_block")
        .applyInArrow(append_weights, schema)
    )
    return weighted.select(*df.columns, "weights")


def compute_block_weights(n: int, block_id: int, seed: int, times: int) -> np.ndarray:
    """Compute one block's bootstrap weights as an array of shape (rows, resamples).

    The draws are split binomially between the two halves of the block range, then recursively within
    the half that contains this block (Sanders et al., 2018). All blocks derive the same
    splits, so together their weights form one exact multinomial sample.
    """

    def count_rows(start: int, end: int) -> int:
        return min(end * BOOTSTRAP_BLOCK_ROWS, n) - start * BOOTSTRAP_BLOCK_ROWS

    start, end = 0, math.ceil(n / BOOTSTRAP_BLOCK_ROWS)
    draws = np.full(times, n)
    while end - start > 1:
        mid = (start + end) // 2
        left_fraction = count_rows(start, mid) / count_rows(start, end)
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_fraction
        )
        start, end, draws = (
            (start, mid, left_draws)
            if block_id < mid
            else (mid, end, draws - left_draws)
        )
    block_size = count_rows(start, end)
    weights = np.random.default_rng([seed, start, end]).multinomial(
        draws, np.full(block_size, 1 / block_size)
    )
    return weights.T.astype(np.int32)
