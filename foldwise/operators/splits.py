"""Exact-size train/test splits that depend only on the seed and the row keys.

Rows are ordered pseudo-randomly by the MD5 digest of `<seed>:<rep>:<key>`. Unlike `rand()`, this order is
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import column, nested_literal
from foldwise.operators.quantiles import (
    compute_column_order_statistics,
    evenly_spaced_probabilities,
)
from foldwise.runtime import collect_bounded, materialize, create_summary_df

MAX_STRATA = 1000
_DIGEST_LENGTH = 32
_BEFORE_ALL, _AFTER_ALL = "", "g"
# A stratum's cutoff deviates from the training fraction by more than this / sqrt(size) with probability < 1e-13.
_CUTOFF_BAND_STDDEVS = 4.0


def seeded_digest(key: str, seed: int, rep: int | Column = 0) -> Column:
    """Return the MD5 digest used as a row's pseudo-random sort key in one repetition."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), F.lit(rep).cast("string"), column(key).cast("string")
        )
    )


def _digest_threshold(fraction: float) -> str:
    """Return a threshold string, shorter than a digest, that sorts after about `fraction` of all digests."""
    if not 0 < fraction < 1:
        return _BEFORE_ALL if fraction <= 0 else _AFTER_ALL
    return f"{int(fraction * 16**16):016x}"


@dataclass(frozen=True)
class Strata:
    """An expression for a row's 1-based stratum number, and the approximate size of each stratum."""

    number: Column
    sizes: Sequence[float]


def single_stratum(df: DataFrame) -> Strata:
    return Strata(F.lit(1), [df.count()])


def quantile_strata(df: DataFrame, col_name: str, num_bins: int = 4) -> Strata:
    """Stratify into right-closed bins between exact quantiles. Equal values share a bin, so a bin can be empty."""
    probabilities = evenly_spaced_probabilities(num_bins)[1:-1]
    stats = compute_column_order_statistics(df, [col_name], probabilities)[col_name]
    exceeds_quantile = [
        (column(col_name) > stats.quantile(p)).cast("int") for p in probabilities
    ]
    return Strata(sum(exceeds_quantile, F.lit(1)), [stats.n / num_bins] * num_bins)


def class_strata(df: DataFrame, col_name: str, min_fraction: float = 0.0) -> Strata:
    """Create one stratum per class. Stratum 1 pools nulls and classes with less than `min_fraction` of the rows."""
    counts = (
        df.groupBy(column(col_name).cast("string").alias("level"))
        .count()
        .filter("level IS NOT NULL")
    )
    n = df.count()
    frequent_classes = counts.filter(
        F.col("count") >= math.ceil(Fraction(str(min_fraction)) * n)
    )
    sizes = dict(
        sorted(collect_bounded(frequent_classes, MAX_STRATA, f"classes of {col_name}"))
    )
    position = F.array_position(
        nested_literal(list(sizes), "array<string>"), column(col_name).cast("string")
    )
    stratum_number = F.coalesce(position, F.lit(0)).cast("int") + 1
    return Strata(stratum_number, [n - sum(sizes.values()), *sizes.values()])


def stratified_split(
    df: DataFrame,
    key: str,
    train_fraction: float,
    seed: int,
    strata: Strata | None = None,
    rep: int = 0,
) -> DataFrame:
    """Add `is_train`, true for the first `floor(train_fraction * size)` rows of each stratum in digest order.

    The rows are neither sorted nor shuffled: the flag compares a row's digest with its stratum's cutoff.
    """
    _validate_train_fraction(train_fraction)
    strata = strata or single_stratum(df)
    hashed = _with_stratum_and_digest(df, key, seed, [rep], strata)
    return _with_train_flag(
        hashed,
        _find_cutoff_digests(hashed, Fraction(str(train_fraction)), 1, strata.sizes),
    ).drop("_rep")


def repeated_splits(
    df: DataFrame, key: str, train_fraction: float, seed: int, reps: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: all rows once per repetition with `rep` and `is_train`, and only the test rows.

    The rows are hashed once. Those with digests from just below the expected cutoff upwards are materialized
    and used to derive both the cutoffs and the test rows.
    """
    _validate_train_fraction(train_fraction)
    strata = single_stratum(df)
    band = _CUTOFF_BAND_STDDEVS
    hashed, (n,) = _with_stratum_and_digest(df, key, seed, reps, strata), strata.sizes
    while True:
        tail = materialize(
            hashed.filter(
                F.col("_digest")
                >= _digest_threshold(train_fraction - band / math.sqrt(max(n, 1)))
            )
        )
        tail_sizes = dict.fromkeys(range(len(reps)), 0) | dict(
            tail.groupBy("_turn").count().collect()
        )
        if all(
            n - size <= Fraction(str(train_fraction)) * n
            for size in tail_sizes.values()
        ):
            break
        band *= 2
    skipped = [
        (rep_index, 1, _BEFORE_ALL, n - size) for rep_index, size in tail_sizes.items()
    ]
    skipped_df = create_summary_df(
        df.sparkSession,
        skipped,
        "_turn int, _stratum int, _digest string, _rows bigint",
    )
    cutoffs = _find_cutoff_digests(
        skipped_df.union(tail.select(skipped_df.columns)),
        Fraction(str(train_fraction)),
        len(reps),
        strata.sizes,
    )
    full_split, tail_split = (
        _with_train_flag(part, cutoffs).withColumnRenamed("_rep", "rep")
        for part in (hashed, tail)
    )
    return full_split, tail_split.filter("NOT is_train")


def _validate_train_fraction(train_fraction: float) -> None:
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}."
        )


def _with_stratum_and_digest(
    df: DataFrame, key: str, seed: int, reps: Sequence[int], strata: Strata
) -> DataFrame:
    replicated = df.select(
        "*",
        F.posexplode(nested_literal(list(reps), "array<int>")).alias("_turn", "_rep"),
    )
    digest = seeded_digest(key, seed, F.col("_rep"))
    return replicated.withColumns(
        {"_stratum": strata.number, "_digest": digest, "_rows": F.lit(1)}
    )


def _with_train_flag(hashed: DataFrame, cutoffs: list[list[str]]) -> DataFrame:
    cutoff = nested_literal(cutoffs, "array<array<string>>")[F.col("_turn")][
        F.col("_stratum") - 1
    ]
    return hashed.withColumn("is_train", F.col("_digest") < cutoff).drop(
        "_turn", "_stratum", "_digest", "_rows"
    )


def _find_cutoff_digests(
    hashed: DataFrame,
    train_fraction: Fraction,
    num_reps: int,
    expected_sizes: Sequence[float],
) -> list[list[str]]:
    """Find the smallest test set digest for each repetition and stratum.

    Digests are uniform, so the cutoff lies in a narrow band around `train_fraction` (Floyd and Rivest, 1975).
    Rows outside the band are only counted, leaving about `8 * sqrt(size)` to sort. If a cutoff falls outside
    the band, the search is retried with a wider one.
    """
    window = Window.partitionBy("_turn", "_stratum").orderBy("cell")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    train_size_sql = f"cast(size AS decimal(20, 0)) * {train_fraction.numerator} div {train_fraction.denominator}"
    sizes, band = list(expected_sizes), _CUTOFF_BAND_STDDEVS
    while True:
        margins = [band / math.sqrt(max(size, 1)) for size in sizes]
        bounds = [
            [
                _digest_threshold(train_fraction - margin),
                _digest_threshold(train_fraction + margin),
            ]
            for margin in margins
        ]
        stratum_bounds = nested_literal(bounds, "array<array<string>>")[
            F.col("_stratum") - 1
        ]
        clamped_digest = F.least(
            F.greatest("_digest", stratum_bounds[0]), stratum_bounds[1]
        ).alias("cell")
        counts = hashed.groupBy("_turn", "_stratum", clamped_digest).agg(
            F.sum("_rows").alias("count")
        )
        totals = counts.withColumns(
            {
                "through": F.sum("count").over(window),
                "size": F.sum("count").over(full_window),
            }
        )
        cutoff_rows = totals.filter(
            f"{train_size_sql} BETWEEN through - count AND through - 1"
        ).collect()
        if any(row["_stratum"] is None for row in cutoff_rows):
            raise ValueError(
                "Some rows have no stratum; drop the rows that lack the stratifying column."
            )
        cutoffs = [[_BEFORE_ALL] * len(sizes) for _ in range(num_reps)]
        for row in cutoff_rows:
            cutoffs[row["_turn"]][row["_stratum"] - 1] = row["cell"]
            sizes[row["_stratum"] - 1] = row["size"]
        if all(len(row["cell"]) == _DIGEST_LENGTH for row in cutoff_rows):
            return cutoffs
        band *= 2


def stable_split(
    df: DataFrame, key: str, train_fraction: float, seed: int
) -> DataFrame:
    """Add `is_train`, true for about `train_fraction` of the rows. Assignments are stable as the table changes."""
    return df.withColumn(
        "is_train", seeded_digest(key, seed) < _digest_threshold(train_fraction)
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("is_train").drop("is_train")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter("NOT is_train").drop("is_train")


def split_count_exprs() -> list[Column]:
    """Return the aggregate expressions for a split's `n_train` and `n_test`."""
    return [
        F.expr("count_if(is_train) AS n_train"),
        F.expr("count_if(NOT is_train) AS n_test"),
    ]
