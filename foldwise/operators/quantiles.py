"""Exact quantiles without Spark's `percentile`, which buffers every distinct value in one task.

Quantiles interpolate linearly at rank `1 + (n - 1) * p` (type 7 of Hyndman and Fan, 1996). For a few
large series, `compute_order_statistics` iteratively refines histograms without shuffling the input rows.
For any number of groups, `quantiles_by_group` uses a range-partitioned sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import finite
from foldwise.operators.ordering import PARTITION_ID_COL, with_row_position
from foldwise.runtime import create_summary_df

# At most 2 * 8192 ordered buckets, about 1% wide at typical magnitudes, so that the first histogram needs
# no minimum or maximum. Nested square roots compress the scale like a logarithm, at a fraction of its cost.
_BUCKET_EXPR = "coalesce(bigint(signum(value) * 8192 / (1 + sqrt(sqrt(sqrt(sqrt(least(abs(value), 1e60))))))), 0)"
# Total number of bins across the histograms of each refinement pass, independent of the row count.
MAX_HISTOGRAM_BINS = 2**16


def evenly_spaced_probabilities(steps: int) -> list[Fraction]:
    """Return the probabilities 0, 1/steps, ..., 1."""
    return [Fraction(step, steps) for step in range(steps + 1)]


@dataclass
class OrderStatistics:
    """The size of a series and its values at selected 1-based ranks."""

    n: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: Fraction) -> float:
        """Return the linearly interpolated quantile, or NaN for an empty series."""
        if self.n == 0:
            return math.nan
        rank = 1 + (self.n - 1) * probability
        low = self.values[math.floor(rank)]
        high = self.values[math.ceil(rank)]
        return low + float(rank % 1) * (high - low)


@dataclass(frozen=True)
class _SearchRange:
    """A value range of one series that is known to contain some of the target ranks."""

    series: int
    below: int
    ranks: list[int]
    bucket: int = 0
    low: float = 0.0
    high: float = 0.0
    rows: int = 0


def compute_order_statistics(
    df: DataFrame,
    num_series: int,
    ranks_fn: Callable[[int], Iterable[int]],
    max_bins: int = MAX_HISTOGRAM_BINS,
) -> list[OrderStatistics]:
    """Compute the exact values at ranks `ranks_fn(n)` for each series, numbered from 0 to `num_series - 1`.

    `df` has the columns `series`, `value` and `weight` (a frequency weight). Each pass builds a histogram
    and keeps only the bins that contain a target rank. Two passes are enough for a few million rows,
    and each additional pass handles thousands of times more.
    """
    df = df.filter("value IS NOT NULL").withColumn("bucket", F.expr(_BUCKET_EXPR))
    stats = [OrderStatistics() for _ in range(num_series)]
    pending = []
    for i, histogram in _collect_histograms(
        df.withColumns({"owner": F.col("series"), "cell": F.lit(0)})
    ):
        n = stats[i].n = int(histogram["weight"].sum())
        pending += _refine_search_range(
            _SearchRange(i, 0, sorted(set(ranks_fn(n)))), histogram, stats[i]
        )
    while pending:
        ranges, pending = pending, []
        for i, histogram in _collect_histograms(
            _split_ranges_into_bins(df, ranges, max(2, max_bins // len(ranges)))
        ):
            pending += _refine_search_range(
                ranges[i], histogram, stats[ranges[i].series]
            )
    return stats


def _collect_histograms(df: DataFrame) -> Iterable[tuple[int, pd.DataFrame]]:
    agg_exprs = (
        "sum(weight) AS weight",
        "count(*) AS rows",
        "min(value) AS low",
        "max(value) AS high",
    )
    bins = df.groupBy("owner", "bucket", "cell").agg(*map(F.expr, agg_exprs))
    return bins.toArrow().to_pandas().sort_values("low").groupby("owner")


def _split_ranges_into_bins(
    df: DataFrame, ranges: Sequence[_SearchRange], num_bins: int
) -> DataFrame:
    bounds = create_summary_df(
        df.sparkSession,
        [
            (range_id, r.series, r.bucket, r.low, r.high, r.rows <= num_bins)
            for range_id, r in enumerate(ranges)
        ],
        "owner int, series int, bucket bigint, low double, high double, few boolean",
    )
    in_range = df.join(F.broadcast(bounds), ["series", "bucket"]).filter(
        "value BETWEEN low AND high"
    )
    return in_range.withColumn(
        "cell",
        F.expr(f"if(few, value, floor((value - low) / (high - low) * {num_bins}))"),
    )


def _refine_search_range(
    parent: _SearchRange, histogram: pd.DataFrame, stats: OrderStatistics
) -> list[_SearchRange]:
    """Record the ranks that the histogram resolves in `stats`, and return narrower search ranges for the rest."""
    weight, bucket, low, high, counts = (
        histogram[c].tolist() for c in ("weight", "bucket", "low", "high", "rows")
    )
    cumulative_weight = parent.below + np.cumsum(weight)
    subranges: dict[int, _SearchRange] = {}
    for rank, bin_id in zip(
        parent.ranks, np.searchsorted(cumulative_weight, parent.ranks), strict=True
    ):
        below = int(cumulative_weight[bin_id]) - weight[bin_id]
        if rank == below + 1 or low[bin_id] == high[bin_id]:
            stats.values[rank] = low[bin_id]
        elif rank == cumulative_weight[bin_id]:
            stats.values[rank] = high[bin_id]
        else:
            subrange = _SearchRange(
                parent.series,
                below,
                [],
                bucket[bin_id],
                low[bin_id],
                high[bin_id],
                counts[bin_id],
            )
            subranges.setdefault(bin_id, subrange).ranks.append(rank)
    return list(subranges.values())


def quantile_ranks(probabilities: Sequence[Fraction]) -> Callable[[int], list[int]]:
    """Return a function for `compute_order_statistics` that gives the ranks on either side of each quantile."""
    return lambda n: [
        round_fn(1 + (n - 1) * p)
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    ]


def compute_column_order_statistics(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, OrderStatistics]:
    """Compute each column's non-missing count and the order statistics needed for the given quantiles."""
    values = df.select(
        F.posexplode(F.array(*map(finite, columns))).alias("series", "value")
    )
    stats = compute_order_statistics(
        values.withColumn("weight", F.lit(1)),
        len(columns),
        quantile_ranks(probabilities),
    )
    return dict(zip(columns, stats, strict=True))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute each column's exact quantiles, ignoring missing values. Quantiles are NaN if all values are missing."""
    stats_by_column = compute_column_order_statistics(df, columns, probabilities)
    return {
        name: [stats.quantile(p) for p in probabilities]
        for name, stats in stats_by_column.items()
    }


def _quantile_agg_expr(value_col: str, probability: Fraction) -> Column:
    """Build an aggregate expression for a group's quantile. Requires the `position` and `group_size` columns."""
    numerator = f"(group_size - 1) * {probability.numerator}"
    denominator = probability.denominator
    low = f"max(if(position = 1 + {numerator} div {denominator}, {value_col}, NULL))"
    high = f"max(if(position <= 2 + {numerator} div {denominator}, {value_col}, NULL))"
    return F.expr(
        f"{low} + max({numerator} % {denominator}) / {denominator} * ({high} - {low})"
    )


def _quantile_agg_exprs(
    value_col: str, quantiles: Mapping[str, Fraction]
) -> list[Column]:
    return [
        _quantile_agg_expr(value_col, probability).alias(name)
        for name, probability in quantiles.items()
    ]


def quantiles_by_group(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each group's size `n` and the named quantiles of `value_col`, which must have no missing values."""
    ranked = with_row_position(df.select(key, *by, value_col), [value_col, key], by)
    return ranked.groupBy(*by).agg(
        F.count("*").alias("n"), *_quantile_agg_exprs(value_col, quantiles)
    )


def with_group_quantiles(
    df: DataFrame,
    key: str,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Add each group's named quantiles to its rows. `by` and `value_col` must have no missing values.

    A group's quantiles are replicated for each range partition it spans, which avoids skew when joining back.
    """
    ranked = with_row_position(df, [value_col, key], by)
    partition_ids = F.explode(
        F.sequence(F.min(PARTITION_ID_COL), F.max(PARTITION_ID_COL))
    ).alias(PARTITION_ID_COL)
    group_quantiles = ranked.groupBy(*by).agg(
        partition_ids, *_quantile_agg_exprs(value_col, quantiles)
    )
    return ranked.join(group_quantiles, [*by, PARTITION_ID_COL]).select(
        *df.columns, *quantiles
    )


def rank_levels_by_median(
    df: DataFrame, key: str, category: str, value_col: str
) -> DataFrame:
    """Rank the levels of `category` by the median of `value_col`, returning `n`, `median` and `level_no`.

    Medians are compared at eight decimal places, with ties broken by level.
    """
    medians = quantiles_by_group(
        df, key, [category], value_col, {"median": Fraction(1, 2)}
    )
    ranked = with_row_position(
        medians.withColumn("_order", F.round("median", 8)), ["_order", category]
    )
    return ranked.select(category, "n", "median", F.col("position").alias("level_no"))
