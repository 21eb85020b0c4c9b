"""Matrix-valued aggregates. Each task reduces its own partition, and Spark merges the partial results.

The number of SQL aggregates needed for a cross-product matrix grows quadratically with its width and soon exceeds
the limits of whole-stage codegen. One matrix product per Arrow batch does the same work in a fraction of the time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from foldwise.functions.arrays import (
    columns_to_matrix,
    lists_to_matrix,
    group_indices_by_code,
    to_vector,
)
from foldwise.functions.columns import quoted
from foldwise.functions.moments import Moments
from foldwise.functions.solvers import COLLINEARITY_TOLERANCE
from foldwise.runtime import collect_bounded, materialize

# Maximum total number of moment values across all groups.
MAX_MOMENT_VALUES = 20_000_000


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, skipping rows with missing values."""
    return compute_grouped_moments(df, columns).get((), Moments.empty(len(columns)))


def compute_grouped_moments(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> dict[tuple, Moments]:
    """Compute per-group moments in one pass, for a small number of caller-defined groups such as folds.

    Rows with a missing value, or a missing or non-positive weight, are skipped.
    """
    return _aggregate_moments(
        df,
        [f"double({quoted(name)})" for name in columns],
        len(columns),
        group_cols,
        weight_col,
    )


def _aggregate_moments(
    df: DataFrame,
    value_exprs: Sequence[str],
    width: int,
    group_cols: Sequence[str],
    weight_col: str | None,
) -> dict[tuple, Moments]:
    selected_df = df.selectExpr(
        *(f"{quoted(name)} AS key_{i}" for i, name in enumerate(group_cols)),
        *(f"{value} AS value_{i}" for i, value in enumerate(value_exprs)),
        f"double({quoted(weight_col) if weight_col else 1}) AS weight",
    )
    keys = selected_df.columns[: len(group_cols)]
    schema = StructType(
        [
            *selected_df.schema[: len(group_cols)],
            StructField("moments", ArrayType(DoubleType())),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    max_groups = MAX_MOMENT_VALUES // (width + 1) ** 2

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            partial for batch in batches for partial in _batch_moments(batch, len(keys))
        )
        yield _merge_partial_moments(partials, arrow_schema, max_groups)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = (
            list(row.values()) for batch in batches for row in batch.to_pylist()
        )
        yield _merge_partial_moments(
            ((tuple(row[:-1]), Moments.unpack(row[-1])) for row in partials),
            arrow_schema,
            max_groups,
        )

    partials_df = selected_df.mapInArrow(reduce_partition, schema)
    merged_df = partials_df.repartition(*(keys or [1])).mapInArrow(
        merge_partials, schema
    )
    return {
        tuple(row[:-1]): Moments.unpack(row[-1])
        for row in collect_bounded(
            merged_df, max_groups, f"combinations of {', '.join(group_cols)}"
        )
    }


def compute_within_level_moments(
    df: DataFrame, width: int, group_cols: Sequence[str] = ()
) -> tuple[DataFrame, dict[tuple, tuple[Moments, Moments]]]:
    """Return a DataFrame of per-level means, and each group's overall and within-level moments.

    Besides `group_cols`, `df` must have a `level`, a weight `n` and an array `numbers` of `width` finite values.
    The returned DataFrame has the same columns, holding each level's total weight and means. The number of levels
    is unbounded. The within-level moments differ from the overall moments only in their scatter matrix.
    """
    df = df.select(*group_cols, "level", "n", "numbers")
    means = df.select("*", F.posexplode_outer("numbers")).groupBy(
        *group_cols, "level", "pos"
    )
    means = means.agg(
        F.expr("sum(n) AS n"), F.expr("sum(n * col) / sum(n) AS mean")
    ).groupBy(*group_cols, "level")
    ordered_means = F.expr(
        "sort_array(collect_list(struct(pos, mean))).mean AS numbers"
    )
    levels_df = materialize(means.agg(F.max("n").alias("n"), ordered_means))
    combined_df = df.withColumn("pooled", F.lit(False)).union(
        levels_df.withColumn("pooled", F.lit(True))
    )
    moments = _aggregate_moments(
        combined_df, ["numbers"], width, ["pooled", *group_cols], "n"
    )
    group_moments = {}
    for group in {key[1:] for key in moments}:
        overall = moments[False, *group]
        between = moments[True, *group]
        within = overall.scatter - between.scatter
        has_variance = np.diag(within) > COLLINEARITY_TOLERANCE * np.diag(
            overall.scatter
        )
        group_moments[group] = overall, Moments(
            overall.n, overall.mean, within * np.outer(has_variance, has_variance)
        )
    return levels_df, group_moments


def _batch_moments(
    batch: pa.RecordBatch, num_keys: int
) -> Iterator[tuple[tuple, Moments]]:
    values = columns_to_matrix(batch.columns[num_keys:])
    valid_rows = np.flatnonzero(np.isfinite(values).all(axis=1) & (values[:, -1] > 0))
    codes = np.zeros(len(batch), dtype=np.int64)
    for key in batch.columns[:num_keys]:
        code = to_vector(pc.dictionary_encode(key, null_encoding="encode").indices)
        codes = np.unique(codes * len(batch) + code, return_inverse=True)[1]
    for _, indices in group_indices_by_code(codes[valid_rows]):
        group_rows = valid_rows[indices]
        group = tuple(key[group_rows[0]].as_py() for key in batch.columns[:num_keys])
        yield group, Moments.of(values[group_rows, :-1], values[group_rows, -1])


def _merge_partial_moments(
    partials: Iterable[tuple[tuple, Moments]], schema: pa.Schema, max_groups: int
) -> pa.RecordBatch:
    """Merge partial moments by group, stopping at `max_groups + 1` groups, which is enough to fail the final check."""
    totals: dict[tuple, Moments] = {}
    for group, moments in partials:
        totals[group] = totals[group] + moments if group in totals else moments
        if len(totals) > max_groups:
            break
    records = [
        dict(zip(schema.names, (*group, moments.pack())))
        for group, moments in totals.items()
    ]
    return pa.RecordBatch.from_pylist(records, schema)


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum `batch_func(batch)`, an array of the given `shape`, over all Arrow batches of `df`."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subtotal = sum(map(batch_func, batches), np.zeros(shape))
        yield pa.record_batch(
            {"position": np.arange(subtotal.size), "value": subtotal.ravel()}
        )

    subtotals_df = df.mapInArrow(reduce_partition, "position bigint, value double")
    positions, values = subtotals_df.groupBy("position").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.flat[to_vector(positions)] = to_vector(values)
    return total


def compute_reweighted_moments(
    df: DataFrame,
    columns: Sequence[str],
    weights_col: str,
    count: int,
    center: np.ndarray,
) -> list[Moments]:
    """Compute the moments of complete rows under each of the `count` weightings in the array column `weights_col`.

    All weightings are computed together by matrix multiplication on each batch. `center` should be close to the
    column means.
    """
    size = len(columns) + 1

    def compute_sums(batch: pa.RecordBatch) -> np.ndarray:
        values = np.insert(columns_to_matrix(batch.columns[:-1]) - center, 0, 1, axis=1)
        weights = lists_to_matrix(batch.columns[-1], count)
        return np.stack(
            [weights @ (values * factor[:, None]) for factor in values.T], axis=1
        )

    selected_df = df.select(*map(quoted, columns), weights_col)
    return [
        Moments.from_sums(sums, center)
        for sums in sum_over_batches(selected_df, compute_sums, (count, size, size))
    ]
