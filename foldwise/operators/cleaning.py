"""Row key validation, missing value handling and deduplication."""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.columns import (
    column,
    finite,
    map_codes_to_labels,
    present_sql,
    quoted,
)
from foldwise.operators.joins import join_level_columns
from foldwise.operators.ordering import with_row_position
from foldwise.runtime import materialize


class LabelMismatchWarning(UserWarning):
    """The number of levels in a categorical column differs from the number of labels."""


class RowKeyError(ValueError):
    """A row key column contains null or duplicate values."""


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null and duplicate keys as `problem`, `key_value` and `n_rows`."""
    counts = df.groupBy(column(key).alias("value")).agg(F.count("*").alias("n_rows"))
    return counts.filter("value IS NULL OR n_rows > 1").selectExpr(
        "if(value IS NULL, 'missing', 'repeated') AS problem",
        "coalesce(string(value), '') AS key_value",
        "n_rows",
    )


def require_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Validate that `key` is unique and non-null, and return `df`. Splits and neighbour tie-breaking rely on this."""
    for violation in find_key_violations(df, key).take(1):
        value = f" {violation.key_value!r}" if violation.problem == "repeated" else ""
        raise RowKeyError(
            f"{key}{value} is {violation.problem} in {violation.n_rows} rows."
        )
    return df


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Return a predicate that is true for rows with no missing values in `columns` (default: all columns)."""
    fields = df.schema if columns is None else [df.schema[name] for name in columns]
    return F.expr(" AND ".join(["true", *map(present_sql, fields)]))


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of `columns` (default: all columns)."""
    return df.filter(is_complete(df, columns))


def missing_reason(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return a message such as 'missing age, wage', or null if the row has all required values."""
    missing_names = [
        F.when(~F.expr(present_sql(df.schema[name])), name) for name in required_cols
    ]
    return F.when(
        ~is_complete(df, required_cols),
        F.concat(F.lit("missing "), F.concat_ws(", ", *missing_names)),
    )


def missing_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to double, replacing NaN and infinite values with null."""
    return df.withColumns({name: finite(name) for name in columns})


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_cols = columns_of_type(df, "double")
    return df.withColumns(
        {name: F.expr(f"nanvl({quoted(name)}, NULL)") for name in double_cols}
    )


def columns_of_type(df: DataFrame, *types: str) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in types]


def index_levels(df: DataFrame, category: str) -> DataFrame:
    """Return each distinct `level` with a 1-based `level_no` in ascending order. Strings sort by code point."""
    levels = drop_incomplete(
        df.select(column(category).alias("level", metadata={"role": "level"}))
    ).distinct()
    return materialize(
        with_row_position(levels, ["level"]).selectExpr("level", "position AS level_no")
    )


def label_levels(df: DataFrame, category: str, labels: Sequence[str]) -> DataFrame:
    """Add `level_no`, the dense rank of the row's `category` value, and the corresponding `label`.

    If the number of levels differs from the number of labels, warn and set `label` to null for all rows.
    """
    levels = index_levels(df, category)
    if (n_levels := levels.count()) != len(labels):
        warnings.warn(
            f"{category} has {n_levels} levels, but {len(labels)} labels.",
            LabelMismatchWarning,
            stacklevel=2,
        )
    indexed = join_level_columns(
        df, category, levels.withColumn("level_no", F.col("level_no").cast("int"))
    )
    return indexed.withColumn(
        "label",
        F.when(F.lit(n_levels == len(labels)), map_codes_to_labels("level_no", labels)),
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `variable` and `value`, with missing values as null."""
    cleaned = missing_to_null(df, columns)
    return cleaned.unpivot(
        list(keep), [quoted(name) for name in columns], "variable", "value"
    )


def get_latest_per_key(
    df: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordering by `version_cols` descending with nulls last.

    Spark also applies the window group limit before the shuffle, so a key with many versions does not cause skew.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def attach_columns(df: DataFrame, extra_df: DataFrame, key: str) -> DataFrame:
    """Left join the columns of `extra_df`, such as stored predictions, onto `df` by `key`."""
    conflicting_cols = sorted(set(df.columns) & set(extra_df.columns) - {key})
    if conflicting_cols:
        raise ValueError(f"Both tables have the columns {conflicting_cols}.")
    return df.join(require_unique_key(extra_df, key), key, "left")
