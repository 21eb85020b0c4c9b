"""Skew-resistant joins against lookup tables with one row per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import column
from foldwise.runtime import materialize, salt

BROADCAST_BYTES = 16 << 20


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def fits_broadcast(df: DataFrame) -> bool:
    """Estimate whether a materialized table of numbers, strings and numeric arrays fits in `BROADCAST_BYTES`."""
    row_bytes = F.lit(16 + 8 * len(df.columns))
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(column(name)))
        elif data_type.startswith("array"):
            row_bytes += 8 * F.zeroifnull(F.array_size(column(name)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and hint a broadcast join if it fits, or else a sort-merge join. Does not handle skew."""
    df = materialize(df)
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on a key salted by `salt_by`, replicating each lookup row only for the salts that occur with its key."""
    join_keys = [key] if isinstance(key, str) else list(key)
    salt_col = unique_column_name(df, "lane")
    salted = df.withColumn(salt_col, salt(df, salt_by))
    replicated = (
        salted.select(*join_keys, salt_col)
        .distinct()
        .join(lookup_df.hint("merge"), join_keys)
    )
    return salted.join(replicated.hint("merge"), [*join_keys, salt_col], how).drop(
        salt_col
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the lookup table if it fits. Otherwise use `salted_join`, or a plain join for a stream."""
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    return (
        df.join(lookup_df, key, how)
        if df.isStreaming
        else salted_join(df, lookup_df, key, salt_by, how)
    )


def join_level_columns(df: DataFrame, category: str, levels: DataFrame) -> DataFrame:
    """Left join the columns of `levels` onto `df`, matching `category` to `level`."""
    join_key = unique_column_name(df, "level")
    row_struct = F.struct(
        *(column(name) for name, data_type in df.dtypes if "map<" not in data_type)
    )
    keyed = df.withColumn(join_key, column(category))
    return lookup_join(
        keyed, levels.withColumnRenamed("level", join_key), join_key, row_struct, "left"
    ).drop(join_key)
