"""Ranking, running totals and top-N queries that avoid processing a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.runtime import materialize, choose_num_partitions, salt, create_summary_df

PARTITION_ID_COL = "_slice"


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add `<count>_before`, the sum over the group's preceding rows, and `<count>_total` for each count column.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned evenly,
    the window runs within each partition, and groups that span partitions are offset by the partition
    subtotals. `order_by` must be unique within a group. The partition ID is kept in `PARTITION_ID_COL`,
    which can serve as a salt for joins on the group.
    """
    # Range boundaries are sampled, so materialize to keep them consistent across both reads.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            PARTITION_ID_COL, F.spark_partition_id()
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    partitioned = partitioned.withColumn("_group", F.struct(F.lit(0), *by))
    offsets = _compute_partition_offsets(
        partitioned if num_partitions > 1 else partitioned.limit(0), count_cols
    )

    local_window = Window.partitionBy(*by, PARTITION_ID_COL).orderBy(*order_by)
    preceding_window = local_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = []
    for i, name in enumerate(count_cols):
        before = F.coalesce(F.sum(name).over(preceding_window), F.lit(0)) + F.expr(
            f"nvl(_earlier[{i}], 0)"
        )
        total = F.coalesce(F.expr(f"_total[{i}]"), F.sum(name).over(full_window))
        exprs += [before.alias(f"{name}_before"), total.alias(f"{name}_total")]
    # Assign one range per task; hash partitioning could send several ranges to the same task.
    balanced = partitioned.repartitionById(
        choose_num_partitions(df.sparkSession, num_partitions), PARTITION_ID_COL
    )
    return balanced.join(
        F.broadcast(offsets), ["_group", PARTITION_ID_COL], "left"
    ).select(*df.columns, PARTITION_ID_COL, *exprs)


def _compute_partition_offsets(df: DataFrame, count_cols: Sequence[str]) -> DataFrame:
    """For groups that span partitions, sum the counts over preceding partitions (`_earlier`) and overall (`_total`).

    Only a partition's first and last groups can cross a boundary, so there are at most two rows per partition.
    """
    subtotals = df.groupBy("_group", PARTITION_ID_COL).agg(
        F.array(*map(F.sum, count_cols)).alias("sums")
    )
    groups = subtotals.groupBy("_group").agg(
        F.sort_array(F.collect_list(F.struct(PARTITION_ID_COL, "sums"))).alias("parts")
    )
    offsets = []
    for group in groups.filter("size(parts) > 1").toArrow().to_pylist():
        *prefix_sums, total = np.cumsum(
            [[0] * len(count_cols), *(part["sums"] for part in group["parts"])], axis=0
        )
        offsets += [
            (group["_group"], part[PARTITION_ID_COL], sums, total)
            for part, sums in zip(group["parts"], prefix_sums)
        ]
    schema = subtotals.selectExpr(
        "_group", PARTITION_ID_COL, "sums AS _earlier", "sums AS _total"
    ).schema
    return create_summary_df(df.sparkSession, offsets, schema)


def with_row_position(
    df: DataFrame, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `position` (the 1-based row number within the group), `group_size` and `PARTITION_ID_COL`."""
    counted = with_running_totals(
        df.withColumn("_one", F.lit(1)), by, order_by, ["_one"]
    )
    position = (F.col("_one_before") + 1).alias("position")
    return counted.select(
        *df.columns, PARTITION_ID_COL, position, F.col("_one_total").alias("group_size")
    )


def top_n_per_group(
    df: DataFrame, key: str, by: Sequence[str], score_col: str, n: int
) -> DataFrame:
    """Return the top `n` rows of each group by `score_col`, including ties, with their `rank`.

    Ranks are computed from counts per score and joined back on a salted key, so neither large groups
    nor heavily tied scores cause skew.
    """
    salted = df.filter(F.isnotnull(score_col)).withColumns(
        {"_group": F.struct(*by), "_salt": salt(df, key)}
    )
    score_window = Window.partitionBy("_group").orderBy(F.desc(score_col))
    counts = salted.groupBy("_group", score_col, "_salt").agg(
        F.count("*").alias("_rows")
    )
    top_scores = counts.withColumn("_place", F.dense_rank().over(score_window)).filter(
        F.col("_place") <= n
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_place")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranks = top_scores.withColumn(
        "rank", F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0)) + 1
    )
    top_rows = salted.join(
        ranks.filter(F.col("rank") <= n), ["_group", score_col, "_salt"]
    )
    return top_rows.select(*df.columns, F.col("rank").cast("int"))


def head_rows(df: DataFrame, key: str, n: int = 6, skip: int = 0) -> DataFrame:
    """Return `n` distinct rows in key order, starting at offset `skip` and numbered by `row_no`.

    The minimum keys of a few hash buckets are distinct, so they give an upper bound on the last key needed.
    That filter is pushed down to the scan, and only rows within the bound are deduplicated.
    """
    limit = skip + n
    min_keys = (
        df.groupBy(F.pmod(F.hash(key), F.lit(16 * limit)))
        .agg(F.min(key).alias(key))
        .dropna()
    )
    upper_bound = min_keys.orderBy(key).offset(limit - 1).first()
    candidates = df.filter(
        F.isnotnull(key) if upper_bound is None else F.col(key) <= upper_bound[key]
    )
    first_rows = candidates.distinct().orderBy(key).limit(limit)
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(key, F.struct("*").alias("_row")))
    )
    numbered = first_rows.select(F.posexplode(sorted_rows)).filter(F.col("pos") >= skip)
    return numbered.selectExpr("pos + 1 AS row_no", "col._row.*")
