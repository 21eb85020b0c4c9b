"""Aggregate expressions that return null, never NaN or an error, when a statistic is undefined.

Merging partial variances introduces floating-point noise even for a constant column, so
constant columns are always detected by comparing the minimum with the maximum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.columns import quoted


def varies_sql(name: str) -> str:
    """Return a SQL predicate that checks whether a column has more than one distinct value in the group."""
    return f"max({quoted(name)}) > min({quoted(name)})"


def sample_sd(name: str) -> Column:
    """Return the sample standard deviation: exactly 0 for a constant column, null for fewer than two values."""
    col_sql = quoted(name)
    return F.expr(
        f"CASE WHEN {varies_sql(name)} THEN stddev_samp({col_sql}) WHEN count({col_sql}) > 1 THEN 0 END"
    )


def pearson(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Assumes no missing values."""
    x, y = quoted(x_col), quoted(y_col)
    corr_sql = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
    return F.expr(
        f"if({varies_sql(x_col)} AND {varies_sql(y_col)}, greatest(-1, least(1, {corr_sql})), NULL)"
    )
