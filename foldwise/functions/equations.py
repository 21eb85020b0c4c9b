"""Solve a small system of normal equations in each DataFrame row using column expressions."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from foldwise.functions.columns import quoted


def solve_normal_equations(
    df: DataFrame, n_unknowns: int, cross_product_sql: Callable[[int, int], str]
) -> DataFrame:
    """Solve by Gaussian elimination, adding `solution_<k>` and `pivot_<k>` for each unknown, plus `unexplained`.

    `cross_product_sql(i, j)` returns SQL for the cross-product of terms `i <= j`; term `n_unknowns` is the
    outcome. A pivot is a term's residual sum of squares after regressing on earlier terms, and `unexplained`
    is the outcome's residual sum of squares after regressing on all terms. A zero pivot makes the solution null.
    """
    input_cols = list(map(quoted, df.columns))
    outcome_idx = n_unknowns
    pairs = list(combinations_with_replacement(range(outcome_idx + 1), 2))
    df = df.selectExpr(
        "*", *(f"{cross_product_sql(i, j)} AS c0_{i}_{j}" for i, j in pairs)
    )
    for k in range(outcome_idx):
        elimination_exprs = (
            f"c{k}_{i}_{j} - try_divide(c{k}_{k}_{i} * c{k}_{k}_{j}, c{k}_{k}_{k}) AS c{k + 1}_{i}_{j}"
            for i, j in pairs
            if i > k
        )
        df = df.selectExpr("*", *elimination_exprs)
    for k in reversed(range(outcome_idx)):
        solved_terms = "".join(
            f" - c{k}_{k}_{j} * solution_{j}" for j in range(k + 1, outcome_idx)
        )
        df = df.selectExpr(
            "*",
            f"try_divide(c{k}_{k}_{outcome_idx}{solved_terms}, c{k}_{k}_{k}) AS solution_{k}",
        )
    return df.selectExpr(
        *input_cols,
        *(f"solution_{k}" for k in range(outcome_idx)),
        *(f"c{k}_{k}_{k} AS pivot_{k}" for k in range(outcome_idx)),
        f"c{outcome_idx}_{outcome_idx}_{outcome_idx} AS unexplained",
    )
