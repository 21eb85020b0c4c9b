"""Batched least-squares fits: one per group, held-out row or bootstrap resample."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.aggregates import varies_sql
from foldwise.functions.columns import column, linear_combination, quoted
from foldwise.functions.equations import solve_normal_equations
from foldwise.functions.moments import NOISE_TOLERANCE
from foldwise.functions.solvers import (
    COLLINEARITY_TOLERANCE,
    identifiable_estimates,
    orthonormalize,
)
from foldwise.models.linear import INTERCEPT, LeastSquaresModel
from foldwise.operators.aggregation import compute_moments, compute_reweighted_moments
from foldwise.operators.cleaning import drop_incomplete
from foldwise.operators.resampling import with_bootstrap_weights
from foldwise.runtime import create_summary_df

# A row with leverage this close to 1 fully determines a coefficient, so it has no leave-one-out prediction.
LEVERAGE_TOLERANCE = 1e-9


def least_squares_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    outcome: str,
    predictors: Sequence[str],
    min_rows: int = 0,
) -> DataFrame:
    """Fit one model per group and return `n`, `intercept`, `<predictor>_slope`, `r_squared` and `sigma`.

    Covariances use partial aggregation and the normal equations are solved as column expressions,
    so this scales to any number of groups of any size. Groups with fewer than `min_rows`
    complete rows, or without a unique solution, get nulls.
    """
    columns = [quoted(name) for name in (*predictors, outcome)]
    n_predictors = len(predictors)
    pairs = combinations_with_replacement(range(n_predictors + 1), 2)
    aggregates = [
        "count(*) AS n",
        f"{' AND '.join(map(varies_sql, predictors))} AS predictors_vary",
        f"{varies_sql(outcome)} AS outcome_varies",
        *(f"avg({name}) AS mean_{i}" for i, name in enumerate(columns)),
        *(
            f"covar_pop({columns[i]}, {columns[j]}) AS covariance_{i}_{j}"
            for i, j in pairs
        ),
    ]
    stats_df = (
        drop_incomplete(df, [*predictors, outcome])
        .groupBy(*group_cols)
        .agg(*map(F.expr, aggregates))
    )
    solved_df = solve_normal_equations(
        stats_df, n_predictors, lambda i, j: f"covariance_{i}_{j}"
    )

    total_var = f"covariance_{n_predictors}_{n_predictors}"
    residual_var = f"if(outcome_varies AND unexplained > {NOISE_TOLERANCE} * {total_var}, unexplained, 0)"
    output_exprs = {
        "intercept": f"mean_{n_predictors}"
        + "".join(f" - mean_{k} * solution_{k}" for k in range(n_predictors)),
        **{f"{name}_slope": f"solution_{k}" for k, name in enumerate(predictors)},
        "r_squared": f"if(outcome_varies, 1 - try_divide({residual_var}, {total_var}), NULL)",
        "sigma": f"sqrt(try_divide({residual_var} * n, n - {n_predictors + 1}))",
    }
    rank_checks = (
        f"pivot_{k} > {COLLINEARITY_TOLERANCE} * covariance_{k}_{k}"
        for k in range(n_predictors)
    )
    is_valid = " AND ".join([f"n >= {min_rows}", "predictors_vary", *rank_checks])
    output_cols = (
        F.expr(f"if({is_valid}, {sql}, NULL)").alias(name)
        for name, sql in output_exprs.items()
    )
    return solved_df.select(*group_cols, "n", *output_cols)


def leave_one_out_predictions(
    df: DataFrame, outcome: str, predictors: Sequence[str]
) -> DataFrame:
    """Return the complete rows with `pred`, the prediction from a least-squares fit on all other rows.

    Holding out a row scales its residual by `1 / (1 - leverage)`, so a single fit gives exact results for all rows.
    """
    moments = compute_moments(df, [*predictors, outcome])
    model = LeastSquaresModel.from_moments(moments, outcome, predictors)
    centers = dict(zip(predictors, model.means))
    leverage = F.lit(1 / max(moments.n, 1))
    for direction in orthonormalize(moments.scatter[:-1, :-1])[1].T:
        weights = {
            name: weight for name, weight in zip(predictors, direction) if weight
        }
        leverage += F.pow(linear_combination(weights, centers=centers), 2)
    scored_df = model.transform(drop_incomplete(df, [*predictors, outcome])).withColumn(
        "_room", 1 - leverage
    )
    loo_pred = column(outcome) - F.try_divide(column(outcome) - F.col("pred"), "_room")
    return scored_df.withColumn(
        "pred", F.when(F.col("_room") > LEVERAGE_TOLERANCE, loo_pred)
    ).drop("_room")


def bootstrap_coefficients(
    df: DataFrame,
    key_col: str,
    outcome: str,
    predictors: Sequence[str],
    seed: int,
    n_resamples: int,
) -> DataFrame:
    """Return the `estimate` per `term` and bootstrap resample (`rep`), with the `full_estimate` from all rows."""
    columns = [*predictors, outcome]
    complete_df = drop_incomplete(df.select(key_col, *columns))
    moments = compute_moments(complete_df, columns)
    full_estimates = identifiable_estimates(moments).tolist()
    weighted_df = with_bootstrap_weights(complete_df, key_col, seed, n_resamples)
    estimates = [
        (rep, *term_row)
        for rep, rep_moments in enumerate(
            compute_reweighted_moments(
                weighted_df, columns, "weights", n_resamples, moments.mean
            ),
            start=1,
        )
        for term_row in zip(
            [INTERCEPT, *predictors],
            identifiable_estimates(rep_moments).tolist(),
            full_estimates,
        )
    ]
    return create_summary_df(
        df.sparkSession,
        estimates,
        "rep int, term string, estimate double, full_estimate double",
    )
