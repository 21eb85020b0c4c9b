"""Least-squares and elastic net regression. Fitting needs only aggregates, and scoring is a single projection.

A categorical predictor is not one-hot encoded. Slopes are estimated from the within-level scatter matrix, and each
level's regression line passes through its means (Frisch and Waugh, 1933). Level effects are stored in a DataFrame,
so there is no limit on cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.stages import (
    DataclassTransformer,
    DataclassEstimator,
    resolve_predictors,
)
from foldwise.functions.arrays import to_vector
from foldwise.functions.columns import column, finite, linear_combination
from foldwise.functions.distributions import f_upper_tail, t_two_sided
from foldwise.functions.moments import Moments
from foldwise.functions.solvers import (
    COLLINEARITY_TOLERANCE,
    elastic_net,
    null_space_basis,
    least_squares,
    orthonormalize,
)
from foldwise.operators.aggregation import compute_moments, compute_within_level_moments
from foldwise.operators.cleaning import columns_of_type, drop_incomplete
from foldwise.operators.joins import join_level_columns
from foldwise.runtime import create_summary_df

INTERCEPT = "(Intercept)"
# Maximum deviation along a null-space direction, relative to the columns' magnitude, for a row to be estimable.
NULL_SPACE_TOLERANCE = 1e-7


def quotient(numerator: float, denominator: float) -> float:
    """Divide two numbers, returning NaN unless the denominator is positive."""
    return numerator / denominator if denominator > 0 else math.nan


@dataclass(eq=False)
class LinearModel(DataclassTransformer):
    """A fitted linear model. Adds `pred`, which is null for rows with a missing predictor or an unseen level.

    `estimates` holds the intercept and the slopes of the `numeric` predictors; `means` holds their training means.
    `levels` maps each `level` of the `category` to its `estimate` relative to the baseline. NaN or null marks a term
    dropped from the fit.
    """

    step = "linear"
    outcome: str
    numeric: list[str]
    means: list[float]
    estimates: list[float]
    category: str | None = field(default=None, kw_only=True)
    levels: DataFrame | None = field(default=None, kw_only=True)
    mean_level_effect: float = field(default=0.0, kw_only=True)

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.numeric]

    def with_level_effect(self, dataset: DataFrame) -> DataFrame:
        """Add the `_effect` column, which `effect` requires for the categorical predictor."""
        if self.category is None:
            return dataset
        effects_df = self.levels.selectExpr("level", "nvl(estimate, 0) AS _effect")
        return join_level_columns(dataset, self.category, effects_df)

    def effect(self, predictors: Sequence[str]) -> Column:
        """Return the predictors' contribution to the prediction, relative to their mean contribution in training."""
        slopes = {
            name: slope for name, slope in self._slopes().items() if name in predictors
        }
        total = linear_combination(slopes, centers=dict(zip(self.numeric, self.means)))
        return (
            total + F.col("_effect") - self.mean_level_effect
            if self.category in predictors
            else total
        )

    def _slopes(self) -> dict[str, float]:
        return dict(zip(self.numeric, np.nan_to_num(self.estimates[1:])))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        base_pred = linear_combination(self._slopes(), self.estimates[0])
        if self.category is None:
            return dataset.withColumn("pred", base_pred)
        return (
            self.with_level_effect(dataset)
            .withColumn("pred", base_pred + F.col("_effect"))
            .drop("_effect")
        )

    def _level_terms(self) -> DataFrame:
        return self.levels.filter("NOT is_baseline").withColumn(
            "term", F.concat(F.lit(f"{self.category}_"), "level")
        )

    def learned(self) -> list[tuple[str, str, float]]:
        return [
            (term, "estimate", estimate)
            for term, estimate in zip(self.terms, self.estimates)
        ]

    def learned_by_level(self) -> DataFrame | None:
        return self.category and self._level_terms().select(
            "term", F.lit("estimate"), "estimate"
        )


@dataclass(eq=False)
class LeastSquaresModel(LinearModel):
    """A fitted OLS model. `flat` spans the null space: predictor combinations constant within each training level."""

    step = "least_squares"
    std_errors: list[float]
    n: int
    rank: int
    sse: float
    sst: float
    flat: list[list[float]]

    @classmethod
    def from_moments(
        cls, moments: Moments, outcome: str, numeric_cols: Sequence[str]
    ) -> LeastSquaresModel:
        """Fit a model from the moments of the numeric predictors and the outcome, in that order."""
        fit = least_squares(moments)
        return cls(
            outcome,
            list(numeric_cols),
            means=moments.mean[:-1].tolist(),
            estimates=fit.estimates.tolist(),
            std_errors=fit.std_errors.tolist(),
            n=int(moments.n),
            rank=fit.rank,
            sse=fit.sse,
            sst=fit.sst,
            flat=null_space_basis(moments.scatter[:-1, :-1]).T.tolist(),
        )

    @property
    def df_residual(self) -> int:
        return self.n - self.rank - 1

    @property
    def r_squared(self) -> float:
        return 1 - quotient(self.sse, self.sst)

    def transform_determined(self, dataset: DataFrame) -> DataFrame:
        """Apply `transform`, then set `pred` to null where a rank-deficient fit has no unique prediction."""
        scored_df = self.transform(dataset)
        for direction in self.flat:
            if self.category is None:
                scored_df = scored_df.withColumn(
                    "_seen", F.lit(float(np.dot(direction, self.means)))
                )
            else:
                projected_means_df = self.levels.select(
                    "level", _project_level_means(direction).alias("_seen")
                )
                scored_df = join_level_columns(
                    scored_df, self.category, projected_means_df
                )
            deviation = F.abs(
                linear_combination(dict(zip(self.numeric, direction))) - F.col("_seen")
            )
            tolerance = NULL_SPACE_TOLERANCE * float(
                np.abs(direction) @ (1 + np.abs(self.means))
            )
            scored_df = scored_df.withColumn(
                "pred", F.when(deviation <= tolerance, F.col("pred"))
            ).drop("_seen")
        return scored_df

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each `term` with its `estimate`, classical `std_error`, t `statistic` and two-sided `p_value`."""
        t_stats = list(map(quotient, self.estimates, self.std_errors))
        dof = self.df_residual
        coef_df = create_summary_df(
            spark,
            zip(
                self.terms,
                self.estimates,
                self.std_errors,
                t_stats,
                (t_two_sided(t, dof) for t in t_stats),
            ),
            "term string, estimate double, std_error double, statistic double, p_value double",
        )
        if self.category is None:
            return coef_df

        @F.arrow_udf("double")
        def p_values(t_stats: pa.Array) -> pa.Array:
            return pa.array(
                np.array([t_two_sided(t, dof) for t in to_vector(t_stats).tolist()]),
                from_pandas=True,
            )

        t_stat = F.try_divide("estimate", "std_error")
        return coef_df.union(
            self._level_terms().select(
                "term", "estimate", "std_error", t_stat, p_values(t_stat)
            )
        )

    def fit_summary(self, spark: SparkSession) -> DataFrame:
        """Return one row of goodness-of-fit statistics for the training data."""
        variance = quotient(self.sse, self.df_residual)
        f_stat = quotient(quotient(self.sst - self.sse, self.rank), variance)
        log_lik = (
            -self.n / 2 * (math.log(2 * math.pi * self.sse / self.n) + 1)
            if self.sse
            else math.nan
        )
        metrics = {
            "deviance": self.sse if self.n else math.nan,
            "r_squared": self.r_squared,
            "adj_r_squared": 1
            - quotient((1 - self.r_squared) * (self.n - 1), self.df_residual),
            "sigma": math.sqrt(variance),
            "statistic": f_stat,
            "p_value": f_upper_tail(f_stat, self.rank, self.df_residual),
            "log_lik": log_lik,
            "aic": -2 * log_lik + 2 * (self.rank + 2),
            "bic": -2 * log_lik + math.log(max(self.n, 1)) * (self.rank + 2),
        }
        counts = (self.n, self.rank, self.df_residual if self.n else None)
        schema = "nobs bigint, df int, df_residual bigint, " + ", ".join(
            f"{name} double" for name in metrics
        )
        return create_summary_df(spark, [(*counts, *metrics.values())], schema)


def _project_level_means(
    weights: Sequence[float], origin: Sequence[float] | None = None
) -> Column:
    """Return a linear combination of the `mean_0`, `mean_1`, ... columns of a levels table."""
    names = [f"mean_{i}" for i in range(len(weights))]
    return linear_combination(
        dict(zip(names, weights)),
        centers=None if origin is None else dict(zip(names, origin)),
    )


def _fit_with_category(
    dataset: DataFrame, outcome: str, numeric_cols: list[str], category: str
) -> LeastSquaresModel:
    columns = [*numeric_cols, outcome]
    complete_df = drop_incomplete(dataset, [category, *columns])
    values_df = complete_df.select(
        column(category), F.lit(1), F.array(*map(finite, columns))
    )
    levels_df, group_moments = compute_within_level_moments(
        values_df.toDF("level", "n", "numbers"), len(columns)
    )
    levels_df = levels_df.selectExpr(
        "level", "n", *(f"numbers[{i}] AS mean_{i}" for i in range(len(columns)))
    )
    overall, within = group_moments.get((), [Moments.empty(len(columns))] * 2)
    model = LeastSquaresModel.from_moments(overall, outcome, numeric_cols)
    if not overall.n:
        empty_levels_df = levels_df.selectExpr(
            "*", "true AS is_baseline", "0D AS estimate", "0D AS std_error"
        )
        return replace(model, category=category, levels=empty_levels_df, flat=[])

    n_levels, first_row = levels_df.agg(F.count("*"), F.min(F.struct("*"))).first()
    pooled_levels, baseline, scatter = _pool_redundant_levels(
        levels_df, first_row, overall, within
    )
    fit, (_, basis) = least_squares(
        Moments(overall.n, baseline.mean, scatter)
    ), orthonormalize(scatter[:-1, :-1])
    rank = fit.rank + n_levels - len(pooled_levels)
    variance = quotient(fit.sse, overall.n - rank - 1)
    unscaled_var = np.append(
        1 / baseline.n + np.sum((baseline.mean[:-1] @ basis) ** 2),
        (basis**2).sum(axis=1),
    )

    residual_weights = np.append(-np.nan_to_num(fit.estimates[1:]), 1)
    leverage = sum(
        (_project_level_means(direction, baseline.mean) ** 2 for direction in basis.T),
        1 / F.col("n") + 1 / baseline.n,
    )
    has_term = ~F.col("level").isin(pooled_levels)
    level_stats = {
        "is_baseline": F.col("level") == first_row.level,
        "estimate": F.when(
            has_term, _project_level_means(residual_weights, baseline.mean)
        ),
        "std_error": F.when(
            has_term, F.nanvl(F.sqrt(variance * leverage), F.lit(None))
        ),
    }
    return replace(
        model,
        estimates=fit.estimates.tolist(),
        std_errors=(np.sqrt(variance * unscaled_var) + 0 * fit.estimates).tolist(),
        rank=rank,
        sse=fit.sse,
        flat=null_space_basis(within.scatter[:-1, :-1]).T.tolist(),
        category=category,
        levels=levels_df.withColumns(level_stats),
        mean_level_effect=float((overall.mean - baseline.mean) @ residual_weights),
    )


def _pool_redundant_levels(
    levels_df: DataFrame, first_row: Sequence, overall: Moments, within: Moments
) -> tuple[list[str], Moments, np.ndarray]:
    """Return the levels pooled into the baseline, their combined moments, and the resulting within-level scatter.

    If a linear combination of the numeric predictors depends only on the level, the last level whose value differs
    from the baseline's is collinear with earlier terms. Dropping its term merges it into the baseline.
    """

    def to_moments(level_row: Sequence) -> Moments:
        return Moments(level_row[1], np.array(level_row[2:]), 0 * overall.scatter)

    is_used = np.append(orthonormalize(overall.scatter[:-1, :-1])[0], True)
    pooled_levels, baseline = [first_row[0]], to_moments(first_row)
    while True:
        scatter = (within.scatter + baseline.scatter) * np.outer(is_used, is_used)
        differs_from_baseline = [
            F.abs(_project_level_means(direction, baseline.mean))
            > math.sqrt(COLLINEARITY_TOLERANCE)
            * float(np.abs(direction) @ overall.sd[:-1])
            for direction in null_space_basis(scatter[:-1, :-1]).T
            if direction[is_used[:-1]].any()
        ]
        last_row = (
            differs_from_baseline
            and levels_df.filter(F.array_contains(F.array(differs_from_baseline), True))
            .agg(F.max(F.struct("*")))
            .first()[0]
        )
        if not last_row or last_row.level in pooled_levels:
            return pooled_levels, baseline, scatter
        pooled_levels.append(last_row.level)
        baseline += to_moments(last_row)


@dataclass(eq=False)
class LeastSquares(DataclassEstimator):
    """Ordinary least squares with an intercept, fitted on complete rows.

    Supports one categorical (string) predictor of any cardinality. Encode any others with `DummyEncode` first.
    """

    outcome: str
    predictors: Sequence[str] | None = None

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        predictors = resolve_predictors(dataset, self.predictors)
        string_cols = columns_of_type(dataset, "string")
        categorical_cols = [name for name in predictors if name in string_cols]
        numeric_cols = [name for name in predictors if name not in string_cols]
        if len(categorical_cols) > 1:
            raise ValueError(
                f"Use DummyEncode for all of {categorical_cols} but the one with the most levels."
            )
        if categorical_cols:
            return _fit_with_category(
                dataset, self.outcome, numeric_cols, categorical_cols[0]
            )
        return LeastSquaresModel.from_moments(
            compute_moments(dataset, [*numeric_cols, self.outcome]),
            self.outcome,
            numeric_cols,
        )


@dataclass(eq=False)
class ElasticNetModel(LinearModel):
    step = "elastic_net"
    standardized: list[float]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each `term` with its `estimate` on the standardised scale, where the penalty is applied."""
        return create_summary_df(
            spark, zip(self.terms, self.standardized), "term string, estimate double"
        )


@dataclass(eq=False)
class ElasticNet(DataclassEstimator):
    """Penalised least squares on standardised predictors: ridge when `mixture` is 0, lasso when it is 1."""

    outcome: str
    predictors: Sequence[str] | None = None
    penalty: float = 0.0
    mixture: float = 1.0

    def _fit(self, dataset: DataFrame) -> ElasticNetModel:
        return self.fit_path(dataset, [(self.penalty, self.mixture)])[0]

    def fit_path(
        self, dataset: DataFrame, param_grid: Iterable[tuple[float, float]]
    ) -> list[ElasticNetModel]:
        """Fit one model per (penalty, mixture) pair from a single pass over the data."""
        predictors = resolve_predictors(dataset, self.predictors)
        moments = compute_moments(dataset, [*predictors, self.outcome])
        means = moments.mean[:-1]
        outcome_mean = float(moments.mean[-1]) if moments.n else math.nan
        models = []
        for penalty, mixture in param_grid:
            standardized_slopes = (
                elastic_net(moments, penalty, mixture)
                if moments.n
                else means * math.nan
            )
            slopes = standardized_slopes * moments.inverse_sd[:-1]
            estimates = [outcome_mean - float(means @ slopes), *slopes.tolist()]
            standardized_estimates = [outcome_mean, *standardized_slopes.tolist()]
            models.append(
                ElasticNetModel(
                    self.outcome,
                    predictors,
                    means.tolist(),
                    estimates,
                    standardized_estimates,
                )
            )
        return models
