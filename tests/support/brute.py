"""Brute-force, in-memory reference implementations that are independent of the library code."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd


def seeded_shuffle(df: pd.DataFrame, key: str, seed: int, rep: int = 0) -> pd.DataFrame:
    digests = [
        hashlib.md5(f"{seed}:{rep}:{value}".encode()).hexdigest() for value in df[key]
    ]
    return df.iloc[np.argsort(digests)]


def assign_quartiles(values: pd.Series) -> pd.Series:
    return 1 + sum(values > cutoff for cutoff in np.quantile(values, [0.25, 0.5, 0.75]))


def split(
    df: pd.DataFrame,
    key: str,
    train_fraction: float,
    seed: int,
    strata=None,
    rep: int = 0,
):
    """Return a train/test split, optionally stratified."""
    groups = [df] if strata is None else [group for _, group in df.groupby(strata)]
    train = pd.concat(
        seeded_shuffle(group, key, seed, rep).iloc[
            : math.floor(train_fraction * len(group))
        ]
        for group in groups
    )
    return train, df.drop(train.index)


def iter_cv_folds(
    df: pd.DataFrame, key: str, seed: int
) -> Iterator[tuple[int, int, pd.DataFrame, pd.DataFrame]]:
    """Yield (repeat, fold, train, holdout) for 10-fold cross-validation with three repeats."""
    for rep in (1, 2, 3):
        shuffled = seeded_shuffle(df, key, seed, rep)
        for fold in range(10):
            yield rep, fold + 1, df.drop(shuffled.index[fold::10]), shuffled.iloc[
                fold::10
            ]


def rsq(y_true, y_pred) -> float:
    has_variance = len(y_true) > 1 and all(
        np.ptp(values) > 1e-12 for values in (y_true, y_pred)
    )
    return np.corrcoef(y_true, y_pred)[0, 1] ** 2 if has_variance else math.nan


def regression_metrics(y_true, y_pred) -> dict[str, float]:
    residuals = np.asarray(y_true) - np.asarray(y_pred)
    return dict(
        rmse=math.sqrt(np.mean(residuals**2)),
        mae=np.mean(np.abs(residuals)),
        rsq=rsq(y_true, y_pred),
    )


def tuning_curve(
    scores: pd.DataFrame,
    param_cols: Sequence[str],
    metric: str,
    mean_col: str = "mean_rsq",
) -> pd.DataFrame:
    aggregations = {"n": "count", mean_col: "mean", "std_err": "sem"}
    return scores.groupby(list(param_cols))[metric].agg(**aggregations).reset_index()


def select_best(
    curve: pd.DataFrame,
    tiebreakers: Sequence[str],
    mean_col: str = "mean_rsq",
    tolerance: float = 1e-9,
) -> dict:
    return (
        curve[curve[mean_col] >= curve[mean_col].max() - tolerance]
        .sort_values(list(tiebreakers))
        .to_dict("records")[0]
    )


def with_intercept(x) -> np.ndarray:
    return np.column_stack([np.ones(len(x)), x])


def fit_ols(x, y):
    """Fit ordinary least squares and return the prediction function."""
    x_mean = np.asarray(x, dtype=float).mean(axis=0)
    coefficients = np.linalg.lstsq(with_intercept(x - x_mean), y)[0]
    return lambda x_new: with_intercept(x_new - x_mean) @ coefficients


def f_test_p_value(f_statistic: float, df_model: int, df_residual: int) -> float:
    """Compute the p-value by quadrature of the beta density. A trigonometric substitution removes its singularities."""
    max_angle = math.asin(
        math.sqrt(df_residual / (df_residual + df_model * f_statistic))
    )
    nodes, weights = np.polynomial.legendre.leggauss(600)
    angle = (nodes + 1) * max_angle / 2
    a, b = df_residual / 2, df_model / 2
    log_norm = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    p_value = (
        max_angle
        * weights
        @ np.exp(
            log_norm
            + (2 * a - 1) * np.log(np.sin(angle))
            + (2 * b - 1) * np.log(np.cos(angle))
        )
    )
    return p_value if p_value >= 1e-300 else 0.0


def coefficient_table(x: pd.DataFrame, y) -> pd.DataFrame:
    design = with_intercept(x.astype(float))
    pseudoinverse = np.linalg.pinv(design)
    df_residual = len(x) - x.shape[1] - 1
    estimate = pseudoinverse @ y
    std_error = np.sqrt(
        np.sum((y - design @ estimate) ** 2)
        / df_residual
        * (pseudoinverse**2).sum(axis=1)
    )
    table = pd.DataFrame(
        dict(term=["(Intercept)", *x.columns], estimate=estimate, std_error=std_error)
    )
    return table.assign(
        statistic=estimate / std_error,
        p_value=[f_test_p_value(t * t, 1, df_residual) for t in estimate / std_error],
    )


def ks_statistic(sample_a, sample_b) -> float:
    pooled = np.unique(np.concatenate([sample_a, sample_b]))
    ecdfs = [
        np.searchsorted(np.sort(sample), pooled, side="right") / len(sample)
        for sample in (sample_a, sample_b)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def ks_asymptotic_p_value(sample_a, sample_b) -> float:
    x = ks_statistic(sample_a, sample_b) * math.sqrt(
        len(sample_a) * len(sample_b) / (len(sample_a) + len(sample_b))
    )
    return 2 * sum(
        (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 2000)
    )


def fit_standardizer(x):
    mean = np.asarray(x).mean(axis=0)
    std = np.asarray(x).std(axis=0, ddof=1)
    return lambda x_new: (np.asarray(x_new) - mean) / std


def pls_rotation(z: np.ndarray, y, n_components: int) -> np.ndarray:
    """Compute the partial least squares rotation by deflating the data matrix directly."""
    deflated, scores = z.copy(), []
    for _ in range(n_components):
        weights = deflated.T @ (y - np.mean(y))
        scores.append(deflated @ weights / np.linalg.norm(weights))
        deflated = deflated - np.outer(scores[-1], scores[-1] @ deflated) / (
            scores[-1] @ scores[-1]
        )
    return np.linalg.lstsq(z, np.column_stack(scores))[0]


def fit_elastic_net(z: np.ndarray, y, penalty: float, mixture: float) -> np.ndarray:
    """Solve for every sign pattern and return the feasible coefficients that minimize the objective."""
    n, n_features = z.shape
    gram = z.T @ z / n + penalty * (1 - mixture) * np.eye(n_features)
    zty = z.T @ np.asarray(y - np.mean(y)) / n
    signs = np.array(list(product((0, -1, 1), repeat=n_features)))
    active = np.abs(signs)
    systems = gram * active[:, :, None] * active[:, None, :] + (1 - active)[
        :, None, :
    ] * np.eye(n_features)
    slopes = np.linalg.solve(
        systems, (active * zty - penalty * mixture * signs)[:, :, None]
    )[:, :, 0]
    objective = (
        (slopes @ gram / 2 - zty) * slopes + penalty * mixture * np.abs(slopes)
    ).sum(axis=1)
    return slopes[
        np.where((np.sign(slopes) == signs).all(axis=1), objective, np.inf).argmin()
    ]


def spline_basis(x_train, dof: int):
    """Return a function that evaluates a natural cubic spline basis in truncated power form."""
    knots = np.unique(np.quantile(x_train, np.arange(dof + 1) / dof).round(9))

    def evaluate_basis(values) -> np.ndarray:
        x = np.asarray(values, dtype=float)
        cubic_terms = [
            (np.maximum(x - k, 0) ** 3 - np.maximum(x - knots[-1], 0) ** 3)
            / (knots[-1] - k)
            for k in knots[:-1]
        ]
        return np.column_stack(
            [
                x - knots[0],
                *(
                    (term - cubic_terms[-1]) / np.ptp(knots)
                    for term in cubic_terms[:-1]
                ),
            ]
        )

    return evaluate_basis


def orthonormal_cubic(x_train):
    standardize = fit_standardizer(x_train)
    r_factor = np.linalg.qr(
        np.vander(standardize(x_train), 4, increasing=True), mode="r"
    )
    r_inverse = np.linalg.inv(r_factor * np.sign(np.diag(r_factor))[:, None])
    return lambda values: (
        np.vander(standardize(values), 4, increasing=True) @ r_inverse
    )[:, 1:]


def fit_additive_wage_model(train: pd.DataFrame, age_df: int = 5, year_df: int = 1):
    """Fit the model and return its prediction function. Missing inputs and unseen education levels predict NaN."""
    levels = sorted(set(train.education))
    age_basis = spline_basis(train.age, age_df)
    year_basis = spline_basis(train.year, year_df)

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        codes = pd.Categorical(df.education, levels).codes
        return np.column_stack(
            [
                age_basis(df.age),
                year_basis(df.year),
                codes[:, None] == np.arange(1, len(levels)),
            ]
        )

    predict = fit_ols(build_design_matrix(train), train.wage)
    return lambda df: np.where(
        df.education.isin(levels), predict(build_design_matrix(df)), np.nan
    )


def fit_logistic(x, y) -> tuple[np.ndarray, np.ndarray]:
    """Return estimates and standard errors from undamped Newton-Raphson started at zero, or NaN on non-convergence."""
    design = with_intercept(x)
    scale = np.abs(design).max(axis=0)
    design, estimates = design / scale, np.zeros(design.shape[1])
    for _ in range(25):
        fitted = (1 + np.tanh(design @ estimates / 2)) / 2
        covariance = np.linalg.pinv((design.T * fitted * (1 - fitted)) @ design)
        step = covariance @ design.T @ (np.asarray(y) - fitted)
        estimates += step
        if np.abs(step).max() < 1e-9:
            return estimates / scale, np.sqrt(np.diag(covariance)) / scale
    return estimates * np.nan, estimates * np.nan


def auc(positives, negatives) -> float:
    if not (len(positives) and len(negatives)):
        return math.nan
    return (
        1
        + np.sign(
            np.subtract.outer(np.asarray(positives), np.asarray(negatives))
        ).mean()
    ) / 2


def neighbors(
    train: pd.DataFrame,
    test: pd.DataFrame,
    columns: Sequence[str],
    outcome: str,
    power: int,
):
    """Return each test row's ascending Minkowski distances to all training rows, with the matching outcomes."""
    train = train.sort_values("area_id")
    scaled_diffs = (
        np.abs(test[columns].to_numpy()[:, None] - train[columns].to_numpy())
        / train[columns].std().to_numpy()
    )
    distances = (scaled_diffs**power).sum(axis=2) ** (1 / power)
    order = np.argsort(distances, axis=1, kind="stable")
    return np.take_along_axis(distances, order, 1), train[outcome].to_numpy()[order]


def kernel_mean(
    distances: np.ndarray,
    values: np.ndarray,
    k: int,
    kernel: str = "optimal",
    d: int = 3,
) -> np.ndarray:
    u = np.clip(distances[:, :k] / np.maximum(distances[:, [k]], 1e-6), 1e-6, 1 - 1e-6)
    rank = np.arange(1, k + 1) + 0 * u
    weights = {
        "rectangular": lambda: u**0,
        "epanechnikov": lambda: 1 - u**2,
        "biweight": lambda: (1 - u**2) ** 2,
        "triweight": lambda: (1 - u**2) ** 3,
        "cos": lambda: np.cos(np.pi * u / 2),
        "inv": lambda: 1 / u,
        "gaussian": lambda: np.exp(
            -((NormalDist().inv_cdf(1 / (2 * k + 2)) * u) ** 2) / 2
        ),
        "optimal": lambda: 1
        + d / 2
        - d / 2 * (rank ** (1 + 2 / d) - (rank - 1) ** (1 + 2 / d)) / k ** (2 / d),
    }[kernel]()
    return (weights * values[:, :k]).sum(axis=1) / weights.sum(axis=1)


def gower_impute(
    donors: pd.DataFrame, recipients: pd.DataFrame, columns: Sequence[str]
) -> pd.DataFrame:
    donor_values = donors.sort_values("area_id")[columns].to_numpy()
    ranges = (
        (donors[columns].max() - donors[columns].min()).replace(0, np.inf).to_numpy()
    )
    imputations = []
    for area_id, row in zip(recipients.area_id, recipients[columns].to_numpy()):
        for col_index in np.flatnonzero(np.isnan(row)):
            scaled_diffs = np.abs(donor_values - row) / ranges
            eligible = ~np.isnan(donor_values[:, col_index]) & ~np.isnan(
                scaled_diffs
            ).all(axis=1)
            nearest = np.argsort(
                np.nanmean(scaled_diffs[eligible], axis=1).round(12), kind="stable"
            )[:3]
            value = (
                donor_values[eligible][nearest, col_index].mean()
                if len(nearest)
                else math.nan
            )
            imputations.append((area_id, columns[col_index], len(nearest), value))
    return pd.DataFrame(
        imputations, columns=["area_id", "variable", "n_donors", "value"]
    )
