"""Linear model solvers that work on aggregated moments, with the outcome as the last column.

The cost depends only on the number of predictors; row-level data stays on the executors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from foldwise.functions.moments import NOISE_TOLERANCE, Moments

# A column is collinear with earlier ones if they leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11
MAX_STEPS_PER_PREDICTOR = 100


def orthonormalize(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply Gram-Schmidt to centred columns in order, skipping those that are collinear with earlier ones.

    Returns a mask of the independent columns and the matrix that maps centred rows to orthonormal scores.
    """
    n_cols = len(scatter)
    is_independent = np.zeros(n_cols, dtype=bool)
    basis = np.zeros((n_cols, n_cols))
    for col_idx in range(n_cols):
        projection = scatter[col_idx] @ basis
        residual_ss = scatter[col_idx, col_idx] - projection @ projection
        if residual_ss > COLLINEARITY_TOLERANCE * scatter[col_idx, col_idx]:
            direction = -basis @ projection
            direction[col_idx] = 1
            basis[:, col_idx] = direction / math.sqrt(residual_ss)
            is_independent[col_idx] = True
    return is_independent, basis[:, is_independent]


def null_space_basis(scatter: np.ndarray) -> np.ndarray:
    """Return a null space basis, with one column vector per input column that is collinear with earlier ones."""
    is_independent, basis = orthonormalize(scatter)
    return (np.eye(len(is_independent)) - basis @ basis.T @ scatter)[:, ~is_independent]


@dataclass(frozen=True)
class LeastSquaresFit:
    """Coefficient estimates and standard errors, intercept first; NaN for terms dropped as collinear."""

    estimates: np.ndarray
    std_errors: np.ndarray
    rank: int
    sse: float
    sst: float


def least_squares(moments: Moments) -> LeastSquaresFit:
    """Fit ordinary least squares with an intercept."""
    is_independent, basis = orthonormalize(moments.scatter[:-1, :-1])
    projection = moments.scatter[-1, :-1] @ basis
    slopes = basis @ projection
    sst = float(moments.scatter[-1, -1])
    sse = float(sst - projection @ projection)
    sse = sse if sse > NOISE_TOLERANCE * sst else 0.0
    rank = int(is_independent.sum())
    variance = sse / (moments.n - rank - 1) if moments.n > rank + 1 else math.nan
    projected_mean = moments.mean[:-1] @ basis
    unscaled_var = np.append(
        1 / max(moments.n, 1) + projected_mean @ projected_mean, (basis**2).sum(axis=1)
    )
    estimates = np.append(moments.mean[-1] - moments.mean[:-1] @ slopes, slopes)
    nan_offsets = np.where(np.append(moments.n > 0, is_independent), 0, np.nan)
    return LeastSquaresFit(
        estimates + nan_offsets,
        np.sqrt(variance * unscaled_var) + nan_offsets,
        rank,
        sse,
        sst,
    )


def identifiable_estimates(moments: Moments) -> np.ndarray:
    """Return least-squares estimates, with NaN for coefficients that are not uniquely determined."""
    scatter = moments.scatter[:-1, :-1]
    means = moments.mean[:-1]
    sd = moments.sd[:-1]
    null_basis = null_space_basis(scatter)
    tolerance = math.sqrt(COLLINEARITY_TOLERANCE) * sd[~orthonormalize(scatter)[0]]
    is_aliased = (
        np.vstack([np.abs(means @ null_basis), np.abs(null_basis) * sd[:, None]])
        > tolerance
    )
    return np.where(is_aliased.any(axis=1), np.nan, least_squares(moments).estimates)


def squared_correlation(moments: Moments, slopes: np.ndarray) -> float:
    """Return the squared correlation of the outcome with a linear prediction, or NaN if either is constant."""
    denominator = (slopes @ moments.scatter[:-1, :-1] @ slopes) * moments.scatter[
        -1, -1
    ]
    return (
        min(float((slopes @ moments.scatter[-1, :-1]) ** 2 / denominator), 1.0)
        if denominator > 0
        else math.nan
    )


def _standardized_cross_products(moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Return `X'X / n` and `X'y / n` for standardised predictors X and centred outcome y."""
    scale = np.append(moments.inverse_sd[:-1], 1)
    products = moments.scatter * np.outer(scale, scale) / max(moments.n, 1)
    return products[:-1, :-1], products[-1, :-1]


def partial_least_squares(
    moments: Moments, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit single-outcome PLS from cross-products (Dayal and MacGregor, 1997).

    Returns the rotation from standardised predictors to scores, and the outcome's slope on each score.
    Stops before `n_components` if no residual covariance with the outcome remains.
    """
    gram, residual_cov = _standardized_cross_products(moments)
    rotation = np.zeros((len(gram), 0))
    loadings = np.zeros((len(gram), 0))
    slopes = []
    while (
        len(slopes) < n_components
        and np.linalg.norm(residual_cov) > NOISE_TOLERANCE * moments.sd[-1]
    ):
        weights = residual_cov / np.linalg.norm(residual_cov)
        direction = weights - rotation @ (weights @ loadings)
        variance = direction @ gram @ direction
        if variance <= COLLINEARITY_TOLERANCE:
            break
        slopes.append(direction @ residual_cov / variance)
        residual_cov = residual_cov - gram @ direction * slopes[-1]
        rotation = np.column_stack([rotation, direction])
        loadings = np.column_stack([loadings, gram @ direction / variance])
    return rotation, np.array(slopes)


def elastic_net(moments: Moments, penalty: float, mixture: float) -> np.ndarray:
    """Return the slopes on standardised predictors that minimise
    `RSS / 2n + penalty * (mixture * sum|b| + (1 - mixture) * sum(b^2) / 2)`.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000): add the predictor that most violates optimality,
    and remove one whose slope would cross zero. It terminates at the exact minimum, with exact zeros.
    """
    gram, xy_cov = _standardized_cross_products(moments)
    l1_penalty = penalty * mixture
    hessian = gram + max(penalty * (1 - mixture), NOISE_TOLERANCE) * np.eye(len(gram))
    slopes = np.zeros(len(gram))
    signs = np.zeros(len(gram))
    for _ in range(MAX_STEPS_PER_PREDICTOR * len(gram)):
        active = signs != 0
        candidate = np.zeros(len(gram))
        candidate[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], (xy_cov - l1_penalty * signs)[active]
        )
        zero_crossings = np.flatnonzero(candidate * signs < 0)
        if len(zero_crossings):
            step_sizes = slopes[zero_crossings] / (slopes - candidate)[zero_crossings]
            slopes += step_sizes.min() * (candidate - slopes)
            leaving_idx = zero_crossings[step_sizes.argmin()]
            slopes[leaving_idx] = signs[leaving_idx] = 0
            continue
        slopes = candidate
        neg_grad = np.where(active, 0, xy_cov - hessian @ slopes)
        entering_idx = np.abs(neg_grad).argmax()
        if abs(neg_grad[entering_idx]) <= l1_penalty + NOISE_TOLERANCE * (
            np.abs(xy_cov).max() + np.abs(slopes).sum()
        ):
            return slopes
        signs[entering_idx] = np.sign(neg_grad[entering_idx])
    raise ArithmeticError(
        f"The elastic net did not converge at penalty {penalty} and mixture {mixture}."
    )
