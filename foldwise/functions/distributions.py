"""Tail probabilities for test statistics computed from aggregates. NaN inputs propagate to the result."""

from __future__ import annotations

import math
from collections.abc import Collection

import numpy as np

MIN_P_VALUE = 1e-300


def _clamp_p_value(probability: float) -> float:
    return 0.0 if probability < MIN_P_VALUE else min(probability, 1.0)


def normal_two_sided(z: float) -> float:
    """Return P(|Z| >= |z|) for a standard normal Z."""
    return _clamp_p_value(math.erfc(abs(z) / math.sqrt(2)))


def t_two_sided(t: float, df: float) -> float:
    """Return P(|T| >= |t|) for Student's T with `df` degrees of freedom."""
    return f_upper_tail(t * t, 1, df)


def f_upper_tail(f: float, df_model: float, df_residual: float) -> float:
    """Return P(F >= f), computed with the regularised incomplete beta function."""
    if not math.isfinite(f) or df_model <= 0 or df_residual <= 0:
        return math.nan
    odds = df_model * f / df_residual
    if odds <= 0:
        return 1.0
    a, b = df_residual / 2, df_model / 2
    prefactor = math.exp(
        b * math.log(odds) - (a + b) * math.log1p(odds) - _log_beta(a, b)
    )
    if odds > (b + 1) / (a + 1):
        return _clamp_p_value(
            prefactor * _beta_continued_fraction(a, b, 1 / (1 + odds)) / a
        )
    return _clamp_p_value(
        1 - prefactor * _beta_continued_fraction(b, a, odds / (1 + odds)) / b
    )


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(small) + math.lgamma(large) - math.lgamma(small + large)
    # Use Stirling's series: with billions of rows, subtracting the large log-gammas causes catastrophic cancellation.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(large + small) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (large + small))


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 400) -> float:
    """Evaluate the continued fraction of the incomplete beta function (DLMF 8.17.22) by backward recurrence."""
    tail = 1.0
    for m in range(depth, -1, -1):
        tail = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / tail
        if m:
            tail = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / tail
    return 1 / tail


def kolmogorov_upper_tail(x: float) -> float:
    """Return P(K >= x) for the Kolmogorov distribution, using whichever of its two series converges faster."""
    if x <= 0:
        return 1.0
    if x < 1:
        cdf_series = sum(
            math.exp(-((k * math.pi / x) ** 2) / 8) for k in range(1, 20, 2)
        )
        return _clamp_p_value(1 - math.sqrt(2 * math.pi) / x * cdf_series)
    return _clamp_p_value(
        2 * sum((-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 20))
    )


def smirnov_exact_p_value(
    statistic: float, n_first: int, n_second: int, tie_ends: Collection[int]
) -> float:
    """Return the fraction of label permutations of two samples with a KS distance of at least `statistic`.

    `tie_ends` holds the positions in the sorted pooled sample at which a run of tied values ends. The empirical
    CDFs are compared only at those positions.
    """
    n_small, n_large = sorted((n_first, n_second))
    threshold = round(statistic * n_small * n_large)
    n_drawn = np.arange(n_small + 1)
    state_probs = np.where(n_drawn == 0, 1.0, 0.0)
    p_value = 0.0
    for position in range(1, n_small + n_large + 1):
        transition_mass = state_probs * np.minimum(
            (n_small - n_drawn) / (n_small + n_large - position + 1), 1
        )
        state_probs -= transition_mass
        state_probs[1:] += transition_mass[:-1]
        if position in tie_ends:
            meets_threshold = (
                np.abs(n_drawn * n_large - (position - n_drawn) * n_small) >= threshold
            )
            p_value += state_probs[meets_threshold].sum()
            state_probs[meets_threshold] = 0
    return _clamp_p_value(float(p_value))
