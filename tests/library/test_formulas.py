"""Tests for numerical routines on aggregated statistics. No Spark session is required."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.functions import distributions, solvers
from foldwise.functions.moments import Moments
from tests.support import brute

seeds = st.integers(0, 2**32 - 1)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(seeds, st.integers(0, 30))
def test_moments_add_and_subtract_accurately_with_large_offset(seed, split_index):
    rows = np.random.default_rng(seed).normal([0, 1e6, 0.1], [1, 1, 0], size=(30, 3))
    first = Moments.of(rows[:split_index])
    second = Moments.of(rows[split_index:])
    total = Moments.of(rows)
    pooled = Moments.unpack((first + second).pack())
    np.testing.assert_allclose(pooled.scatter, 29 * np.cov(rows.T), atol=1e-7)
    np.testing.assert_allclose(pooled.mean, rows.mean(axis=0))
    np.testing.assert_allclose((total - first).scatter, second.scatter, atol=1e-6)
    assert pooled.scatter[2, 2] == 0


def test_least_squares_matches_worked_example():
    fit = solvers.least_squares(
        Moments.of(np.array([[1, 2], [2, 4], [3, 5], [4, 4], [5, 5.0]]))
    )
    assert fit.estimates == pytest.approx([2.2, 0.6])
    assert fit.std_errors == pytest.approx([0.938083, 0.282843], abs=1e-6)
    assert distributions.t_two_sided(0.6 / fit.std_errors[1], 3) == pytest.approx(
        0.124027, abs=1e-6
    )


def test_collinear_terms_are_dropped_in_order_and_unidentifiable_terms_are_nan():
    a, b, c, noise = np.random.default_rng(0).normal(size=(4, 50))
    moments = Moments.of(np.column_stack([a, b, a - 2 * b, c, 1 + a + c + noise]))
    assert np.isnan(solvers.least_squares(moments).estimates).tolist() == [
        False,
        False,
        False,
        True,
        False,
    ]
    assert np.isnan(solvers.identifiable_estimates(moments)).tolist() == [
        False,
        True,
        True,
        True,
        False,
    ]


@deterministic_settings
@given(
    seeds, st.integers(8, 40), st.floats(-6, 0.5), st.sampled_from([0, 0.05, 0.5, 1])
)
def test_elastic_net_finds_exact_minimum(seed, n, log_penalty, mixture):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) + 3 * rng.normal(size=(n, 1))
    y = x @ [1, -1, 0, 0.2] + rng.normal(size=n)
    slopes = solvers.elastic_net(
        Moments.of(np.column_stack([x, y])), 10**log_penalty, mixture
    )
    np.testing.assert_allclose(
        slopes,
        brute.fit_elastic_net(
            brute.fit_standardizer(x)(x), y, 10**log_penalty, mixture
        ),
    )


@deterministic_settings
@given(
    seeds,
    st.integers(2, 12),
    st.sampled_from([1e-10, 1e-5, 0.1]),
    st.sampled_from([0, 0.3, 1]),
)
def test_elastic_net_is_optimal_with_duplicate_and_constant_predictors(
    seed, n, penalty, mixture
):
    x = np.random.default_rng(seed).normal(size=(n, 6))
    moments = Moments.of(np.column_stack([np.ones(n), x[:, 0], x]))
    slopes = solvers.elastic_net(moments, penalty, mixture)
    z = brute.fit_standardizer(x)(x)[:, [0, 0, 1, 2, 3, 4]]
    neg_gradient = (
        z.T @ (x[:, 5] - z @ slopes[1:]) / n - penalty * (1 - mixture) * slopes[1:]
    )
    assert slopes[0] == 0 and (np.abs(neg_gradient) <= penalty * mixture + 1e-9).all()
    np.testing.assert_allclose(
        neg_gradient * np.sign(slopes[1:]),
        penalty * mixture * (slopes[1:] != 0),
        atol=1e-9,
    )


def test_pls_caps_component_count_and_matches_least_squares_at_full_rank():
    moments = Moments.of(np.random.default_rng(1).normal(size=(40, 4)).cumsum(axis=1))
    rotation, slopes = solvers.partial_least_squares(moments, 5)
    assert len(slopes) == 3
    np.testing.assert_allclose(
        rotation @ slopes / moments.sd[:-1],
        solvers.least_squares(moments).estimates[1:],
    )


@pytest.mark.parametrize("df_model", [1, 2, 6, 40])
@pytest.mark.parametrize("df_residual", [1, 5, 300, 50_000])
def test_f_tail_matches_quadrature(df_model, df_residual):
    for f in (0.01, 0.9, 1.7, 3.1, 25, 400):
        expected = brute.f_test_p_value(f, df_model, df_residual)
        assert distributions.f_upper_tail(f, df_model, df_residual) == pytest.approx(
            expected, rel=1e-8, abs=0
        )


@pytest.mark.parametrize("t", [0.0, 0.5, 1.7, 1.8, 6, 30, 40])
def test_t_tail_stays_accurate_with_billions_of_rows(t):
    assert distributions.t_two_sided(t, 1e11) == pytest.approx(
        distributions.normal_two_sided(t), rel=1e-4, abs=0
    )


def test_kolmogorov_tail_is_continuous_at_series_boundary():
    assert distributions.kolmogorov_upper_tail(1 - 1e-12) == pytest.approx(
        distributions.kolmogorov_upper_tail(1)
    )
    assert distributions.kolmogorov_upper_tail(1.358099) == pytest.approx(
        0.05, abs=1e-6
    )


@deterministic_settings
@given(*[st.lists(st.integers(0, 5), min_size=1, max_size=5)] * 2)
def test_smirnov_exact_p_value_matches_permutation_test_with_ties(first, second):
    pooled = np.array(first + second)
    statistic = brute.ks_statistic(first, second)
    subsets = [
        list(indices) for indices in combinations(range(len(pooled)), len(first))
    ]
    expected = np.mean(
        [
            brute.ks_statistic(pooled[s], np.delete(pooled, s)) >= statistic - 1e-12
            for s in subsets
        ]
    )
    ecdf_steps = set(np.unique(pooled, return_counts=True)[1].cumsum())
    assert distributions.smirnov_exact_p_value(
        statistic, len(first), len(second), ecdf_steps
    ) == pytest.approx(expected)
