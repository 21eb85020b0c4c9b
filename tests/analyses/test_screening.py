import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import data_quality
from foldwise.plans.samples import CONTINENTS, HAPPINESS_MEASURES, HAPPINESS_PREDICTORS
from tests.support import brute
from tests.support.tables import assert_rows_equal

MEASURES = list(HAPPINESS_MEASURES)
PREDICTORS = list(HAPPINESS_PREDICTORS)


@pytest.fixture
def complete(tables):
    return (
        tables["wellbeing"]
        .dropna(subset=["iso3", *MEASURES])
        .query("1 <= continent <= 5")
    )


def variance_inflation_factor(pdf, predictor):
    other_predictors = pdf[PREDICTORS].drop(columns=predictor)
    return 1 / (
        1
        - brute.rsq(
            pdf[predictor],
            brute.fit_ols(other_predictors, pdf[predictor])(other_predictors),
        )
    )


def test_feed_drift_check(tables):
    baseline = tables["wages"].drop_duplicates("record_id")
    feed = tables["wage_feed"].drop_duplicates("message_id")
    samples = {
        name: (baseline[name].dropna(), feed[name].dropna())
        for name in ("wage", "age", "year")
    }
    expected = [
        (
            name,
            len(a),
            len(b),
            brute.ks_statistic(a, b),
            brute.ks_asymptotic_p_value(a, b),
        )
        for name, (a, b) in samples.items()
    ]
    assert_rows_equal(tables.run(data_quality.feed_drift_check), expected, atol=1e-299)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(tables):
    profile = tables.run(data_quality.approx_quantile_profile).sort_values("pct")
    assert len(profile) == 20 * 101
    for (table, variable), group in profile.groupby(["table_name", "variable"]):
        values = np.sort(tables[table][variable].dropna())
        min_rank = np.searchsorted(values, group.value) + 1
        max_rank = np.searchsorted(values, group.value, side="right")
        target_rank = len(values) * group.pct / 100
        tolerance = 0.001 * len(values) + 1
        assert (group.n == len(values)).all() and group.value.is_monotonic_increasing
        assert (
            (min_rank <= max_rank)
            & (min_rank <= target_rank + tolerance)
            & (max_rank >= target_rank - tolerance)
        ).all()
        assert (group.value.iloc[0], group.value.iloc[-1]) == (values[0], values[-1])


def test_approx_distinct_counts_are_within_five_percent(tables):
    profile = tables.run(data_quality.approx_distinct_profile)
    assert len(profile) == 13
    for table, variable, non_null_count, estimate in profile.itertuples(index=False):
        values = tables[table][variable]
        assert non_null_count == values.count()
        assert abs(estimate - values.nunique()) <= max(2, 0.05 * values.nunique())


def test_top_category_counts(tables):
    expected = []
    for table in data_quality.INPUT_TABLES:
        pdf = tables[table]
        if table == "wellbeing":
            pdf["continent"] = pdf.continent.map(dict(enumerate(CONTINENTS, start=1)))
        for name, values in pdf.select_dtypes("object").items():
            ranked = sorted(
                Counter(values.dropna()).items(), key=lambda pair: (-pair[1], pair[0])
            )
            expected += [
                (table, name, rank, *pair)
                for rank, pair in enumerate(ranked[:4], start=1)
            ]
    assert_rows_equal(tables.run(data_quality.top_category_counts), expected)
