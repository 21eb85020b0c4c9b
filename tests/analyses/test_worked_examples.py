"""Tests on small tables whose expected values can be computed by hand."""

import math

import pandas as pd
import pytest

from foldwise.operators.cleaning import LabelMismatchWarning
from foldwise.plans import (
    data_quality,
    wage_features,
    wage_tables,
)
from foldwise.plans.samples import HAPPINESS_PREDICTORS
from tests.support import brute
from tests.support.tables import Tables, assert_rows_equal, write_table

KEYS = dict(
    wellbeing="area_id", governance="area_id", wages="record_id", wage_feed="message_id"
)
COMPLETE_AREA = dict(
    country="A", iso3="AAA", continent=1, **dict.fromkeys(HAPPINESS_PREDICTORS, 1.0)
)
COMPLETE_RECORD = dict(age=30, year=2020, education="a")
FULL = "Full Democracy"
FLAWED = "Flawed Democracy"


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that writes input tables from per-column lists or constants.

    Keys default to a sequence starting at 1, and unspecified tables are empty.
    """

    def write_tables(**tables: dict) -> Tables:
        for name, key in KEYS.items():
            list_columns = {
                column: v
                for column, v in tables.get(name, {}).items()
                if isinstance(v, list | range)
            }
            rows = enumerate(zip(*list_columns.values(), strict=True), start=1)
            write_table(
                tmp_path / f"{name}.parquet",
                name,
                [
                    {key: n} | tables[name] | dict(zip(list_columns, row))
                    for n, row in rows
                ],
            )
        return Tables(spark, tmp_path)

    return write_tables


def first_by_digest(ids, count: int, seed: int, rep: int = 0) -> list[int]:
    return brute.seeded_shuffle(pd.DataFrame({"id": ids}), "id", seed, rep).id.tolist()[
        :count
    ]


def test_missing_values_and_numeric_summaries(given):
    tables = given(
        wages=dict(
            wage=[0.0, 2.0, 4.0, 10.0, None, math.nan, math.inf, -math.inf],
            education="",
        )
    )
    missing = tables.run(data_quality.missing_summary).query(
        "variable in ('wage', 'education', 'gini')"
    )
    assert_rows_equal(
        missing,
        [
            ("wages", "wage", 8, 4, 50),
            ("wages", "education", 8, 0, 0),
            ("governance", "gini", 0, 0, None),
        ],
    )
    summary = tables.run(data_quality.skim_numeric).query("variable == 'wage'")
    assert_rows_equal(
        summary, [("wages", "wage", 4, 0.5, 4, math.sqrt(56 / 3), 0, 1.5, 3, 5.5, 10)]
    )


def test_categorical_summaries_and_key_violations(given):
    tables = given(
        wellbeing=dict(area_name=["é😀é", "b", "b", "B", "", "", " \t", None]),
        wages=dict(record_id=[7, 7, 8]),
    )
    summary = tables.run(data_quality.skim_categorical).query("variable == 'area_name'")
    assert_rows_equal(summary, [("wellbeing", "area_name", 1, 5, 0, 3, 2, 1, "", 2)])
    name_violations = [
        ("wellbeing.area_name", *row)
        for row in [("missing", "", 1), ("repeated", "", 2), ("repeated", "b", 2)]
    ]
    assert_rows_equal(
        tables.run(data_quality.row_key_violations),
        [*name_violations, ("wages.record_id", "repeated", "7", 2)],
    )


def test_label_codes_maps_by_sort_order_only_with_five_distinct_codes(given):
    labelled = given(wellbeing=dict(continent=[40, -3, 0, 99, 7, None, 40])).run(
        data_quality.label_codes
    )
    assert labelled.sort_values("area_id").label.tolist() == [
        "Europe",
        "Africa",
        "Americas",
        "Oceania",
        "Asia",
        None,
        "Europe",
    ]
    with pytest.warns(LabelMismatchWarning):
        assert_rows_equal(
            given(wellbeing=dict(continent=[4, 2])).run(data_quality.label_codes),
            [(1, 4, 2, None), (2, 2, 1, None)],
        )


def test_expand_grid_and_dummy_encode(given):
    tables = given(
        wages=dict(
            record_id=[1, 1, 2, 3],
            age=[20, 20, 30, None],
            year=2020,
            education=["b", "b", None, "B"],
        ),
        wage_feed=dict(education=["B", "b", "c", None]),
    )
    grid = [
        (20, 2020, "B", 0),
        (20, 2020, "b", 1),
        (30, 2020, "B", 0),
        (30, 2020, "b", 0),
    ]
    assert_rows_equal(tables.run(wage_tables.expand_grid), grid)
    assert_rows_equal(
        tables.run(wage_features.dummy_encode),
        [(n, "education_b", v) for n, v in enumerate([0, 1, None, None], 1)],
    )


def test_recipe_is_fitted_on_training_rows_only(given):
    ids = first_by_digest(range(4), 4, 1671)
    tables = given(
        wages=dict(
            record_id=ids,
            age=[20, 30, 40, 99],
            year=[2010, 2012, 2014, 1900],
            education=list("baaz"),
            wage=1.0,
        )
    )
    expected = [
        ("normalize", "age", "mean", 30),
        ("normalize", "age", "sd", 10),
        ("normalize", "year", "mean", 2012),
    ]
    expected += [
        ("normalize", "year", "sd", 2),
        ("dummy", "education", "a", 1),
        ("dummy", "education", "b", 2),
    ]
    expected += [
        ("spline", "age", f"knot_{n}", knot)
        for n, knot in enumerate([-1, -0.6, -0.2, 0.2, 0.6, 1])
    ]
    expected += [("spline", "year", "knot_0", -1), ("spline", "year", "knot_1", 1)]
    assert_rows_equal(tables.run(wage_features.recipe_state), expected)


def test_regression_by_area(given):
    # Five points on wage = 10 + 2 age + 3 year, each with residuals +1 and -1. Area 2 is one record below the minimum.
    points = [
        (age, year, 10.0 + 2 * age + 3 * year + residual)
        for age, year in [(0, 0), (1, 0), (0, 1), (2, 3), (5, 1)]
        for residual in (1, -1)
    ]
    age, year, wage = map(list, zip(*points, *points[:9]))
    fits = given(
        wages=dict(area_id=[1] * 10 + [2] * 9, age=age, year=year, wage=wage)
    ).run(wage_tables.ols_by_area)
    assert_rows_equal(
        fits,
        [(1, 10, 10, 2, 3, 1 - 10 / 327.6, math.sqrt(10 / 7)), (2, 9, *[None] * 5)],
    )


def test_medians_and_outliers(given):
    tables = given(
        wages=dict(
            area_id=1,
            job_title=["z", "b", "a", "b", ""],
            wage=[-1.5, 2.0, 3.0, 4.0, 7.0],
        )
    )
    assert_rows_equal(
        tables.run(wage_tables.reorder_levels),
        [("z", 1, -1.5, 1), ("a", 1, 3, 2), ("b", 2, 3, 3), ("", 1, 7, 4)],
    )
    # The Tukey fences are -1 and 7. A wage exactly on a fence is not an outlier.
    assert_rows_equal(
        tables.run(wage_tables.wage_outliers_by_area), [(1, 1, -1.5, 2, 4, "low")]
    )
