"""Test that empty or constant input produces nulls rather than errors or floating-point noise."""

import pytest

from foldwise.plans import (
    wage_features,
)
from foldwise.sources.tables import NUMBER, SCHEMAS, TEXT
from foldwise.streaming import wage_feed
from tests.support.made_up import START
from tests.support.tables import Tables, write_table


@pytest.fixture(scope="module", params=[0, 150], ids=["empty", "constant"])
def flat(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("flat")
    for name in ("wellbeing", "governance", "wages", "wage_feed"):
        row = {
            field.name: {NUMBER: 0.1, TEXT: "Autocracy"}.get(field.dataType, 3)
            for field in SCHEMAS[name]
        }
        keys = [
            dict(area_id=n, record_id=n, message_id=n) for n in range(request.param)
        ]
        timestamps = dict(sent_at=START, received_at=START)
        write_table(
            input_dir / f"{name}.parquet",
            name,
            [row | key | timestamps for key in keys],
        )
    return Tables(spark, input_dir)


@pytest.mark.parametrize(
    ("analysis", "rows", "undefined"),
    [
        (wage_features.polynomial_basis, None, "age_poly_1 age_poly_2 age_poly_3"),
        (wage_feed.stream_ols_update, 3, "estimate std_error"),
    ],
)
def test_undefined_values_are_null(flat, analysis, rows, undefined):
    result = flat.run(analysis)
    assert rows in (None, len(result))
    assert result[undefined.split()].isna().all(axis=None)
