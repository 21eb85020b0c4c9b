"""Tests for quantiles, ranks and other operators that must handle very large groups."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from foldwise.operators import metrics, ordering, quantiles
from tests.support.tables import assert_rows_equal


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions as they do in large tables."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows: half share one hot key, a fifth have a null key, and a third tie for the maximum value."""
    rng = np.random.default_rng(3)
    group = rng.choice(
        np.array(["hot", None, *"abcdefghij"], dtype=object),
        900,
        p=[0.5, 0.2, *[0.03] * 10],
    )
    value = np.where(rng.random(900) < 1 / 3, 9.0, rng.normal(size=900).round(1))
    return pd.DataFrame(
        dict(id=range(900), group=group, value=value, weight=rng.integers(1, 5, 900))
    )


def test_order_statistics_are_exact_for_edge_case_values_over_multiple_passes(spark):
    rng = np.random.default_rng(0)
    series = [
        1e9 + rng.random(400) * 1e-3,
        np.append(
            rng.normal(size=400) * 10.0 ** rng.integers(-300, 300, 400),
            [1.7e308, -1.7e308, 0, -0.0],
        ),
        np.append(np.full(300, 2.5), np.nextafter(2.5, [0, 9])),
    ]
    pdf = pd.concat(
        pd.DataFrame(
            dict(series=series_id, value=values, weight=rng.integers(1, 4, len(values)))
        )
        for series_id, values in enumerate(series)
    )
    stats = quantiles.compute_order_statistics(
        spark.createDataFrame(pdf), 4, lambda n: [1, n // 3, n - 5, n], 64
    )
    for series_id, group in pdf.groupby("series"):
        expanded = np.sort(np.repeat(group.value, group.weight))
        assert stats[series_id].n == len(expanded) and len(stats[series_id].values) == 4
        assert stats[series_id].values == {
            rank: expanded[rank - 1] for rank in stats[series_id].values
        }
    assert math.isnan(stats[3].quantile(Fraction(1, 2)))


def test_running_totals_carry_across_range_partitions(spark, skewed):
    result = ordering.with_running_totals(
        spark.createDataFrame(skewed), ["group"], ["value", "id"], ["weight"]
    ).toPandas()
    assert result[result.group == "hot"][ordering.PARTITION_ID_COL].nunique() >= 4
    assert result[ordering.PARTITION_ID_COL].value_counts().max() < len(skewed) / 4
    weights = skewed.sort_values(["value", "id"]).groupby("group", dropna=False).weight
    expected = skewed.assign(
        weight_before=weights.cumsum() - skewed.weight,
        weight_total=weights.transform("sum"),
    )
    assert_rows_equal(result.drop(columns=ordering.PARTITION_ID_COL), expected, ["id"])


def test_group_quantiles(spark, skewed):
    pdf = skewed.dropna()
    probabilities = {"low": Fraction(0), "tenth": Fraction(1, 10), "top": Fraction(1)}
    result = quantiles.with_group_quantiles(
        spark.createDataFrame(pdf), "id", ["group"], "value", probabilities
    )
    groups = pdf.groupby("group").value
    assert_rows_equal(
        result,
        pdf.assign(
            **{
                name: groups.transform("quantile", float(p))
                for name, p in probabilities.items()
            }
        ),
    )


@pytest.mark.parametrize("n", [1, 12])
def test_top_n_per_group_keeps_all_ties(spark, skewed, n):
    ranks = skewed.groupby("group", dropna=False).value.rank(
        method="min", ascending=False
    )
    result = ordering.top_n_per_group(
        spark.createDataFrame(skewed), "id", ["group"], "value", n
    )
    assert_rows_equal(result, skewed.assign(rank=ranks)[ranks <= n], ["id"])


def test_head_rows_deduplicates_and_handles_short_tables(spark):
    df = spark.range(300).selectExpr("id % 100 AS key")
    assert_rows_equal(ordering.head_rows(df, "key", n=2, skip=3), [(4, 3), (5, 4)])
    assert_rows_equal(
        ordering.head_rows(df.filter("key > 97"), "key"), [(1, 98), (2, 99)]
    )
