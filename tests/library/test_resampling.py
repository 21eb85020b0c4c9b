import numpy as np
import pandas as pd
import pytest

from foldwise.operators import resampling, splits
from tests.support import brute
from tests.support.tables import assert_rows_equal


def sizes(split_df):
    return tuple(split_df.agg(*splits.split_count_exprs()).first())


def test_stratified_split_floors_train_size_per_stratum(spark):
    df = spark.range(136)
    assert sizes(splits.stratified_split(df, "id", 0.6, 1)) == (81, 55)
    assert sizes(
        splits.stratified_split(df, "id", 0.6, 1, splits.quantile_strata(df, "id"))
    ) == (80, 56)
    labeled_df = spark.range(166).selectExpr("id", "id < 72 AS class")
    assert sizes(
        splits.stratified_split(
            labeled_df, "id", 0.75, 1, splits.class_strata(labeled_df, "class")
        )
    ) == (124, 42)


def test_train_fraction_uses_exact_decimal_arithmetic(spark):
    assert sizes(splits.stratified_split(spark.range(100), "id", 0.29, 1)) == (29, 71)


def test_split_is_exact_on_repartitioned_input_when_initial_band_misses(spark):
    df = spark.range(500).selectExpr("concat('key ', id) AS key").repartition(13)
    overestimated_strata = splits.Strata(splits.single_stratum(df).number, [10**12])
    expected_train, _ = brute.split(df.toPandas(), "key", 0.7, 5)
    assert_rows_equal(
        splits.get_train_rows(
            splits.stratified_split(df, "key", 0.7, 5, overestimated_strata)
        ),
        expected_train,
    )


def test_rejects_null_strata_and_out_of_range_fractions(spark):
    df = spark.range(20).selectExpr("id", "nullif(id, 3) AS x")
    with pytest.raises(ValueError, match="no stratum"):
        splits.stratified_split(df, "id", 0.5, 1, splits.quantile_strata(df, "x"))
    with pytest.raises(ValueError, match="between 0 and 1"):
        splits.stratified_split(df, "id", 60, 1)


def test_stable_split_preserves_assignments_as_table_grows(spark):
    small_df, large_df = (
        splits.stable_split(spark.range(n), "id", 0.75, 9) for n in (1000, 40_000)
    )
    assert small_df.exceptAll(large_df).isEmpty()
    assert abs(sizes(large_df)[0] - 30_000) < 3 * 200


def test_leave_one_out_holds_out_one_row_per_fold(spark):
    plan = resampling.leave_one_out(spark.range(50), "id", seed=2)
    shuffled_pdf = brute.seeded_shuffle(pd.DataFrame({"id": range(50)}), "id", 2, rep=1)
    assert_rows_equal(
        plan.holdout, shuffled_pdf.assign(rep=1, fold=range(1, plan.folds + 1))
    )


def test_multi_block_bootstrap_is_independent_of_partitioning(spark):
    n = 2 * resampling.BOOTSTRAP_BLOCK_ROWS + 17
    first, second = (
        resampling.bootstrap(spark.range(n).repartition(p), "id", 4, 3).toPandas()
        for p in (1, 7)
    )
    assert_rows_equal(first, second)
    assert first.groupby("rep").weight.agg(["sum", "size"]).eq(n).all(axis=None)


def test_bootstrap_block_weights_follow_multinomial_distribution():
    n = 4 * resampling.BOOTSTRAP_BLOCK_ROWS + 500
    n_resamples = 1000
    block_weights = [
        resampling.compute_block_weights(n, block, 1, n_resamples) for block in range(5)
    ]
    totals = np.array([b.sum(axis=0) for b in block_weights])
    fractions = np.array([len(b) / n for b in block_weights])
    assert (totals.sum(axis=0) == n).all()
    np.testing.assert_allclose(totals.mean(axis=1), n * fractions, rtol=0.01)
    np.testing.assert_allclose(
        totals.var(axis=1), n * fractions * (1 - fractions), rtol=0.2
    )
    assert np.mean(np.vstack(block_weights) == 0) == pytest.approx(
        np.exp(-1), abs=0.001
    )
