import pytest

from foldwise.operators import cleaning
from tests.support.tables import assert_rows_equal


@pytest.mark.parametrize(
    ("key", "problem"),
    [("id % 9", "'0' is repeated in 2"), ("nullif(id, 4)", "missing in 1")],
)
def test_require_unique_key_reports_duplicate_and_null_keys(spark, key, problem):
    with pytest.raises(cleaning.RowKeyError, match=problem):
        cleaning.require_unique_key(spark.range(10).selectExpr(f"{key} AS key"), "key")


def test_null_nan_and_infinity_are_missing_but_empty_string_is_not(spark):
    rows = [
        (1, 0.0, ""),
        (2, None, "x"),
        (3, float("nan"), None),
        (4, float("-inf"), "x"),
    ]
    df = spark.createDataFrame(rows, "id int, x double, text string")
    reasons_df = df.select(
        "id", cleaning.missing_reason(df, ["x", "text"]).alias("reason")
    )
    assert_rows_equal(
        reasons_df,
        [(1, None), (2, "missing x"), (3, "missing x, text"), (4, "missing x")],
    )
    assert_rows_equal(cleaning.drop_incomplete(df), [rows[0]])


def test_label_levels_assigns_labels_in_code_order(spark):
    df = spark.createDataFrame(
        [(1, 30.0), (2, 4.0), (3, None), (4, float("nan"))], "id int, code double"
    )
    labelled_df = cleaning.label_levels(df, "code", ["low", "high"])
    assert_rows_equal(
        labelled_df.drop("code"),
        [(1, 2, "high"), (2, 1, "low"), (3, None, None), (4, None, None)],
    )
    with pytest.warns(cleaning.LabelMismatchWarning, match="2 levels"):
        unlabelled_df = cleaning.label_levels(df, "code", ["only"])
    assert_rows_equal(
        unlabelled_df.drop("code"),
        [(1, 2, None), (2, 1, None), (3, None, None), (4, None, None)],
    )


def test_attach_columns_joins_on_key(spark):
    predictions_df = spark.range(2, 0, -1).selectExpr("id", "id / 2 AS pred")
    assert_rows_equal(
        cleaning.attach_columns(spark.range(3), predictions_df, "id"),
        [(0, None), (1, 0.5), (2, 1.0)],
    )
    with pytest.raises(ValueError, match="pred"):
        cleaning.attach_columns(predictions_df, predictions_df, "id")
