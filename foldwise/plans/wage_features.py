"""Feature transformers fitted on the wage records and applied to new records without refitting."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.features.bases import NaturalSpline, OrthogonalPolynomial
from foldwise.features.dummies import DummyEncode
from foldwise.features.imputation import KnnImpute
from foldwise.features.scaling import Standardize
from foldwise.features.stages import RoleAssigner, get_fitted_params
from foldwise.models.storage import load_model, save_model
from foldwise.operators.splits import get_train_rows
from foldwise.plans.samples import (
    WAGE_PREDICTORS,
    deduplicate_messages,
    prepare_wage_records,
    wage_split,
)
from foldwise.runtime import materialize
from foldwise.sources.store import Store
from foldwise.sources.tables import load_table


def _load_train_and_feed_ages(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    train_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=["age"]
    )
    return train_df, deduplicate_messages(
        load_table(spark, input_dir, "wage_feed"), ["age"]
    )


def recipe_state(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the wage model's feature pipeline on the training set, save it, and return its fitted parameters."""
    pipeline = Pipeline(
        stages=[
            RoleAssigner("wage", WAGE_PREDICTORS, ids=["record_id"]),
            Standardize(["age", "year"]),
            DummyEncode("education"),
            NaturalSpline("age", df=5),
            NaturalSpline("year", df=1),
        ]
    )
    model_table = Store(spark, output_dir).table("recipe")
    save_model(
        pipeline.fit(get_train_rows(wage_split(load_table(spark, input_dir, "wages")))),
        model_table,
    )
    return get_fitted_params(spark, load_model(model_table))


def dummy_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dummy-encode education for each feed message, using the levels seen in the wage table."""
    encoder = DummyEncode("education").fit(load_table(spark, input_dir, "wages"))
    feed_df = deduplicate_messages(
        load_table(spark, input_dir, "wage_feed"), ["education"]
    )
    return encoder.transform_long(feed_df).drop("education")


def knn_impute_categories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return imputed values for missing education and job class, using the mode of the three nearest neighbours."""
    categorical_columns = ["education", "jobclass"]
    columns = ["age", "year", "wage", *categorical_columns]
    records_df = materialize(
        prepare_wage_records(
            load_table(spark, input_dir, "wages"), required=(), also=columns
        )
    )
    return (
        KnnImpute("record_id", 3, columns, targets=categorical_columns)
        .fit(records_df)
        .fills(records_df)
    )


def polynomial_basis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an orthonormal cubic polynomial basis for age on the wage table and apply it to each feed message."""
    train_df, feed_df = _load_train_and_feed_ages(spark, input_dir)
    basis = OrthogonalPolynomial("age", degree=3).fit(train_df)
    return basis.transform(
        feed_df.withColumn("age", F.when(F.lit(basis.is_full), F.col("age")))
    ).drop("age")


def natural_spline_basis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a natural spline basis for age (5 degrees of freedom) on the wage table and apply it to each feed message."""
    train_df, feed_df = _load_train_and_feed_ages(spark, input_dir)
    return NaturalSpline("age", df=5).fit(train_df).transform(feed_df)
