"""Jobs that publish and explore the wage records. Duplicate records are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.many_fits import least_squares_by_group
from foldwise.operators import combinations, ordering, quantiles
from foldwise.operators.cleaning import drop_incomplete, missing_reason, nan_to_null
from foldwise.operators.shapes import outliers_by_group
from foldwise.plans.samples import WAGE_MODEL_COLUMNS, prepare_wage_records
from foldwise.sources.store import Store
from foldwise.sources.tables import load_table


def publish_wage_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid wage records as the `wages` dataset and quarantine the rest with a rejection reason.

    The output directory can then be used as the input directory for the wage analyses.
    """
    store = Store(spark, output_dir)
    raw_df = load_table(spark, input_dir, "wages")
    flagged_df = raw_df.withColumn("reason", missing_reason(raw_df, WAGE_MODEL_COLUMNS))
    store.write_all(
        {
            "wages": drop_incomplete(raw_df, WAGE_MODEL_COLUMNS).distinct(),
            "quarantine": flagged_df.dropna(subset="reason").distinct(),
        }
    )
    return store.read("wages")


def head_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first six wage records, ordered by `record_id` for a deterministic preview."""
    records_df = load_table(spark, input_dir, "wages").select(
        "record_id", "year", "age", "education", "wage"
    )
    return nan_to_null(ordering.head_rows(records_df, "record_id"))


def reorder_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank job titles by median wage."""
    records_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=["job_title", "wage"]
    )
    levels_df = quantiles.rank_levels_by_median(
        records_df, "record_id", "job_title", "wage"
    )
    return levels_df.withColumnRenamed("median", "median_wage")


def top_n_per_group(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top five records by absolute wage in each area, including ties."""
    records_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=["wage"], also=["area_id"]
    )
    top_df = ordering.top_n_per_group(
        records_df.withColumn("size", F.abs("wage")),
        "record_id",
        ["area_id"],
        "size",
        5,
    )
    return top_df.selectExpr("record_id", "area_id", "wage", "rank AS wage_rank")


def expand_grid(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a prediction grid of all observed ages, years and education levels, with a record count per combination."""
    columns = ["age", "year", "education"]
    records_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=(), also=columns
    )
    return combinations.counted_grid(records_df, columns).withColumnRenamed(
        "n", "n_records"
    )


def wage_outliers_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the wage outliers within each area, using the box plot (1.5 * IQR) rule."""
    records_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=["area_id", "wage"]
    )
    return outliers_by_group(records_df, "record_id", ["area_id"], "wage")


def ols_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit an OLS regression of wage on age and year for each area with at least ten records."""
    wages_df = load_table(spark, input_dir, "wages")
    records_df = prepare_wage_records(
        wages_df, required=["area_id", "age", "year", "wage"], by="area_id"
    )
    return least_squares_by_group(
        records_df, ["area_id"], "wage", ["age", "year"], min_rows=10
    )
