"""Data quality checks on the raw input tables: keys, missing values, summaries and drift. Counts include duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import profiling
from foldwise.operators.cleaning import (
    columns_of_type,
    find_key_violations,
    label_levels,
)
from foldwise.operators.two_sample import ks_two_sample
from foldwise.plans.samples import (
    CONTINENTS,
    deduplicate_messages,
    prepare_wage_records,
    with_continent_labels,
)
from foldwise.runtime import run_concurrently, union_all
from foldwise.sources.tables import load_table

INPUT_TABLES = ("wellbeing", "governance", "wages")
CANDIDATE_KEYS = {
    "wellbeing": "area_name",
    "governance": "area_id",
    "wages": "record_id",
}
DRIFT_VARIABLES = ("wage", "age", "year")


def _profile_tables(
    spark: SparkSession,
    input_dir: str,
    profile: Callable[[DataFrame], DataFrame],
    names: Sequence[str] = INPUT_TABLES,
) -> DataFrame:
    def profile_table(name: str) -> DataFrame:
        return profile(load_table(spark, input_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        run_concurrently(spark, [partial(profile_table, name) for name in names])
    )


def row_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the null and duplicate values in each table's candidate key."""
    return union_all(
        find_key_violations(load_table(spark, input_dir, name), key).select(
            F.lit(f"{name}.{key}").alias("candidate"), "*"
        )
        for name, key in CANDIDATE_KEYS.items()
    )


def missing_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the null, NaN and infinite values in every column of the input tables."""
    return _profile_tables(spark, input_dir, profiling.missing_summary)


def skim_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise every numeric measure of the governance and wage tables, with exact quartiles."""

    def profile(df: DataFrame) -> DataFrame:
        return profiling.numeric_summary(df, columns_of_type(df, "int", "double"))

    return _profile_tables(spark, input_dir, profile, ["governance", "wages"])


def skim_categorical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise every string column: null count, distinct count, lengths, blanks and mode."""
    return _profile_tables(
        spark,
        input_dir,
        lambda df: profiling.text_summary(df, columns_of_type(df, "string")),
    )


def top_category_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the four most frequent values and their counts for every string column, including continent labels."""

    def profile(df: DataFrame) -> DataFrame:
        labelled_df = with_continent_labels(df) if "continent" in df.columns else df
        return profiling.top_counts(labelled_df, columns_of_type(labelled_df, "string"))

    return _profile_tables(spark, input_dir, profile)


def label_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map the observed continent codes to labels by sort order, regardless of their actual values.

    If there are not exactly five distinct codes, warn about the mismatch and assign no labels.
    """
    codes_df = load_table(spark, input_dir, "wellbeing").select("area_id", "continent")
    return label_levels(codes_df, "continent", CONTINENTS).withColumnRenamed(
        "continent", "code"
    )


def approx_quantile_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate all percentiles of every continuous column in a single pass."""
    return _profile_tables(
        spark,
        input_dir,
        lambda df: profiling.approx_percentiles(df, columns_of_type(df, "double")),
    )


def approx_distinct_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of each string and ID column to distinguish categorical columns from keys."""
    return _profile_tables(
        spark,
        input_dir,
        lambda df: profiling.approx_distinct(
            df, columns_of_type(df, "string", "bigint")
        ),
    )


def feed_drift_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check wage, age and year for drift between the baseline records and the feed, using two-sample KS tests."""
    base_df = prepare_wage_records(
        load_table(spark, input_dir, "wages"), required=(), also=DRIFT_VARIABLES
    )
    feed_df = deduplicate_messages(
        load_table(spark, input_dir, "wage_feed"), DRIFT_VARIABLES
    )
    combined_df = base_df.selectExpr(*DRIFT_VARIABLES, "true AS is_base").union(
        feed_df.selectExpr(*DRIFT_VARIABLES, "false")
    )
    results_df = ks_two_sample(combined_df, DRIFT_VARIABLES, "is_base")
    return results_df.withColumnsRenamed({"n_first": "n_base", "n_second": "n_feed"})
