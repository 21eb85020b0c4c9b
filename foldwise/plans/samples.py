"""Datasets, column lists and train/test splits shared across analyses to keep their results comparable."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.columns import map_codes_to_labels, log10_of_positive, recode
from foldwise.operators.cleaning import (
    drop_incomplete,
    missing_to_null,
    require_unique_key,
)
from foldwise.operators.resampling import Resamples, vfold_cv
from foldwise.operators.splits import class_strata, quantile_strata, stratified_split
from foldwise.runtime import materialize, get_parallelism
from foldwise.sources.tables import load_table

CONTINENTS = ("Africa", "Americas", "Asia", "Europe", "Oceania")
HAPPINESS_PREDICTORS = (
    "logpercapgdp",
    "socialsupport",
    "healthylifeexpectancy",
    "freedom",
    "generosity",
    "perceptionsofcorruption",
)
HAPPINESS_MEASURES = ("happiness", *HAPPINESS_PREDICTORS)

REGIMES = ("Autocracy", "Flawed Democracy", "Full Democracy", "Mixed Rule")
DEMOCRATIC_REGIMES = ("Flawed Democracy", "Full Democracy")
CLASSES = ("Democracy", "Other")
GOVERNANCE_RANKS = ("stability", "goveff", "ruleoflaw")
GOVERNANCE_INDICATORS = (
    "pop21",
    "literacy",
    "hdi21",
    "logpcgdp",
    "gdpgrowth",
    "gini",
    "efidx",
    *GOVERNANCE_RANKS,
)

WAGE_PREDICTORS = ("education", "age", "year")
WAGE_MODEL_COLUMNS = (*WAGE_PREDICTORS, "wage")
# Approximate maximum number of wage records per task during deduplication.
RECORDS_PER_TASK = 500_000

RESAMPLING_SEED = 1923
NUM_BOOTSTRAPS = 100


def load_areas(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Load an area-level table and validate that `area_id` is non-null and unique."""
    return require_unique_key(load_table(spark, input_dir, table_name), "area_id")


def make_tuning_folds(df: DataFrame, key: str, seed: int) -> Resamples:
    """Build the cross-validation resamples used to tune every model: 10 folds, repeated 3 times."""
    return vfold_cv(df, key, seed, folds=10, repeats=3)


def with_continent_labels(wellbeing_df: DataFrame) -> DataFrame:
    return wellbeing_df.withColumn(
        "continent", map_codes_to_labels("continent", CONTINENTS)
    )


def prepare_happiness_data(wellbeing_df: DataFrame) -> DataFrame:
    """Return the areas with no missing values in happiness or its six predictors."""
    return drop_incomplete(wellbeing_df.select("area_id", *HAPPINESS_MEASURES))


def happiness_split(
    wellbeing_df: DataFrame, share: float = 0.6, seed: int = 2922
) -> DataFrame:
    """Split the areas with complete data into train and test sets, stratified by happiness quartile."""
    complete_df = prepare_happiness_data(wellbeing_df)
    return stratified_split(
        complete_df, "area_id", share, seed, quantile_strata(complete_df, "happiness")
    )


def happiness_tuning_split(wellbeing_df: DataFrame) -> DataFrame:
    """Return a split with a larger training set (80%), for models that resample their training data."""
    return happiness_split(wellbeing_df, share=0.8, seed=10)


def prepare_democracy_data(
    governance_df: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return every area with its ten indicators and a `democracy` label, which is null if `regime` is null."""
    derived_df = governance_df.withColumns(
        {
            "democracy": recode(F.col("regime").isin(*DEMOCRATIC_REGIMES), *CLASSES),
            "logpcgdp": log10_of_positive("gdppercap"),
        }
    )
    return missing_to_null(
        derived_df.select("area_id", *also, "democracy", *GOVERNANCE_INDICATORS),
        GOVERNANCE_INDICATORS,
    )


def prepare_labelled_democracy_data(governance_df: DataFrame) -> DataFrame:
    return prepare_democracy_data(drop_incomplete(governance_df, ["regime"]))


def split_by_class(df: DataFrame, label_col: str, seed: int) -> DataFrame:
    """Split the areas 75/25 into train and test sets, stratified by class."""
    return stratified_split(df, "area_id", 0.75, seed, class_strata(df, label_col))


def prepare_wage_records(
    wages_df: DataFrame,
    required: Sequence[str] = WAGE_MODEL_COLUMNS,
    also: Sequence[str] = (),
    by: str | None = None,
) -> DataFrame:
    """Drop records missing a `required` value and deduplicate the rest. Unused columns are pruned before the shuffle.

    Deduplication runs after the shuffle, with enough partitions to keep each one small. Pass the downstream grouping
    column as `by` to colocate each group, except the largest, in one partition so it yields one partial aggregate.
    """
    records_df = drop_incomplete(wages_df, required).select(
        "record_id", *required, *also
    )
    num_partitions = max(
        get_parallelism(wages_df.sparkSession),
        math.ceil(wages_df.count() / RECORDS_PER_TASK),
    )
    if by is None:
        return records_df.repartition(num_partitions, "record_id").distinct()
    partition_key = _skew_aware_partition_key(records_df, by)
    return (
        records_df.withColumn("_home", partition_key)
        .repartition(num_partitions, "_home")
        .distinct()
        .drop("_home")
    )


def _skew_aware_partition_key(df: DataFrame, by: str) -> Column:
    """Hash the group key, or `record_id` for groups estimated by sampling to exceed 10% of `RECORDS_PER_TASK`."""
    group_hash = F.xxhash64(by)
    record_hash = F.xxhash64("record_id")
    stride = math.ceil(RECORDS_PER_TASK / 1000)
    sample_counts_df = (
        df.filter(F.pmod(record_hash, F.lit(stride)) == 0).groupBy(group_hash).count()
    )
    skewed_hashes = [
        row[0]
        for row in sample_counts_df.filter(
            F.col("count") * stride * 10 > RECORDS_PER_TASK
        ).collect()
    ]
    return F.when(group_hash.isin(skewed_hashes), record_hash).otherwise(group_hash)


def wage_split(wages_df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Split the valid records 75/25 into train and test sets, stratified by wage quartile (added as `stratum`)."""
    records_df = materialize(prepare_wage_records(wages_df, also=also))
    quartiles = quantile_strata(records_df, "wage")
    return stratified_split(records_df, "record_id", 0.75, 1671, quartiles).withColumn(
        "stratum", quartiles.number
    )


def deduplicate_messages(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `message_id` and `columns`, dropping duplicates from redelivered messages."""
    return feed_df.select("message_id", *columns).distinct()
