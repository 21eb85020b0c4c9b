"""Streaming jobs that profile, score and model wage records."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.aggregates import sample_sd
from foldwise.models.storage import load_model, save_model
from foldwise.operators.cleaning import unpivot_numeric
from foldwise.operators.metrics import regression_metrics
from foldwise.plans.samples import WAGE_MODEL_COLUMNS, prepare_wage_records
from foldwise.plans.wage_models import additive_workflow, cubic_workflow
from foldwise.runtime import materialize
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.store import Store
from foldwise.sources.tables import load_table, stream_table
from foldwise.streaming.runner import (
    run_available_now,
    publish_streaming_summary,
    deduplicate_by_id,
)
from foldwise.streaming.running_fit import IncrementalFit

SENT_DATE_EXPR = "date(coalesce(sent_at, received_at)) AS sent_date"


def _read_message_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None, *columns: str
) -> DataFrame:
    feed_df = stream_table(spark, input_dir, "wage_feed", files_per_batch)
    return deduplicate_by_id(feed_df.selectExpr("message_id", *columns), "message_id")


def _load_or_fit_model(
    store: Store, input_dir: str, pipeline: Pipeline
) -> PipelineModel:
    """Load the model, fitting and saving it only on the first run so that restarts score with the same model."""
    model_table = store.table("model")
    if model_table.newest() is None:
        save_model(
            pipeline.fit(
                materialize(
                    prepare_wage_records(load_table(store.spark, input_dir, "wages"))
                )
            ),
            model_table,
        )
    return load_model(model_table)


def stream_daily_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily missing rates and summary statistics for age and wage. Late messages count on their sent date."""
    messages_df = _read_message_stream(
        spark, input_dir, files_per_batch, SENT_DATE_EXPR, "age", "wage"
    )
    unpivoted_df = unpivot_numeric(messages_df, ["age", "wage"], keep=["sent_date"])
    profile_df = unpivoted_df.groupBy("sent_date", "variable").agg(
        F.expr("count(*) AS n"),
        F.expr("count(*) - count(value) AS n_miss"),
        F.expr("100 * (count(*) - count(value)) / count(*) AS pct_miss"),
        F.expr("avg(value) AS mean"),
        sample_sd("value").alias("sd"),
        F.expr("min(value) AS min_value"),
        F.expr("max(value) AS max_value"),
    )
    return publish_streaming_summary(
        profile_df, Store(spark, output_dir), "daily_profile"
    )


def stream_score_feed(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score incoming records with the cubic age model, appending each prediction exactly once."""
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, input_dir, cubic_workflow())
    messages_df = _read_message_stream(
        spark, input_dir, files_per_batch, "record_id", "age"
    )
    scored_df = model.transform(messages_df).select(*messages_df.columns, "pred")
    run_available_now(
        scored_df.writeStream.format("parquet").option(
            "path", store.path("predictions")
        ),
        store,
    )
    return spark.read.schema(scored_df.schema).parquet(store.path("predictions"))


def stream_daily_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the additive wage model's daily error metrics to monitor model drift."""
    store = Store(spark, output_dir)
    model = _load_or_fit_model(store, input_dir, additive_workflow())
    scored_df = model.transform(
        _read_message_stream(
            spark, input_dir, files_per_batch, SENT_DATE_EXPR, *WAGE_MODEL_COLUMNS
        )
    )
    metrics_df = regression_metrics(scored_df, "wage", by=["sent_date"]).filter("n > 0")
    return publish_streaming_summary(metrics_df, store, "daily_metrics")


def stream_ols_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a linear regression of wage on age and year as records and corrections arrive."""
    store = Store(spark, output_dir)
    predictors = ["age", "year"]
    feed_df = stream_table(spark, input_dir, "wage_feed", files_per_batch)
    updates_df = feed_df.select(
        "record_id", "sent_at", "message_id", *predictors, "wage"
    )
    records_table = KeyedTable(
        store.table("current_records", updates_df.schema),
        "record_id",
        ["sent_at", "message_id"],
    )
    fit = IncrementalFit(records_table, store.table("moments"), "wage", predictors)
    coefficients_table = store.table("coefficients")

    def compute_coefficients() -> DataFrame:
        model = fit.model()
        is_full_rank = F.lit(model.rank == len(predictors))
        stat_columns = (
            F.when(is_full_rank, F.col(name)).alias(name)
            for name in ("estimate", "std_error")
        )
        return model.coefficients(spark).select(
            "term", *stat_columns, F.lit(model.n).cast("bigint").alias("nobs")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fit.update(batch_df, batch_id)
        coefficients_table.write(compute_coefficients(), f"batch{batch_id}")

    run_available_now(updates_df.writeStream.foreachBatch(process_batch), store)
    return (
        coefficients_table.read()
        if coefficients_table.newest()
        else compute_coefficients()
    )
