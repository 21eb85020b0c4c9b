"""Jobs that ingest delivered Stata and Excel files into tables and train models on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.models.linear import LeastSquares
from foldwise.operators.cleaning import nan_to_null, get_latest_per_key
from foldwise.operators.metrics import holdout_report
from foldwise.operators.splits import get_train_rows
from foldwise.plans.samples import (
    HAPPINESS_MEASURES,
    HAPPINESS_PREDICTORS,
    happiness_split,
    load_areas,
)
from foldwise.runtime import materialize
from foldwise.sources.deliveries import (
    DELIVERY_ORDER_COLUMNS,
    split_valid_and_quarantined,
    decode_files,
    ingest_files,
    load_deliveries,
)
from foldwise.sources.excel import read_workbook
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.stata import read_stata
from foldwise.sources.store import Store
from foldwise.sources.tables import SCHEMAS, table_fingerprint


def ingest_stata_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest Stata files into one typed table and quarantine unreadable files. Reruns read only new files."""
    deliveries = load_deliveries(spark, input_dir, "wellbeing_files")
    return ingest_files(
        deliveries, read_stata, SCHEMAS["wellbeing"], Store(spark, output_dir)
    )


def ingest_excel_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest Excel workbooks into one typed table and quarantine unreadable files. Reruns read only new files."""
    deliveries = load_deliveries(spark, input_dir, "governance_files")
    return ingest_files(
        deliveries, read_workbook, SCHEMAS["governance"], Store(spark, output_dir)
    )


def merge_governance_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert area records from delivered workbooks into a stored copy of the governance table.

    The latest delivery for an area replaces its entire row. The result includes the source `file_id` and an
    `action` of 'updated', 'inserted' or 'kept'. If the governance table has changed since the last run,
    the copy is rebuilt with all previously merged deliveries applied on top.
    """
    store = Store(spark, output_dir)
    governance_df = load_areas(spark, input_dir, "governance")
    deliveries = load_deliveries(spark, input_dir, "governance_files")
    decoded_df = materialize(
        decode_files(deliveries, read_workbook, SCHEMAS["governance"])
    )
    valid_df, quarantine_df = split_valid_and_quarantined(
        decoded_df, required=["area_id", "country"]
    )
    store.write("quarantine", quarantine_df)

    target_table = KeyedTable(
        store.table("current_areas"), "area_id", DELIVERY_ORDER_COLUMNS
    )
    base_df = nan_to_null(governance_df).unionByName(
        valid_df.limit(0), allowMissingColumns=True
    )
    target_table.start_from(base_df, table_fingerprint(spark, input_dir, "governance"))
    target_table.upsert(valid_df)
    merged_df = target_table.read().join(
        governance_df.selectExpr("area_id", "true AS existed"), "area_id", "left"
    )
    action = (
        F.when(F.isnull("file_id"), "kept")
        .when(F.col("existed"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select(*governance_df.columns, "file_id", action.alias("action"))


def stata_files_to_model_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate a happiness model from raw Stata files, using the latest record for each area."""
    store = Store(spark, output_dir)
    deliveries = load_deliveries(spark, input_dir, "wellbeing_files")
    decoded_df = materialize(decode_files(deliveries, read_stata, SCHEMAS["wellbeing"]))
    valid_df, quarantine_df = split_valid_and_quarantined(
        decoded_df, required=["area_id"]
    )
    areas_df = materialize(
        get_latest_per_key(valid_df, "area_id", DELIVERY_ORDER_COLUMNS).select(
            "area_id", *HAPPINESS_MEASURES
        )
    )
    split_df = happiness_split(areas_df)
    model = LeastSquares("happiness", HAPPINESS_PREDICTORS).fit(
        get_train_rows(split_df)
    )
    scored_df = model.transform(split_df)

    def build_report() -> DataFrame:
        row_counts = {
            "n_read": decoded_df.dropna(subset="row_no").count(),
            "n_areas": areas_df.count(),
        }
        return holdout_report(scored_df, "happiness").selectExpr(
            *(f"{n}L AS {name}" for name, n in row_counts.items()), "*"
        )

    tables = {
        "report": build_report,
        "quarantine": quarantine_df,
        "coefficients": model.coefficients(spark),
        "test_predictions": scored_df.filter("NOT is_train"),
    }
    return store.write_all(tables)["report"]
