"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwise.plans.samples import HAPPINESS_MEASURES
from foldwise.runtime import cached
from foldwise.sources.deliveries import (
    DELIVERY_ORDER_COLUMNS,
    split_valid_and_quarantined,
    decode_files,
    with_delivery_fields,
)
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.stata import read_stata
from foldwise.sources.store import Store
from foldwise.sources.tables import SCHEMAS, stream_table
from foldwise.streaming.runner import run_available_now


def stream_ingest_stata_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Decode Stata files as they arrive, and upsert the latest observation for each area.

    A late-arriving older delivery never overwrites a newer one. Each batch appends one commit to `quarantine`.
    """
    store = Store(spark, output_dir)
    schema = SCHEMAS["wellbeing"]
    areas_table = KeyedTable(
        store.table("current_areas", with_delivery_fields(schema)),
        "area_id",
        DELIVERY_ORDER_COLUMNS,
    )
    quarantine_table = store.table("quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_files(batch_df, read_stata, schema)) as decoded_df:
            valid_df, quarantined_df = split_valid_and_quarantined(
                decoded_df, ["area_id"]
            )
            label = f"batch{batch_id}"
            latest_commit = quarantine_table.newest()
            if latest_commit is None or latest_commit.label != label:
                quarantine_table.write(quarantined_df, label)
            areas_table.upsert(valid_df)

    deliveries_df = stream_table(spark, input_dir, "wellbeing_files", files_per_batch)
    run_available_now(deliveries_df.writeStream.foreachBatch(process_batch), store)
    return areas_table.read().select(
        "area_id", "file_id", "country", "continent", *HAPPINESS_MEASURES
    )
