"""Helpers for running streaming queries with the `availableNow` trigger."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from foldwise.functions.arrays import to_vector
from foldwise.sources.store import Store

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this context, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the first row received for each ID. No watermark is used, as duplicates can arrive arbitrarily late.

    Streaming deduplication has no map-side step, so each task deduplicates its Arrow batches before the shuffle.
    This keeps a heavily duplicated ID from skewing one partition.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(to_vector(batch[id_column]), return_index=True)[1]
            )

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])


def run_available_now(writer: DataStreamWriter, store: Store) -> None:
    """Process all input that has arrived since the store's checkpoint, then return."""
    with _use_rocksdb_state_store(store.spark):
        query = (
            writer.option("checkpointLocation", store.path("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_streaming_summary(
    summary_df: DataFrame, store: Store, name: str
) -> DataFrame:
    """Publish a small streaming aggregate as a new table version after each batch, and return the latest version."""
    table = store.table(name, summary_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.write(batch_df, f"batch{batch_id}")

    run_available_now(
        summary_df.writeStream.outputMode("complete").foreachBatch(write_batch), store
    )
    return table.read()
