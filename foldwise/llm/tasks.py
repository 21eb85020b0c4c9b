"""Helpers for running Python text processing inside Spark tasks with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions.columns import column
from foldwise.operators.joins import unique_column_name

# Bytes of text processed at a time. Intermediate arrays use tens of times as much memory.
SLICE_BYTES = 1 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * SLICE_BYTES


def sanitize_text(col_name: str) -> Column:
    """Return the column as valid UTF-8 text, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def hash_range_index(hash_col: Column, num_ranges: int) -> Column:
    """Return the index of a hash's range, with the 64-bit space split into `num_ranges` equal, ascending ranges."""
    return F.shiftright((F.shiftright(hash_col, 32) + 2**31) * num_ranges, 32).cast(
        "int"
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is less than `limit`."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split an array of texts or lists into slices small enough to process at once."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return slice_by_weight(length_func(values).to_numpy(), SLICE_BYTES)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already configured.

    Spark's default is 64 MB, and a task holds several off-heap copies of a batch while sending it to Python.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def with_batch_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to each slice of `inputs`. The first input is the text.

    Only `inputs` are sent to Python, so Spark can still prune the other columns.
    """
    _limit_arrow_batch_size(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0]):
                outputs = func(*(values[row_slice] for values in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(outputs, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Mark the UDF as nondeterministic so that a filter on an output column does not evaluate it twice.
    batch_udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    result_col = unique_column_name(df, "found")
    return (
        df.withColumn(result_col, batch_udf(*inputs))
        .withColumns({name: F.col(result_col)[name] for name in return_type.names})
        .drop(result_col)
    )


def flat_map(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Apply `func` to each slice of `inputs`, producing any number of rows. The first input is the text."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(0)):
                yield pa.record_batch(
                    list(func(*batch[row_slice].columns)), arrow_schema
                )

    aliased_inputs = [value.alias(f"input_{i}") for i, value in enumerate(inputs)]
    return df.select(*aliased_inputs).mapInArrow(process_batches, schema)


class _PickleByValue:
    """Unpickles to the wrapped value, even where this package is not installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class BoundedCache(dict):
    """Memoizes a function, clearing the cache when a new entry would exceed `max_size`."""

    def __init__(self, func: Callable, max_size: int):
        self.function, self.limit = func, max_size

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        result = self[key] = self.function(key)
        return result
