"""Decode delivered files into typed rows in parallel, and quarantine invalid input.

A deliveries table has one file per row: `file_id`, `file_name`, `delivered_at` and `content`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from foldwise.functions.arrays import to_vector
from foldwise.operators.cleaning import missing_reason
from foldwise.operators.joins import broadcast_if_small
from foldwise.runtime import materialize, ensure_parallelism
from foldwise.sources import files
from foldwise.sources.store import Store
from foldwise.sources.tables import load_table

# Returns a file's row numbers and, for each column, one array per value type.
FileReader = Callable[[bytes], tuple[Sequence[int], dict[str, list[pa.Array]]]]

# Deduplication order: when a row is delivered more than once, the latest by these columns is kept.
DELIVERY_ORDER_COLUMNS = ("delivered_at", "file_id", "row_no")
ROWS_PER_BATCH = 10_000


def load_deliveries(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Load deliveries from the raw files in directory `name` if it exists, otherwise from the input table `name`.

    A raw file's delivery time is its modification time, so a modified file counts as a new delivery.
    """
    directory = Store(spark, input_dir).path(name)
    if not files.exists(spark, directory):
        return load_table(spark, input_dir, name)
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "path AS file_name",
        "convert_timezone('UTC', cast(modificationTime AS timestamp_ntz)) AS delivered_at",
        "content",
    )


def with_delivery_fields(schema: StructType) -> StructType:
    """Return `schema` with the `DELIVERY_ORDER_COLUMNS` fields prepended."""
    types = (TimestampNTZType(), LongType(), LongType())
    return StructType([*map(StructField, DELIVERY_ORDER_COLUMNS, types), *schema])


def _decoded_schema(schema: StructType) -> StructType:
    return with_delivery_fields(schema).add("reason", StringType())


def decode_files(
    deliveries_df: DataFrame, read_file: FileReader, schema: StructType
) -> DataFrame:
    """Decode every file against `schema`, matching columns by name regardless of case and order.

    The result contains the data rows plus one status row per file. A status row has a null `row_no`, and its
    `reason` holds the read error, if any. An unreadable file produces only its status row.
    """
    return _decode_deliveries(ensure_parallelism(deliveries_df), read_file, schema)


def _decode_deliveries(
    deliveries_df: DataFrame, read_file: FileReader, schema: StructType
) -> DataFrame:
    output_schema = _decoded_schema(schema)
    arrow_schema = to_arrow_schema(output_schema)
    data_schema = to_arrow_schema(schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed, row_count = [], 0
            for end, content in enumerate(batch["content"], start=1):
                parsed.append(_try_read_file(content.as_py(), read_file))
                row_count += len(parsed[-1][0]) + 1
                if row_count >= ROWS_PER_BATCH or end == len(batch):
                    yield pa.record_batch(
                        _columns(batch[end - len(parsed) : end], parsed, data_schema),
                        arrow_schema,
                    )
                    parsed, row_count = [], 0

    return deliveries_df.select("file_id", "delivered_at", "content").mapInArrow(
        decode, output_schema
    )


def _try_read_file(
    content: bytes, read_file: FileReader
) -> tuple[Sequence[int], dict[str, list[pa.Array]], str | None]:
    """Return a file's row numbers, its columns keyed by lowercase name, and the read error, if any."""
    if not content:
        return [], {}, "unreadable file: it is empty"
    try:
        row_numbers, columns = read_file(content)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt input can make a parser raise any exception, and one bad file must not fail the others.
        return [], {}, f"unreadable file: {type(error).__name__}: {error}"
    return (
        row_numbers,
        {name.lower(): arrays for name, arrays in reversed(columns.items())},
        None,
    )


def _columns(
    deliveries: pa.RecordBatch, parsed: list[tuple], schema: pa.Schema
) -> list[pa.Array]:
    """Build the output columns for a batch of parsed files: all data rows, then one status row per file."""
    row_numbers, columns, reasons = zip(*parsed)
    sizes = list(map(len, row_numbers))
    file_indices = np.arange(len(parsed))
    source_indices = np.append(np.repeat(file_indices, sizes), file_indices)
    column_chunks = [[pa.array(numbers, pa.int64()) for numbers in row_numbers]]
    column_chunks += [
        [
            _coerce_to_type(cols.get(f.name, []), f.type, size)
            for cols, size in zip(columns, sizes)
        ]
        for f in schema
    ]
    return [
        *(deliveries[name].take(source_indices) for name in DELIVERY_ORDER_COLUMNS[:2]),
        *(
            pa.concat_arrays([*chunks, pa.nulls(len(parsed), chunks[0].type)])
            for chunks in column_chunks
        ),
        pa.concat_arrays(
            [pa.nulls(sum(sizes), pa.string()), pa.array(reasons, pa.string())]
        ),
    ]


def _coerce_to_type(
    arrays: list[pa.Array], data_type: pa.DataType, size: int
) -> pa.Array:
    """Coalesce `arrays` into one array of `data_type`. Empty strings, NaN and incompatible values become null."""
    if pa.types.is_string(data_type):
        coerced = [
            pc.if_else(pc.equal(array, ""), None, array)
            for array in arrays
            if pa.types.is_string(array.type)
        ]
    else:
        numeric = (
            array
            for array in arrays
            if pa.types.is_integer(array.type) or pa.types.is_floating(array.type)
        )
        coerced = [_coerce_to_numeric(array, data_type) for array in numeric]
    return (
        coerced[0]
        if len(coerced) == 1
        else pc.coalesce(*coerced, pa.nulls(size, data_type))
    )


def _coerce_to_numeric(array: pa.Array, data_type: pa.DataType) -> pa.Array:
    if array.type == data_type == pa.int64():
        return array
    numbers = to_vector(array).astype(float, copy=False)
    if pa.types.is_integer(data_type):
        limit = 2.0 ** (data_type.bit_width - 1)
        numbers = np.where(
            (numbers >= -limit) & (numbers < limit) & (numbers == np.floor(numbers)),
            numbers,
            np.nan,
        )
    return pa.array(numbers, data_type, from_pandas=True, safe=False)


def split_valid_and_quarantined(
    decoded_df: DataFrame, required: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split decoded rows into valid and quarantined DataFrames.

    Unreadable files and rows missing a required value are quarantined with a `reason`.
    """
    is_data_row = F.col("row_no").isNotNull()
    reason = F.when(is_data_row, missing_reason(decoded_df, required)).otherwise(
        F.col("reason")
    )
    flagged_df = decoded_df.withColumn("reason", reason)
    return flagged_df.filter(is_data_row & F.isnull("reason")).drop(
        "reason"
    ), flagged_df.filter(F.isnotnull("reason"))


def ingest_files(
    deliveries_df: DataFrame, read_file: FileReader, schema: StructType, store: Store
) -> DataFrame:
    """Append unprocessed files to the `decoded` table, refresh `quarantine`, and return all valid rows.

    Data and status rows are committed atomically, so a failure never leaves rows from a file still seen as unprocessed.
    """
    table = store.table("decoded", _decoded_schema(schema))
    pending_df = (
        _find_unprocessed_deliveries(
            deliveries_df, table.read_all().filter("row_no IS NULL")
        )
        if table.newest()
        else deliveries_df
    )
    if pending_df is not None:
        table.write(
            _decode_deliveries(
                ensure_parallelism(pending_df, scan=deliveries_df), read_file, schema
            ),
            "batch",
        )
    valid_df, quarantined_df = split_valid_and_quarantined(table.read_all())
    store.write("quarantine", quarantined_df.select("file_id", "reason"))
    return valid_df.select("file_id", "row_no", *schema.names)


def _find_unprocessed_deliveries(
    deliveries_df: DataFrame, status_df: DataFrame
) -> DataFrame | None:
    """Return deliveries with no status row, or None. Compares only IDs and reads only input files with new IDs."""
    input_file = deliveries_df.metadataColumn("_metadata")["file_path"]
    new_df = materialize(
        deliveries_df.select("file_id", input_file.alias("path")).join(
            status_df, "file_id", "left_anti"
        )
    )
    if not (paths := [path for (path,) in new_df.select("path").distinct().collect()]):
        return None
    return deliveries_df.filter(input_file.isin(paths)).join(
        broadcast_if_small(new_df.drop("path")), "file_id", "left_semi"
    )
