"""Spark utilities used by all jobs: shared storage, parallelism and bounded collects."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")
_folder_lock = threading.Lock()


class TooManyGroupsError(ValueError):
    """Raised when a result that must stay small, such as the levels of a categorical column, exceeds its limit."""


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_dir(spark)
            )
        return sc.getCheckpointDir()


def _get_local_dir(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="foldwise-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Unlike `materialize`, this leaves no files in a long-running stream."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions to use for a full-table shuffle."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def choose_num_partitions(spark: SparkSession, num_work_items: int) -> int:
    """Return a partition count of one per work item, clamped to a range suited to the cluster."""
    return max(
        get_parallelism(spark), min(num_work_items, 4 * get_shuffle_partitions(spark))
    )


def salt(rows: DataFrame, key: Column | str) -> Column:
    """Return a salt hashed from the row key, to distribute each group across all shuffle partitions."""
    return F.shiftrightunsigned(
        F.xxhash64(key), 63 - get_shuffle_partitions(rows.sparkSession).bit_length()
    )


def ensure_parallelism(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a scan or checkpoint that has fewer partitions than cores, ahead of expensive per-row work.

    Counting partitions would trigger any shuffle upstream of `rows`, so for a join result pass its source as `scan`.
    """
    parallelism = get_parallelism(rows.sparkSession)
    return (
        rows
        if (rows if scan is None else scan).rdd.getNumPartitions() >= parallelism
        else rows.repartition(parallelism)
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect `rows` to the driver, raising `TooManyGroupsError` if there are more than `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyGroupsError(f"Found more than {limit} {description}.")
    return collected


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from pre-aggregated rows, converting undefined (NaN or infinite) values to null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        dict(zip(struct_type.names, map(_finite_or_none, row), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _finite_or_none(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 6
) -> list[T]:
    """Run independent Spark actions concurrently, so that short stages do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
