"""Versioned Parquet tables with atomic, immutable commits.

Each write goes to a new numbered directory, `<output>/<table>/<number>-<label>`, and becomes visible only
once Spark writes its `_SUCCESS` marker. A failed job therefore leaves the last committed version readable,
and a rerun supersedes it without deleting anything.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import new_temp_path, run_concurrently, create_summary_df
from foldwise.sources import files

FULL_COMMIT = "full"
_COMMIT_NAME_PATTERN = re.compile(r"(\d+)-(.+)")


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class StoredTable:
    """A table in a `Store`. Read its latest commit, or all commits if it is appended to in batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                files.list_directory(self.spark, self.path),
            ),
        )
        return sorted(
            (Commit(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches),
            reverse=True,
        )

    def commits(self) -> Iterator[Commit]:
        """Return the successful commits, newest first."""
        return (
            c
            for c in self._attempts()
            if files.exists(self.spark, f"{c.path}/_SUCCESS")
        )

    def newest(self) -> Commit | None:
        return next(self.commits(), None)

    def write(
        self, df: DataFrame, label: str = FULL_COMMIT, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit `df`, partitioned by `partition_by`, and return it as read back from storage."""
        number = 1 + max((attempt.number for attempt in self._attempts()), default=0)
        commit = Commit(number, label, f"{self.path}/{number:06d}-{label}")
        writer = (df.coalesce(1) if df.isLocal() else df).write.partitionBy(
            list(partition_by)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit.path
        )
        self.schema = df.schema
        return self.read([commit])

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read `commits` (default: the latest). With no commits, return an empty DataFrame if the schema is known."""
        selected_commits = [self.newest()] if commits is None else commits
        if not any(selected_commits):
            if self.schema is None:
                raise FileNotFoundError(f"No finished version of {self.path}.")
            return create_summary_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(commit.path for commit in selected_commits))

    def read_all(self) -> DataFrame:
        return self.read(list(self.commits()))


class Store:
    """A job's output folder. Without a path, it is a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, root_dir: str | None = None):
        self.spark = spark
        self.folder = str(root_dir).rstrip("/") if root_dir else new_temp_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType | None = None) -> StoredTable:
        return StoredTable(self.spark, self.path(name), schema)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Publish a new version of a table, and return it as read back from storage."""
        return self.table(name).write(df)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Publish several tables concurrently. Pass a callable if building a table itself triggers Spark jobs."""

        def publish(name: str) -> DataFrame:
            source = tables[name]
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        written_dfs = run_concurrently(
            self.spark, [partial(publish, name) for name in tables]
        )
        return dict(zip(tables, written_dfs, strict=True))
