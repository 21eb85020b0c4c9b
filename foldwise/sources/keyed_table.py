"""A stored table that keeps the latest version of each key."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.operators.cleaning import get_latest_per_key
from foldwise.runtime import cached, get_shuffle_partitions
from foldwise.sources import files
from foldwise.sources.store import FULL_COMMIT, Commit, StoredTable

CHANGES_COMMIT = "changes"
_BASE_COMMIT_PREFIX = f"{FULL_COMMIT}-base-"
_BUCKET_DIR_PATTERN = re.compile(r"_bucket=(\d+)-of-(\d+)")


class KeyedTable:
    """A hash-bucketed, merge-on-read table whose upserts read and write only the affected buckets.

    Each batch commits a delta of new keys and rows newer than the stored version. Readers merge the deltas into
    the bucket's latest snapshot, and a bucket is compacted once it has `compact_after` deltas. The highest
    `version` is always kept, so upserts are idempotent and independent of batch order and grouping. The first
    write fixes the number of `buckets`, which defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        table: StoredTable,
        key: str,
        version: Sequence[str],
        compact_after: int = 8,
        buckets: int | None = None,
    ):
        self.stored = table
        self.key = key
        self.version = list(version)
        self.compact_after = compact_after
        stored_bucket_counts = (
            int(match[2])
            for commit in table.commits()
            for match in self._folders(commit)
        )
        self.buckets = next(
            stored_bucket_counts, buckets or get_shuffle_partitions(table.spark)
        )

    def _folders(self, commit: Commit) -> Iterator[re.Match]:
        return filter(
            None,
            map(
                _BUCKET_DIR_PATTERN.fullmatch,
                files.list_directory(self.stored.spark, commit.path),
            ),
        )

    def _live_parts(self, buckets: Collection[int] | None) -> dict[int, list[Commit]]:
        """Map each requested non-empty bucket to its deltas, newest first, followed by its latest snapshot."""
        bucket_commits: dict[int, list[Commit]] = {}
        pending_buckets = set(range(self.buckets) if buckets is None else buckets)
        for commit in self.stored.commits():
            bucket_dirs = {
                int(match[1]): match[0]
                for match in self._folders(commit)
                if int(match[1]) in pending_buckets
            }
            for bucket, name in bucket_dirs.items():
                bucket_commits.setdefault(bucket, []).append(
                    commit._replace(path=f"{commit.path}/{name}")
                )
            if commit.label == FULL_COMMIT:
                pending_buckets -= bucket_dirs.keys()
            if not pending_buckets or commit.label.startswith(_BASE_COMMIT_PREFIX):
                break
        return bucket_commits

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), self.buckets).cast("int")

    def _touched(self, df: DataFrame) -> list[int]:
        return [bucket for (bucket,) in df.select(self._bucket()).distinct().collect()]

    def _write(self, df: DataFrame, label: str) -> None:
        partitioned_df = df.repartitionById(self.buckets, self._bucket())
        bucketed_df = partitioned_df.withColumn(
            "_bucket",
            F.concat(self._bucket().cast("string"), F.lit(f"-of-{self.buckets}")),
        )
        self.stored.write(bucketed_df, label, partition_by=["_bucket"])
        self.stored.schema = df.schema

    def _overlay(self, df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            df.join(updates_df, self.key, "left_anti")
            .unionByName(updates_df)
            .select(*df.columns)
        )

    def start_from(self, base_df: DataFrame, fingerprint: str) -> None:
        """Set `base_df` as the base snapshot for all upserts. Its keys must be unique and its versions null.

        The snapshot is rewritten only if `fingerprint` differs from the stored one. Earlier upserts are preserved.
        """
        self.stored.schema = base_df.schema
        label = f"{_BASE_COMMIT_PREFIX}{fingerprint}"
        if label != next(
            (
                commit.label
                for commit in self.stored.commits()
                if commit.label.startswith(_BASE_COMMIT_PREFIX)
            ),
            None,
        ):
            self._write(
                self._overlay(
                    base_df, self.read().dropna(how="all", subset=self.version)
                ),
                label,
            )

    def read(
        self, buckets: Collection[int] | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally restricted to `buckets` and the keys in `keys_df`."""

        def read_commits(commits: Sequence[Commit]) -> DataFrame:
            df = self.stored.read(commits)
            return (
                df
                if keys_df is None
                else df.join(keys_df, self.key, "left_semi").select(*df.columns)
            )

        histories = self._live_parts(buckets).values()
        snapshot_df = read_commits([history[-1] for history in histories])
        deltas = [commit for history in histories for commit in history[:-1]]
        return (
            self._overlay(
                snapshot_df,
                get_latest_per_key(read_commits(deltas), self.key, self.version),
            )
            if deltas
            else snapshot_df
        )

    @contextmanager
    def changes(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the change set for upserting `df`, as structs `new` (the row to write) and `old` (the row replaced)."""
        with cached(get_latest_per_key(df, self.key, self.version)) as incoming_df:
            existing_df = self.read(
                self._touched(incoming_df), incoming_df.select(self.key)
            )
            existing_df = existing_df.select(
                self.key, F.struct(*df.columns).alias("old")
            )
            joined_df = incoming_df.select(
                self.key, F.struct(*df.columns).alias("new")
            ).join(existing_df, self.key, "left")
            new_version, old_version = (
                F.struct(*(F.col(side)[name] for name in self.version))
                for side in ("new", "old")
            )
            with cached(
                joined_df.filter(
                    F.col("old").isNull() | (new_version > old_version)
                ).select("new", "old")
            ) as changes_df:
                yield changes_df

    def after(self, changes_df: DataFrame) -> DataFrame:
        """Return the table with a change set from `changes()` applied, without committing it."""
        return self._overlay(self.read(), changes_df.select("new.*"))

    def apply(self, changes_df: DataFrame) -> None:
        """Commit a change set from `changes()`, then compact the buckets that have reached `compact_after` deltas."""
        updates_df = changes_df.select("new.*")
        if affected_buckets := self._touched(updates_df):
            self._write(
                updates_df.select(self.read(affected_buckets).columns),
                CHANGES_COMMIT if self.stored.newest() else FULL_COMMIT,
            )
            bucket_commits = self._live_parts(affected_buckets)
            if to_compact := [
                bucket
                for bucket, commits in bucket_commits.items()
                if len(commits) > self.compact_after
            ]:
                self._write(self.read(to_compact), FULL_COMMIT)

    def upsert(self, df: DataFrame) -> None:
        with self.changes(df) as changes_df:
            self.apply(changes_df)
