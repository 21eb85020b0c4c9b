"""A least-squares fit maintained incrementally as records are inserted and updated."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.moments import Moments
from foldwise.models.linear import LeastSquaresModel
from foldwise.operators.aggregation import compute_grouped_moments, compute_moments
from foldwise.runtime import create_summary_df
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.store import StoredTable

# If subtracting rows leaves less than this fraction of a column's scatter, too much precision is lost to cancellation.
CANCELLATION_THRESHOLD = 1e-3


class IncrementalFit:
    """Maintains the moments of the current records by adding new versions and subtracting the ones they replace.

    The moments are committed before the records and labeled with the batch ID, so replaying a batch after
    a failure is idempotent.
    """

    def __init__(
        self,
        records: KeyedTable,
        state: StoredTable,
        outcome: str,
        predictors: Sequence[str],
    ):
        self.records, self.state = records, state
        self.outcome = outcome
        self.predictors = list(predictors)
        self.columns = [*predictors, outcome]

    def _moments(self) -> Moments:
        if self.state.newest() is None:
            return Moments.empty(len(self.columns))
        return Moments.unpack(self.state.read().first().moments)

    def _moments_after(self, changes_df: DataFrame) -> Moments:
        versions_df = changes_df.select(F.posexplode(F.array("old", "new"))).select(
            "pos", "col.*"
        )
        moments_by_pos = compute_grouped_moments(versions_df, self.columns, ["pos"])
        empty = Moments.empty(len(self.columns))
        combined = self._moments() + moments_by_pos.get((1,), empty)
        updated = combined - moments_by_pos.get((0,), empty)
        if (
            np.diag(updated.scatter)
            >= CANCELLATION_THRESHOLD * np.diag(combined.scatter)
        ).all():
            return updated
        return compute_moments(self.records.after(changes_df), self.columns)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.records.changes(batch_df) as changes_df:
            label = f"batch{batch_id}"
            latest_commit = self.state.newest()
            if latest_commit is None or latest_commit.label != label:
                packed = self._moments_after(changes_df).pack()
                self.state.write(
                    create_summary_df(
                        self.state.spark, [(packed,)], "moments array<double>"
                    ),
                    label,
                )
            self.records.apply(changes_df)

    def model(self) -> LeastSquaresModel:
        return LeastSquaresModel.from_moments(
            self._moments(), self.outcome, self.predictors
        )
