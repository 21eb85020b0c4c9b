"""Save and load fitted pipelines so they can score rows without the training data."""

from __future__ import annotations

import json
from dataclasses import fields

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from foldwise.features.bases import NaturalSplineModel, OrthogonalPolynomialModel
from foldwise.features.dummies import DummyEncodeModel
from foldwise.features.imputation import KnnImputeModel
from foldwise.features.reduction import CorrelationFilterModel, PartialLeastSquaresModel
from foldwise.features.scaling import StandardizeModel
from foldwise.features.stages import RoleAssigner
from foldwise.models.linear import ElasticNetModel, LeastSquaresModel
from foldwise.models.logistic import LogisticRegressionModel
from foldwise.runtime import create_summary_df
from foldwise.sources.store import StoredTable

# Nearest-neighbour models are excluded because their state is the training table itself.
_STAGE_REGISTRY = {
    stage.step: stage
    for stage in (
        RoleAssigner,
        StandardizeModel,
        DummyEncodeModel,
        KnnImputeModel,
        OrthogonalPolynomialModel,
        NaturalSplineModel,
        PartialLeastSquaresModel,
        CorrelationFilterModel,
        LeastSquaresModel,
        ElasticNetModel,
        LogisticRegressionModel,
    )
}


def save_model(model: PipelineModel, table: StoredTable) -> None:
    """Write one row per stage: its `position`, its `step` name and its `state` as JSON.

    State that grows with the data, such as levels or imputation donors, is written to separate tables first.
    The `tables` column records their versions, so an interrupted save leaves the previous pipeline intact.
    """
    unsupported = [
        type(stage).__name__
        for stage in model.stages
        if type(stage) not in _STAGE_REGISTRY.values()
    ]
    if unsupported:
        raise TypeError(f"These stages cannot be saved: {unsupported}.")
    stage_rows = []
    for position, stage in enumerate(model.stages, start=1):
        state, versions = {
            field.name: getattr(stage, field.name) for field in fields(stage)
        }, {}
        for name in [
            name for name, value in state.items() if isinstance(value, DataFrame)
        ]:
            state_table = _stage_state_table(table, position, name)
            state_table.write(state.pop(name))
            versions[name] = state_table.newest().number
        stage_rows.append(
            (position, stage.step, json.dumps(state), json.dumps(versions))
        )
    table.write(
        create_summary_df(
            table.spark,
            stage_rows,
            "position int, step string, state string, tables string",
        )
    )


def load_model(table: StoredTable) -> PipelineModel:
    """Load the most recently saved pipeline."""
    stages = []
    for position, step, state_json, versions_json in sorted(table.read().collect()):
        state = json.loads(state_json)
        for name, version in json.loads(versions_json).items():
            state_table = _stage_state_table(table, position, name)
            state[name] = state_table.read(
                [commit for commit in state_table.commits() if commit.number == version]
            )
        stages.append(_STAGE_REGISTRY[step](**state))
    return PipelineModel(stages)


def _stage_state_table(table: StoredTable, position: int, name: str) -> StoredTable:
    return StoredTable(table.spark, f"{table.path}/stage{position}_{name}")
