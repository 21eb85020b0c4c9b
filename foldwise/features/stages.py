"""Base classes for pipeline stages, with helpers for column roles and fitted-parameter summaries."""

from __future__ import annotations

import copy
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import ClassVar

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwise.functions.columns import column, quoted
from foldwise.runtime import create_summary_df


@dataclass(eq=False)
class DataclassEstimator(Estimator):
    """An estimator configured by its dataclass fields.

    Each field is exposed as an ML `Param` through `getParam(name)`, so param maps and `CrossValidator` can set it.
    """

    def __post_init__(self):
        Estimator.__init__(self)
        self._paramMap = {param: getattr(self, param.name) for param in self.params}

    @property
    def params(self) -> list[Param]:
        return [self.getParam(field.name) for field in fields(self)]

    def hasParam(self, paramName: str) -> bool:
        return any(field.name == paramName for field in fields(self))

    def getParam(self, paramName: str) -> Param:
        if not self.hasParam(paramName):
            raise ValueError(f"{type(self).__name__} has no setting {paramName}.")
        return Param(self, paramName, f"setting of {type(self).__name__}")

    def set(self, param: Param, value) -> None:
        self._shouldOwn(param)
        self._paramMap[param] = value
        setattr(self, param.name, value)

    def copy(self, extra: Mapping[Param, object] | None = None) -> DataclassEstimator:
        clone = copy.copy(self)
        clone._paramMap = dict(self._paramMap)
        for param, value in (extra or {}).items():
            if param.parent == self.uid:
                clone.set(param, value)
        return clone


@dataclass(eq=False)
class DataclassTransformer(Model):
    """A transformer that stores all of its state in dataclass fields."""

    step: ClassVar[str]

    def __post_init__(self):
        Model.__init__(self)

    def learned(self) -> list[tuple[str, str, float]]:
        """Return the fitted parameters as (variable, item, value) tuples."""
        return []

    def learned_by_level(self) -> DataFrame | None:
        """Return (variable, item, value) rows for the levels of `category`, whose cardinality is unbounded."""
        return None


@dataclass(eq=False)
class RoleAssigner(DataclassTransformer):
    """The first stage of a pipeline, which tags the predictors in the column metadata.

    Later stages propagate the tag to derived columns and operate on the tagged columns by default.
    Outcome and id columns pass through every stage unchanged.
    """

    step = "roles"
    outcome: str
    predictors: Sequence[str]
    ids: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        passthrough_cols = [
            quoted(name) for name in dataset.columns if name not in self.predictors
        ]
        return dataset.select(
            *passthrough_cols,
            *(_marked(column(name), name, name) for name in self.predictors),
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame listing each `variable` and its `role`."""
        roles = {
            "outcome": [self.outcome],
            "predictor": self.predictors,
            "id": self.ids,
        }
        rows = [(name, role) for role, names in roles.items() for name in names]
        return create_summary_df(spark, rows, "variable string, role string")


def _marked(expr: Column, name: str, source: str) -> Column:
    return expr.alias(name, metadata={"role": "predictor", "source": source})


def get_predictor_sources(df: DataFrame) -> dict[str, str]:
    """Map each current predictor to the input column it was derived from."""
    return {
        f.name: f.metadata["source"]
        for f in df.schema
        if f.metadata.get("role") == "predictor"
    }


def resolve_predictors(
    df: DataFrame, columns: Sequence[str] | None, numeric_only: bool = False
) -> list[str]:
    """Return `columns` if given, otherwise the current predictors, optionally limited to numeric ones."""
    if columns is not None:
        return list(columns)
    predictors = get_predictor_sources(df)
    if not any("role" in field.metadata for field in df.schema):
        raise ValueError("Name the columns, or start the chain with Roles.")
    return [
        name
        for name in predictors
        if not numeric_only or isinstance(df.schema[name].dataType, NumericType)
    ]


def replace_predictors(
    df: DataFrame, old_cols: Sequence[str], new_cols: Mapping[str, Column]
) -> DataFrame:
    """Append new predictors. The columns they replace are kept, with their role changed to `input`."""
    existing_cols = [
        column(n).alias(n, metadata={"role": "input"}) if n in old_cols else quoted(n)
        for n in df.columns
    ]
    source = (
        get_predictor_sources(df).get(old_cols[0], old_cols[0])
        if len(old_cols) == 1
        else None
    )
    return df.select(
        *existing_cols,
        *(_marked(expr, name, source or name) for name, expr in new_cols.items()),
    )


def replace_values(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace the values of existing columns, preserving their order and role metadata."""
    updated_cols = {
        name: expr.alias(name, metadata=df.schema[name].metadata)
        for name, expr in replacements.items()
    }
    return df.select(*(updated_cols.get(name, quoted(name)) for name in df.columns))


def list_stages(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """List each pipeline stage with its `position`, `step` and the `variables` it was fitted on."""
    steps = []
    for position, stage in enumerate(model.stages, start=1):
        variables = [
            *(variable for variable, _, _ in stage.learned()),
            getattr(stage, "category", None),
        ]
        steps.append(
            (position, stage.step, list(dict.fromkeys(filter(None, variables))))
        )
    return create_summary_df(
        spark, steps, "position int, step string, variables array<string>"
    )


def get_fitted_params(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return all fitted parameters of a pipeline as `step`, `variable`, `item` and `value` columns."""
    rows = [(stage.step, *param) for stage in model.stages for param in stage.learned()]
    params_df = create_summary_df(
        spark, rows, "step string, variable string, item string, value double"
    )
    for stage in model.stages:
        if (level_params_df := stage.learned_by_level()) is not None:
            params_df = params_df.union(
                level_params_df.toDF(*params_df.columns[1:]).select(
                    F.lit(stage.step), "*"
                )
            )
    return params_df
