"""Helpers for reading input tables with Spark, pandas and DuckDB and comparing the results."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from foldwise.sources.tables import SCHEMAS


class Tables:
    def __init__(self, spark: SparkSession, folder: Path):
        self.spark, self.folder = spark, Path(folder)

    def run(
        self, analysis: Callable[..., DataFrame], *output_paths: Path
    ) -> pd.DataFrame:
        return to_pandas(
            analysis(self.spark, str(self.folder), *map(str, output_paths))
        )

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(self.folder / f"{name}.parquet")

    def __getitem__(self, name: str) -> pd.DataFrame:
        """Read a table into pandas, normalizing null and non-finite numbers to NaN."""
        df = self.arrow(name).to_pandas()
        float_df = df.select_dtypes("float")
        return df.assign(**float_df.where(np.isfinite(float_df)))

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in ("wellbeing", "governance", "wages", "wage_feed"):
                connection.from_arrow(self.arrow(name)).create(name)
            return connection.sql(statement).to_arrow_table()


def write_table(path: Path, name: str, rows: pd.DataFrame | list[dict]) -> None:
    """Write rows to Parquet using the declared schema of table `name`. NaN is preserved and None becomes null."""
    records = rows.to_dict("records") if isinstance(rows, pd.DataFrame) else rows
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name])), path)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, asserting that undefined values are null rather than NaN."""
    table = df.toArrow()
    for field in table.schema:
        assert not (
            pa.types.is_floating(field.type)
            and pc.any(pc.is_nan(table[field.name])).as_py()
        ), field
    return table.to_pandas()


def assert_rows_equal(
    actual,
    expected,
    sort_keys: Sequence[str] = (),
    rtol: float = 1e-7,
    atol: float = 1e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order. A dict is treated as a single expected row."""
    actual = to_pandas(actual) if isinstance(actual, DataFrame) else actual
    if not isinstance(expected, pd.DataFrame):
        records = [expected] if isinstance(expected, dict) else list(expected)
        has_column_names = bool(records) and isinstance(records[0], dict)
        expected = pd.DataFrame(
            records, columns=None if has_column_names else actual.columns
        )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_cols = list(sort_keys) or list(actual.select_dtypes(exclude="float"))
    actual, expected = (df.sort_values(sort_cols) for df in (actual, expected))
    for name in actual.columns:
        if actual[name].dtype == float:
            np.testing.assert_allclose(
                actual[name], expected[name].astype(float), rtol, atol, err_msg=name
            )
        else:
            actual_values, expected_values = (
                [None if pd.isna(v) else v for v in df[name]]
                for df in (actual, expected)
            )
            assert actual_values == expected_values, name
