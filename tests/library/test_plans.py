"""Tests for the physical plan properties that determine whether an operator scales to large tables."""

import re

import pyarrow.parquet as pq
import pytest

from foldwise.operators.cleaning import get_latest_per_key
from foldwise.plans import (
    ingest,
    samples,
    wage_tables,
)
from foldwise.sources.tables import load_table
from tests.support.events import executed_plans, find_plan_nodes


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "analysis",
    [
        wage_tables.expand_grid,
        wage_tables.reorder_levels,
        wage_tables.wage_outliers_by_area,
    ],
)
def test_plans_avoid_cross_joins_global_windows_and_row_at_a_time_udfs(
    spark, made_up, plan_of, analysis
):
    with executed_plans(spark) as plans:
        result = analysis(spark, str(made_up.folder))
        result.collect()
    assert "SinglePartition" not in plan_of(result)
    for node in find_plan_nodes(plans):
        assert not re.match(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", node["nodeName"]
        )
        if node["nodeName"] == "Window":
            assert (
                "SinglePartition"
                not in next(find_plan_nodes([node], "Exchange"))["simpleString"]
            )


def test_incremental_ingest_skips_content_of_processed_files(spark, made_up, tmp_path):
    files = made_up.arrow("wellbeing_files")
    folder = tmp_path / "wellbeing_files.parquet"
    folder.mkdir()
    pq.write_table(files.slice(1), folder / "old.parquet")
    ingest.ingest_stata_files(spark, str(tmp_path), str(tmp_path / "out"))
    pq.write_table(files.slice(0, 1), folder / "new.parquet")
    with executed_plans(spark) as plans:
        ingest.ingest_stata_files(spark, str(tmp_path), str(tmp_path / "out"))
    content_scans = [
        scan
        for scan in find_plan_nodes(plans, "Scan parquet")
        if "content" in scan["metadata"]["ReadSchema"]
    ]
    assert sum(scan["rows"] for scan in content_scans) == 1


def test_split_uses_column_pruning_and_predicate_pushdown_without_shuffle(
    spark, made_up, plan_of
):
    plan = plan_of(
        samples.happiness_split(load_table(spark, made_up.folder, "wellbeing"))
    )
    assert "Exchange" not in plan and "area_name" not in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(happiness\)", plan)


def test_get_latest_per_key_drops_old_versions_before_shuffle(spark, made_up, plan_of):
    plan = plan_of(
        get_latest_per_key(
            load_table(spark, made_up.folder, "wage_feed"), "record_id", ["sent_at"]
        )
    )
    assert "row_number(), 1, Partial" in plan
