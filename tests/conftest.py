from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.made_up import write_synthetic_tables
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the analyses on this input folder instead",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        samples = (
            ["sf0.001"] if metafunc.definition.get_closest_marker("sample_data") else []
        )
        datasets = metafunc.config.getoption("tables") or ["made_up", *samples]
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data at its three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def made_up(spark, tmp_path_factory) -> Tables:
    """Create small synthetic input tables with edge cases and skew: a third of the rows share one key or point."""
    folder = tmp_path_factory.mktemp("made_up")
    write_synthetic_tables(folder)
    return Tables(spark, folder)


@pytest.fixture(scope="session")
def tables(request, spark, made_up) -> Tables:
    """Return the input tables for each dataset that the analyses are tested against."""
    if request.param == "made_up":
        return made_up
    return Tables(spark, request.getfixturevalue("data_dir") / request.param)
