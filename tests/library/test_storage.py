from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from foldwise import runtime
from foldwise.sources.keyed_table import KeyedTable
from foldwise.sources.store import Store
from foldwise.sources.tables import SCHEMAS, SchemaError, load_table
from tests.support.tables import assert_rows_equal


def test_failed_write_preserves_previous_version_and_rerun_replaces_it(spark, tmp_path):
    Store(spark, tmp_path).write("numbers", spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        Store(spark, tmp_path).write(
            "numbers",
            spark.range(99).selectExpr("if(id < 98, id, raise_error('x')) id"),
        )
    assert Store(spark, tmp_path).read("numbers").count() == 3
    Store(spark, tmp_path).write("numbers", spark.range(5))
    assert Store(spark, tmp_path).read("numbers").count() == 5
    with pytest.raises(FileNotFoundError):
        Store(spark, tmp_path).read("other")


def test_out_of_order_upserts_keep_latest_versions_across_compaction(spark, tmp_path):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        dict(
            key=rng.integers(0, 25, 120),
            version=rng.permutation(120),
            x=rng.random(120),
        )
    )
    backing_table = Store(spark, tmp_path).table(
        "rows", spark.createDataFrame(pdf).schema
    )
    table = KeyedTable(backing_table, "key", ["version"], compact_after=2, buckets=2)
    assert table.read().isEmpty()
    for end in range(24, 121, 24):
        table.upsert(spark.createDataFrame(pdf.iloc[max(0, end - 40) : end]))
        assert_rows_equal(
            table.read(),
            pdf.iloc[:end].sort_values("version").drop_duplicates("key", keep="last"),
        )
    table.upsert(spark.createDataFrame(pdf))
    assert [commit.label for commit in backing_table.commits()] == [
        "full",
        "changes",
        "changes",
    ] * 2 + ["full"]


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, tmp_path):
    base_df = spark.range(100).selectExpr("id AS key", "int(NULL) AS version")
    KeyedTable(
        Store(spark, tmp_path).table("rows"), "key", ["version"], buckets=5
    ).start_from(base_df, "input")
    table = KeyedTable(
        Store(spark, tmp_path).table("rows", base_df.schema),
        "key",
        ["version"],
        compact_after=1,
    )
    target_bucket = spark.sql("SELECT pmod(xxhash64(7L), 5)").first()[0]
    unaffected_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("rows/*/*/*.parquet")
        if f"={target_bucket}-of" not in str(path)
    }
    for path in unaffected_files:
        path.write_bytes(b"damaged on purpose, so that reading it would fail")
    for version in (1, 2):
        table.upsert(spark.sql(f"SELECT 7L AS key, {version} AS version"))
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert len(unaffected_files) == 4 and [
        path.name for path in tmp_path.glob("rows/*3-full/_bucket*")
    ] == [f"_bucket={target_bucket}-of-5"]
    assert_rows_equal(
        table.read(), [(key, 2 if key == 7 else None) for key in range(100)]
    )


def test_load_table_enforces_declared_schema(spark, made_up, tmp_path):
    wages = load_table(spark, made_up.folder, "wages")
    wages.selectExpr("* EXCEPT (age, wage)", "string(wage) AS wage").write.parquet(
        f"{tmp_path}/wages.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="age should be int but is absent; wage should be double but is string",
    ):
        load_table(spark, tmp_path, "wages")


def test_extra_columns_are_dropped_and_zoned_timestamps_are_read_as_utc(
    spark, tmp_path
):
    columns = "1L file_id, 'f' file_name, timestamp'2024-02-12 23:00:00Z' delivered_at, x'00' content, 5 extra"
    spark.sql(f"SELECT {columns}").write.parquet(f"{tmp_path}/wellbeing_files.parquet")
    loaded_df = load_table(spark, tmp_path, "wellbeing_files")
    assert loaded_df.schema == SCHEMAS["wellbeing_files"]
    assert loaded_df.first().delivered_at == datetime(2024, 2, 12, 23)


def test_checkpoints_and_default_store_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(runtime.CHECKPOINT_DIR_KEY))
    initial_count = len(list(checkpoint_dir.glob("*/rdd-*")))
    runtime.materialize(spark.range(3))
    assert len(list(checkpoint_dir.glob("*/rdd-*"))) == initial_count + 1
    assert str(checkpoint_dir) in Store(spark).folder


def test_cluster_without_shared_directory_raises():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_DIR_KEY):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
