"""Tests for file ingestion. All files built here, including the deliberately corrupt ones, are synthetic."""

import html
import io
import os
import re
import struct
import zipfile

import numpy as np
import pandas as pd
import pytest

from foldwise.plans import ingest
from foldwise.plans.samples import HAPPINESS_MEASURES, HAPPINESS_PREDICTORS
from foldwise.sources.stata import read_stata
from foldwise.sources.store import Store
from foldwise.sources.tables import SCHEMAS, TEXT
from foldwise.streaming.deliveries import stream_ingest_stata_files
from tests.support import brute
from tests.support.made_up import RawCell, make_delivery, make_stata_file, make_workbook
from tests.support.tables import Tables, assert_rows_equal, write_table

pytestmark = pytest.mark.sample_data

ERROR_PAGE = b"<html><body>503 Service Unavailable</body></html>"
ERROR_CELL = RawCell('t="e"><v>#N/A</v>')
PREDICTORS = list(HAPPINESS_PREDICTORS)


def expected_rows(table, *rows):
    return pd.DataFrame(rows, columns=["file_id", "row_no", *SCHEMAS[table].names])


@pytest.fixture(scope="module")
def observations(tables):
    """Return all rows from the Stata files that pandas can read."""
    records = []
    for file in tables["wellbeing_files"].itertuples():
        try:
            pdf = pd.read_stata(
                io.BytesIO(file.content), convert_categoricals=False
            ).rename(columns=str.lower)
        except (ValueError, struct.error):
            continue
        with_metadata = pdf.assign(
            file_id=file.file_id, row_no=pdf.index + 1, delivered_at=file.delivered_at
        )
        records += (
            with_metadata.astype(object).mask(with_metadata == "").to_dict("records")
        )
    return pd.DataFrame(
        records,
        columns=["file_id", "row_no", *SCHEMAS["wellbeing"].names, "delivered_at"],
    )


@pytest.fixture(scope="module")
def newest(observations):
    sorted_pdf = observations.dropna(subset="area_id").sort_values(
        ["delivered_at", "file_id", "row_no"]
    )
    return sorted_pdf.drop_duplicates("area_id", keep="last").astype({"area_id": int})


def test_stata_ingest(tables, observations):
    assert_rows_equal(
        tables.run(ingest.ingest_stata_files),
        observations.drop(columns="delivered_at"),
        rtol=0,
        atol=0,
    )


def test_streaming_stata_ingest(tables, newest):
    expected = newest[
        ["area_id", "file_id", "country", "continent", *HAPPINESS_MEASURES]
    ]
    assert_rows_equal(tables.run(stream_ingest_stata_files), expected, rtol=0, atol=0)


def test_stata_files_to_model_job_end_to_end(
    spark, tables, observations, newest, tmp_path
):
    complete_pdf = newest.dropna(subset=list(HAPPINESS_MEASURES))
    train, test = brute.split(
        complete_pdf,
        "area_id",
        0.6,
        2922,
        brute.assign_quartiles(complete_pdf.happiness),
    )
    metrics = brute.regression_metrics(
        test.happiness,
        brute.fit_ols(train[PREDICTORS], train.happiness)(test[PREDICTORS]),
    )
    expected = [
        (len(observations), len(newest), len(train), len(test), *metrics.values())
    ]
    assert_rows_equal(tables.run(ingest.stata_files_to_model_job, tmp_path), expected)
    rejected_df = (
        Store(spark, tmp_path).read("quarantine").filter("reason = 'missing area_id'")
    )
    assert rejected_df.count() == observations.area_id.isna().sum()


def test_quarantines_only_corrupt_workbooks(spark, tables, tmp_path):
    result = tables.run(ingest.ingest_excel_files, tmp_path)
    files = tables["governance_files"]
    corrupt_ids = {
        file.file_id
        for file in files.itertuples()
        if not zipfile.is_zipfile(io.BytesIO(file.content))
    }
    assert {
        row.file_id for row in Store(spark, tmp_path).read("quarantine").collect()
    } == corrupt_ids
    assert (
        len(result)
        and corrupt_ids.isdisjoint(result.file_id)
        and not result.duplicated(["file_id", "row_no"]).any()
    )


def parse_workbook_rows(content):
    """Return the first sheet's cells keyed by row number and lowercase header, using regexes, not an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    xml_parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*:id="(.*?)"', xml_parts["xl/workbook.xml"])[1]
    relationship = re.search(
        rf'<Relationship [^>]*Id="{rel_id}"[^>]*>',
        xml_parts["xl/_rels/workbook.xml.rels"],
    )[0]
    sheet = xml_parts["xl/" + re.search(r'Target="(?:/xl/)?(.*?)"', relationship)[1]]

    def extract_text(markup):
        return html.unescape(re.sub("<[^>]*>", "", markup))

    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", xml_parts.get("xl/sharedStrings.xml", "")
    )
    rows = {}
    for column, row_no, attrs, body in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>/]*)>(.*?)</c>', sheet
    ):
        value = extract_text(
            shared_strings[int(extract_text(body))] if 't="s"' in attrs else body
        )
        is_number = "t=" not in attrs or 't="n"' in attrs
        rows.setdefault(int(row_no), {})[column] = (
            None
            if 't="e"' in attrs or not value
            else float(value) if is_number else value
        )
    headers = rows.pop(1, {})
    return {
        row_no: {headers[col].lower(): value for col, value in cells.items()}
        for row_no, cells in rows.items()
    }


def test_excel_ingest_loads_every_cell(tables):
    column_types = {
        field.name: str if field.dataType == TEXT else float
        for field in SCHEMAS["governance"]
    }
    expected = [
        dict(file_id=file.file_id, row_no=row_no)
        | {name: v for name, v in cells.items() if type(v) is column_types.get(name)}
        for file in tables["governance_files"].itertuples()
        if zipfile.is_zipfile(io.BytesIO(file.content))
        for row_no, cells in parse_workbook_rows(file.content).items()
    ]
    assert_rows_equal(
        tables.run(ingest.ingest_excel_files),
        expected_rows("governance", *expected),
        ["file_id", "row_no"],
        0,
        0,
    )


@pytest.mark.parametrize("version", [114, 118])
def test_read_stata_raises_on_truncated_file(version):
    pdf = pd.DataFrame({"area_id": [1.0, 2.0], "continent": [1, 2]})
    content = make_stata_file(pdf, version)
    # A version 114 file truncated exactly between its data and value labels is a valid file without labels.
    end_of_data = len(
        make_stata_file(pdf.rename(columns={"continent": "unlabelled"}), version)
    )
    assert read_stata(content)[1]["continent"][0].to_pylist() == [1, 2]
    for length in set(range(1, len(content))) - (
        {end_of_data} if version == 114 else set()
    ):
        with pytest.raises((EOFError, ValueError, struct.error)):
            read_stata(content[:length])


def test_stata_ingest_handles_edge_case_values_and_reruns(spark, tmp_path):
    extended_missing = struct.pack("<Q", 0x7FE0_0100_0000_0000)
    columns = dict(
        Happiness=np.array([0.1, np.nan, 7], dtype="float32"),
        remark=list("abc"),
        AREA_ID=[1.5, 2, 1e30],
        country=[" Ëstia ", "", "x"],
        continent=[3e9, 2, 2.5],
        freedom=list("123"),
        generosity=[0.25, 123.456, -1],
    )
    files = [make_stata_file(pd.DataFrame(columns), version) for version in (114, 118)]
    files = [
        content.replace(struct.pack("<d", 123.456), extended_missing)
        for content in files
    ]
    files += [
        make_stata_file(pd.DataFrame({"area_id": []})),
        b"",
        ERROR_PAGE,
        files[1][:-20],
        files[0],
    ]
    deliveries = [
        make_delivery(file_id, 0, content) for file_id, content in enumerate(files)
    ]
    expected_per_file = [
        dict(
            row_no=1,
            happiness=float(np.float32(0.1)),
            country=" Ëstia ",
            generosity=0.25,
        ),
        dict(row_no=2, area_id=2, continent=2),
        dict(row_no=3, happiness=7, country="x", generosity=-1),
    ]
    inputs = Tables(spark, tmp_path / "in")
    output_dir = tmp_path / "out"
    runs = [(deliveries[:4], [0, 1]), (deliveries[4:], [0, 1, 6]), ([], [0, 1, 6])]
    for run_id, (batch, valid_ids) in enumerate(runs):
        write_table(
            inputs.folder / f"wellbeing_files.parquet/{run_id}.parquet",
            "wellbeing_files",
            batch,
        )
        expected = expected_rows(
            "wellbeing",
            *(row | dict(file_id=i) for i in valid_ids for row in expected_per_file),
        )
        assert_rows_equal(
            inputs.run(ingest.ingest_stata_files, output_dir), expected, rtol=0, atol=0
        )
    assert sorted(
        row.file_id for row in Store(spark, output_dir).read("quarantine").collect()
    ) == [3, 4, 5]
    assert len(list(Store(spark, output_dir).table("decoded").commits())) == 2


@pytest.mark.parametrize("inline", [False, True])
def test_excel_ingest_handles_edge_case_cells(spark, tmp_path, inline):
    rich_text = RawCell(
        't="inlineStr"><is><r><t>Mixed</t></r><r><t> Rule</t></r><rPh><t>hint</t></rPh></is>'
    )
    sheet = {
        1: ["Gini", "NOTE", "AREA_ID", "COUNTRY", *[None] * 23, "REGIME"],
        2: [30.5, "x", 9007199254740993, " A&b ", *[None] * 23, rich_text],
        3: [RawCell('s="1">')],
        5: ["..", None, 7.5, ""],
        6: [ERROR_CELL, None, "8", 12],
        7: [None, "only a note"],
        9: [
            RawCell("><f>1+1</f><v>2</v>"),
            None,
            3.0,
            RawCell('t="str"><f>A1</f><v>Ëstia</v>'),
        ],
    }
    content = make_workbook(sheet, inline)
    files = [content, make_workbook({1: ["AREA_ID"]}), content[:-30], ERROR_PAGE]
    deliveries = [make_delivery(file_id, 0, file) for file_id, file in enumerate(files)]
    write_table(tmp_path / "governance_files.parquet", "governance_files", deliveries)
    expected = expected_rows(
        "governance",
        dict(
            row_no=2,
            gini=30.5,
            area_id=9007199254740993,
            country=" A&b ",
            regime="Mixed Rule",
        ),
        *(dict(row_no=n) for n in (5, 6, 7)),
        dict(row_no=9, gini=2, area_id=3, country="Ëstia"),
    )
    result = ingest.ingest_excel_files(spark, str(tmp_path))
    assert_rows_equal(result, expected.assign(file_id=0))
    assert result.filter("row_no = 2").first().area_id == 9007199254740993


def test_ingests_raw_files_from_directory(spark, tmp_path):
    os.mkdir(tmp_path / "governance_files")
    (tmp_path / "governance_files/a.xlsx").write_bytes(
        make_workbook({1: ["AREA_ID"], 2: [5], 3: [6]})
    )
    (tmp_path / "governance_files/b.xlsx").write_bytes(ERROR_PAGE)
    assert_rows_equal(
        ingest.ingest_excel_files(spark, str(tmp_path)).select("row_no", "area_id"),
        [(2, 5), (3, 6)],
    )


@pytest.mark.parametrize(
    "batches", [[[1, 2, 3, 4]], [[3, 4], [2], [1, 3]]], ids=["at once", "out of order"]
)
def test_merge_upserts_latest_record_per_area(spark, tmp_path, batches):
    existing_rows = [
        dict(area_id=i, country="Old", regime="Autocracy", gini=gini)
        for i, gini in enumerate([np.nan, 1, 2])
    ]
    write_table(tmp_path / "governance.parquet", "governance", existing_rows)
    header = ["AREA_ID", "COUNTRY", "GINI"]
    files = {
        1: make_delivery(
            1,
            5,
            make_workbook(
                {
                    1: header,
                    2: [1, "Lower id", 10],
                    3: [7, "First", 1],
                    4: [7, "Last", None],
                }
            ),
        ),
        2: make_delivery(
            2,
            5,
            make_workbook(
                {
                    1: header,
                    2: [1, "Higher id", 20],
                    3: [2, None, 5],
                    4: [None, "No id", 5],
                }
            ),
        ),
        3: make_delivery(
            3,
            1,
            make_workbook({1: header, 2: [1, "Earlier", 30], 3: [7, "Earlier", 30]}),
        ),
        4: make_delivery(4, 9, ERROR_PAGE),
    }
    for batch in batches:
        write_table(
            tmp_path / "governance_files.parquet",
            "governance_files",
            [files[i] for i in batch],
        )
        merged_df = ingest.merge_governance_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    expected = [
        (0, "Old", "Autocracy", None, None, "kept"),
        (1, "Higher id", None, 20, 2, "updated"),
        (2, "Old", "Autocracy", 2, None, "kept"),
        (7, "Last", None, None, 1, "inserted"),
    ]
    assert_rows_equal(
        merged_df.select("area_id", "country", "regime", "gini", "file_id", "action"),
        expected,
    )
    quarantined_df = (
        Store(spark, tmp_path / "out")
        .table("quarantine")
        .read_all()
        .select("file_id", "row_no")
    )
    assert_rows_equal(
        quarantined_df, [(2, 3), (2, 4), (4, None)], ["file_id", "row_no"]
    )
