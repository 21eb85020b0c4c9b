"""Generate small test tables and files. All names, values and corrupt bytes are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd

from tests.support.tables import write_table

START = datetime(2024, 2, 12)
NOT_FINITE = (None, np.nan, np.inf, -np.inf)
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    " \t\r\n",
    "NA",
    "clerk",
    "Clerk",
    "a.b`c'd",
    "é",
    "é",
    "￮",
    "😀",
    "x" * 3000,
)
EDUCATION = (
    "1. Primary",
    "2. Secondary",
    "2. secondary",
    "3. Vocational",
    "",
    "4. Bache`lor's",
)


def _inject_dirty_values(
    df: pd.DataFrame, random, share: float, **dirty_values: Sequence
) -> pd.DataFrame:
    df = df.astype(object)
    for column, values in dirty_values.items():
        for i, row in enumerate(
            random.choice(len(df), max(len(values), int(share * len(df))), False)
        ):
            df.at[row, column] = values[i % len(values)]
    return df


def wellbeing(random, n: int = 450) -> pd.DataFrame:
    latent_wealth = random.normal(size=n)

    def sample_indicator(mean: float, scale: float, loading: float) -> np.ndarray:
        return mean + scale * (loading * latent_wealth + random.normal(size=n))

    indicators = pd.DataFrame(
        {
            "happiness": sample_indicator(5.5, 0.5, 1.8).round(1),
            "stderr": random.uniform(0.02, 0.2, n),
            "logpercapgdp": sample_indicator(9, 0.4, 2.5).round(2),
            "socialsupport": sample_indicator(0.8, 0.05, 1),
            "healthylifeexpectancy": sample_indicator(64, 3, 1.5),
            "freedom": np.where(
                np.arange(n) % 3 == 0, 0.8, sample_indicator(0.75, 0.08, 0.5)
            ),
            "generosity": random.lognormal(size=n) / 10 - 0.1,
            "perceptionsofcorruption": sample_indicator(0.7, 0.1, -0.6),
        }
    )
    df = indicators.assign(
        area_id=random.permutation(n) * 7 - 50,
        area_name=[f"Area {i % 400}" for i in range(n)],
        country=random.choice(["Aland", "Ëstia", "Borea"], n),
        iso3="XAA",
        continent=random.integers(1, 6, n),
    )
    missing_values = dict.fromkeys(indicators, NOT_FINITE)
    return _inject_dirty_values(
        df,
        random,
        0.01,
        area_name=EDGE_CASE_STRINGS * 2,
        iso3=[None, ""],
        continent=[None, 0, 6, -1],
        **missing_values,
    )


def governance(random, n: int = 480) -> pd.DataFrame:
    latent_quality = random.normal(size=n)

    def sample_indicator(mean: float, scale: float, loading: float) -> np.ndarray:
        return mean + scale * (loading * latent_quality + random.normal(size=n))

    democracy_index = sample_indicator(5.5, 1.3, 1).round(1)
    indicators = pd.DataFrame(
        {
            "demindx22": democracy_index,
            "stability": sample_indicator(50, 10, 1.5),
            # The correlation is close to the 0.9 threshold, so only some resamples drop one of these two columns.
            "goveff": sample_indicator(50, 6, 2.9),
            "ruleoflaw": sample_indicator(50, 6, 2.9),
            "pop21": random.lognormal(10, 1.2, n).round(),
            "literacy": sample_indicator(80, 6, 1).round(),
            "hdi21": sample_indicator(0.7, 0.02, 5).round(3),
            "gdpgrowth": sample_indicator(3, 4, 0),
            "gini": sample_indicator(38, 5, -0.3).round(),
            "efidx": sample_indicator(60, 7, 1).round(1),
        }
    )
    indicators.loc[::3, ["stability", "goveff", "ruleoflaw"]] = [48.5, 51.25, 50.125]
    regimes = np.array(
        ["Autocracy", "Mixed Rule", "Flawed Democracy", "Full Democracy"]
    )
    df = indicators.assign(
        area_id=random.permutation(n) * 3 + 1,
        province_id=np.where(random.random(n) < 1 / 3, 0, random.integers(1, 60, n)),
        country=random.choice(
            ["Aland", "aland", "Aland ", "Ëstia", "Borea", "😀", "￮"], n
        ),
        regime=regimes[np.digitize(democracy_index, [4, 5.6, 7.2])],
        gdppercap=10 ** sample_indicator(4, 0.1, 5),
    )
    dirty_regimes = [None, None, None, "", "full democracy", " Full Democracy", "Other"]
    df = _inject_dirty_values(
        df, random, 0.08, regime=dirty_regimes, province_id=[None]
    )
    df = _inject_dirty_values(
        df,
        random,
        0.015,
        gdppercap=[0.0, -99.0, *NOT_FINITE],
        **dict.fromkeys(indicators, NOT_FINITE),
    )
    df.loc[[1, 2], [*indicators, "gdppercap"]] = None
    df.at[2, "gini"] = 38.0
    return df


def _generate_wage_records(random, n: int, first_year: int) -> pd.DataFrame:
    age = random.integers(18, 76, n)
    education_level = random.integers(0, len(EDUCATION), n)
    year = random.integers(first_year, first_year + 9, n)
    wage = (
        100
        - (age - 48) ** 2 / 20
        + 6 * np.sin(age / 5)
        + 9 * education_level
        + (year - 2011)
        + random.gamma(2, 9, n)
    )
    df = pd.DataFrame(
        {
            "area_id": np.where(
                random.random(n) < 1 / 3, 1, random.integers(2, n // 14, n)
            ),
            "year": year,
            "age": age,
            "education": np.array(EDUCATION)[education_level],
            "jobclass": random.choice(["Services", "Field work"], n),
            "job_title": np.where(
                random.random(n) < 1 / 3,
                "Clerk",
                random.integers(0, 300, n).astype(str),
            ),
            "wage": np.where(random.random(n) < 0.4, wage.round(-1), wage).clip(
                max=180
            ),
        }
    )
    missing_values = dict.fromkeys(
        ["area_id", "year", "age", "education", "jobclass"], [None]
    )
    return _inject_dirty_values(
        df,
        random,
        0.01,
        job_title=EDGE_CASE_STRINGS * 2,
        wage=[0.0, -400.0, 900.0, *NOT_FINITE],
        **missing_values,
    )


def _with_duplicates(df: pd.DataFrame, random) -> pd.DataFrame:
    row_indices = [
        *range(len(df)),
        *random.integers(0, len(df), 30),
        *[5] * (len(df) // 2),
    ]
    return df.iloc[random.permutation(row_indices)]


def wages(random, n: int = 1400) -> pd.DataFrame:
    df = _generate_wage_records(random, n, 2011).assign(record_id=np.arange(n) * 3 - 6)
    df.loc[0, "wage"] = np.nan
    df.loc[[10, 11, 12], "education"] = ["Seen once", "Also once", "Once more"]
    offsets = np.arange(12)
    for area_id, (ages, years, wage_values) in {
        900: (40, 2011 + offsets % 9, 80.0 + offsets),
        901: (30 + 2 * (offsets % 9), 2011 + offsets % 9, 80.0 + offsets),
        902: (20 + offsets**2 % 40, 2011 + offsets % 9, 70.1),
    }.items():
        for column, values in dict(
            area_id=area_id, age=ages, year=years, wage=wage_values
        ).items():
            df.loc[(area_id - 890) * 12 + offsets, column] = values
    return _with_duplicates(df, random)


def wage_feed(random, n: int = 500) -> pd.DataFrame:
    sent_times = [
        START + timedelta(hours=int(hours)) for hours in random.integers(0, 24 * 6, n)
    ]
    df = _generate_wage_records(random, n, 2016).assign(
        message_id=random.permutation(n),
        record_id=np.where(
            random.random(n) < 1 / 3, 30, random.integers(1250, 1550, n) * 3
        ),
        sent_at=sent_times,
        received_at=[
            sent_at + timedelta(hours=float(delay))
            for sent_at, delay in zip(sent_times, random.pareto(1, n) % 400)
        ],
    )
    df = _inject_dirty_values(
        df,
        random,
        0.03,
        sent_at=[None],
        age=[14, 99],
        education=["6. Doctorate", "1. primary"],
    )
    return _with_duplicates(df, random)


def make_stata_file(df: pd.DataFrame, version: int = 118) -> bytes:
    buffer = io.BytesIO()
    labels = {"continent": {1: "Africa", 2: "Americas"}} if "continent" in df else None
    df.to_stata(buffer, write_index=False, version=version, value_labels=labels)
    return buffer.getvalue()


class RawCell(str):
    """Raw XML for a cell's attributes and content."""


def make_workbook(rows: Mapping[int, Sequence], inline_strings: bool = False) -> bytes:
    """Build an XLSX file with `rows`, keyed by row number, in the first tab (sheet2.xml). None cells are omitted."""
    shared_strings: list[str] = []

    def render_cell(row_number: int, col_index: int, value) -> str:
        address = f"{'A' * (col_index // 26)}{chr(65 + col_index % 26)}{row_number}"
        if isinstance(value, RawCell):
            return f'<c r="{address}" {value}</c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text}</is></c>'
        shared_strings.append(f"<si>{text}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_sheet(content: Mapping[int, Sequence]) -> str:
        row_elements = (
            f'<row r="{n}">{"".join(render_cell(n, i, v) for i, v in enumerate(values) if v is not None)}</row>'
            for n, values in content.items()
        )
        return f"<worksheet {main_xmlns}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"

    def render_relationships(**targets: tuple[str, str]) -> str:
        elements = (
            f'<Relationship Id="{i}" Type="{rels_ns}/{k}" Target="{t}"/>'
            for i, (k, t) in targets.items()
        )
        return f'<Relationships xmlns="{base_uri}/package/2006/relationships">{"".join(elements)}</Relationships>'

    base_uri = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{base_uri}/spreadsheetml/2006/main"'
    rels_ns = f"{base_uri}/officeDocument/2006/relationships"
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    parts = {
        "_rels/.rels": render_relationships(a=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            a=("worksheet", "worksheets/sheet1.xml"),
            b=("worksheet", "/xl/worksheets/sheet2.xml"),
            c=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            {1: ["AREA_ID", "COUNTRY"], 2: [-1, "Wrong sheet"]}
        ),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_delivery(file_id: int, hour: int, content: bytes) -> dict:
    delivered_at = START + timedelta(hours=hour)
    return dict(
        file_id=file_id,
        file_name=f"file{file_id}",
        delivered_at=delivered_at,
        content=content,
    )


def wellbeing_files(random) -> list[dict]:
    areas = wellbeing(random).drop(columns=["area_name", "iso3"])
    numeric_df = (
        areas.drop(columns="country").astype(float).replace([np.inf, -np.inf], np.nan)
    )
    numeric_df.loc[::40, "area_id"] = np.nan
    files = []
    for file_id in range(8):
        sample_df = numeric_df.assign(country=areas.country).sample(
            90, replace=True, random_state=file_id
        )
        sample_df["happiness"] += random.normal(0, 0.05, len(sample_df))
        files.append(
            make_delivery(
                file_id,
                hour=file_id * 5 % 3,
                content=make_stata_file(sample_df, (114, 118)[file_id % 2]),
            )
        )
    return [
        *files,
        make_delivery(8, 9, files[0]["content"][:2500]),
        make_delivery(9, 9, b""),
    ]


def write_synthetic_tables(data_dir: Path) -> None:
    for build in (wellbeing, governance, wages, wage_feed, wellbeing_files):
        name = build.__name__
        write_table(data_dir / f"{name}.parquet", name, build(np.random.default_rng(7)))
    revisions = make_workbook(
        {1: ["AREA_ID", "COUNTRY", "GINI"], 2: [1, "Aland", 30.5], 3: [2, "Borea", 41]}
    )
    write_table(
        data_dir / "governance_files.parquet",
        "governance_files",
        [make_delivery(1, 0, revisions)],
    )
