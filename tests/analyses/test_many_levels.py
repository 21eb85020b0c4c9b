"""Tests for high-cardinality categorical columns, with too many levels for a matrix on the driver."""

import numpy as np
import pandas as pd
import pytest
from foldwise.plans import wage_features
from tests.support.made_up import START
from tests.support.tables import Tables, write_table


def make_wage_tables(
    spark, folder, n_levels: int, rows_per_level: int
) -> tuple[Tables, pd.DataFrame]:
    rng = np.random.default_rng(n_levels)
    n = n_levels * rows_per_level
    level_ids = np.arange(n) % n_levels
    pdf = pd.DataFrame(
        dict(
            record_id=range(n),
            age=rng.integers(18, 70, n),
            year=rng.integers(2011, 2023, n),
        )
    )
    pdf["education"] = [f"level {level_id:05}" for level_id in level_ids]
    pdf["wage"] = (
        100
        - (pdf.age - 45) ** 2 / 30
        + pdf.year
        - 2011
        + level_ids % 17
        + rng.normal(size=n)
    )
    feed = [
        dict(message_id=i, record_id=-i, received_at=START, education=e)
        for i, e in ((1, "level 00007"), (2, "new"))
    ]
    write_table(folder / "wages.parquet", "wages", pdf)
    write_table(folder / "wage_feed.parquet", "wage_feed", feed)
    return Tables(spark, folder), pdf


def fit_fixed_effects(
    design: np.ndarray, pdf: pd.DataFrame
) -> tuple[np.ndarray, pd.Series]:
    """Return the slopes fitted on data demeaned by education level, and the intercept for each level."""
    xy = pd.DataFrame(np.column_stack([design, pdf.wage]), index=pdf.education)
    demeaned = (xy - xy.groupby(level=0).transform("mean")).to_numpy()
    slopes = np.linalg.lstsq(demeaned[:, :-1], demeaned[:, -1])[0]
    return slopes, (pdf.wage - design @ slopes).groupby(pdf.education).mean()


def test_dummy_encode_handles_20000_levels(spark, tmp_path):
    known, unseen = (
        group
        for _, group in make_wage_tables(spark, tmp_path, 20_000, 1)[0]
        .run(wage_features.dummy_encode)
        .groupby("message_id")
    )
    assert (
        known.term.nunique() == unseen.term.nunique() == len(known) == 19_999
        and unseen.value.isna().all()
    )
    assert known.term[known.value != 0].tolist() == ["education_level 00007"]
