"""Tests for the Excel workbook reader."""

import pytest

from foldwise.sources import excel
from tests.support.made_up import make_workbook


@pytest.mark.parametrize("inline", [False, True])
def test_streaming_parse_matches_in_memory_parse(monkeypatch, inline):
    # The areas are synthetic test data.
    content = make_workbook(
        {1: ["AREA_ID", "COUNTRY", "GINI"], 2: [1, "Aland", 30.5], 5: [2, None, 41.5]},
        inline,
    )
    expected = {
        "AREA_ID": [[1, 2]],
        "COUNTRY": [["Aland", None]],
        "GINI": [[30.5, 41.5]],
    }
    for limit in (excel.WHOLE_PART_BYTES, 0):
        monkeypatch.setattr(excel, "WHOLE_PART_BYTES", limit)
        row_numbers, columns = excel.read_workbook(content)
        assert row_numbers == [2, 5]
        assert {
            name: [array.to_pylist() for array in arrays]
            for name, arrays in columns.items()
        } == expected
