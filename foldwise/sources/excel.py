"""Reads the first sheet of one Excel workbook inside a task."""

from __future__ import annotations

import io
import posixpath
import string
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

_ARROW_TYPES = {int: pa.int64(), float: pa.float64(), str: pa.string()}
# A part of up to this many bytes is parsed in one go, which is much faster than streaming it.
WHOLE_PART_BYTES = 1_000_000


def read_workbook(content: bytes) -> tuple[Sequence[int], dict[str, list[pa.Array]]]:
    """The sheet row numbers and each column's values, under the headers of row 1, as an array per kind of value.

    Blank, omitted and error cells are null; blank rows are left out.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = dict(_iter_first_sheet_rows(archive))
    columns = {}
    for position, header in sorted(rows.pop(1, {}).items()):
        if isinstance(header, str):
            columns.setdefault(
                header,
                _to_arrays_by_type([cells.get(position) for cells in rows.values()]),
            )
    return list(rows), columns


def _to_arrays_by_type(values: list) -> list[pa.Array]:
    kinds = _ARROW_TYPES.keys() & map(type, values)
    if len(kinds) == 1:
        return [pa.array(values, _ARROW_TYPES[kinds.pop()])]
    return [
        pa.array([v if type(v) is kind else None for v in values], _ARROW_TYPES[kind])
        for kind in kinds
    ]


def _iter_first_sheet_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict]]:
    workbook = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook)
    first_tab = ElementTree.fromstring(archive.read(workbook)).find(
        "{*}sheets/{*}sheet"
    )
    link = next(
        value for name, value in first_tab.attrib.items() if name.endswith("}id")
    )
    strings = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else []
    )
    shared = [_extract_text(item) for item in strings]
    number, positions = 0, {}
    for row in _iter_elements(archive, parts[link], "row"):
        number = int(row.get("r", number + 1))
        if cells := _parse_row_cells(row, shared, positions):
            yield number, cells


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """The paths of the parts that `part` links to, by link id and by kind."""
    folder, name = posixpath.split(part)
    paths = {}
    for link in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip(
            "/"
        )
        paths[link.get("Id")] = paths[posixpath.basename(link.get("Type"))] = path
    return paths


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """The elements with this tag. A long sheet is streamed, so that it is never held as a whole XML tree."""
    if archive.getinfo(part).file_size <= WHOLE_PART_BYTES:
        yield from ElementTree.fromstring(archive.read(part)).iterfind(f".//{{*}}{tag}")
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_tag_name(element) == tag:
                yield element
                element.clear()


def _parse_row_cells(
    row: Element, shared: Sequence[str], positions: dict[str, int]
) -> dict[int, object]:
    """The row's values by column number. `positions` remembers the numbers of the column letters met so far."""
    position, cells = 0, {}
    for cell in row:
        if (address := cell.get("r")) is None:
            position += 1
        elif (
            position := positions.get(letters := address.rstrip(string.digits))
        ) is None:
            position = positions[letters] = _column_number(letters)
        for child in cell:
            if (tag := _local_tag_name(child)) == "v" and child.text:
                cells[position] = _parse_cell_value(
                    cell.get("t", "n"), child.text, shared
                )
            elif tag == "is":
                cells[position] = _extract_text(child)
    return cells


def _parse_cell_value(kind: str, text: str, shared: Sequence[str]) -> object:
    if kind == "n":
        # Long ids would lose digits as floats.
        return (
            int(text)
            if text.isdecimal() and len(text) <= 19 and int(text) < 2**63
            else float(text)
        )
    if kind == "s":
        return shared[int(text)]
    return text if kind in ("str", "d") else None


def _extract_text(item: Element) -> str:
    """Plain or formatted text, without phonetic hints."""
    if len(item) == 1 and _local_tag_name(item[0]) == "t":
        return item[0].text or ""
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + string.ascii_uppercase.index(letter) + 1
    return number


def _local_tag_name(element: Element) -> str:
    return element.tag.rpartition("}")[2]
