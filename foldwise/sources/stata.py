"""Reads one Stata file inside a task."""

from __future__ import annotations

import io
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa

# Releases from 117 on are tagged. Older ones end with value label tables, each led by its 4-byte length.
OPENING_TAG = b"<stata_dta>"
CLOSING_TAG = b"</stata_dta>"
LENGTH_BYTES = 4


class _StrictReader(io.BytesIO):
    """Refuses a read that runs past the end, which pandas would let pass inside the value labels.

    The one exception is the look for a further label table at the very end of the file.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self.ended = False

    def read(self, size: int | None = -1) -> bytes:
        data = super().read(size)
        if size is not None and len(data) < size:
            if data or self.ended or size != LENGTH_BYTES:
                raise EOFError("the file is cut short")
            self.ended = True
        return data


def read_stata(content: bytes) -> tuple[Sequence[int], dict[str, list[pa.Array]]]:
    """The observation numbers and each variable's values. Missing codes are null; labels stay codes."""
    if content.startswith(OPENING_TAG) and not content.rstrip().endswith(CLOSING_TAG):
        raise EOFError("the file is cut short")
    options = dict(convert_categoricals=False, convert_dates=False, iterator=True)
    with pd.read_stata(_StrictReader(content), **options) as reader:
        frame = reader.read()
        reader.value_labels()
    columns = {
        name: [pa.array(values.to_numpy(), from_pandas=True)]
        for name, values in frame.items()
    }
    return range(1, len(frame) + 1), columns
