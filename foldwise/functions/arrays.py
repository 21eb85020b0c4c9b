"""Conversions between Arrow columns and NumPy matrices. Nulls are represented as NaN in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def columns_to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack numeric columns into a matrix of doubles. Equal-length lists expand to one column per element."""

    def to_numpy(values: pa.Array) -> np.ndarray:
        is_list = pa.types.is_list(values.type)
        return (
            to_vector(values.flatten()).reshape(len(values), -1)
            if is_list
            else to_vector(values)
        )

    return np.column_stack(
        [to_numpy(values).astype(float, copy=False) for values in columns]
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert each numeric list to a matrix column, padded with NaN to `length`."""
    has_value = np.arange(length) < to_vector(pc.list_value_length(lists))[:, None]
    matrix = np.full(has_value.shape, np.nan)
    matrix[has_value] = to_vector(pc.list_flatten(lists))
    return np.ascontiguousarray(matrix.T)


def split_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to a list."""
    return split_into_lists(
        pa.array(matrix.ravel(), from_pandas=True),
        np.full(len(matrix), matrix.shape[1]),
    )


def group_indices_by_code(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct code with the sorted indices at which it occurs."""
    order = np.argsort(codes, kind="stable")
    unique_codes, starts = np.unique(codes[order], return_index=True)
    return zip(unique_codes.tolist(), np.split(order, starts[1:]))
