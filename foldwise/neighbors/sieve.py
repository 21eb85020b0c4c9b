"""Prefilter a block of candidates by quantized Manhattan distance, using one byte per column and pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of (query, candidate) pairs summed per batch, sized to fit in the CPU cache.
PREFILTER_BATCH_PAIRS = 200_000


def find_candidate_pairs(
    candidates: np.ndarray, queries: np.ndarray, scales: np.ndarray, limits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and candidate indices for all pairs within the query's limit, plus a few false positives.

    Both matrices have one row per data column, and the candidate count must be a multiple of eight. Distances are
    measured from the point of the candidates' bounding box nearest the query, and a column missing from either row
    contributes zero. Clipping, capping and overflow can only reduce a distance, and the limits are widened by the
    maximum rounding error, so there are no false negatives.
    """
    present = ~np.isnan(candidates)
    with np.errstate(all="ignore"):
        low, high, std = _robust_column_stats(candidates, present)
        # Divide a byte's range among the columns, each covering differences of up to two standard deviations.
        steps_per_unit = max(255 - len(scales), 127) / (2 * std * scales[:, None]).sum()
        scale_factors = np.nan_to_num(scales[:, None] * steps_per_unit, posinf=0)
        candidate_levels, candidate_error = _quantize(
            (np.clip(candidates, low, high) - low) * scale_factors
        )
        query_levels, query_error = _quantize(
            (np.clip(queries, low, high) - low) * scale_factors
        )
        thresholds = np.fmin(
            limits * steps_per_unit + query_error + 0.501 * len(scales), 255
        ).astype(np.uint8)
        caps = np.fmax(2 * std * scale_factors * present, 0).astype(np.uint8)
    tables = list(
        map(_build_distance_table, candidate_levels, query_levels.max(axis=1), caps)
    )
    tables[0] += (len(scales) / 2 - candidate_error).astype(np.intp).astype(np.uint8)

    n = candidates.shape[1]
    batch_size = max(PREFILTER_BATCH_PAIRS // n, 1)
    matches, num_buffered = [], 0
    for start in range(0, len(thresholds), batch_size):
        batch = slice(start, start + batch_size)
        totals = tables[0].take(query_levels[0, batch], axis=0)
        for table, levels in zip(tables[1:], query_levels[1:, batch]):
            totals += table.take(levels, axis=0)
        matches.append(
            _sparse_flatnonzero(totals <= thresholds[batch, None]) + start * n
        )
        num_buffered += len(matches[-1])
        if num_buffered > PREFILTER_BATCH_PAIRS // 20 or batch.stop >= len(thresholds):
            yield np.divmod(np.concatenate(matches), n)
            matches, num_buffered = [], 0


def _robust_column_stats(
    values: np.ndarray, present: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's lower and upper bounds, excluding outliers, and its standard deviation."""
    low, high = (
        ufunc.reduce(values, axis=1, keepdims=True) for ufunc in (np.fmin, np.fmax)
    )
    counts = np.maximum(present.sum(axis=1, keepdims=True), 1)
    offsets = np.where(present, values - low, 0)
    mean = offsets.sum(axis=1, keepdims=True) / counts
    std = np.sqrt((present * (offsets - mean) ** 2).sum(axis=1, keepdims=True) / counts)
    return *(np.clip(low + mean + z_score * std, low, high) for z_score in (-3, 3)), std


def _quantize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer levels starting at 1, with 0 for missing values, and each point's total rounding error."""
    levels = np.rint(values)
    zeros = np.zeros(values.shape[1])
    return np.fmax(levels + 1, zeros).astype(np.intp), np.fmax(
        np.abs(values - levels), zeros
    ).sum(axis=0)


def _build_distance_table(
    levels: np.ndarray, highest: int, caps: np.ndarray
) -> np.ndarray:
    """Build a lookup table of distances from every possible query level to each candidate, clipped to `caps`."""
    table = np.abs(
        np.arange(highest + 1).astype(np.int8)[:, None] - levels.astype(np.int8)
    ).view(np.uint8)
    table[0] = 0
    return np.minimum(table, caps, out=table)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse boolean mask, scanning eight elements at a time."""
    words = mask.reshape(-1).view(np.uint64)
    word_indices = np.flatnonzero(words != 0)
    byte_indices = np.flatnonzero(words[word_indices].view(bool))
    return word_indices[byte_indices >> 3] * 8 + (byte_indices & 7)
