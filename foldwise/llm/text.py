"""Vectorised word, line and n-gram extraction for batches of texts, using offsets into a shared buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table with 1 for each byte value that matches `pattern` and 0 otherwise."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets that delimit its values."""
    _, offsets, data = (binary_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    prefix, suffix, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts, and the offsets that delimit each text."""
    points = np.frombuffer(flatten_bytes(texts)[0].decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in `data`. The spans of text `i` are at indices `bounds[i]:bounds[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, reading its bytes in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        span_indices, block_indices = expand_runs((self.ends - self.starts) // 8 + 1)
        offsets = self.starts[span_indices] + 8 * block_indices
        block_sizes = np.minimum(self.ends[span_indices] - offsets, 8)
        blocks = (
            uint64_view[offsets] & _LOW_BYTE_MASKS[block_sizes]
        ) + GOLDEN_GAMMA * (8 * block_indices + block_sizes + 1).view(np.uint64)
        return np.add.reduceat(mix64(blocks), np.flatnonzero(block_indices == 0))

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans into codes and distinct values. Unlike hashes, the codes never collide."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        spans_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        encoded = spans_and_gaps.take(
            np.arange(0, len(spans_and_gaps), 2)
        ).dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts, each terminated by a newline so that no word or line crosses a text boundary."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        return cls(*flatten_bytes(pad_texts(texts, "", "\n")))

    def lower_ascii(self) -> TextBatch:
        return replace(self, data=self.data.lower())

    def matches(self, byte_table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(byte_table), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def words(self, byte_table: bytes = NOT_WHITE_SPACE) -> Spans:
        """Return the maximal runs of bytes that match `byte_table`, which must exclude the newline byte."""
        boundaries = np.flatnonzero(np.diff(self.matches(byte_table), prepend=False))
        return self._spans(boundaries[::2].copy(), boundaries[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))


class WordWindows:
    """Sliding windows (n-grams) of `width` words per text. A shorter text with at least one word has one window."""

    def __init__(self, words: Spans, width: int):
        self.words, self.width = words, width
        self.counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        self.owners, positions = expand_runs(self.counts)
        self.first_words = words.bounds[self.owners] + positions

    def _columns(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array of word values per window position, zero-padded past the end of a short text."""
        word_counts = self.words.counts[self.owners]
        for position in range(self.width):
            yield values.take(self.first_words + position, mode="clip") * (
                position < word_counts
            )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each window. Identical windows have the same hash across texts."""
        hashes = np.zeros(len(self.owners), np.uint64)
        for column in self._columns(self.words.hashes()):
            hashes = hashes * GOLDEN_GAMMA + column
        return mix64(hashes)

    def codes(self) -> np.ndarray:
        """Return zero-based codes in order of first occurrence, shared only by identical windows in the same text."""
        word_codes, vocabulary = self.words.distinct()
        base, keys = len(vocabulary) + 1, self.owners
        for column in self._columns(word_codes + 1):
            if (int(keys.max(initial=0)) + 1) * base >= 2**63:
                keys = pd.factorize(keys)[0]
            keys = keys * base + column
        return pd.factorize(keys)[0]
