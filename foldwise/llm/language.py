"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are bit-sliced, so one
lookup covers all languages: the AND of an n-gram's slots is a bitmask of the languages that contain it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.functions.columns import column, nested_literal
from foldwise.llm.tasks import (
    with_batch_columns,
    flat_map,
    broadcast_model,
    sanitize_text,
)
from foldwise.llm.text import GOLDEN_GAMMA, code_points, mix64, pad_texts
from foldwise.runtime import collect_bounded, materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
# An n-gram's slots are three 21-bit fields of its hash. Each filter uses 256 kB and fits about 300,000 n-grams.
SLOT_BITS = 21
SLOT_SHIFTS = (0, 21, 42)
MAX_LANGUAGES = 1024

_SLOT_MASK = (1 << SLOT_BITS) - 1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, ordered from the most to the least common language.

    Bit `l % 8` of `planes[l // 8, slot]` belongs to `languages[l]`.
    """

    languages: tuple[str, ...]
    planes: np.ndarray

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """Per-language probability that all slots are set for an n-gram that is not in the filter."""
        set_bit_counts = np.concatenate(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes]
        )
        return (set_bit_counts[: len(self.languages)] / self.planes.shape[1]) ** len(
            SLOT_SHIFTS
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its n-gram hit rate, corrected for false positives."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        hashes, counts = _hash_ngrams(texts)
        slots = [
            ((hashes >> shift) & _SLOT_MASK).view(np.int64) for shift in SLOT_SHIFTS
        ]
        bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
        hits = []
        for plane in self.planes:
            masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            hits.append(
                np.bincount(bin_offsets + masks, minlength=256 * len(texts)).reshape(
                    -1, 256
                )
                @ _BITS_OF_BYTE
            )
        hit_rates = (
            np.hstack(hits)[:, : len(self.languages)] / np.maximum(counts, 1)[:, None]
        )
        fp_rates = self.false_positive_rates
        scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
        best_idx = np.where(counts > 0, scores.argmax(axis=1), -1)
        return np.array([*self.languages, UNDETERMINED], object)[best_idx], scores.max(
            axis=1
        )


def train_language_filters(
    labelled_docs: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    language_col: str = "lang",
    documents_per_language: int = 10_000,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.1,
) -> LanguageFilters:
    """Build the filters from about `documents_per_language` documents per language, sampled by key hash.

    An n-gram is added to a language's filter if its relative frequency there is at least `min_frequency` and at
    least `min_ratio` times its frequency in any other language. This excludes n-grams from quotations and
    mislabelled documents. Rows with a null language are ignored. N-gram counts stay on the executors, and the
    finished filters are collected to the driver.
    """
    docs = labelled_docs.select(
        column(language_col).cast("string"),
        sanitize_text(text_col),
        F.xxhash64(column(key)),
    )
    docs = docs.toDF("label", "text", "draw").filter(F.isnotnull("label"))
    label_counts = collect_bounded(
        docs.groupBy("label").count(), MAX_LANGUAGES, "languages"
    )
    label_counts.sort(key=lambda row: (-row["count"], row["label"]))
    planes = np.zeros((-(-len(label_counts) // 8), 1 << SLOT_BITS), np.uint8)
    if label_counts:
        language_idx = nested_literal(
            {label: n for n, (label, _) in enumerate(label_counts)}, "map<string, int>"
        )[F.col("label")]
        doc_count = nested_literal(dict(label_counts), "map<string, bigint>")[
            F.col("label")
        ]
        sample = docs.filter(F.pmod("draw", doc_count) < documents_per_language)
        ngram_counts = flat_map(
            sample,
            _count_ngrams,
            "language int, ngram long, n long",
            F.col("text"),
            language_idx,
        )
        ngram_counts = materialize(
            ngram_counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
        )
        filter_slots = _build_filter_slots(
            ngram_counts, len(label_counts), min_frequency, min_ratio
        )
        plane, slot, bits = map(to_vector, filter_slots.toArrow().columns)
        planes[plane, slot] = bits
    return LanguageFilters(tuple(label for label, _ in label_counts), planes)


def identify_language(
    docs: DataFrame, filters: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams that belong to the predicted language.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language with more training documents. Rows are scored independently, without a shuffle.
    """
    broadcast_filters = broadcast_model(docs.sparkSession, filters)
    return with_batch_columns(
        docs,
        lambda texts: broadcast_filters.value.predict(texts),
        "lang_pred string, score double",
        sanitize_text(text_col),
    )


def is_recognised(
    min_score: float = 0.4, wanted: Collection[str] | None = None
) -> Column:
    """Return whether `identify_language` found a `wanted` language (any by default) scoring at least `min_score`."""
    is_wanted = (
        F.col("lang_pred") != UNDETERMINED
        if wanted is None
        else F.col("lang_pred").isin(*wanted)
    )
    return is_wanted & (F.col("score") >= min_score)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and per-text counts. An n-gram is a letter with one character before it and two after."""
    points, offsets = code_points(
        pad_texts(pc.utf8_lower(texts), " ", " " * (NGRAM_ORDER - 2))
    )
    characters = np.arange(points.max() + 1, dtype="<u4")
    letters = (
        (characters * np.strings.isalpha(characters.view("<U1")))
        .astype(np.uint64)
        .take(points)
    )
    num_windows = len(points) - NGRAM_ORDER + 1
    hashes = letters[:num_windows].copy()
    for step in range(1, NGRAM_ORDER):
        hashes *= GOLDEN_GAMMA
        hashes += letters[step : num_windows + step]
    starts = np.flatnonzero(letters[1 : num_windows + 1] > 0)
    return mix64(hashes.take(starts)), np.diff(np.searchsorted(starts, offsets))


def _count_ngrams(texts: pa.Array, languages: pa.Array) -> list[np.ndarray]:
    parts = []
    for language in pc.unique(languages):
        ngrams, counts = np.unique(
            _hash_ngrams(texts.filter(pc.equal(languages, language)))[0],
            return_counts=True,
        )
        parts.append(
            (
                np.full(len(ngrams), language.as_py(), np.int32),
                ngrams.view(np.int64),
                counts,
            )
        )
    return [np.concatenate(values) for values in zip(*parts)]


def _build_filter_slots(
    ngram_counts: DataFrame, languages: int, min_frequency: float, min_ratio: float
) -> DataFrame:
    totals = dict(ngram_counts.groupBy("language").sum("n").collect())
    frequency = (
        F.col("n")
        / nested_literal([totals.get(n, 1) for n in range(languages)], "array<bigint>")[
            F.col("language")
        ]
    )
    frequencies = ngram_counts.withColumns(
        {
            "own": frequency,
            "highest": F.max(frequency).over(Window.partitionBy("ngram")),
        }
    )
    selected_ngrams = frequencies.filter(
        F.col("own") >= F.greatest(F.lit(min_frequency), min_ratio * F.col("highest"))
    )
    slots = F.array(
        *(
            F.shiftrightunsigned("ngram", shift).bitwiseAND(_SLOT_MASK)
            for shift in SLOT_SHIFTS
        )
    )
    exploded = selected_ngrams.select(
        F.shiftright("language", 3).alias("plane"),
        F.explode(slots).alias("slot"),
        "language",
    )
    return exploded.groupBy("plane", "slot").agg(
        F.expr("bit_or(shiftleft(1, language % 8))")
    )
