"""Quality filtering: per-document text metrics and removal of boilerplate lines repeated within a host."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.functions.columns import column
from foldwise.llm.tasks import (
    with_batch_columns,
    flat_map,
    broadcast_model,
    sanitize_text,
)
from foldwise.llm.text import Spans, TextBatch, WordWindows, byte_class, mix64
from foldwise.operators.joins import lookup_join, salted_join, unique_column_name
from foldwise.runtime import materialize

REPEAT_NGRAM_SIZE = 3
# Maximum number of boilerplate line hashes (8 bytes each) to broadcast. Larger sets are joined instead.
BROADCAST_LINES = 2_000_000

_WORD_CHAR_START_BYTES = byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]")
_SYMBOLS = byte_class(rb"[#*$%&|<>]")
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_removed_lines long, n_words_left long, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A line is boilerplate if it exceeds both line thresholds within one host's documents."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_percent: float = 1.0
    min_words_left: int = 25
    min_percent_left: int = 30


def apply_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
    host: str = "source",
) -> DataFrame:
    """Compute quality metrics, remove per-host boilerplate lines, and flag the documents to keep.

    Words are split on ASCII whitespace. The metrics for the original text are `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words in a
    repeated trigram). `base_failed` flags texts that are too short or too repetitive. `clean_text` is the text
    without its `n_removed_lines` boilerplate lines and contains `n_words_left` words. `kept` is false if the
    base rules fail or boilerplate removal leaves too few words.

    Line matching ignores case and whitespace and treats all digits as equal. Blank lines are never removed.
    Identical texts count as one document, so duplicates get the same results and are left for deduplication.
    Null hosts are grouped as one host. A null text has zero words, fails the base rules, and stays null.
    Empty input produces empty output.
    """
    host_hash = F.xxhash64(column(host))
    lines = flat_map(
        docs,
        _explode_lines,
        "site long, document long, line long",
        sanitize_text(text),
        host_hash,
        _copy(host_hash, text),
    )
    boilerplate = materialize(_find_boilerplate_lines(lines, rules))

    lines_col = unique_column_name(docs, "lines")
    if boilerplate.count() <= BROADCAST_LINES:
        broadcast_hashes = to_vector(boilerplate.toArrow()["line"])
        annotated_df = docs.withColumn(lines_col, F.lit(None).cast("array<bigint>"))
    else:
        broadcast_hashes = np.empty(0, np.int64)
        join_key = unique_column_name(docs, "copy")
        matched_lines = salted_join(materialize(lines), boilerplate, "line", "document")
        lines_by_doc = matched_lines.groupBy(F.col("document").alias(join_key)).agg(
            F.collect_set("line").alias(lines_col)
        )
        annotated_df = salted_join(
            docs.withColumn(join_key, _copy(host_hash, text)),
            lines_by_doc,
            join_key,
            column(key),
            "left",
        ).drop(join_key)
    broadcast_index = broadcast_model(docs.sparkSession, pd.Index(broadcast_hashes))

    def compute_batch_metrics(
        texts: pa.Array, sites: pa.Array, joined_hashes: pa.Array
    ) -> list:
        batch = TextBatch.of(texts)
        line_hashes, _ = _hash_lines(texts, sites)
        is_boilerplate = (
            broadcast_index.value.get_indexer(line_hashes) >= 0
        ) | np.isin(line_hashes, to_vector(joined_hashes.flatten()))
        return _compute_quality_metrics(batch, is_boilerplate)

    metrics_df = with_batch_columns(
        annotated_df,
        compute_batch_metrics,
        _METRICS_SCHEMA,
        sanitize_text(text),
        host_hash,
        F.col(lines_col),
    ).drop(lines_col)
    n_words = F.col("n_words")
    n_words_left = F.col("n_words_left")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    too_few_words_left = (n_words_left < n_words) & (
        (n_words_left < rules.min_words_left)
        | (100 * n_words_left < rules.min_percent_left * n_words)
    )
    return metrics_df.withColumns(
        {
            "clean_text": F.coalesce("clean_text", column(text)),
            "base_failed": base_failed,
            "kept": ~(base_failed | too_few_words_left),
        }
    )


def _copy(host_hash: Column, text: str) -> Column:
    """Return a hash of the host and text, shared by duplicate documents on the same host."""
    return F.xxhash64(host_hash, sanitize_text(text))


def _find_boilerplate_lines(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """Return lines above both thresholds. Counting shuffles by line and document, so hot keys do not cause skew."""
    doc_counts = lines.groupBy("site", "line").agg(
        F.count_distinct("document").alias("documents")
    )
    frequent_lines = materialize(
        doc_counts.filter(F.col("documents") > rules.max_line_documents)
    )
    host_counts = frequent_lines.filter(F.isnull("line")).select(
        "site", F.col("documents").alias("host_documents")
    )
    joined_df = lookup_join(
        frequent_lines.filter(F.isnotnull("line")), host_counts, "site", "line"
    )
    return joined_df.filter(
        100 * F.col("documents") > rules.max_line_percent * F.col("host_documents")
    ).select("line")


def _hash_lines(texts: pa.Array, sites: pa.Array) -> tuple[np.ndarray, Spans]:
    """Return a hash of each (host, normalised line) pair, along with the normalised line spans."""
    lowercased = TextBatch.of(pc.utf8_lower(texts))
    normalised = replace(
        lowercased, data=lowercased.data.translate(_DIGITS_TO_ZERO, b" \t\v\f\r")
    )
    lines = replace(normalised.lines(), bounds=lowercased.lines().bounds)
    return (
        mix64(lines.hashes() ^ to_vector(sites).view(np.uint64)[lines.owners]).view(
            np.int64
        ),
        lines,
    )


def _explode_lines(texts: pa.Array, sites: pa.Array, documents: pa.Array) -> list:
    """Emit one row per non-blank line, plus one null-line row per document for counting documents per host."""
    line_hashes, lines = _hash_lines(texts, sites)
    non_blank = lines.ends > lines.starts
    text_indices = np.append(lines.owners[non_blank], np.arange(len(texts)))
    line_values = pa.concat_arrays(
        [pa.array(line_hashes[non_blank]), pa.nulls(len(texts), pa.int64())]
    )
    return [sites.take(text_indices), documents.take(text_indices), line_values]


def _compute_quality_metrics(batch: TextBatch, is_boilerplate: np.ndarray) -> list:
    words, lines = batch.words(), batch.lines()
    words_per_line = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    line_codes, distinct_lines = lines.distinct()
    is_duplicate = pd.Index(
        lines.owners * len(distinct_lines) + line_codes
    ).duplicated()
    n_removed = lines.sum_by_text(is_boilerplate)
    return [
        words.counts,
        batch.count(batch.matches(_WORD_CHAR_START_BYTES)),
        batch.count(batch.matches(_SYMBOLS)),
        lines.sum_by_text(is_duplicate & (words_per_line > 0)),
        words.sum_by_text(_repeated_ngram_mask(words)),
        n_removed,
        lines.sum_by_text(words_per_line * ~is_boilerplate),
        [
            _join_remaining_lines(lines, is_boilerplate, text_index) if count else None
            for text_index, count in enumerate(n_removed)
        ],
    ]


def _repeated_ngram_mask(words: Spans) -> np.ndarray:
    ngrams = WordWindows(words, REPEAT_NGRAM_SIZE)
    codes = ngrams.codes()
    repeated_starts = ngrams.first_words[np.bincount(codes)[codes] > 1]
    mask = np.zeros(len(words.starts), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return mask


def _join_remaining_lines(
    lines: Spans, is_boilerplate: np.ndarray, text_index: int
) -> bytes:
    line_indices = np.arange(lines.bounds[text_index], lines.bounds[text_index + 1])
    line_indices = line_indices[~is_boilerplate[line_indices]]
    return b"\n".join(
        lines.data[start:end]
        for start, end in zip(
            lines.starts[line_indices].tolist(), lines.ends[line_indices].tolist()
        )
    )
