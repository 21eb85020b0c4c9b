"""Benchmark decontamination: stream each document's words through a suffix automaton of all benchmark items."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.columns import column
from foldwise.llm.suffix_automaton import ROOT, SuffixAutomaton
from foldwise.llm.tasks import with_batch_columns, broadcast_model, sanitize_text
from foldwise.llm.text import Spans, TextBatch, byte_class
from foldwise.operators.joins import salted_join, unique_column_name
from foldwise.runtime import materialize, union_all

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_HITS_TYPE = "struct<spans: array<struct<start: int, end: int>>, item_ids: array<string>, longest_match: int>"
_RESULT_SCHEMA = f"n_words long, n_hit long, hits {_HITS_TYPE}, clean_text string"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for matching benchmark items and flagging documents.

    A span shared with an item is a match if it has at least `window` words or covers `item_coverage` of the item.
    A document is contaminated if matches cover at least `document_percent` percent of its words.
    """

    window: int = 13
    item_coverage: float = 1.0
    document_percent: int = 5

    def window_of(self, item_words: int) -> int:
        return max(1, min(self.window, math.ceil(self.item_coverage * item_words)))


class BenchmarkIndex:
    """Suffix automaton over benchmark items, with each item's n-grams marked on their corresponding states."""

    def __init__(
        self, ids: Sequence[str], texts: pa.Array, thresholds: ContaminationThresholds
    ):
        words = _words(TextBatch.of(texts))
        codes, vocabulary = pd.factorize(words.hashes())
        items = [codes[start:end].tolist() for start, end in pairwise(words.bounds)]
        self._ids = ids
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(items)
        self._word_pairs = pd.Index(
            np.unique(self._pairs(codes)[np.diff(words.owners) == 0])
        )
        self._shortest = min(
            (thresholds.window_of(len(item)) for item in items if item), default=1
        )

        marks = array("i")
        for item_idx, item in enumerate(items):
            window = thresholds.window_of(len(item))
            for state, match_length in self._automaton.matches(item, at_most=window):
                if match_length == window:
                    marks.extend((state, window, item_idx))
        states, windows, item_indices = np.unique(
            np.array(marks).reshape(-1, 3), axis=0
        ).T
        link = self._automaton.link
        length = self._automaton.length
        self._first_mark = array("i", np.searchsorted(states, np.arange(len(link) + 1)))
        self._mark_window = array("i", windows)
        self._mark_item = array("i", item_indices)
        # Map each state to the nearest marked state along its suffix links, including itself.
        self._marked = array("i", [ROOT]) * len(link)
        for state in np.argsort(length)[1:].tolist():
            has_marks = self._first_mark[state] < self._first_mark[state + 1]
            self._marked[state] = state if has_marks else self._marked[link[state]]

    def _pairs(self, codes: np.ndarray) -> np.ndarray:
        return codes[:-1] * len(self._vocabulary) + codes[1:]

    def occurrences(self, words: Spans) -> Iterator[tuple[int, int, int, str, int]]:
        """Yield (text index, start word, end word, item id, longest match ending there) for each n-gram match."""
        codes = self._vocabulary.get_indexer(words.hashes())
        for start, end in self._stretches(codes, words.bounds):
            text_idx = int(np.searchsorted(words.bounds, start, "right")) - 1
            matches = self._automaton.matches(codes[start:end].tolist())
            for position, (state, match_length) in enumerate(
                matches, start - int(words.bounds[text_idx]) + 1
            ):
                while (state := self._marked[state]) != ROOT:
                    for mark in range(
                        self._first_mark[state], self._first_mark[state + 1]
                    ):
                        if (window := self._mark_window[mark]) <= match_length:
                            yield text_idx, position - window, position, self._ids[
                                self._mark_item[mark]
                            ], match_length
                    state = self._automaton.link[state]

    def _stretches(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate (start, end) spans to scan.

        A match cannot cross a bigram that appears in no item, so texts are split there. Most of the resulting
        spans are shorter than the smallest window and can be skipped.
        """
        in_vocabulary = codes >= 0
        continues_span = np.zeros(len(codes) + 1, bool)
        bigram_starts = np.flatnonzero(in_vocabulary[:-1] & in_vocabulary[1:])
        continues_span[bigram_starts + 1] = (
            self._word_pairs.get_indexer(self._pairs(codes)[bigram_starts]) >= 0
        )
        continues_span[bounds] = False
        splits = np.flatnonzero(~continues_span)
        is_candidate = in_vocabulary[splits[:-1]] & (np.diff(splits) >= self._shortest)
        return zip(
            splits[:-1][is_candidate].tolist(), splits[1:][is_candidate].tolist()
        )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    key: str = "doc_id",
    text_col: str = "text",
    item_key: str = "item_id",
    item_text_col: str = "text",
    bytes_per_automaton: int = 4 << 20,
) -> DataFrame:
    """Find and remove the passages in each document that match benchmark items.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Adds `n_words`,
    `n_hit` (words covered by a matching n-gram), `contaminated`, `clean_text` (each passage replaced by a newline)
    and `hits`: the passages as `spans` of word positions, the `item_ids` sorted as strings, and the
    `longest_match` in words.

    Documents are not shuffled unless the items exceed `bytes_per_automaton`. In that case, the items are
    hash-partitioned into automata of about that size, each takes one pass, and the hits are joined back. A null
    text has no words and stays null. Items with no id or no words are ignored, and rows with the same id count as
    one item. Either table may be empty, and duplicate rows get identical results.
    """
    items = items.select(
        column(item_key).cast("string").alias("id"),
        sanitize_text(item_text_col).alias("text"),
    )
    items = items.filter(F.isnotnull("id")).distinct()
    num_passes = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / bytes_per_automaton
        ),
    )
    prior_hits_col = unique_column_name(docs, "earlier")
    digest_col = unique_column_name(docs, "copy")
    empty_hits = F.array().cast(f"array<{_HITS_TYPE}>")

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        ids, texts = (
            items.filter(F.pmod(F.xxhash64("id", "text"), num_passes) == pass_idx)
            .toArrow()
            .columns
        )
        index = broadcast_model(
            docs.sparkSession,
            BenchmarkIndex(ids.to_pylist(), texts.combine_chunks(), thresholds),
        )
        return with_batch_columns(
            df,
            lambda *arrays: _decontaminate_batch(index.value, *arrays),
            _RESULT_SCHEMA,
            sanitize_text(text_col),
            F.col(prior_hits_col),
        )

    prepared = docs.withColumn(prior_hits_col, empty_hits)
    if num_passes > 1:
        keyed = prepared.withColumn(digest_col, F.sha2(sanitize_text(text_col), 256))
        pass_hits = (
            materialize(
                run_pass(keyed, n).filter("n_hit > 0").select(digest_col, "hits")
            )
            for n in range(1, num_passes)
        )
        hits_by_digest = (
            union_all(pass_hits)
            .groupBy(digest_col)
            .agg(F.collect_set("hits").alias(prior_hits_col))
        )
        prepared = salted_join(
            keyed.drop(prior_hits_col), hits_by_digest, digest_col, column(key), "left"
        ).drop(digest_col)
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (
        100 * n_hit >= thresholds.document_percent * F.col("n_words")
    )
    output_columns = {
        "clean_text": F.coalesce("clean_text", column(text_col)),
        "contaminated": contaminated,
    }
    return run_pass(prepared, 0).drop(prior_hits_col).withColumns(output_columns)


def _words(batch: TextBatch) -> Spans:
    return batch.lower_ascii().words(WORD_BYTES)


def _decontaminate_batch(
    index: BenchmarkIndex, texts: pa.Array, prior_hits: pa.Array
) -> list:
    batch = TextBatch.of(texts)
    words = _words(batch)
    covered = np.zeros(len(words.starts), bool)
    item_ids: dict[int, set[str]] = {}
    longest_match = [0] * len(texts)
    for occurrences in (index.occurrences(words), _hits_to_occurrences(prior_hits)):
        for text_idx, start, end, item_id, match_length in occurrences:
            covered[words.bounds[text_idx] + start : words.bounds[text_idx] + end] = (
                True
            )
            item_ids.setdefault(text_idx, set()).add(item_id)
            longest_match[text_idx] = max(longest_match[text_idx], match_length)

    hits = [([], [], 0)] * len(texts)
    clean_texts = [None] * len(texts)
    for text_idx, matched_ids in item_ids.items():
        first_word = words.bounds[text_idx]
        span_bounds = np.flatnonzero(
            np.diff(
                covered[first_word : words.bounds[text_idx + 1]],
                prepend=False,
                append=False,
            )
        )
        hits[text_idx] = (
            list(zip(span_bounds[::2], span_bounds[1::2])),
            sorted(matched_ids),
            longest_match[text_idx],
        )
        clean_starts = [
            batch.offsets[text_idx],
            *words.ends[first_word + span_bounds[1::2] - 1],
        ]
        clean_ends = [
            *words.starts[first_word + span_bounds[::2]],
            batch.offsets[text_idx + 1] - 1,
        ]
        clean_texts[text_idx] = b"\n".join(
            batch.data[start:end] for start, end in zip(clean_starts, clean_ends)
        )
    return [words.counts, words.sum_by_text(covered), hits, clean_texts]


def _hits_to_occurrences(
    prior_hits: pa.Array,
) -> Iterator[tuple[int, int, int, str, int]]:
    """Convert hits from previous passes to occurrences with the same word coverage and item ids."""
    for text_idx, pass_hits in enumerate(prior_hits.to_pylist()):
        for spans, item_ids, longest_match in map(dict.values, pass_hits or ()):
            yield from (
                (text_idx, span["start"], span["end"], item_ids[0], longest_match)
                for span in spans
            )
            yield from (
                (text_idx, 0, 0, item_id, longest_match) for item_id in item_ids
            )
