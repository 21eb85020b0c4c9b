import hashlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.decontamination import (
    WORD_BYTES,
    BenchmarkIndex,
    ContaminationThresholds,
    decontaminate,
)
from foldwise.llm.suffix_automaton import SuffixAutomaton
from foldwise.llm.text import TextBatch
from tests.llm import brute
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    read_rows,
    read_texts_by_id,
)

LETTERS = st.text("abc", max_size=14)


def expected_overlaps(corpus_dir):
    return brute.find_ngram_overlaps(
        read_texts_by_id(corpus_dir),
        [tuple(row.values()) for row in read_rows(corpus_dir, "benchmark")],
    )


def test_benchmark_overlap_matches_brute_force_ngram_search(spark, corpus):
    expected = {
        doc_id: (
            n_words,
            n_matched,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_matched > 0 and 20 * n_matched >= n_words,
        )
        for doc_id, (n_words, n_matched, ids) in expected_overlaps(corpus).items()
    }
    assert (
        collect_by_id(jobs.benchmark_overlap(spark, str(corpus)).drop("longest_match"))
        == expected
    )
    assert any(contaminated for *_, contaminated in expected.values())


def test_multiple_automata_match_single_automaton(spark, made_up_corpus):
    docs, items = (
        jobs.read_table(spark, str(made_up_corpus), name)
        for name in ("documents", "benchmark")
    )
    results = [
        collect_by_id(decontaminate(docs, items, bytes_per_automaton=size))
        for size in (1 << 20, 900)
    ]
    assert results[0] == results[1]


@given(items=st.lists(LETTERS, max_size=4), text=st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            length
            for length in range(end + 1)
            if not length or any(text[end - length : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text.encode())] == expected


@settings(deadline=None, max_examples=300)
@given(
    items=st.lists(LETTERS, max_size=5),
    texts=st.lists(st.text("abcd", max_size=30), min_size=1),
    width=st.integers(1, 6),
)
def test_finds_all_nested_and_overlapping_ngrams(items, texts, width):
    items, texts = (
        [" ".join(letters) for letters in group] for group in (items, texts)
    )
    index = BenchmarkIndex(
        list(map(str, range(len(items)))),
        pa.array(items, pa.string()),
        ContaminationThresholds(window=width),
    )
    matched_positions = [set() for _ in texts]
    matched_ids = [set() for _ in texts]
    for text_index, start, end, item_id, _ in index.occurrences(
        TextBatch.of(pa.array(texts)).words(WORD_BYTES)
    ):
        matched_positions[text_index].update(range(start, end))
        matched_ids[text_index].add(item_id)
    expected = brute.find_ngram_overlaps(
        dict(enumerate(texts)), enumerate(items), width
    )
    assert [
        (len(positions), sorted(ids))
        for positions, ids in zip(matched_positions, matched_ids)
    ] == [row[1:] for row in expected.values()]


def test_removes_spans_reaching_length_or_coverage_threshold(spark):
    items = spark.createDataFrame(
        [(1, "a b c d e f g h i j"), (2, "v w x y"), (None, "Keep")],
        "item_id long, text string",
    )
    docs = make_documents_df(
        spark, ["Keep: B, c-D e f; Ünd (w X) too", "c d e stays", None]
    )
    result = decontaminate(
        docs, items, ContaminationThresholds(window=4, item_coverage=0.5)
    )
    assert collect_by_id(
        result, "clean_text", "hits.spans", "hits.item_ids", "hits.longest_match"
    ) == {
        0: ("Keep: \n; Ünd (\n) too", [(1, 6), (7, 9)], ["1", "2"], 5),
        1: ("c d e stays", [], [], 0),
        2: (None, [], [], 0),
    }
