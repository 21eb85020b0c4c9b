import corpus_pipeline
from foldwise.sources.store import Store
from tests.llm import brute
from tests.llm.corpus import collect_by_id, read_rows, read_texts_by_id


def test_each_stage_processes_previous_stage_output(
    spark, corpus, library_bpe, tmp_path
):
    encoded_df = corpus_pipeline.run(spark, str(corpus), str(tmp_path))
    stage_outputs = [
        Store(spark, tmp_path).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for docs in stage_outputs:
        assert docs.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        assert docs.filter("n_chars != length(text)").isEmpty()
    raw = read_texts_by_id(corpus)
    quality_filtered, language_filtered, deduplicated, decontaminated = (
        {row.doc_id: row.text for row in docs.collect()} for docs in stage_outputs
    )

    passing_ids = {
        doc_id
        for doc_id, text in raw.items()
        if not brute.text_quality_metrics(text)[-1]
    }
    assert set(quality_filtered) <= passing_ids and len(quality_filtered) > 0.6 * len(
        passing_ids
    )
    assert all(
        set(text.split("\n")) <= set(raw[doc_id].split("\n"))
        for doc_id, text in quality_filtered.items()
    )
    assert any(text != raw[doc_id] for doc_id, text in quality_filtered.items())

    assert language_filtered.items() <= quality_filtered.items() and len(
        language_filtered
    ) > 0.98 * len(quality_filtered)

    clusters = brute.find_near_duplicates(language_filtered, width=5)
    assert (
        deduplicated
        == {
            doc_id: text
            for doc_id, text in language_filtered.items()
            if clusters[doc_id][2]
        }
        != language_filtered
    )

    items = [tuple(row.values()) for row in read_rows(corpus, "benchmark")]
    overlaps = brute.find_ngram_overlaps(deduplicated, items)
    assert (
        set(decontaminated)
        == {
            doc_id
            for doc_id, (n_words, n_matched, _) in overlaps.items()
            if 20 * n_matched < n_words
        }
        != set(deduplicated)
    )
    assert all(
        (text == deduplicated[doc_id]) == (overlaps[doc_id][1] == 0)
        for doc_id, text in decontaminated.items()
    )
    assert not any(
        n_matched
        for _, n_matched, _ in brute.find_ngram_overlaps(decontaminated, items).values()
    )

    assert collect_by_id(encoded_df, "token_ids") == {
        doc_id: (library_bpe.encode_ordinary(text),)
        for doc_id, text in decontaminated.items()
    }
