"""Contract tests for all operators: empty tables, duplicate rows, nulls and column name collisions."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foldwise.llm import bpe, jobs
from foldwise.llm.__main__ import JOBS
from foldwise.llm.decontamination import decontaminate
from foldwise.llm.language import identify_language, train_language_filters
from foldwise.llm.quality import apply_quality_rules
from foldwise.llm.sharding import assign_shards
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.toxicity import train_toxicity_model, score_toxicity
from foldwise.llm.transducer import CountingTransducer
from tests.llm.corpus import generate_text, write_corpus

INTERNAL_COLUMN_NAMES = [
    "_found",
    "_lines",
    "_copy",
    "_earlier",
    "_group",
    "_block",
    "row",
    "label",
    "features",
    "id",
    "a.b`c",
]
OUTPUT_COLUMN_NAMES = [
    "n_words",
    "KEPT",
    "score",
    "clean_text",
    "n_tokens",
    "size",
    "shard",
    "hits",
]
OPERATORS = {
    "quality": apply_quality_rules,
    "language": lambda docs: identify_language(docs, train_language_filters(docs)),
    "toxicity": lambda docs: score_toxicity(
        docs,
        train_toxicity_model(docs, docs.withColumn("toxic", docs.doc_id % 2), trees=1),
    ),
    "decontamination": lambda docs: decontaminate(docs, docs, item_key="doc_id"),
    "sharding": lambda docs: assign_shards(docs, 3),
    "encoding": lambda docs: bpe.encode_with_digests(
        docs,
        bpe.BytePairCodec(
            bpe.read_ranks(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANKS))
        ),
    ),
    "counting": lambda docs: count_tokens(
        docs,
        CountingTransducer.from_model(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)),
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = random.Random(1)
    rows = [(doc_id, generate_text(rng, 80), "aa", "host", None) for doc_id in range(6)]
    rows += [
        rows[0],
        (None,) * 5,
        (7, "", None, None, 0),
        (None, generate_text(rng, 80), "aa", None, None),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"
    )
    return docs.withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES, F.lit("mine"))
    )


@pytest.mark.parametrize("job", [*JOBS.values(), corpus_pipeline.run])
def test_empty_input_returns_empty_result(spark, job, tmp_path):
    assert job(spark, str(write_corpus(tmp_path))).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_overwrite_only_output_columns(odd_docs, name):
    result = OPERATORS[name](odd_docs)
    rows = result.collect()
    assert len(rows) == 10 and len(
        {column.lower() for column in result.columns}
    ) == len(result.columns)
    assert {row[column] for row in rows for column in INTERNAL_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_filter_stages_pass_clean_documents_through_unchanged(
    spark, odd_docs, made_up_corpus, stage
):
    filtered_df = stage(spark, odd_docs, str(made_up_corpus))
    assert filtered_df.dtypes == odd_docs.dtypes
    assert sorted(str(row) for row in filtered_df.collect() if row.text) == sorted(
        str(row) for row in odd_docs.collect() if row.text
    )
