"""Corpus pipeline: quality filtering, language ID, near-deduplication, decontamination and tokenization.

Each stage consumes the output of the previous one. All but the last return the retained documents with the input
columns, and a stage that shortens a text also updates `n_chars`. Null texts are treated as empty, other nulls
pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import bpe
from foldwise.llm.decontamination import decontaminate
from foldwise.llm.jobs import BYTE_BPE_RANKS, read_table, resolve_tokenizer_path
from foldwise.llm.language import (
    identify_language,
    is_recognised,
    train_language_filters,
)
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.quality import apply_quality_rules
from foldwise.runtime import ensure_parallelism
from foldwise.sources.store import Store


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, and drop short, repetitive and boilerplate-heavy documents."""
    return _filter_and_unnest(
        apply_quality_rules(_nest_document(docs, "doc_id", "source")), F.col("kept")
    )


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages in `lang`. Keep all documents if it has no labels."""
    nested_df = _nest_document(docs, "doc_id", "lang")
    filters = train_language_filters(nested_df)
    return (
        identify_language(nested_df, filters).filter(is_recognised()).select("row.*")
        if filters.languages
        else docs
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by 80% or more, keeping the smallest id per group."""
    return drop_near_duplicates(ensure_parallelism(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text, and remove benchmark passages from the rest."""
    annotated_df = decontaminate(
        _nest_document(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unnest(annotated_df, ~F.col("contaminated"))


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with SHA-256 digests of the ids and of the decoded bytes."""
    codec = bpe.BytePairCodec(bpe.read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS)))
    encoded_df = bpe.encode_with_digests(
        ensure_parallelism(docs.select("doc_id", "text")), codec
    )
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("byte_pair_encoding", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each result is written as Parquet and read back for the next stage."""
    store = Store(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store.write(name, stage(spark, docs, sf_dir))
    return docs


def _nest_document(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Nest the document in a `row` struct so that an operator's output columns cannot overwrite its columns."""
    return ensure_parallelism(docs).select(
        F.struct("*").alias("row"), "text", *required_cols
    )


def _filter_and_unnest(annotated_df: DataFrame, condition: Column) -> DataFrame:
    n_chars = F.when(
        F.col("clean_text") != F.col("text"), F.length("clean_text")
    ).otherwise(F.col("row.n_chars"))
    row = (
        F.col("row")
        .withField("text", F.col("clean_text"))
        .withField("n_chars", n_chars)
    )
    return annotated_df.filter(condition).select(row.alias("row")).select("row.*")
