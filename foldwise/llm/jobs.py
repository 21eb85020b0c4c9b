"""Jobs that run each corpus operator on the tables in an input directory, using production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm import bpe, language, sharding, toxicity, training_order, warc
from foldwise.llm.decontamination import decontaminate
from foldwise.llm.near_duplicates import cluster_near_duplicates
from foldwise.llm.quality import apply_quality_rules
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.transducer import CountingTransducer
from foldwise.runtime import ensure_parallelism
from foldwise.sources.store import Store
from foldwise.sources.tables import resolve_table_path

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
NUM_SHARDS = 24


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(resolve_table_path(spark, input_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def held_out(folds: int, fold: int) -> Column:
    """Return a predicate for documents in the fold held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _read_documents(spark: SparkSession, input_dir: str, *others: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, input_dir, "documents").select("doc_id", "text", *others)
    )


def training_sequences(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled 2,048-token sequences, then read them back and return their metadata."""
    store = Store(spark, output_dir)
    encoder = training_order.TiktokenEncoder(
        bpe.read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    )
    training_order.write_training_shards(
        _read_documents(spark, input_dir), encoder, store, order_key="epoch-1"
    )
    sequences = training_order.read_training_sequences(store)
    return sequences.withColumn("ids_xxhash64", F.xxhash64("token_ids")).drop(
        "token_ids"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of four of five folds and score every document."""
    docs = _read_documents(spark, input_dir)
    is_held_out = held_out(5, 0)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark, with a count and digest of the matched items."""
    overlap = decontaminate(
        _read_documents(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    n_items = F.size("hits.item_ids").cast("long").alias("n_items")
    items_sha256 = F.sha2(F.array_join("hits.item_ids", ","), 256).alias("items_sha256")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        items_sha256,
        "contaminated",
        "hits.longest_match",
    )


def byte_pair_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, and return digests of both results."""
    codec = bpe.BytePairCodec(
        bpe.read_ranks(resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    )
    return bpe.encode_with_digests(_read_documents(spark, input_dir), codec).drop(
        "text", "token_ids"
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the 4,096-token context window."""
    transducer = CountingTransducer.from_model(
        resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    counts = count_tokens(_read_documents(spark, input_dir), transducer)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents at 80% or higher word-bigram Jaccard similarity, marking each cluster's lowest id as kept."""
    return cluster_near_duplicates(
        _read_documents(spark, input_dir), shingle_words=2, min_percent=80
    )


def balanced_shards(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to 24 byte-balanced shards, co-locating identical texts, and read back their metadata."""
    stored = sharding.write_shards(
        read_table(spark, input_dir, "documents"), NUM_SHARDS, Store(spark, output_dir)
    )
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return stored.select(
        "doc_id", "size", checksum, balance_metric, "shard", "slot", grown_shard
    )


def web_archive_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, deduplicating large payloads, and read back the page metadata."""
    store = Store(spark, output_dir)
    warc.write_archives(
        ensure_parallelism(read_table(spark, input_dir, "pages")), store
    )
    records = warc.read_archives(warc.list_committed_archives(store), payloads=False)
    return warc.extract_pages(warc.assemble_captures(records))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics and reject documents that are short, repetitive or mostly source boilerplate."""
    evaluated = apply_quality_rules(_read_documents(spark, input_dir, "source"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "n_removed_lines", "n_words_left"
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train language filters on two of three folds and predict the language of every document."""
    docs = _read_documents(spark, input_dir, "lang")
    is_held_out = held_out(3, 1)
    predictions = language.identify_language(
        docs, language.train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
