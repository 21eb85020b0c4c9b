"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.arrays import matrix_to_lists, to_vector
from foldwise.functions.columns import column
from foldwise.llm.tasks import (
    with_batch_columns,
    flat_map,
    broadcast_model,
    sanitize_text,
)
from foldwise.llm.text import TextBatch, WordWindows, lengths_to_offsets
from foldwise.llm.toxicity_features import (
    STRENGTH_THRESHOLDS,
    Lexicon,
    extract_features,
    term_strength,
    term_counts,
)
from foldwise.runtime import materialize

# Every Nth example is held out of tree training and used for calibration.
CALIBRATION_STEP = 4
EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. If either class has too few examples, it has no trees and predicts the base rate."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 100_000,
    trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit the lexicon, classifier and calibrator on at most `max_examples` labelled documents.

    Samples the documents with the lowest key hashes and builds the lexicon from their `max_terms` most toxic words
    and stems. Labels other than 0 and 1 are ignored, and a key with both labels is treated as toxic. Near-duplicate
    examples are deduplicated so that rare words in a heavily duplicated text are not learned as toxic.
    """
    examples = _sample_training_examples(docs, labels, key, text, label, max_examples)
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = n_toxic / max(n_examples, 1)
    if min(n_toxic, n_examples - n_toxic) < 2:
        return ToxicityModel(base_rate)

    counts = flat_map(
        examples,
        term_counts,
        "term long, toxic long, clean long",
        F.col("text"),
        F.col("label"),
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    max_strength = term_strength(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)), base_rate
    )
    top_terms = (
        counts.filter(max_strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
    )
    terms, toxic, clean = map(to_vector, top_terms.toArrow().columns)
    lexicon = Lexicon(pd.Index(terms), toxic, clean, base_rate)

    # A deterministic row order makes training independent of the input partitioning.
    features_df = _with_features(examples, lexicon, F.col("label")).drop("text")
    num_partitions = 1 + n_examples // EXAMPLES_PER_TASK
    features_df = materialize(
        features_df.repartitionById(num_partitions, "place").sortWithinPartitions(
            "label", "place"
        )
    )
    is_holdout = F.col("place") % CALIBRATION_STEP == 1
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        maxBins=64,
        minInstancesPerNode=3,
        stepSize=0.2,
        seed=1,
    )
    gbt_model = classifier.setCheckpointInterval(-1).fit(
        features_df.filter(~is_holdout)
    )
    calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
    return ToxicityModel(
        base_rate,
        lexicon,
        gbt_model,
        calibrator.fit(_with_margin(features_df.filter(is_holdout), gbt_model)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score`, the calibrated probability that the whole text is toxic, and `predicted`, 1 if `score` >= 0.5.

    Only the text is used, and null text is scored as an empty string. Rows are scored independently without a
    shuffle, so duplicate rows get the same score and empty input returns an empty result.
    """
    if model.trees is None:
        scored = docs.withColumn("score", F.lit(model.base_rate))
    else:
        passthrough_cols = [column(name) for name in docs.drop("score").columns]
        input_df = docs.select(
            F.struct(*passthrough_cols).alias("row"), sanitize_text(text).alias("text")
        )
        margins = _with_margin(
            _with_features(input_df, model.lexicon, F.lit(-1)), model.trees
        )
        scored = model.calibration.transform(margins).select("row.*", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, limit: int
) -> DataFrame:
    """Return a deduplicated sample of (text, label, place), where `place` is a pseudorandom rank within each label."""
    valid_labels = labels.select(
        column(key).alias("key"), column(label).try_cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("key"), "key").limit(limit)
    texts = docs.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    ).join(F.broadcast(sampled_labels), "key")
    texts = with_batch_columns(
        texts, _compute_minhash_keys, "family long", F.col("text")
    ).withColumn("draw", F.xxhash64("key", "text"))
    duplicate_rank = F.row_number().over(
        Window.partitionBy("family", "label").orderBy("draw")
    )
    texts = materialize(
        texts.withColumn("copy", duplicate_rank)
        .filter("copy = 1")
        .select("text", "label", "draw")
    )
    hashes_by_label = texts.groupBy("label").agg(
        F.sort_array(F.collect_list("draw")).alias("draws")
    )
    ranks = hashes_by_label.select(F.posexplode("draws").alias("place", "draw"))
    return texts.join(F.broadcast(materialize(ranks)), "draw").drop("draw")


def _compute_minhash_keys(texts: pa.Array) -> list[np.ndarray]:
    """Return the MinHash of each text's five-word shingles. Near-duplicates usually share this value."""
    shingles = WordWindows(TextBatch.of(texts).words(), 5)
    has_shingles = shingles.counts > 0
    minhashes = np.zeros(len(texts), np.int64)
    minhashes[has_shingles] = np.minimum.reduceat(
        shingles.hashes().view(np.int64),
        lengths_to_offsets(shingles.counts)[:-1][has_shingles],
    )
    return [minhashes]


def _with_features(
    df: DataFrame, lexicon: Lexicon, leave_out_label: Column
) -> DataFrame:
    broadcast_lexicon = broadcast_model(df.sparkSession, lexicon)

    def compute_features(texts: pa.Array, labels: pa.Array) -> list:
        return [
            matrix_to_lists(extract_features(texts, labels, broadcast_lexicon.value))
        ]

    features_df = with_batch_columns(
        df, compute_features, "features array<double>", F.col("text"), leave_out_label
    )
    return features_df.withColumn("features", array_to_vector(F.col("features")))


def _with_margin(df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    return trees.transform(df).withColumn(
        "margin", vector_to_array(F.col("rawPrediction"))[1]
    )
