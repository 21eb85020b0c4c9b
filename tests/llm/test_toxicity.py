import zlib

import numpy as np
import pandas as pd
import pyarrow as pa

from foldwise.llm import jobs
from foldwise.llm.toxicity import train_toxicity_model, score_toxicity
from foldwise.llm.toxicity_features import (
    FEATURE_NAMES,
    Lexicon,
    extract_features,
    term_counts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_rows,
    write_corpus,
)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, corpus, tmp_path
):
    result = collect_by_id(jobs.toxicity_scores(spark, str(corpus)))
    labels = read_rows(corpus, "labels")
    assert len(result) == len(read_rows(corpus, "documents"))
    for doc_id, (held_out, score, predicted) in result.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )
    held_out_labels = [
        row for row in labels if is_held_out(row["doc_id"]) and row["toxic"] is not None
    ]
    y_true, scores = np.array(
        [(row["toxic"], result[row["doc_id"]][1]) for row in held_out_labels]
    ).T
    assert (
        np.mean(scores[y_true == 1] >= 0.5) >= 0.75
        and np.mean(scores[y_true == 0] >= 0.5) <= 0.03
    )
    assert np.mean((y_true - scores) ** 2) < 0.04

    altered_labels = [
        (row["doc_id"], 1, 1 if is_held_out(row["doc_id"]) else row["toxic"])
        for row in labels
    ]
    text_only_docs = [
        (row["doc_id"], row["text"]) for row in reversed(read_rows(corpus, "documents"))
    ]
    assert (
        collect_by_id(
            jobs.toxicity_scores(
                spark,
                str(
                    write_corpus(
                        tmp_path, documents=text_only_docs, labels=altered_labels
                    )
                ),
            )
        )
        == result
    )


def test_features_detect_obfuscation_second_person_and_shouting():
    # The toxic word is synthetic.
    terms, toxic_counts, clean_counts = term_counts(
        pa.array(["snarfwit"] * 30 + ["nice day"] * 30), pa.array([1] * 30 + [0] * 30)
    )
    lexicon = Lexicon(pd.Index(terms), toxic_counts, clean_counts, base_rate=0.1)
    texts = [
        "nice day to you",
        "snarfwit",
        "you sn4rfw1t",
        "you a b c d e f snarfwits",
        "NICE DAAAY!!!",
        "",
    ]
    features = extract_features(pa.array(texts), pa.array([-1] * len(texts)), lexicon)
    nonzero_rows = {
        name: np.flatnonzero(column).tolist()
        for name, column in zip(FEATURE_NAMES, features.T, strict=True)
    }
    assert nonzero_rows["word_density_0.8"] == [1, 2] and nonzero_rows[
        "stem_density_0.8"
    ] == [1, 2, 3]
    assert nonzero_rows["second_person_density"] == [0, 2, 3]
    assert (
        nonzero_rows["addressed_term_density"]
        == nonzero_rows["disguised_term_density"]
        == [2]
    )
    for name in (
        "shouted_word_density",
        "capital_rate",
        "stretched_letter_rate",
        "punctuation_rate",
        "exclamation_rate",
    ):
        assert nonzero_rows[name] == [4]


def test_training_features_use_leave_one_out_term_counts():
    terms, toxic_counts, clean_counts = term_counts(
        pa.array(["snarfwit"] * 2), pa.array([1, 1])
    )
    inference_features, training_features = extract_features(
        pa.array(["snarfwit"] * 2),
        pa.array([-1, 1]),
        Lexicon(pd.Index(terms), toxic_counts, clean_counts, 0.1),
    )
    assert inference_features[0] > 0 == training_features[0]


def test_single_class_model_predicts_base_rate(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "if(doc_id > 2, 0, NULL) AS toxic")
    )
    assert set(
        collect_by_id(score_toxicity(docs, model), "score", "predicted").values()
    ) == {(0, 0)}
