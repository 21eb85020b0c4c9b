import random
import zlib

import numpy as np
import pyarrow as pa

from foldwise.llm import jobs
from foldwise.llm.language import (
    LanguageFilters,
    identify_language,
    is_recognised,
    train_language_filters,
)
from tests.llm.corpus import collect_by_id, make_documents_df, generate_text, read_rows


def test_predicts_language_of_held_out_documents(spark, corpus):
    result = collect_by_id(jobs.language_predictions(spark, str(corpus)))
    is_correct = []
    for row in read_rows(corpus, "documents"):
        held_out, predicted, score = result.pop(row["doc_id"])
        assert (
            held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
            and 0 <= score <= 1
        )
        assert (predicted == "und") == (not any(map(str.isalpha, row["text"] or "")))
        if held_out and row["lang"] and predicted != "und":
            is_correct.append(predicted == row["lang"])
    assert not result and np.mean(is_correct) > 0.96


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            i,
            generate_text(rng, 20),
            "hidden" if zlib.crc32(b"%d" % i) % 3 == 1 else "seen",
        )
        for i in range(30)
    ]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.lang_pred
        for row in jobs.language_predictions(spark, str(tmp_path)).collect()
    } == {"seen"}


def test_supports_more_than_eight_languages_and_rejects_unknown_language(spark):
    rng = random.Random(2)

    def make_text(language_index):
        return " ".join(
            "".join(
                chr(0x4E00 + 3 * language_index + rng.randrange(4)) for _ in range(5)
            )
            for _ in range(60)
        )

    rows = [(20 * n + i, make_text(n), f"l{n}") for n in range(11) for i in range(20)]
    filters = train_language_filters(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        documents_per_language=10,
    )
    predictions = identify_language(
        make_documents_df(spark, [*map(make_text, range(11)), make_text(50), None]),
        filters,
    )
    assert collect_by_id(predictions.filter(is_recognised()), "lang_pred") == {
        n: (f"l{n}",) for n in range(11)
    }
    assert predictions.filter(is_recognised(wanted=["l9"])).count() == 1


def test_prediction_corrects_for_saturated_bloom_filter_false_positives(spark):
    rng = random.Random(3)
    training_text = generate_text(rng, 3000)
    trained_filters = train_language_filters(
        spark.createDataFrame(
            [(1, training_text, "real")], "doc_id long, text string, lang string"
        )
    )
    noise = (
        np.random.default_rng(3).random(trained_filters.planes.shape) < 0.9
    ).astype(np.uint8)
    filters = LanguageFilters(("real", "crowded"), trained_filters.planes | noise << 1)
    languages, scores = filters.predict(
        pa.array([f"{generate_text(rng, 300)} {generate_text(rng, 300, 'cc')}"])
    )
    assert (
        filters.false_positive_rates[1] > 0.7 > scores[0] > 0.4
        and languages[0] == "real"
    )
