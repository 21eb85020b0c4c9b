import random

import pytest

from foldwise.llm import jobs
from foldwise.llm.quality import QualityRules, apply_quality_rules
from tests.llm import brute
from tests.llm.corpus import collect_by_id, generate_text, read_texts_by_id

SCHEMA = "doc_id long, text string, source string"


def test_quality_metrics_match_reference_implementation(spark, corpus):
    result = collect_by_id(jobs.quality_verdicts(spark, str(corpus)))
    assert {i: row[:6] for i, row in result.items()} == {
        i: brute.text_quality_metrics(t) for i, t in read_texts_by_id(corpus).items()
    }
    for *_, base_failed, kept, n_removed_lines, _ in result.values():
        assert kept == (not base_failed) or (n_removed_lines and not kept)


@pytest.mark.parametrize("broadcast", [True, False])
def test_removes_per_host_boilerplate_and_rejects_documents_left_too_short(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    rng = random.Random(1)
    bodies = [generate_text(rng, 60).replace("\n", " ") for _ in range(9)]
    footer = generate_text(rng, 80).replace("\n", " ")
    cases = [
        (f"MENU  {n}\n\n{bodies[n]}\n{footer}", None, f"\n{bodies[n]}", 2, True)
        for n in range(5)
    ]
    cases += [
        (f"menu 7\r\njust three words\n{footer}", None, "just three words", 2, False)
    ]
    cases += [
        (
            f"menu 1\n{bodies[5]}\n{footer}",
            "other host",
            f"menu 1\n{bodies[5]}\n{footer}",
            0,
            True,
        )
    ]
    cases += [(bodies[6], None, bodies[6], 0, True)] * 20 + [
        (None, None, None, 0, False)
    ]
    docs = spark.createDataFrame(
        [(i, *case[:2]) for i, case in enumerate(cases)], SCHEMA
    )
    result = collect_by_id(
        apply_quality_rules(docs), "clean_text", "n_removed_lines", "kept"
    )
    assert result == {i: case[2:] for i, case in enumerate(cases)}


def test_boilerplate_line_must_exceed_count_and_percent_thresholds(spark):
    rng = random.Random(2)
    lines = (
        [("large", "three in ten")] * 3
        + [("large", "four in ten")] * 4
        + [("large", "")] * 3
        + [("small", "two")] * 2
    )
    docs = spark.createDataFrame(
        [
            (i, f"{line}\n{generate_text(rng, 9)}", host)
            for i, (host, line) in enumerate(lines)
        ],
        SCHEMA,
    )
    result = collect_by_id(
        apply_quality_rules(
            docs, QualityRules(max_line_documents=2, max_line_percent=30)
        ),
        "n_removed_lines",
    )
    assert {lines[i][1] for i, (n,) in result.items() if n} == {"four in ten"}
