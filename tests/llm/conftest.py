from __future__ import annotations

from pathlib import Path

import pytest
import sentencepiece
import tiktoken

from foldwise.llm import bpe, jobs, quality
from foldwise.llm.split_pattern import SPLIT_PATTERN
from foldwise.operators import joins
from tests.llm.corpus import write_synthetic_corpus


@pytest.fixture(scope="session")
def made_up_corpus(tmp_path_factory) -> Path:
    return write_synthetic_corpus(tmp_path_factory.mktemp("corpus"))


def pytest_generate_tests(metafunc):
    if "corpus" in metafunc.fixturenames:
        metafunc.parametrize(
            "corpus",
            metafunc.config.getoption("tables") or ["made_up"],
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def corpus(request, made_up_corpus) -> Path:
    """Return the input directory of each corpus the jobs are tested against."""
    return (
        made_up_corpus
        if request.param == "made_up"
        else request.getfixturevalue("data_dir") / request.param
    )


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(jobs.resolve_tokenizer_path(jobs.BYTE_BPE_RANKS))


@pytest.fixture(scope="session")
def library_bpe(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def library_pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=str(jobs.resolve_tokenizer_path(jobs.PIECE_MODEL))
    )


@pytest.fixture
def without_broadcasts(monkeypatch):
    """Disable broadcasting to exercise the code paths used for large tables."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(quality, "BROADCAST_LINES", -1)
