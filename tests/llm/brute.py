"""Brute-force reference implementations of the operators, kept as simple as possible."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from itertools import combinations


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def ngrams(sequence: list, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def text_quality_metrics(text: str) -> tuple:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigram_counts = Counter(ngrams(tokens, 3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams(tokens, 3))
        if trigram_counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_ngram_overlaps(
    texts: Mapping[int, str], items: Iterable[tuple], width: int = 13
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each text's word count, number of words covered by benchmark n-grams, and matching item IDs."""
    item_ids_by_ngram: dict[tuple, set[str]] = {}
    for item_id, text in items:
        if item_tokens := tokenize_words(text):
            for ngram in ngrams(item_tokens, min(width, len(item_tokens))):
                item_ids_by_ngram.setdefault(ngram, set()).add(str(item_id))
    result = {}
    for doc_id, text in texts.items():
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = len(tokens), len(matched_positions), sorted(matched_ids)
    return result


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(
    texts: Mapping[int, str], width: int, min_jaccard_percent: int = 80
) -> dict[int, tuple[int, int, bool]]:
    tokens_by_id = {doc_id: words(lower_ascii(text)) for doc_id, text in texts.items()}
    shingles = {
        doc_id: set(ngrams(tokens, max(1, min(width, len(tokens)))))
        for doc_id, tokens in tokens_by_id.items()
    }

    def is_similar(a: set, b: set) -> bool:
        if not a or 100 * min(len(a), len(b)) < min_jaccard_percent * max(
            len(a), len(b)
        ):
            return False
        return 100 * len(a & b) >= min_jaccard_percent * len(a | b)

    roots = connected_components(
        shingles,
        (
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ),
    )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }
