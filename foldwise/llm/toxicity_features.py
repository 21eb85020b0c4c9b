"""Dense document-level features for the toxicity model, and the learned lexicon used for term features."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.functions.arrays import to_vector
from foldwise.llm.text import TextBatch, byte_class

# Lower bounds of the strength tiers. Term strength ranges from 0 (no more toxic than the average document) to 1.
STRENGTH_THRESHOLDS = (0.2, 0.4, 0.6, 0.8)
STEM_BYTES = 5
PROXIMITY_WINDOW = 5
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch euer "
    "tu toi ton tes vous votre vos tú tus usted ustedes vosotros"
).split()
# Leetspeak digits and symbols, and the letters they stand for.
LEET_CHARS = b"013457@$"
LEET_REPLACEMENTS = b"oieastas"

_WORD_BYTES = byte_class(rb"[0-9A-Za-z@$*\x80-\xFF]")
_LETTERS = byte_class(rb"[A-Za-z\xC3-\xFF]")
_CAPITALS = byte_class(rb"[A-Z]")
_PUNCTUATION = byte_class(rb"[!-/:-@\[-`{-~]")
_EXCLAMATIONS = byte_class(rb"[!?]")
_OBFUSCATION_BYTES = byte_class(b"[*" + LEET_CHARS + b"]")

FEATURE_NAMES = (
    *(
        f"{kind}_{measure}_{tier}"
        for kind in ("word", "stem")
        for tier in STRENGTH_THRESHOLDS
        for measure in ("density", "count")
    ),
    "second_person_density",
    "addressed_term_density",
    "disguised_term_density",
    "disguised_word_density",
    "shouted_word_density",
    "capital_rate",
    "stretched_letter_rate",
    "punctuation_rate",
    "exclamation_rate",
    "word_count",
)


def term_strength(toxic, clean, base_rate: float):
    """Return the normalised excess of a term's toxic rate over the base rate, using the Wilson lower bound (z = 2).

    Accepts NumPy arrays or Spark columns.
    """
    n_docs = toxic + clean + 1e-9
    lower_bound = (toxic + 2 - 2 * (toxic * clean / n_docs + 1) ** 0.5) / (n_docs + 4)
    return (lower_bound - base_rate) / (1 - base_rate)


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems with their document frequencies in the toxic and clean training examples."""

    terms: pd.Index
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float

    def tiers(
        self, term_indices: np.ndarray, leave_out_labels: np.ndarray
    ) -> np.ndarray:
        """Return each term's strength tier, or 0 for none. A label of 1 or 0 leaves out one document of that class."""
        tiers = np.zeros(len(term_indices), np.int8)
        matched = np.flatnonzero(term_indices >= 0)
        indices = term_indices[matched]
        labels = leave_out_labels[matched]
        strengths = term_strength(
            self.toxic[indices] - (labels == 1),
            self.clean[indices] - (labels == 0),
            self.base_rate,
        )
        tiers[matched] = np.searchsorted(STRENGTH_THRESHOLDS, strengths, "right")
        return tiers


class Vocabulary:
    """Dictionary-encoded words of a batch. All attributes except `words` and `codes` are per distinct word."""

    def __init__(self, batch: TextBatch):
        self.words = batch.words(_WORD_BYTES)
        self.codes, distinct = self.words.distinct()
        trimmed = pc.utf8_rtrim(
            pc.utf8_trim(distinct.cast(pa.large_string()), "*¡¿«»‘’“”„…"), "@$"
        )
        lowercased = pc.utf8_lower(trimmed)
        word_batch = TextBatch.of(lowercased)
        normalised = replace(
            word_batch,
            data=word_batch.data.translate(
                bytes.maketrans(LEET_CHARS, LEET_REPLACEMENTS)
            ),
        ).lines()
        stems = replace(
            normalised, ends=np.minimum(normalised.ends, normalised.starts + STEM_BYTES)
        )
        self.terms = np.stack([normalised.hashes(), ~stems.hashes()]).view(np.int64)
        self.shouted = to_vector(pc.utf8_is_upper(trimmed)) & (
            to_vector(pc.utf8_length(trimmed)) > 1
        )
        self.second_person = to_vector(
            pc.is_in(lowercased, pa.array(SECOND_PERSON_PRONOUNS, lowercased.type))
        )
        self.disguised = (
            word_batch.count(word_batch.matches(_OBFUSCATION_BYTES))
            * word_batch.count(word_batch.matches(_LETTERS))
            > 0
        )


def term_counts(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
    """Return every word and stem in a batch with its toxic and clean document frequencies."""
    vocabulary = Vocabulary(TextBatch.of(texts))
    term_codes, terms = pd.factorize(vocabulary.terms.ravel())
    term_doc_pairs = (
        term_codes.reshape(2, -1)[:, vocabulary.codes] * len(texts)
        + vocabulary.words.owners
    )
    term_indices, doc_indices = np.divmod(pd.unique(term_doc_pairs.ravel()), len(texts))
    is_toxic = to_vector(labels)[doc_indices] == 1
    return [
        terms,
        *(
            np.bincount(term_indices[mask], minlength=len(terms))
            for mask in (is_toxic, ~is_toxic)
        ),
    ]


def extract_features(
    texts: pa.Array, leave_out_labels: pa.Array, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text, with each feature log-scaled into fewer than 64 bins.

    Pass the label for texts used to build the lexicon and -1 for all others. Training texts then get leave-one-out
    term counts, so they are scored the same way as unseen texts.
    """
    batch = TextBatch.of(texts)
    vocabulary = Vocabulary(batch)
    codes = vocabulary.codes
    doc_indices = vocabulary.words.owners
    n_words = vocabulary.words.counts
    word_labels = to_vector(leave_out_labels)[doc_indices]
    tiers = [
        lexicon.tiers(lexicon.terms.get_indexer(terms)[codes], word_labels)
        for terms in vocabulary.terms
    ]

    def count_per_doc(mask: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices[mask], minlength=len(texts))

    columns = []
    for hits in (
        count_per_doc(term_tiers > tier)
        for term_tiers in tiers
        for tier in range(len(STRENGTH_THRESHOLDS))
    ):
        columns += [_log_scale_rate(hits, n_words), _log_scale_count(hits)]
    is_toxic_term = np.any(tiers, axis=0)
    is_pronoun = vocabulary.second_person[codes]
    is_obfuscated = vocabulary.disguised[codes]
    for mask in (
        is_pronoun,
        is_toxic_term & _proximity_mask(is_pronoun, doc_indices),
        is_toxic_term & is_obfuscated,
        is_obfuscated,
        vocabulary.shouted[codes],
    ):
        columns.append(_log_scale_rate(count_per_doc(mask), n_words))

    byte_values = np.frombuffer(batch.data, np.uint8)
    is_letter = batch.matches(_LETTERS)
    is_elongated = (
        is_letter
        & (byte_values == np.roll(byte_values, 1))
        & (byte_values == np.roll(byte_values, 2))
    )
    n_letters = batch.count(is_letter)
    n_bytes = np.diff(batch.offsets)
    columns += [
        _log_scale_rate(batch.count(mask), n_letters)
        for mask in (batch.matches(_CAPITALS), is_elongated)
    ]
    columns += [
        _log_scale_rate(batch.count(batch.matches(char_class)), n_bytes)
        for char_class in (_PUNCTUATION, _EXCLAMATIONS)
    ]
    return np.column_stack([*columns, _log_scale_count(n_words)])


def _proximity_mask(mask: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Flag words within `PROXIMITY_WINDOW` positions of a word selected by `mask` in the same document."""
    centres = np.flatnonzero(mask)[:, None]
    window_indices = np.clip(
        centres + np.arange(-PROXIMITY_WINDOW, PROXIMITY_WINDOW + 1), 0, len(mask) - 1
    )
    in_window = np.zeros(len(mask), bool)
    in_window[window_indices[doc_indices[window_indices] == doc_indices[centres]]] = (
        True
    )
    return in_window


def _log_scale_rate(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.ceil(4 * np.log2(1 + 1000 * count / np.maximum(total, 1)))


def _log_scale_count(count: np.ndarray) -> np.ndarray:
    return np.round(2 * np.log2(1 + count))
