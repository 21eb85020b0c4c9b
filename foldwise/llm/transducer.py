"""A SentencePiece BPE model as a deterministic finite-state transducer whose transitions emit token counts.

The last piece of a text's encoding is the unique piece that is a suffix of the text and does not merge with the last
piece of the preceding text's encoding. A state therefore only needs the candidate positions where a piece could
still start, each stored as (characters read since, previous piece, token count up to that position).
Tokens common to all candidates are emitted, which keeps the number of states finite.

There are too many states to enumerate, so transitions are compiled lazily on first use and cached in a hash table.
"""

from __future__ import annotations

import marshal
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import sentencepiece

from foldwise.llm.tasks import BoundedCache
from foldwise.llm.text import GOLDEN_GAMMA

START = 0
# Symbol 0 marks end of text. Symbols 1 to 4 are out-of-vocabulary characters that fall back to that many byte tokens.
END = 0
_FIRST_CHARACTER = 5
_SPACE = "▁"
_NO_MERGE = float("-inf")
_EMPTY = -1
STATE_CACHE_SIZE = 500_000
PAIR_CACHE_SIZE = 300_000


class CountingTransducer:
    """Counts tokens for many inputs at once. `scores` maps each piece to its merge priority; ties merge leftmost first."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._characters = sorted(piece for piece in scores if len(piece) == 1)
        if not set("".join(scores)) <= set(self._characters) or _SPACE not in scores:
            raise ValueError(
                "The space and every character of a piece must be pieces themselves."
            )
        self._alphabet = _FIRST_CHARACTER + len(self._characters)
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._neighbours = {
            left + right for piece in scores for left, right in pairwise(piece)
        }
        self._compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._symbol_of = None
        self._forget()

    @classmethod
    def from_model(cls, path: str | Path) -> CountingTransducer:
        """Compile a BPE model with byte fallback whose normalisation only escapes spaces and adds a leading space."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        ids = range(model.get_piece_size())
        regular_ids = (
            i
            for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        )
        transducer = cls(
            {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        )
        probe = " Aﬁ  b\t"
        has_identity_normalisation = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE
        )
        pieces = list(transducer._scores)
        words = [
            "".join(pieces[start :: len(pieces) // 3 + 1])
            for start in range(0, len(pieces) // 3, 50)
        ]
        merges_match = model.encode(words, out_type=str, num_threads=1) == [
            transducer._merge(_SPACE + w) for w in words
        ]
        if not (
            has_identity_normalisation
            and merges_match
            and sum(map(model.is_byte, ids)) == 256
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and identity normalisation."
            )
        return transducer

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Map each code point to its input symbol."""
        if self._symbol_of is None:
            counts_by_utf8_length = np.diff(
                [0, 0x80, 0x800, 0x10000, sys.maxunicode + 1]
            )
            self._symbol_of = np.repeat(
                np.arange(1, 5, dtype=np.int32), counts_by_utf8_length
            )
            self._symbol_of[list(map(ord, self._characters))] = np.arange(
                _FIRST_CHARACTER, self._alphabet
            )
            self._symbol_of[ord(" ")] = self._symbol_of[ord(_SPACE)]
        return self._symbol_of.take(code_points)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol and return the next states and emitted token counts."""
        keys = states * self._alphabet + symbols
        entries = self._table.take(self._home(keys), axis=0)
        to_probe = np.flatnonzero(entries[:, 0] != keys)
        entries[to_probe] = self._table[self._slots(keys[to_probe])]
        cache_misses = to_probe[entries[to_probe, 0] == _EMPTY]
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            compiled = np.column_stack(
                [
                    new_keys,
                    [
                        self._compile(*divmod(key, self._alphabet))
                        for key in new_keys.tolist()
                    ],
                ]
            )
            entries[cache_misses] = compiled[inverse]
            self._insert(compiled)
        return entries[:, 1] >> 16, entries[:, 1] & 0xFFFF

    def trim(self) -> None:
        """Clear the state and transition caches if either exceeds its limit. Clearing invalidates existing state ids."""
        if (
            len(self._states) > STATE_CACHE_SIZE
            or self._transitions > 2 * STATE_CACHE_SIZE
        ):
            self._forget()

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number([("", "", 0)])
        # Open-addressing hash table mapping (state, symbol) to (next state, emitted token count).
        self._table = np.full((1 << 12, 2), _EMPTY)
        self._transitions = 0

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            (keys.view(np.uint64) * GOLDEN_GAMMA)
            >> (65 - len(self._table).bit_length())
        ).view(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Use linear probing to find each key's slot, or the empty slot where it would be inserted."""
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._table[slots[pending], 0]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys != _EMPTY)]
            slots[pending] = (slots[pending] + 1) % len(self._table)
        return slots

    def _insert(self, entries: np.ndarray) -> None:
        self._transitions += len(entries)
        if 2 * self._transitions > len(self._table):
            entries = np.concatenate(
                [self._table[self._table[:, 0] != _EMPTY], entries]
            )
            self._table = np.full((2 << self._transitions.bit_length(), 2), _EMPTY)
        while len(entries):
            slots, first_indices = np.unique(
                self._slots(entries[:, 0].copy()), return_index=True
            )
            self._table[slots] = entries[first_indices]
            entries = np.delete(entries, first_indices, axis=0)

    def _number(self, candidates: list[tuple[str, str, int]]) -> int:
        # Marshal version 2 has no back references, so equal states give equal bytes, using far less memory than tuples.
        serialised = marshal.dumps(candidates, 2)
        state_id = self._numbers.setdefault(serialised, len(self._states))
        if state_id == len(self._states):
            self._states.append(serialised)
        return state_id

    def _compile(self, state: int, symbol: int) -> int:
        candidates = marshal.loads(self._states[state])
        if symbol < _FIRST_CHARACTER:
            return START << 16 | candidates[-1][2] + symbol
        character = self._characters[symbol - _FIRST_CHARACTER]
        next_candidates, new_candidate = [], None
        for prefix, prev_piece, n_tokens in candidates:
            if not prefix and prev_piece[-1:] + character not in self._neighbours:
                prev_piece = ""
            prefix += character
            if (
                new_candidate is None
                and prefix in self._scores
                and self._compatible[f"{prev_piece} {prefix}"]
            ):
                new_candidate = ("", prefix, n_tokens + 1)
            if prefix in self._prefixes:
                next_candidates.append((prefix, prev_piece, n_tokens))
        next_candidates.append(new_candidate)
        n_emitted = min([n_tokens for _, _, n_tokens in next_candidates])
        return (
            self._number(
                [
                    (prefix, prev_piece, n_tokens - n_emitted)
                    for prefix, prev_piece, n_tokens in next_candidates
                ]
            )
            << 16
            | n_emitted
        )

    def _stay_apart(self, pair: str) -> bool:
        prev_piece, piece = pair.split(" ")
        return self._merge(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )

    def _merge(self, text: str) -> list[str]:
        """Encode text with the reference BPE algorithm. Compilation applies this to at most two pieces at a time."""
        pieces, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(left + right, _NO_MERGE) for left, right in pairwise(pieces)
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            index = pair_scores.index(best_score)
            pieces[index] += pieces.pop(index + 1)
            del pair_scores[index]
            if index:
                pair_scores[index - 1] = get_score(
                    pieces[index - 1] + pieces[index], _NO_MERGE
                )
            if index < len(pair_scores):
                pair_scores[index] = get_score(
                    pieces[index] + pieces[index + 1], _NO_MERGE
                )
        return pieces
