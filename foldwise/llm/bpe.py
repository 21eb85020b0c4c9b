"""Byte-level byte-pair encoding (BPE) and decoding, using a backtracking encoder.

A token sequence matches the output of rank-ordered merging if and only if every adjacent pair re-encodes to the same
two tokens. The encoder therefore skips merging: it takes the longest token compatible with the previous one and
backtracks if there is none. Only one valid sequence ends at any position, so encoding runs in linear time.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import split_into_lists, to_vector
from foldwise.functions.columns import column
from foldwise.llm.split_pattern import compile_split_pattern
from foldwise.llm.tasks import (
    BoundedCache,
    with_batch_columns,
    broadcast_model,
    sanitize_text,
)
from foldwise.llm.text import byte_class, flatten_bytes, lengths_to_offsets

# Bytes that cannot start a whitespace character. A space before one of them always starts a pre-tokenized piece.
_NON_SPACE_START_BYTES = np.frombuffer(byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]"), bool)
# Maximum cache entries per worker, at roughly 150 bytes each.
WORD_CACHE_SIZE = 150_000
PAIR_CACHE_SIZE = 300_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token followed by its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode_by_words(texts: pa.Array, packed_ids: Mapping[str, bytes]) -> pa.ListArray:
    """Split texts into words and look up the token ids (packed 32-bit integers) once per distinct word."""
    data, offsets = flatten_bytes(texts)
    byte_values = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[
        spaces[_NON_SPACE_START_BYTES[byte_values[spaces + 1]]]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    encoded = pa.array(
        list(map(packed_ids.__getitem__, to_vector(words.dictionary))),
        pa.large_binary(),
    )
    id_bytes, id_offsets = flatten_bytes(encoded.take(words.indices))
    token_counts = np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // 4
    return split_into_lists(pa.array(np.frombuffer(id_bytes, np.int32)), token_counts)


class BytePairCodec:
    """Batch BPE encoder and decoder. Bytes are held as Latin-1 strings because the automaton requires text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for every single byte."
            )
        self.size = max(ranks.values()) + 1
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            [tokens_by_id.get(rank, "�".encode()) for rank in range(self.size + 1)],
            pa.large_binary(),
        )
        self._ids = {
            token.decode("latin-1"): rank
            for rank, token in sorted(tokens_by_id.items())
            if token
        }
        self._length = [len(tokens_by_id.get(rank, b"")) for rank in range(self.size)]
        self._shorter = [-1] * self.size
        self._halves: list[tuple[int, int] | None] = [None] * self.size
        self._merged: dict[int, int] = {}
        self._automaton = ahocorasick.Automaton()
        self._recover_merges()
        self._pieces = compile_split_pattern()
        self._compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)
        self._words = BoundedCache(self._encode_word, WORD_CACHE_SIZE)

    def _recover_merges(self) -> None:
        """Recover the merge that produces each token, in rank order. Unreachable tokens are never matched."""
        reachable = {
            token: rank for token, rank in self._ids.items() if len(token) == 1
        }
        for token, rank in self._ids.items():
            for split_idx in range(1, len(token)):
                left = reachable.get(token[:split_idx])
                right = reachable.get(token[split_idx:])
                if (
                    left is not None
                    and right is not None
                    and self._stay_apart(left * self.size + right)
                ):
                    reachable[token] = self._merged[left * self.size + right] = rank
                    self._halves[rank] = left, right
                    break
        for token, rank in reachable.items():
            self._automaton.add_word(token, (rank, len(token) - 1))
            prefixes = (token[:split_idx] for split_idx in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
            )
        self._automaton.make_automaton()

    def _stay_apart(self, pair_key: int) -> bool:
        """Return whether no merge crosses the boundary between two adjacent tokens, including their subtokens."""
        left, right = divmod(pair_key, self.size)
        merge_pairs, rank_limit = self._halves, self.size
        while self._merged.get(left * self.size + right, rank_limit) >= rank_limit:
            # Undo the later of the two merges. Among equal ranks, the leftmost merge comes first.
            if merge_pairs[left] and (left > right or not merge_pairs[right]):
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _backtrack(self, piece: str) -> list[int]:
        longest_match = [0] * len(piece)
        for end_idx, (token, end_offset) in self._automaton.iter(piece):
            longest_match[end_idx - end_offset] = token
        compatible = self._compatible
        longest_prefix = self._shorter
        token_lengths = self._length
        vocab_size = self.size
        tokens, position, token = [], 0, longest_match[0]
        while True:
            if not tokens or compatible[tokens[-1] * vocab_size + token]:
                tokens.append(token)
                position += token_lengths[token]
                if position == len(piece):
                    return tokens
                token = longest_match[position]
            else:
                while (token := longest_prefix[token]) < 0:
                    token = tokens.pop()
                    position -= token_lengths[token]

    def _encode_word(self, word: str) -> bytes:
        pieces = self._pieces.findall(word)
        if len(pieces) > 1:
            return b"".join([self._words[piece] for piece in pieces])
        piece = word.encode().decode("latin-1")
        return array(
            "i", [self._ids[piece]] if piece in self._ids else self._backtrack(piece)
        ).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return encode_by_words(texts, self._words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null and out-of-vocabulary ids decode to U+FFFD."""
        flat_ids = to_vector(ids.flatten().fill_null(-1))
        data, token_offsets = flatten_bytes(
            self._bytes.take(
                np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
            )
        )
        offsets = token_offsets[lengths_to_offsets(to_vector(ids.value_lengths()))]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(ids),
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )


def encode(docs: DataFrame, codec: BytePairCodec, text_col: str = "text") -> DataFrame:
    """Add `token_ids`. Special tokens are neither added nor recognised, and a null or empty text has no tokens."""
    codec_bc = broadcast_model(docs.sparkSession, codec)
    return with_batch_columns(
        docs,
        lambda texts: [codec_bc.value.encode(texts)],
        "token_ids array<int>",
        sanitize_text(text_col),
    )


def decode(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, which is binary because a token sequence can end mid-character. Null decodes to empty bytes."""
    codec_bc = broadcast_model(df.sparkSession, codec)
    token_ids = F.coalesce(column(ids_col).cast("array<int>"), F.array())
    return with_batch_columns(
        df,
        lambda id_lists: [codec_bc.value.decode(id_lists)],
        "decoded binary",
        token_ids,
    )


def encode_with_digests(
    docs: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass so that the tokens can be audited without the original texts.

    Adds `token_ids`, `n_tokens`, `ids_sha256` (of the ids as little-endian 32-bit integers) and `decoded_sha256`,
    which equals the digest of the text. Null texts are treated as empty. Rows are encoded independently, so
    duplicate rows get identical results and empty input produces empty output.
    """
    codec_bc = broadcast_model(docs.sparkSession, codec)

    def round_trip(texts: pa.Array) -> list:
        ids = codec_bc.value.encode(texts)
        id_bytes = to_vector(ids.flatten()).astype("<u4").tobytes()
        decoded = flatten_bytes(codec_bc.value.decode(ids))
        return [
            ids,
            pc.list_value_length(ids),
            _sha256_digests(id_bytes, 4 * to_vector(ids.offsets)),
            _sha256_digests(*decoded),
        ]

    schema = (
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return with_batch_columns(docs, round_trip, schema, sanitize_text(text_col))


def _sha256_digests(data: bytes, offsets: np.ndarray) -> list[str]:
    return [
        hashlib.sha256(data[start:end]).hexdigest()
        for start, end in pairwise(offsets.tolist())
    ]
