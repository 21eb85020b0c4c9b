"""Compute exact token counts without producing tokens by running a transducer over all chunks of a batch at once.

Each chunk maps an entry state to an exit state and the number of tokens emitted. These maps compose associatively,
so a prefix scan gives the cumulative count at every chunk. A long text therefore needs no more sequential steps
than a short one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldwise.llm.tasks import with_batch_columns, broadcast_model, sanitize_text
from foldwise.llm.text import code_points, lengths_to_offsets, pad_texts
from foldwise.llm.transducer import END, START, CountingTransducer

CHUNK_SYMBOLS = 96
# Number of preceding symbols used to predict a chunk's entry state. A misprediction affects only performance.
LOOKBACK_SYMBOLS = 12


def count_tokens(
    docs: DataFrame, transducer: CountingTransducer, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of the full text, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and special token strings are treated as ordinary text. Rows are counted
    independently without a shuffle, so duplicate rows get the same count and empty input produces empty output.
    """
    broadcast_transducer = broadcast_model(docs.sparkSession, transducer)
    return with_batch_columns(
        docs,
        lambda texts: [count_batch_tokens(broadcast_transducer.value, texts)],
        "n_tokens long",
        sanitize_text(text),
    )


def count_batch_tokens(
    transducer: CountingTransducer, texts: pa.Array, chunk_size: int = CHUNK_SYMBOLS
) -> np.ndarray:
    """Return the token count of each text. Texts are padded to a chunk boundary with at least one end symbol."""
    transducer.trim()
    points, offsets = code_points(pad_texts(texts, " ", ""))
    lengths = np.diff(offsets)
    chunk_offsets = lengths_to_offsets(lengths // chunk_size + 1)
    stream = np.full(chunk_offsets[-1] * chunk_size, END, np.int32)
    shift = np.repeat(chunk_offsets[:-1] * chunk_size - offsets[:-1], lengths)
    stream[np.arange(len(points)) + shift] = transducer.symbols(points)
    cumulative_counts = _prefix_scan(
        *_build_state_maps(transducer, stream.reshape(-1, chunk_size))
    )
    return np.where(
        lengths > 1, np.diff(np.append(0, cumulative_counts)[chunk_offsets]), 0
    )


def _run_transducer(
    transducer: CountingTransducer, states: np.ndarray, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    token_counts = np.zeros(len(chunks), np.int64)
    for symbols in np.ascontiguousarray(chunks.T):
        states, step_counts = transducer.step(states, symbols)
        token_counts += step_counts
    return states, token_counts


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each (chunk, entry state) pair to the index of the next chunk's entry state and a token count.

    A chunk's entry states are its predicted state and every possible exit state of the previous chunk. Each
    iteration evaluates the states added by the previous one, and most texts converge in two iterations.
    """
    predicted_states, _ = _run_transducer(
        transducer, np.full(len(chunks) - 1, START), chunks[:-1, -LOOKBACK_SYMBOLS:]
    )
    entry_states = [np.append(START, predicted_states)]
    successors = []
    counts = []
    while len(active := np.flatnonzero(entry_states[-1] >= 0)):
        exit_states = np.full(len(chunks), -1)
        token_counts = np.zeros(len(chunks), np.int64)
        exit_states[active], token_counts[active] = _run_transducer(
            transducer, entry_states[-1][active], chunks[active]
        )
        # Wrapping around is safe: the last chunk ends a text, so its exit state is the first chunk's entry state.
        incoming_states = np.roll(exit_states, 1)
        entry_states.append(
            np.where(
                np.equal(entry_states, incoming_states).any(axis=0), -1, incoming_states
            )
        )
        successors.append(
            np.roll(
                np.equal(entry_states, incoming_states).argmax(axis=0)
                * (incoming_states >= 0),
                -1,
            )
        )
        counts.append(token_counts)
    return np.column_stack(successors), np.column_stack(counts)


def _prefix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count at the end of each chunk. Each step doubles the chunks a map covers."""
    stride = 1
    while stride < len(counts):
        state_indices = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], state_indices, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], state_indices, axis=1
        )
        stride *= 2
    return counts[:, 0]
