"""Token shards stored in training order, so a trainer can read sequentially and resume with a single seek.

Tokenised documents, each followed by an end token, are concatenated into one stream and split into fixed-length
sequences. A keyed permutation assigns each sequence a slot in the training order. Shard `n` contains only the raw
little-endian token ids of the `n`-th slot range, so a slot's file and byte offset can be computed directly.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, fields, replace
from itertools import groupby
from typing import Protocol

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.arrays import matrix_to_lists, to_vector
from foldwise.functions.columns import column
from foldwise.llm.bpe import encode_by_words
from foldwise.llm.permutation import FeistelPermutation
from foldwise.llm.split_pattern import SPLIT_PATTERN
from foldwise.llm.storage import (
    MANIFEST,
    create,
    get_store_uri,
    new_run_name,
    open_file,
)
from foldwise.llm.tasks import (
    SLICE_BYTES,
    BoundedCache,
    hash_range_index,
    broadcast_model,
    iter_slices,
    sanitize_text,
)
from foldwise.llm.text import expand_runs, lengths_to_offsets
from foldwise.runtime import choose_num_partitions, get_shuffle_partitions
from foldwise.sources.store import Store

Batches = Iterator[pa.RecordBatch]

WORD_CACHE_SIZE = 600_000
_INT, _LONG = pa.int32(), pa.int64()
_TOKENISED_SCHEMA = pa.schema(
    dict(block=_INT, draw=_LONG, n=_LONG, tokens=pa.binary(), task_tokens=_LONG)
)
_SEGMENT_SCHEMA = pa.schema(
    dict(shard=_INT, position=_LONG, n=_LONG, tokens=pa.binary(), stream_tokens=_LONG)
)
_SHARD_SCHEMA = pa.schema(
    dict(shard=_INT, file=pa.string(), bytes=_LONG, stream_tokens=_LONG)
)


class Encoder(Protocol):
    """Encodes text as token ids below `size`. The id `size` is reserved for the end token."""

    size: int

    def encode(self, texts: pa.Array) -> pa.ListArray: ...


class TiktokenEncoder:
    """Produces the same ids as `bpe.BytePairCodec`, several times faster, using the compiled tiktoken library."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.size = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._words = BoundedCache(self._encode_word, WORD_CACHE_SIZE)

    def _encode_word(self, word: str) -> bytes:
        return array("i", self._encoding.encode_ordinary(word)).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_words(texts, self._words)


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a set of shards, stored in every manifest row."""

    run: str
    order_key: str
    stream_tokens: int
    sequence_length: int
    sequences_per_shard: int
    end_token: int

    @classmethod
    def of(cls, store: Store) -> ShardLayout | None:
        """Load the layout of the store's latest committed run, or return None if that run has no tokens."""
        row = store.read(MANIFEST).first()
        return row and cls(*(row[field.name] for field in fields(cls)))

    @property
    def sequences(self) -> int:
        return -(-self.stream_tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def order(self) -> FeistelPermutation:
        return FeistelPermutation(self.sequences, self.order_key)

    def slots_of(self, shard: int) -> range:
        return range(self.sequences)[shard * self.sequences_per_shard :][
            : self.sequences_per_shard
        ]

    def file_of(self, shard: int) -> str:
        return f"{self.run}/shard-{shard:06d}.bin"

    def read(
        self, store_uri: str, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read from slot `start` without Spark, yielding blocks of (first slot, matrix with one row per sequence)."""
        token_dtype = _token_dtype(self.end_token)
        stride = self.sequence_length * token_dtype.itemsize
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard, row_offset = divmod(start, self.sequences_per_shard)
            end = min(stop, self.slots_of(shard).stop)
            with open_file(f"{store_uri}/{self.file_of(shard)}") as file:
                file.seek(row_offset * stride)
                while count := min(end - start, 1 + SLICE_BYTES // stride):
                    tokens = np.frombuffer(file.read(count * stride), token_dtype)
                    yield start, tokens.reshape(count, self.sequence_length)
                    start += count


def write_training_shards(
    docs: DataFrame,
    encoder: Encoder,
    store: Store,
    order_key: str,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise all documents, write the shards, and return a manifest with one row per shard.

    Documents are ordered by a hash of key and text, so the output is deterministic for the same rows and `order_key`.
    Compressed tokens are shuffled twice: first by stream block, then by shard. Every row is written: null or empty
    text produces only an end token, duplicates are kept, and long texts span multiple sequences. The last sequence
    is padded with end tokens. Empty input produces an empty manifest.
    """
    num_blocks = get_shuffle_partitions(docs.sparkSession)
    store_uri = get_store_uri(store)
    layout = ShardLayout(
        new_run_name(),
        order_key,
        0,
        sequence_length,
        sequences_per_shard,
        end_token=encoder.size,
    )
    hashed_docs = docs.select(
        sanitize_text(text).alias("text"),
        F.xxhash64(column(key), sanitize_text(text)).alias("draw"),
    )
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    compressor = _TokenCompressor(
        encoder,
        [row[0] for row in hashed_docs.select(F.left("text", F.lit(2000))).take(500)],
    )

    tokenised = hashed_docs.withColumn(
        "block", hash_range_index(F.col("draw"), num_blocks)
    ).mapInArrow(
        lambda batches: _tokenise(
            broadcast_encoder.value, compressor, num_blocks, batches
        ),
        from_arrow_schema(_TOKENISED_SCHEMA),
    )
    stream = tokenised.repartitionById(num_blocks, "block").sortWithinPartitions(
        F.asc_nulls_first("draw")
    )
    segments = stream.mapInArrow(
        lambda batches: _split_at_sequence_boundaries(layout, compressor, batches),
        from_arrow_schema(_SEGMENT_SCHEMA),
    )
    sorted_segments = segments.repartitionById(
        num_blocks, "shard"
    ).sortWithinPartitions("shard", "position")
    manifest = sorted_segments.mapInArrow(
        lambda batches: _write(layout, compressor, store_uri, batches),
        from_arrow_schema(_SHARD_SCHEMA),
    )
    layout_cols = {
        name: F.lit(value)
        for name, value in asdict(layout).items()
        if name not in manifest.columns
    }
    return store.write(MANIFEST, manifest.withColumns(layout_cols))


def read_training_sequences(store: Store, start_slot: int = 0) -> DataFrame:
    """Read sequences from `start_slot` onwards as `slot`, `shard`, `sequence_id` (index in the stream), `n_tokens`
    (excluding the last sequence's padding) and `token_ids`. Earlier slots are not read.
    """
    schema = (
        "slot long, shard int, sequence_id long, n_tokens long, token_ids array<int>"
    )
    layout = ShardLayout.of(store)
    store_uri = get_store_uri(store)
    if layout is None:
        return store.spark.createDataFrame([], schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            shard_slots = layout.slots_of(shard)
            for first_slot, block in layout.read(
                store_uri, max(start_slot, shard_slots.start), shard_slots.stop
            ):
                slots = np.arange(first_slot, first_slot + len(block))
                sequence_ids = layout.order.backward(slots)
                n_tokens = np.minimum(
                    layout.stream_tokens - sequence_ids * layout.sequence_length,
                    layout.sequence_length,
                )
                token_ids = matrix_to_lists(block.astype(np.int32))
                columns = [
                    slots,
                    np.full(len(slots), shard, np.int32),
                    sequence_ids,
                    n_tokens,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["slot", "shard", "sequence_id", "n_tokens", "token_ids"]
                )

    num_partitions = choose_num_partitions(store.spark, layout.shards)
    return store.spark.range(
        start_slot // layout.sequences_per_shard, layout.shards, 1, num_partitions
    ).mapInArrow(read_partition, schema)


def _token_dtype(end_token: int) -> np.dtype:
    return np.dtype("<u2" if end_token < 1 << 16 else "<u4")


class _TokenCompressor:
    """Compresses tokens for a shuffle, using one-byte codes for the 255 most frequent tokens in a sample.

    Other tokens are escaped and appended at full width. The sample affects only the compression ratio.
    """

    def __init__(self, encoder: Encoder, sample: list[str]):
        counts = np.bincount(
            to_vector(encoder.encode(pa.array(sample, pa.string())).flatten()),
            minlength=256,
        )
        self.token_type = _token_dtype(encoder.size)
        self._tokens = np.argsort(-counts, kind="stable")[:256].astype(self.token_type)
        self._codes = np.full(encoder.size + 1, 255, np.uint8)
        self._codes[self._tokens] = np.arange(256)

    def pack(self, token_arrays: Iterable[np.ndarray]) -> list[bytes]:
        compress = zstandard.ZstdCompressor(level=1).compress
        encoded = ((tokens, self._codes.take(tokens)) for tokens in token_arrays)
        return [
            compress(codes.tobytes() + tokens[codes == 255].tobytes())
            for tokens, codes in encoded
        ]

    def unpack(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        decompress = zstandard.ZstdDecompressor().decompress
        for n_tokens, data in zip(
            to_vector(batch["n"]).tolist(), map(decompress, to_vector(batch["tokens"]))
        ):
            codes = np.frombuffer(data, np.uint8, n_tokens)
            tokens = self._tokens.take(codes)
            tokens[codes == 255] = np.frombuffer(data, self.token_type, offset=n_tokens)
            yield tokens


def _tokenise(
    encoder: Encoder, compressor: _TokenCompressor, num_blocks: int, batches: Batches
) -> Batches:
    """Yield one tokenised row per document, followed by one summary row per block.

    A summary row holds this task's token count in earlier blocks and its total token count. Each block sums these
    rows to find its offset in the stream, which avoids a separate counting pass.
    """
    tokens_per_block = np.zeros(num_blocks, np.int64)
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        ids = encoder.encode(chunk["text"])
        ends = to_vector(ids.offsets)[1:]
        tokens = np.insert(
            to_vector(ids.flatten()).astype(compressor.token_type), ends, encoder.size
        )
        lengths = np.diff(ends, prepend=0) + 1
        np.add.at(tokens_per_block, to_vector(chunk["block"]), lengths)
        compressed = compressor.pack(np.split(tokens, np.cumsum(lengths[:-1])))
        yield pa.record_batch(
            [chunk["block"], chunk["draw"], lengths, compressed, 0 * lengths],
            _TOKENISED_SCHEMA,
        )
    block_offsets = lengths_to_offsets(tokens_per_block)
    nulls = [None] * num_blocks
    yield pa.record_batch(
        [
            range(num_blocks),
            nulls,
            block_offsets[:-1],
            nulls,
            np.full(num_blocks, block_offsets[-1]),
        ],
        _TOKENISED_SCHEMA,
    )


def _split_at_sequence_boundaries(
    layout: ShardLayout, compressor: _TokenCompressor, batches: Batches
) -> Batches:
    """Split a block's documents at sequence boundaries and assign each segment a shard and token offset."""
    length, stream_offset = layout.sequence_length, 0
    for batch in batches:
        layout = replace(
            layout,
            stream_tokens=layout.stream_tokens
            + int(to_vector(batch["task_tokens"]).sum()),
        )
        offsets = stream_offset + lengths_to_offsets(to_vector(batch["n"]))
        n_summary_rows = batch["draw"].null_count
        stream_offset = offsets[-1]
        documents, starts, ends = (
            list(compressor.unpack(batch[n_summary_rows:])),
            offsets[n_summary_rows:-1],
            offsets[n_summary_rows + 1 :],
        )
        doc_indices, segment_indices = expand_runs(
            (ends - 1) // length - starts // length + 1
        )
        sequence_ids = starts[doc_indices] // length + segment_indices
        offsets_in_doc = sequence_ids * length - starts[doc_indices]
        shard, row = np.divmod(
            layout.order.forward(sequence_ids), layout.sequences_per_shard
        )
        segments = [
            documents[doc_index][max(offset, 0) : offset + length]
            for doc_index, offset in zip(doc_indices, offsets_in_doc.tolist())
        ]
        location_cols = [
            shard.astype(np.int32),
            row * length + np.maximum(-offsets_in_doc, 0),
        ]
        stream_tokens = np.full(len(segments), layout.stream_tokens)
        yield pa.record_batch(
            [
                *location_cols,
                list(map(len, segments)),
                compressor.pack(segments),
                stream_tokens,
            ],
            _SEGMENT_SCHEMA,
        )


def _write(
    layout: ShardLayout, compressor: _TokenCompressor, store_uri: str, batches: Batches
) -> Batches:
    pad_bytes = np.array(layout.end_token, compressor.token_type).tobytes()
    column_names = ("shard", "stream_tokens", "position")
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in column_names),
            compressor.unpack(batch),
        )
    )
    for (shard, stream_tokens), segments in groupby(rows, key=lambda row: row[:2]):
        n_tokens = (
            len(replace(layout, stream_tokens=stream_tokens).slots_of(shard))
            * layout.sequence_length
        )
        n_written = 0
        with create(f"{store_uri}/{layout.file_of(shard)}") as file:
            for _, _, position, tokens in segments:
                file.write(pad_bytes * (position - n_written) + tokens.tobytes())
                n_written = position + len(tokens)
            file.write(pad_bytes * (n_tokens - n_written))
        yield pa.record_batch(
            [
                [shard],
                [layout.file_of(shard)],
                [n_tokens * len(pad_bytes)],
                [stream_tokens],
            ],
            _SHARD_SCHEMA,
        )
