import numpy as np
import pytest

from foldwise.llm import jobs
from foldwise.llm.permutation import FeistelPermutation
from foldwise.llm.training_order import (
    ShardLayout,
    TiktokenEncoder,
    read_training_sequences,
    write_training_shards,
)
from foldwise.sources.store import Store
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, read_texts_by_id


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size))
    assert permutation.backward(slots).tolist() == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indices = np.arange(20_000)
    slots_a, slots_b = (
        FeistelPermutation(len(indices), key).forward(indices)
        for key in ("one", "other")
    )
    assert (
        np.abs(
            np.corrcoef([indices, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )
    large_permutation = FeistelPermutation(10**15, "one")
    assert (
        large_permutation.backward(large_permutation.forward(indices)).tolist()
        == indices.tolist()
    )
    with pytest.raises(ValueError):
        large_permutation.forward(np.array([10**15]))


def test_shard_files_contain_every_document_exactly_once(
    spark, corpus, library_bpe, tmp_path
):
    sequences_pdf = (
        jobs.training_sequences(spark, str(corpus), str(tmp_path))
        .orderBy("slot")
        .toPandas()
    )
    layout = ShardLayout.of(Store(spark, tmp_path))
    stored_sequences = np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("*/shard-*.bin"))]
    ).reshape(-1, 2048)
    assert (
        sequences_pdf.slot.tolist()
        == sorted(sequences_pdf.sequence_id)
        == list(range(len(stored_sequences)))
    )
    assert sequences_pdf.sequence_id.tolist() != sequences_pdf.slot.tolist()

    stream = stored_sequences[np.argsort(sequences_pdf.sequence_id)].ravel()
    assert (stream[sequences_pdf.n_tokens.sum() :] == layout.end_token).all()
    stream = stream[: sequences_pdf.n_tokens.sum()]
    encoded_docs = [
        ids[:-1].tolist()
        for ids in np.split(stream, np.flatnonzero(stream == layout.end_token)[:-1] + 1)
    ]
    assert sorted(encoded_docs) == sorted(
        map(library_bpe.encode_ordinary, read_texts_by_id(corpus).values())
    )


def test_shards_are_independent_of_partitioning_and_resumable_from_any_slot(
    spark, ranks, tmp_path
):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    store = Store(spark, tmp_path)

    def write_and_read_shards(df):
        manifest = write_training_shards(
            df,
            TiktokenEncoder(ranks),
            store,
            "key",
            sequence_length=16,
            sequences_per_shard=7,
        )
        return [
            (tmp_path / row.file).read_bytes()
            for row in manifest.orderBy("shard").collect()
        ]

    shards = write_and_read_shards(docs.union(docs).coalesce(1))
    assert write_and_read_shards(docs.union(docs).repartition(3)) == shards
    assert len(shards) > 8 and {len(shard) for shard in shards[:-1]} == {7 * 16 * 2}

    remaining_sequences = (
        np.frombuffer(b"".join(shards), "<u2").reshape(-1, 16)[10:].tolist()
    )
    assert [
        row.token_ids
        for row in read_training_sequences(store, 10).orderBy("slot").collect()
    ] == remaining_sequences
    assert (
        np.vstack(
            [block for _, block in ShardLayout.of(store).read(tmp_path.as_uri(), 10)]
        ).tolist()
        == remaining_sequences
    )
