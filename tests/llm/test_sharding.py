import random
import zlib
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from foldwise.llm import jobs, sharding
from tests.llm.corpus import collect_by_id, make_documents_df, read_texts_by_id


def optimal_max_shard_size(sizes, n_shards):
    prefix_sums = [0, *accumulate(sizes)]

    @cache
    def solve(n_groups, n_partitions):
        if n_partitions == 1:
            return prefix_sums[n_groups]
        return min(
            max(
                solve(split, n_partitions - 1),
                prefix_sums[n_groups] - prefix_sums[split],
            )
            for split in range(n_groups + 1)
        )

    return solve(len(sizes), n_shards)


def assert_contiguous_slots(pdf):
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in pdf.groupby("shard")
    )


def test_job_stores_each_document_once_and_colocates_duplicates(
    spark, corpus, tmp_path
):
    result = jobs.balanced_shards(spark, str(corpus), str(tmp_path))
    texts = read_texts_by_id(corpus)
    expected = {
        i: (len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for i, text in texts.items()
    }
    assert collect_by_id(result, "size", "text_crc32", "law", "grown_shard") == expected
    pdf = result.toPandas()
    assert_contiguous_slots(pdf)
    groups = pdf.groupby([texts[i].encode() for i in pdf.doc_id])
    shard_sizes = pdf.groupby("shard")["size"].sum()
    assert groups.shard.nunique().max() == 1 and list(shard_sizes.index) == list(
        range(24)
    )
    assert shard_sizes.max() <= shard_sizes.mean() + groups["size"].sum().max()
    assert len(list(tmp_path.glob("shards/*/shard=*"))) == 24


@pytest.mark.parametrize(
    "lengths, copies, shards",
    [
        ((1, 900), 0, 7),
        ((1, 90), 300, 6),
        ((20, 20), 0, 33),
        ((1, 900), 0, 200),
        ((1, 9), 0, 1),
    ],
)
def test_minimizes_max_shard_size_over_contiguous_partitions(
    spark, monkeypatch, lengths, copies, shards
):
    monkeypatch.setattr(sharding, "SPLIT_BITS", 3)
    rng = random.Random(shards)
    texts = [f"{i:03}" + "x" * rng.randint(*lengths) for i in range(100)] + [
        "much copied"
    ] * copies
    pdf = (
        sharding.assign_shards(make_documents_df(spark, texts), shards)
        .withColumn("order", F.xxhash64("text"))
        .toPandas()
    )
    groups = pdf.groupby("order").agg(
        size=("size", "sum"), shard=("shard", "min"), last=("shard", "max")
    )
    assert groups.shard.is_monotonic_increasing and groups.shard.equals(groups["last"])
    assert groups.groupby("shard")["size"].sum().max() == optimal_max_shard_size(
        groups["size"].tolist(), min(shards, 101)
    )
    assert groups.shard.nunique() == min(shards, len(groups))
    assert_contiguous_slots(pdf)


def test_slots_are_independent_of_partitioning_and_task_count(spark, monkeypatch):
    docs = make_documents_df(spark, [str(i % 70) for i in range(200)] + [None] * 100)
    expected = collect_by_id(sharding.assign_shards(docs, 3))
    monkeypatch.setattr(sharding, "BYTES_PER_TASK", 200)
    result = sharding.assign_shards(docs.repartition(5), 3)
    assert collect_by_id(result) == expected
    assert not any(
        operator in result._jdf.queryExecution().executedPlan().toString()
        for operator in ("Python", "Arrow", "Join")
    )
