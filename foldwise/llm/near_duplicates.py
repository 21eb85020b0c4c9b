"""Near-duplicate detection using b-bit MinHash signatures, a Hamming join and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import to_vector
from foldwise.functions.columns import column
from foldwise.llm.components import connected_components
from foldwise.llm.hamming import (
    CENTRALITY_COLUMNS,
    MultiIndex,
    find_close_pairs,
    find_shared_buckets,
    with_bucket_aggregates,
    filter_by_distance,
)
from foldwise.llm.tasks import BoundedCache, with_batch_columns, sanitize_text
from foldwise.llm.text import (
    GOLDEN_GAMMA,
    TextBatch,
    WordWindows,
    mix64,
    lengths_to_offsets,
)
from foldwise.llm.tiles import PairBatches, compare_in_tiles
from foldwise.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    unique_column_name,
)
from foldwise.runtime import collect_bounded, materialize, union_all

# A text is its own pivot (`home`) unless at least this many of its buckets have the same leader.
# Like the tile size, this affects only performance.
MAX_HOME_COMPARISONS = 8
TILE_TEXT_BYTES = 512 << 10
# Expect about n * n / 2 ** 65 collisions among n hashes: three for ten billion, and this many for six trillion.
MAX_ID_COLLISIONS = 1_000_000


@dataclass(frozen=True)
class _JaccardThreshold:
    shingle_words: int
    min_percent: int

    def shingles(self, text: bytes) -> set[bytes]:
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[offset:] for offset in range(self.shingle_words))),
            )
        ) or {b" ".join(words)}

    def holds(self, a: set[bytes], b: set[bytes]) -> bool:
        intersection_size = len(a & b)
        return 100 * intersection_size >= self.min_percent * (
            len(a) + len(b) - intersection_size
        )


def miss_probability(index: MultiIndex, similarity: float) -> float:
    """Return the probability that two sets with this Jaccard similarity have signatures beyond `max_distance`."""
    p_mismatch = (1 - similarity) * (1 - 2.0**-index.bits)
    n = index.length
    return sum(
        math.comb(n, d) * p_mismatch**d * (1 - p_mismatch) ** (n - d)
        for d in range(index.max_distance + 1, n + 1)
    )


def choose_index_layout(
    similarity: float, max_miss_rate: float = 3e-5, max_length: int = 192
) -> MultiIndex:
    """Return a layout that meets `max_miss_rate` at `similarity`, preferring longer chunks, then fewer chunks."""
    for chunk_length in range(7, 1, -1):
        for num_chunks in range(1, max_length // chunk_length + 1):
            if (
                miss_probability(
                    index := MultiIndex(num_chunks, chunk_length), similarity
                )
                <= max_miss_rate
            ):
                return index
    raise ValueError(
        f"Signatures of {max_length} symbols cannot find pairs with a similarity of {similarity}."
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the smallest key in the cluster) and `kept` for each integer key.

    Each document is a set of shingles of `shingle_words` words, split on ASCII whitespace with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is at
    least `min_percent` percent. Every edge used is verified on the full shingle sets. The false negative rate is
    below 1 in 30,000 at the threshold, and about 1 in a million two percentage points above it.

    Exact duplicates are collapsed first. Each text is then compared with its pivot (the `home` column), the text
    that is most central in the largest number of its buckets. This resolves even a very large cluster with one
    comparison per member. Texts that do not match their pivot are compared in tiles with the other texts assigned
    to it, and the Hamming join finds all pairs with different pivots.

    Null texts and texts with no words have no shingles and no edges. Rows with a null key are dropped. Rows with
    the same key count as one document, with the edges of all its texts and the size of its largest shingle set.
    """
    index = choose_index_layout(min_percent / 100)
    texts = docs.select(
        column(key).cast("long").alias("doc"), sanitize_text(text_col).alias("text")
    ).filter(F.isnotnull("doc"))
    # Each distinct (key, text) pair is a graph node with its own id.
    texts = texts.withColumns(
        {"id": _initial_id(), "digest": F.unhex(F.sha2("text", 256))}
    )
    signatures_df = with_batch_columns(
        texts,
        lambda t: _compute_signatures(t, shingle_words, index),
        "size long, signature binary",
        F.col("text"),
    )
    signatures_df = materialize(
        signatures_df.selectExpr("* EXCEPT (text)", "octet_length(text) AS bytes")
    )
    signatures_df, texts = _resolve_id_collisions(signatures_df, texts)

    non_empty = signatures_df.filter("size > 0")
    by_digest = non_empty.groupBy("digest", "bytes", "signature")
    deduplicated = materialize(
        by_digest.agg(F.min("id").alias("id"), F.count("*").alias("n"))
    )
    duplicate_roots = deduplicated.filter("n > 1").selectExpr("digest", "id AS root")
    same_text_edges = lookup_join(
        non_empty.select("digest", "id"), duplicate_roots, "digest", "id"
    )
    duplicate_keys = (
        signatures_df.groupBy("doc")
        .agg(F.min("id").alias("root"), F.max("id").alias("last"))
        .filter("root < last")
    )
    same_key_edges = lookup_join(
        signatures_df.select("doc", "id"), duplicate_keys.drop("last"), "doc", "id"
    )
    similarity_edges = _build_similarity_edges(
        deduplicated.drop("digest", "n"),
        texts,
        index,
        _JaccardThreshold(shingle_words, min_percent),
    )
    edges = union_all(
        [similarity_edges, same_text_edges.drop("digest"), same_key_edges.drop("doc")]
    )

    clustered = _with_cluster_id(
        signatures_df.select("doc", "id", "size"),
        connected_components(edges.filter("id != root")),
    )
    cluster_labels = (
        clustered.groupBy("group")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
        .filter("first < last")
    )
    labelled = lookup_join(clustered, cluster_labels, "group", "id", "left").withColumn(
        "component_id", F.coalesce("first", "doc")
    )
    result = labelled.groupBy("doc", "component_id").agg(
        F.max("size").alias("n_shingles")
    )
    return result.select(
        F.col("doc").alias(key),
        "n_shingles",
        "component_id",
        F.expr("doc = component_id AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep rows with the smallest key in each cluster from `cluster_near_duplicates`, and rows with a null key."""
    join_key = unique_column_name(docs, "key")
    clusters = cluster_near_duplicates(docs, shingle_words, min_percent, key, text_col)
    duplicates = clusters.filter(~F.col("kept")).select(column(key).alias(join_key))
    return lookup_join(
        docs.withColumn(join_key, column(key)),
        duplicates,
        join_key,
        sanitize_text(text_col),
        "left_anti",
    ).drop(join_key)


def _initial_id() -> Column:
    return F.xxhash64("doc", "text")


def _resolve_id_collisions(
    signatures_df: DataFrame, texts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rehash ids shared by different (key, text) pairs, since collisions would connect unrelated documents."""
    rehashed_id = F.xxhash64("id", "digest", "doc")
    while True:
        collision_flags = signatures_df.groupBy("id").agg(
            (F.min(rehashed_id) < F.max(rehashed_id)).alias("clashes")
        )
        colliding_ids = [
            row.id
            for row in collect_bounded(
                collision_flags.filter("clashes"), MAX_ID_COLLISIONS, "clashing hashes"
            )
        ]
        if not colliding_ids:
            return signatures_df, texts
        new_id = F.when(F.col("id").isin(colliding_ids), rehashed_id).otherwise(
            F.col("id")
        )
        signatures_df = signatures_df.withColumn("id", new_id)
        texts = texts.withColumn("id", new_id)


def _build_similarity_edges(
    signatures_df: DataFrame,
    texts: DataFrame,
    index: MultiIndex,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Return enough (id, root) edges to connect every pair of similar texts in `signatures_df`."""
    members = find_shared_buckets(signatures_df, index)
    candidate_ids = broadcast_if_small(members.select("id").distinct())
    signatures_df, texts = (
        df.join(candidate_ids, "id", "left_semi") for df in (signatures_df, texts)
    )
    texts = materialize(texts.select("id", F.col("text").cast("binary")).distinct())

    with_leaders = with_bucket_aggregates(
        members, leader=F.max_by("id", F.struct(*CENTRALITY_COLUMNS))
    )
    leader_counts = (
        with_leaders.groupBy("id", "leader")
        .count()
        .filter(F.col("count") >= MAX_HOME_COMPARISONS)
    )
    pivot = F.max_by("leader", F.struct("count", "leader")).alias("home")
    pivots = materialize(leader_counts.groupBy("id").agg(pivot).filter("id != home"))
    clusters = connected_components(
        _verify_candidate_pairs(pivots.toDF("a", "b"), texts, threshold)
    )

    signatures_df = _with_cluster_id(signatures_df, clusters).join(
        pivots.hint("merge"), "id", "left"
    )
    signatures_df = materialize(
        signatures_df.withColumn("home", F.coalesce("home", "id"))
    )
    cross_pivot_pairs = materialize(
        find_close_pairs(members, signatures_df, index, settled_by=["group", "home"])
    )
    same_pivot_edges = materialize(
        _find_home_bucket_edges(signatures_df, texts, index, threshold)
    )
    return clusters.union(same_pivot_edges).union(
        _verify_candidate_pairs(cross_pivot_pairs, texts, threshold)
    )


def _with_cluster_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(clusters), "id", "left")
    return joined.withColumn("group", F.coalesce("root", "id")).drop("root")


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: _JaccardThreshold
) -> DataFrame:
    """Return the pairs (a, b) whose full shingle sets meet the Jaccard threshold."""

    def compare_texts(*text_arrays: pa.Array) -> list:
        return [
            list(
                map(
                    threshold.holds,
                    *(
                        map(threshold.shingles, to_vector(array))
                        for array in text_arrays
                    ),
                )
            )
        ]

    text_pairs = salted_join(
        salted_join(pairs, texts.toDF("a", "left"), "a", "b"),
        texts.toDF("b", "right"),
        "b",
        "a",
    )
    compared = with_batch_columns(
        text_pairs, compare_texts, "similar boolean", F.col("left"), F.col("right")
    )
    return compared.filter("similar").select("a", "b")


def _find_home_bucket_edges(
    signatures_df: DataFrame,
    texts: DataFrame,
    index: MultiIndex,
    threshold: _JaccardThreshold,
) -> DataFrame:
    """Find edges between texts with the same pivot (`home`).

    These buckets produce many candidate pairs, so each task verifies them locally and emits only the edges that
    merge two clusters.
    """
    with_pivot_cluster = lookup_join(
        signatures_df,
        signatures_df.selectExpr("id AS home", "group AS leading"),
        "home",
        "id",
    )
    members = with_pivot_cluster.selectExpr(
        "home AS bucket",
        "id",
        "group != leading AS outsider",
        f"bytes + {index.length} AS bytes",
    )
    byte_totals = F.expr("sum(if(outsider, bytes, 0)) AS outsider_bytes"), F.expr(
        "sum(bytes) AS bucket_bytes"
    )
    members = lookup_join(
        members,
        members.groupBy("bucket").agg(*byte_totals).filter("outsider_bytes > 0"),
        "bucket",
        "id",
    )

    def select_pairs(table: pa.Table, pairs: PairBatches) -> PairBatches:
        cluster_ids = to_vector(table["group"]).tolist()
        parent = {}

        def find_root(node: int) -> int:
            while node in parent:
                parent[node] = node = parent.get(parent[node], parent[node])
            return node

        tile_ids = to_vector(table["tile"])
        candidates = filter_by_distance(table, pairs, index, ["group"])
        candidates = (
            pair for a, b in candidates for pair in zip(a.tolist(), b.tolist())
        )
        for _, tile_pairs in groupby(candidates, lambda pair: tile_ids[pair[0]]):
            shingle_cache = BoundedCache(
                lambda row: threshold.shingles(table["text"][row].as_py()), len(table)
            )
            for a, b in tile_pairs:
                if find_root(cluster_ids[a]) != find_root(
                    cluster_ids[b]
                ) and threshold.holds(shingle_cache[a], shingle_cache[b]):
                    parent[find_root(cluster_ids[a])] = find_root(cluster_ids[b])
                    yield [a], [b]

    payload = signatures_df.select("id", "group", "signature").join(
        texts.hint("merge"), "id"
    )
    return compare_in_tiles(members, payload, TILE_TEXT_BYTES, select_pairs)


def _compute_signatures(texts: pa.Array, shingle_words: int, index: MultiIndex) -> list:
    """Return each text's distinct shingle count and b-bit MinHash signature."""
    windows = WordWindows(TextBatch.of(texts).lower_ascii().words(), shingle_words)
    is_first = np.diff(np.maximum.accumulate(windows.codes()), prepend=-1) > 0
    sizes = np.bincount(windows.owners[is_first], minlength=len(texts))
    shingles = (windows.hashes()[is_first] >> 32).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    # Shingle hashes are already random, so each odd multiplier gives a new MinHash permutation.
    multipliers = (
        mix64(GOLDEN_GAMMA * np.arange(1, index.length + 1, dtype=np.uint64)) >> 32
    ).astype(np.uint32) | 1
    min_hashes = np.zeros((len(texts), index.length), np.uint64)
    min_hashes[sizes > 0] = np.column_stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
    )
    return [
        sizes,
        list(map(bytes, (mix64(min_hashes) >> (64 - index.bits)).astype(np.uint8))),
    ]
