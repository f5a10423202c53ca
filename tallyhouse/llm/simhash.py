"""Find near-duplicate documents using SimHash fingerprints and BK-trees.

Documents share an edge if their fingerprints are within Hamming distance ``max_distance``, and are
clustered into connected components. The search is exact. Distinct fingerprints are split into
blocks, so two near duplicates differ in at most ``max_distance`` blocks. Each combination of
matching blocks routes a fingerprint to one bucket of shards. Every shard is indexed as a BK-tree of
bounded size, which is joined to the shards in its bucket and probed with their fingerprints. The
trees are broadcast if they fit within Spark's broadcast threshold, and shuffled otherwise.

Text with no words, including null, has fingerprint zero and is matched like any other. A
component's id is its smallest non-null ``doc_id``, or null if it has none. Other edge cases follow
the package conventions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import Columns, map_batches, map_rows
from tallyhouse.llm.bk_tree import BKTree
from tallyhouse.llm.corpus import (
    doc_key,
    stored,
    unwrap_documents,
    text_or_empty,
    wrap_documents,
)
from tallyhouse.llm.union_find import union_find, with_root
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.skew import HotKeys

HASH_SEED = 42

_SHINGLES_PER_STEP = 2**15
_NODE_BYTES = 12
_FINGERPRINT_SCHEMA = (
    "doc_key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint"
)


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and partitioning settings for the near-duplicate search.

    Attributes:
        shingle_words: Words per shingle. Shorter text is treated as a single shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        matching_blocks: Blocks per routing key. Higher values give more, smaller buckets.
        shard_size: Target fingerprints per tree. Like ``matching_blocks``, it does not affect results.
    """

    shingle_words: int = 3
    max_distance: int = 2
    matching_blocks: int = 2
    shard_size: int = 4096

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash of the ASCII-lowercased text as a signed 64-bit integer.

        A bit is set if it is set in more than half of the shingle hashes.
        """
        words = text.lower().split()
        shingles = zip(*(words[i:] for i in range(min(self.shingle_words, len(words)))))
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            n_shingles += len(batch)
        return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])

    def routing_keys(self, fingerprint: Column) -> list[Column]:
        """Return hashed routing keys. Any two near-duplicate fingerprints share at least one."""
        n_blocks = self.max_distance + self.matching_blocks
        keys = []
        for key_idx, blocks in enumerate(
            combinations(range(n_blocks), self.matching_blocks)
        ):
            mask = sum(1 << bit for bit in range(64) if bit % n_blocks in blocks)
            signed_mask = mask - (mask >> 63 << 64)
            keys.append(F.xxhash64(F.lit(key_idx), fingerprint.bitwiseAND(signed_mask)))
        return keys


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``."""
    fingerprints = _compute_fingerprints(docs, config)
    clusters = _cluster_fingerprints(fingerprints, config)
    clustered = HotKeys(clusters, "fingerprint", weight="copies").salted_join(
        fingerprints, clusters
    )
    return clustered.select(
        "doc_key.doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one document per component: the one whose ``doc_id`` is the component id.

    Ties between rows with that id are broken by text hash, then by the remaining columns.
    """
    clusters = _cluster_fingerprints(_compute_fingerprints(docs, config), config)
    canonical_keys = clusters.filter("holds_keeper").select(
        F.col("keeper").alias("doc_key")
    )
    distinct_docs = first_per_group(
        wrap_documents(docs), [F.col("doc_key")], [F.col("others").cast("string")]
    )
    return unwrap_documents(distinct_docs.join(canonical_keys, "doc_key", "left_semi"))


def link_fingerprints(
    distinct_fingerprints: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all near-duplicate pairs."""
    keys = config.routing_keys(F.col("fingerprint"))
    n_nodes = distinct_fingerprints.count() * len(keys)
    n_buckets = 2 * n_nodes // config.shard_size + 1
    buckets = F.array_distinct(
        F.array(*(F.pmod(key, F.lit(n_buckets)) for key in keys))
    )
    bucketed = distinct_fingerprints.select(
        F.explode(buckets).alias("group"), "fingerprint"
    )

    bucket_sizes = stored(bucketed.groupBy("group").count())
    n_shards = F.ceil(F.col("count") / config.shard_size)
    shards = (
        HotKeys(bucket_sizes, "group", weight="count")
        .join(bucketed, bucket_sizes)
        .groupBy("group", F.pmod(F.xxhash64("fingerprint"), n_shards).alias("shard"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("fingerprints"))
    )
    schema = (
        "group bigint, shard bigint, fingerprints array<bigint>, parents array<int>"
    )
    trees = stored(map_batches(shards, _build_trees, schema))

    probes = trees.select(
        "group",
        F.explode(F.sequence(F.lit(0).cast("bigint"), "shard")).alias("shard"),
        F.col("fingerprints").alias("probes"),
    )
    sql_conf = distinct_fingerprints.sparkSession._jsparkSession.sessionState().conf()
    can_broadcast = n_nodes * _NODE_BYTES <= sql_conf.autoBroadcastJoinThreshold()
    hinted_trees = F.broadcast(trees) if can_broadcast else trees.hint("merge")
    joined = probes.join(hinted_trees, ["group", "shard"]).select(
        "probes", "fingerprints", "parents"
    )
    radius = config.max_distance
    return map_rows(
        joined,
        lambda *arrays: _probe_tree(*arrays, radius),
        "left bigint, right bigint",
    )


def _compute_fingerprints(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_key"], [
            config.fingerprint(text) for text in batch["text"].to_pylist()
        ]

    keyed_texts = docs.select(doc_key(), text_or_empty().cast("binary").alias("text"))
    return stored(map_batches(keyed_texts, fingerprint_batch, _FINGERPRINT_SCHEMA))


def _cluster_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Cluster fingerprints into connected components.

    Returns one row per distinct fingerprint, with its document count (``copies``) and its
    component's size and canonical document key (``keeper``).
    """
    sort_key = F.struct(F.isnull("doc_key.doc_id").alias("has_no_id"), "doc_key")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        )
    )
    forest = union_find(link_fingerprints(distinct_fingerprints, config))
    labeled = with_root(distinct_fingerprints, forest, "fingerprint", "root", at_most=1)
    components = labeled.groupBy("root").agg(
        F.min("first")["doc_key"].alias("keeper"),
        F.sum("copies").alias("component_size"),
    )
    has_canonical_doc = (F.col("first.doc_key") == F.col("keeper")).alias(
        "holds_keeper"
    )
    clustered = HotKeys(forest, "root").salted_join(labeled, components)
    return stored(
        clustered.select(
            "fingerprint", "copies", "keeper", "component_size", has_canonical_doc
        )
    )


def _build_trees(shards: pa.RecordBatch) -> Columns:
    trees = (BKTree.of(shard.values.to_numpy()) for shard in shards["fingerprints"])
    return *shards.columns, [tree.parents for tree in trees]


def _probe_tree(
    probes: list[int], fingerprints: list[int], parents: list[int], radius: int
) -> Iterator[tuple[int, int]]:
    """Yield (probe, match) edges from a BK-tree, skipping pairs already connected by earlier edges."""
    tree = BKTree(np.array(fingerprints, np.int64), np.array(parents))
    union_find_parents: dict[int, int] = {}

    def find_root(fingerprint: int) -> int:
        while (parent := union_find_parents.get(fingerprint)) is not None:
            union_find_parents[fingerprint] = fingerprint = union_find_parents.get(
                parent, parent
            )
        return fingerprint

    for queries, matches in tree.search(np.array(probes, np.int64), radius):
        non_self_mask = queries != matches
        for left, right in zip(
            queries[non_self_mask].tolist(), matches[non_self_mask].tolist()
        ):
            if find_root(left) != find_root(right):
                union_find_parents[find_root(left)] = find_root(right)
                yield left, right
