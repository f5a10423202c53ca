"""Cluster similar strings by MinHash LSH on character shingles, using only DataFrame operations."""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    hot_keys_from_sizes,
    let,
    stored,
    with_columns_evaluated_once,
)
from tallyhouse.llm.union_find import merge_components, union_find, with_root
from tallyhouse.operators.skew import HotKeys

# UTF-32 is fixed-width, which gives constant-time access to any character of a string.
_CHARACTER_BYTES = 4

# Hashing a batch of shingles per row avoids most of the aggregation's hash table lookups.
_SHINGLES_PER_ROW = 32

# The parity bitmap size in 64-bit words, and the per-round growth factor of pivots per bucket.
_BITMAP_WORDS = 32
_PIVOT_GROWTH = 64

# Sampling one in this many nodes is enough to detect buckets too large for a single task.
_NODES_PER_PROBE = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_chars: Characters per shingle. A shorter string is treated as a single shingle.
        threshold: Minimum Jaccard similarity for two shingle sets to match.
        bands, rows: A pair with similarity ``s`` is compared with a probability of about
            ``1 - (1 - s**rows) ** bands``: by default 98.5% at 0.8, and 99.98% at 0.9.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    rows: int = 4

    def buckets(self, strings: DataFrame) -> DataFrame:
        """Return each distinct ``node``, its count (``copies``) and ``buckets``, one per band."""
        distinct_strings = strings.groupBy("node").agg(
            F.min("string").alias("string"), F.count("*").alias("copies")
        )
        encoded = distinct_strings.select(
            "node",
            "copies",
            F.encode("string", "UTF-32").alias("characters"),
            self._last_shingle(F.length("string") * _CHARACTER_BYTES).alias("last"),
        )
        starts = F.sequence(
            F.lit(1), "last", F.lit(_SHINGLES_PER_ROW * _CHARACTER_BYTES)
        )
        # Pad a string's last row with its last shingle; duplicates do not affect the minimum.
        hashed = encoded.withColumn("start", F.explode(starts)).selectExpr(
            "node",
            "copies",
            *(
                f"xxhash64(substring(characters, least(start + {number * _CHARACTER_BYTES}, last), "
                f"{self._shingle_bytes})) AS hash_{number}"
                for number in range(_SHINGLES_PER_ROW)
            ),
        )
        band_hashes = [
            F.xxhash64(
                F.lit(band),
                *(_min_hash(band * self.rows + row) for row in range(self.rows)),
            )
            for band in range(self.bands)
        ]
        return hashed.groupBy("node", "copies").agg(
            F.array(*band_hashes).alias("buckets")
        )

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Keep rows whose ``left_string`` and ``right_string`` are similar, dropping both columns.

        Computes the exact Jaccard similarity over all shingles, each represented by a 64-bit hash.
        """
        hash_cols = {
            f"{s}_hashes": self._hashes(F.col(f"{s}_string")) for s in ("left", "right")
        }
        hashed = with_columns_evaluated_once(pairs, **hash_cols)
        with_union_size = with_columns_evaluated_once(
            hashed, n_union=F.size(F.array_union(*hash_cols))
        )

        def meets_threshold(left: Column | str, right: Column | str) -> Column:
            n_union = F.col("n_union")
            return (F.size(left) + F.size(right) - n_union) / n_union >= self.threshold

        # Prefilter without deduplicating shingles: it is much cheaper and can only overestimate.
        matches = with_union_size.filter(
            meets_threshold(*hash_cols)
            & meets_threshold(*map(F.array_distinct, hash_cols))
        )
        return matches.select(pairs.drop("left_string", "right_string").columns)

    def bitmaps(self, strings: DataFrame) -> DataFrame:
        """Compute the ``size`` and parity ``bitmap`` of the shingle set of each ``node``."""
        hashed = with_columns_evaluated_once(
            strings, hashes=self._hashes(F.col("string"))
        )
        shingles = hashed.select(
            "node", F.explode(F.array_distinct("hashes")).alias("hash")
        )
        bits = shingles.selectExpr(
            "node",
            f"pmod(shiftright(hash, 6), {_BITMAP_WORDS}) AS word",
            "shiftleft(1L, int(hash & 63)) AS bit",
        )
        words = bits.groupBy("node", "word").agg(
            F.bit_xor("bit").alias("bits"), F.count("*").alias("n")
        )
        bitmap = (
            F.max(F.when(F.col("word") == i, F.col("bits")))
            for i in range(_BITMAP_WORDS)
        )
        return words.groupBy("node").agg(
            F.sum("n").alias("size"),
            F.array(*map(F.zeroifnull, bitmap)).alias("bitmap"),
        )

    def may_be_similar(self, left: str, right: str) -> Column:
        """Return false only if two (``size``, ``bitmap``) structs rule out a match.

        The Hamming distance between parity bitmaps is a lower bound on the unshared shingle count.
        """
        left, right = F.col(left), F.col(right)
        distances = F.zip_with(
            left["bitmap"], right["bitmap"], lambda a, b: F.bit_count(a.bitwiseXOR(b))
        )
        max_distance_ratio = (1 - self.threshold) / (1 + self.threshold)
        max_distance = F.ceil((left["size"] + right["size"]) * max_distance_ratio)
        return F.aggregate(distances, F.lit(0), lambda acc, x: acc + x) <= max_distance

    @property
    def _shingle_bytes(self) -> int:
        return self.shingle_chars * _CHARACTER_BYTES

    def _last_shingle(self, n_bytes: Column) -> Column:
        return F.greatest(n_bytes - self._shingle_bytes, F.lit(0)) + 1

    def _hashes(self, string: Column) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            last_start = self._last_shingle(F.length(encoded))
            starts = F.sequence(F.lit(1), last_start, F.lit(_CHARACTER_BYTES))
            return F.transform(
                starts,
                lambda start: F.xxhash64(
                    F.substring(encoded, start, self._shingle_bytes)
                ),
            )

        return let(F.encode(string, "UTF-32"), hash_shingles)


def find_shared_buckets(signatures: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket with another, with only the shared ``buckets``.

    ``signatures`` must already be materialised.
    """
    members = signatures.select(F.explode("buckets").alias("bucket"), "node")
    sample = members.filter(F.col("node") % _NODES_PER_PROBE == 0)
    hot = HotKeys(
        sample.withColumn("weight", F.lit(_NODES_PER_PROBE)), "bucket", weight="weight"
    )

    def filter_with_window(df: DataFrame) -> DataFrame:
        with_counts = df.withColumn(
            "count", F.count("*").over(Window.partitionBy("bucket"))
        )
        return with_counts.filter(F.col("count") > 1).drop("count")

    def filter_with_salted_join(df: DataFrame) -> DataFrame:
        shared_buckets = df.groupBy("bucket").count().filter(F.col("count") > 1)
        return hot.salted_join(df, shared_buckets.hint("shuffle_hash"), "left_semi")

    colliding_members = hot.route(members, filter_with_window, filter_with_salted_join)
    return colliding_members.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets")
    )


def find_similar_components(strings: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Build the same union-find forest as verifying every pair in every bucket.

    ``strings`` is a materialised DataFrame of ``node``, ``string``, ``copies`` and ``buckets``.
    Pairs are never fully enumerated. Each member is first compared with the most frequent string in
    its bucket, which resolves a cluster of near-duplicates in one comparison per member. In buckets
    that still have several components, each round compares a growing number of pivots with the
    members of other components and then drops those pivots. A bitmap filter with no false negatives
    runs inside the join, so few of these comparisons produce candidate pairs.
    """
    members = strings.select(F.explode("buckets").alias("bucket"), "node", "copies")
    centre = F.max(F.struct("copies", "node"))["node"].alias("centre")
    centres = stored(
        members.groupBy("bucket").agg(centre, F.count("*").alias("n_members"))
    )
    hot = hot_keys_from_sizes(centres, "bucket", "n_members")
    members = hot.salted_join(members.drop("copies"), centres.hint("shuffle_hash"))
    members = stored(members.filter(F.col("node") != F.col("centre")))

    pairs = members.select(F.col("node").alias("left"), F.col("centre").alias("right"))
    forest = union_find(_verify_pairs(stored(pairs.distinct()), strings, minhash))

    members = members.filter(F.col("n_members") > 2)
    bitmaps = None
    n_pivots = _PIVOT_GROWTH
    while not members.isEmpty():
        members_with_root = with_root(
            members.select("bucket", "node"), forest, "node", "root", minhash.bands
        )
        members = _find_unresolved_members(members_with_root, hot, n_pivots)
        if bitmaps is None:
            bitmaps = stored(
                minhash.bitmaps(strings.join(members, "node", "left_semi"))
            )
        pairs = _generate_pivot_pairs(members.join(bitmaps, "node"), hot, minhash)
        edges = _verify_pairs(pairs, strings, minhash)
        forest = merge_components(forest, edges.select("left_root", "right_root"))
        members = members.filter(~F.col("is_pivot") & (F.col("n_outside") > n_pivots))
        n_pivots *= _PIVOT_GROWTH
    return forest


def _min_hash(number: int) -> Column:
    """Return a group's minimum shingle hash under the fixed permutation seeded by ``number``."""
    mask = random.Random(number).getrandbits(64) - 2**63
    shift = number * 11 % 37
    permuted = (
        f"shiftleft(hash_{i}, {shift}) ^ {mask}L" for i in range(_SHINGLES_PER_ROW)
    )
    return F.expr(f"min(least({', '.join(permuted)}))")


def _find_unresolved_members(
    members: DataFrame, hot: HotKeys, n_pivots: int
) -> DataFrame:
    """Return the members of buckets with several components, with ``is_pivot`` for this round.

    Every unresolved pair has a member outside the bucket's largest component, so about ``n_pivots``
    are sampled from those members. Sampling hashes only the node, so a node tends to be a pivot in
    all of its buckets in the same round and its pairs can be deduplicated.
    """
    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            (F.sum("count") - F.max("count")).alias("n_outside"),
            F.max(F.struct("count", "root"))["root"].alias("largest"),
        )
    )
    unresolved = hot.salted_join(members, bucket_stats.filter(F.col("n_outside") > 0))
    hash_fraction = F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2**40
    is_pivot = (F.col("root") != F.col("largest")) & (
        hash_fraction * F.col("n_outside") < n_pivots
    )
    return stored(unresolved.withColumn("is_pivot", is_pivot).drop("largest"))


def _generate_pivot_pairs(
    members: DataFrame, hot: HotKeys, minhash: MinHashConfig
) -> DataFrame:
    """Pair each pivot with bucket members from other components that pass the bitmap filter."""
    member = F.struct("node", "root", "is_pivot", "size", "bitmap")
    pivots = members.filter("is_pivot").select("bucket", member.alias("pivot"))
    candidates = hot.salted_join(
        members.select("bucket", member.alias("other")), pivots
    ).filter(
        (F.col("pivot.root") != F.col("other.root"))
        & (~F.col("other.is_pivot") | (F.col("other.node") < F.col("pivot.node")))
        & minhash.may_be_similar("pivot", "other")
    )
    endpoints = [
        F.struct(f"{side}.node", f"{side}.root") for side in ("pivot", "other")
    ]
    left = F.least(*endpoints)
    right = F.greatest(*endpoints)
    pairs = candidates.select(left["node"], left["root"], right["node"], right["root"])
    return stored(pairs.toDF("left", "left_root", "right", "right_root").distinct())


def _verify_pairs(
    pairs: DataFrame, strings: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Keep the (``left``, ``right``) node pairs whose strings meet the similarity threshold."""
    pairs_with_strings = pairs
    for side in ("left", "right"):
        lookup = strings.select(
            F.col("node").alias(side), F.col("string").alias(f"{side}_string")
        )
        pairs_with_strings = HotKeys(pairs, side).salted_join(
            pairs_with_strings, lookup
        )
    return minhash.similar(pairs_with_strings)
