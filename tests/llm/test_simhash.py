import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm.bk_tree import BKTree
from tallyhouse.llm.simhash import (
    SimHashConfig,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    generate_sentence,
    split_words,
)
from tests.support import make_df, collect_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def generate_clustered_fingerprints() -> list[int]:
    """Generate clusters of signed 64-bit fingerprints by flipping a few bits of earlier values."""
    rng = random.Random(1)
    fingerprints = [0, 2**63, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted({value - 2**63 for value in fingerprints})


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints()
    tree = BKTree.of(np.array(fingerprints[::2]))
    matches = [
        pair
        for hits in tree.search(np.array(fingerprints), radius)
        for pair in zip(*hits)
    ]
    assert sorted(matches) == [
        (a, b)
        for a in fingerprints
        for b in fingerprints[::2]
        if hamming_distance(a, b) <= radius
    ]


@pytest.mark.parametrize(
    ("simhash", "broadcast_limit"),
    [
        (SimHashConfig(), "10m"),
        (SimHashConfig(shard_size=6), "-1"),
        (SimHashConfig(3, 3, 1, 16), "10m"),
    ],
)
def test_sharded_bk_tree_components_match_brute_force(
    spark, configure, simhash, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    fingerprints = generate_clustered_fingerprints()
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint bigint", [*zip(fingerprints)]), simhash
    )
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= simhash.max_distance
    ]
    assert connected_components(
        fingerprints, edges_df.collect()
    ) == connected_components(fingerprints, similar_pairs)
    is_broadcast = (
        "BroadcastHashJoin" in edges_df._jdf.queryExecution().executedPlan().toString()
    )
    assert is_broadcast == (broadcast_limit != "-1")


def test_near_duplicate_groups_match_brute_force(spark, sample_texts, tiny_tasks):
    near_duplicates = [
        f"{generate_sentence(1, 900)} {generate_sentence(seed, seed)}"
        for seed in range(2, 30)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + near_duplicates
        + sample_texts[:60]
        + ["TWO Words"] * 20
        + ["so so " * 40_000]
    )
    rows = [*enumerate(texts), (None, "one"), (None, "only null ids"), (5, "two words")]

    fingerprints = {text: fingerprint(text) for _, text in rows}
    distinct_fingerprints = set(fingerprints.values())
    components = connected_components(
        distinct_fingerprints,
        (
            p
            for p in combinations(distinct_fingerprints, 2)
            if hamming_distance(*p) <= 2
        ),
    )
    expected = []
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if fingerprints[other_text] in components[fingerprints[text]]
        ]
        min_doc_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        expected.append((doc_id, fingerprints[text], min_doc_id, len(member_ids)))

    result = collect_sorted_tuples(find_near_duplicates(documents(spark, rows)))
    unsigned_result = [
        (doc_id, value % 2**64, *rest) for doc_id, value, *rest in result
    ]
    assert sorted(unsigned_result, key=repr) == sorted(expected, key=repr)
    assert max(map(len, components.values())) > 5
