import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import minhash
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.minhash import MinHashConfig
from tallyhouse.settings import MAX_GROUP_ROWS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    generate_sentence,
)
from tests.support import make_df, collect_sorted_tuples


def shingles(line: str) -> set[str]:
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(left: str, right: str) -> float:
    left, right = shingles(left), shingles(right)
    return len(left & right) / len(left | right)


def apply_random_edits(line: str, seed: int, n_edits: int) -> str:
    rng, characters = random.Random(seed), list(line)
    for _ in range(n_edits):
        characters[rng.randrange(len(line))] = rng.choice("XYZé😀")
    return "".join(characters)


def get_lsh_buckets(spark, lines: list[str]) -> dict[str, set[int]]:
    buckets_df = MinHashConfig().buckets(
        make_df(spark, "node bigint, string string", list(enumerate(lines)))
    )
    return {lines[node]: set(buckets) for node, _, buckets in buckets_df.collect()}


def test_dedup_matches_pairwise_comparison_within_buckets(
    spark, monkeypatch, tiny_tasks
):
    monkeypatch.setattr(minhash, "_PIVOT_GROWTH", 7)
    lines = [
        apply_random_edits(generate_sentence(seed % 2, 40), seed, seed % 6)
        for seed in range(120)
    ]
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)]

    buckets = get_lsh_buckets(spark, sorted(set(lines)))
    candidates = (
        pair for pair in combinations(buckets, 2) if buckets[pair[0]] & buckets[pair[1]]
    )
    components = connected_components(
        buckets, (pair for pair in candidates if jaccard(*pair) >= 0.8)
    )
    first_index = {
        line: min(map(lines.index, component)) for line, component in components.items()
    }
    expected = [
        (i // 3, i % 3, *divmod(first_index[line], 3))
        for i, line in enumerate(lines)
        if first_index[line] != i
    ]

    deduped_df = dedup_lines(documents(spark, texts), MinHashConfig())
    assert 40 < len(expected) < 110
    assert (
        collect_sorted_tuples(deduped_df.select("doc_id", F.inline("removed")))
        == expected
    )


def test_keeps_first_line_per_component_for_edge_case_rows(spark, assert_native):
    line = generate_sentence(1, 40)
    other_line = generate_sentence(2, 40)
    long_line = generate_sentence(3, 30_000)
    rows = [
        (7, f"{apply_random_edits(line, 1, 1)}\n\n \n{other_line}\nok\n{other_line}"),
        (None, line),
        (8, "ok\nfresh"),
        (8, "ok\nfresh"),
        (9, None),
        (10, ""),
        (11, f"{long_line}\n{apply_random_edits(long_line, 2, 50)}"),
    ]
    deduped_df = dedup_lines(documents(spark, rows).withColumn("removed", F.lit(1)))
    assert collect_sorted_tuples(
        deduped_df, "doc_id", "text", "n_lines", "n_removed"
    ) == [
        (None, line, 1, 0),
        (7, f"\n \n{other_line}\nok", 6, 2),
        (8, "fresh", 2, 1),
        (8, "fresh", 2, 1),
        (9, "", 1, 0),
        (10, "", 1, 0),
        (11, long_line, 2, 1),
    ]
    assert_native(deduped_df)


def test_lsh_recall_is_high_just_above_threshold(spark):
    pairs = [
        (
            line := generate_sentence(seed, 15 + seed % 60),
            apply_random_edits(line, seed, 1 + seed % 4),
        )
        for seed in range(1500)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*pair) < 0.86]
    buckets = get_lsh_buckets(spark, [line for pair in pairs for line in pair])
    assert len(pairs) > 200
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.98 * len(pairs)


def test_similarity_is_character_based_and_bitmap_filter_has_no_false_negatives(spark):
    lines = [text for text in EDGE_CASE_TEXTS if text] + [
        apply_random_edits(generate_sentence(1, 60), n, n % 9) for n in range(25)
    ]
    strings_df = make_df(spark, "node bigint, string string", list(enumerate(lines)))
    bitmaps_df = (
        MinHashConfig()
        .bitmaps(strings_df)
        .join(strings_df, "node")
        .select(F.struct("*").alias("a"))
    )
    pairs_df = bitmaps_df.crossJoin(bitmaps_df.toDF("b")).select(
        F.col("a.node").alias("left"),
        F.col("b.node").alias("right"),
        MinHashConfig().may_be_similar("a", "b").alias("passes"),
        F.col("a.string").alias("left_string"),
        F.col("b.string").alias("right_string"),
    )
    similar_pairs = set(
        collect_sorted_tuples(MinHashConfig().similar(pairs_df), "left", "right")
    )
    for left, right, passes_filter in collect_sorted_tuples(
        pairs_df, "left", "right", "passes"
    ):
        similarity = jaccard(lines[left], lines[right])
        assert ((left, right) in similar_pairs) == (similarity >= 0.8)
        assert passes_filter or similarity < 0.8
        assert not passes_filter or similarity > 0.6 or len(shingles(lines[left])) < 20


@pytest.mark.parametrize(("threshold", "expected"), [(0.8, True), (0.8001, False)])
def test_similarity_threshold_is_inclusive(spark, threshold, expected):
    schema = "id int, left_string string, right_string string"
    pair_df = make_df(spark, schema, [(1, "😀bcdefghijk", "😀bcdefghijkl")])
    assert MinHashConfig(threshold=threshold).similar(pair_df).count() == expected


def test_repeated_shingles_count_once(spark):
    schema = "id int, left_string string, right_string string"
    separator = "=" * 900
    pairs = [
        (1, separator, separator[:20]),
        (2, f"{separator} first part", f"{separator} other words"),
    ]
    assert collect_sorted_tuples(
        MinHashConfig().similar(make_df(spark, schema, pairs))
    ) == [(1,)]


def test_lsh_recall_is_high_for_short_lines(spark):
    pairs = [
        (generate_sentence(seed, 9)[:15], generate_sentence(seed, 9)[:17])
        for seed in range(2000)
    ]
    buckets = get_lsh_buckets(spark, sorted({line for pair in pairs for line in pair}))
    assert jaccard(*pairs[0]) == 0.8
    assert sum(
        bool(buckets[left] & buckets[right]) for left, right in pairs
    ) >= 0.975 * len(pairs)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similarity_is_exact_with_common_prefixes_and_suffixes(spark, threshold):
    line = generate_sentence(1, 12)
    lines = [
        "",
        "a",
        "ab" * 4,
        "ab" * 9,
        "ab" * 9 + "é",
        line,
        line * 2,
        line[9:],
        line[:-9],
    ]
    lines += [apply_random_edits(line, seed, 1 + seed % 2) for seed in range(12)]
    pairs = [(pair_id, *pair) for pair_id, pair in enumerate(product(lines, lines))]
    pairs_df = make_df(spark, "id int, left_string string, right_string string", pairs)
    expected = [
        (pair_id,)
        for pair_id, left, right in pairs
        if jaccard(left, right) >= threshold
    ]
    assert (
        collect_sorted_tuples(MinHashConfig(threshold=threshold).similar(pairs_df))
        == expected
    )


@pytest.mark.parametrize("max_group_rows", [100_000, 100])
def test_uses_join_only_to_count_oversized_buckets(
    spark, configure, capsys, max_group_rows
):
    configure(MAX_GROUP_ROWS.name, max_group_rows)
    rows = [
        (node, [-1 if node < 300 else node, 1000 + node // 2]) for node in range(401)
    ]
    shared_df = minhash.find_shared_buckets(
        spark.createDataFrame(rows, "node long, buckets array<long>")
    )
    shared_df.explain()
    assert ("Join" in capsys.readouterr().out) == (max_group_rows == 100)
    assert collect_sorted_tuples(shared_df.select("node", F.sort_array("buckets"))) == [
        (node, buckets if node < 300 else buckets[1:]) for node, buckets in rows[:400]
    ]
