import logging
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import cleaning, ordered, skew
from tallyhouse.operators.chains import walk_chains
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import HotKeys
from tallyhouse.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.support import make_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed toward one hot key and the null key, with some null values."""
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefgh"], [30, 15, *[1] * 8], k=300)
    rows = [(key, n, rng.choice([None, *range(-20, 20)])) for n, key in enumerate(keys)]
    rows += [("no values", 300 + n, None) for n in range(12)]
    return make_df(spark, "key string, n int, value int", rows)


def tag_with_path(path: str):
    return lambda df: df.withColumn("path", F.lit(path))


@pytest.mark.usefixtures("tiny_tasks")
class TestHotKeys:
    def test_routes_groups_by_size_threshold(self, skewed):
        routed_df = HotKeys(skewed, "key").route(
            skewed, tag_with_path("small"), tag_with_path("large")
        )
        sizes = routed_df.groupBy("key", "path").count().collect()
        assert all((size > 8) == (path == "large") for _, path, size in sizes)
        assert sum(size for *_, size in sizes) == 312

    def test_routes_all_groups_as_large_when_hot_key_limit_is_exceeded(
        self, skewed, monkeypatch
    ):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
        routed_df = HotKeys(skewed, "key").route(
            skewed, tag_with_path("small"), tag_with_path("large")
        )
        assert collect_sorted_tuples(routed_df.groupBy("path").count()) == [
            ("large", 312)
        ]

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_skew_join_matches_regular_join(self, spark, skewed, monkeypatch, how):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
        lookup_df = make_df(
            spark, "key string, tag int", [("hot", 1), ("a", 2), (None, 3), ("z", 4)]
        )
        joined_df = HotKeys(skewed, "key").join(skewed, lookup_df, how)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize("listed_keys", [1, 10])
def test_skew_join_distributes_hot_keys_without_broadcasting_lookup(
    spark, tiny_tasks, configure, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(0, 3000, 1, 8).selectExpr("id % 3 AS key")
    joined_df = HotKeys(df, "key").join(df, spark.range(3).toDF("key"))
    partitions_per_key = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert [count > 2 for _, count in partitions_per_key.collect()] == [True] * 3


def test_broadcasts_are_limited_by_measured_size(spark, configure):
    configure(MAX_BROADCAST_BYTES.name, 1000)
    assert skew.can_broadcast(make_df(spark, "text string", [("x",)] * 10))
    assert not skew.can_broadcast(make_df(spark, "text string", [("x" * 1000,)]))


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_scans_match_window_functions(skewed, keys):
    scans = {
        "previous": ordered.previous_row("value"),
        "next": ordered.next_row("value"),
        "before": ordered.preceding_sum(F.col("value")),
        "overall": ordered.group_sum(F.col("value")),
    }
    sliced_df = ordered.scan_in_slices(skewed, keys, ["n"], scans)
    assert collect_sorted_tuples(sliced_df) == collect_sorted_tuples(
        ordered.scan_whole(skewed, keys, ["n"], scans)
    )


def test_sliced_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(80_000).select(F.lit("hot").alias("key"), "id")
    scanned_df = ordered.scan_in_slices(
        df, ["key"], ["id"], {"n": ordered.preceding_sum(F.lit(1))}
    )
    rows_per_partition = (
        scanned_df.filter("n = id").groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in rows_per_partition.collect()]
    assert sum(sizes) == 80_000 and max(sizes) < 20_000


@pytest.mark.usefixtures("tiny_tasks")
def test_quantiles_match_numpy(skewed):
    probabilities = {
        "lowest": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p90": 0.9,
        "highest": 1.0,
    }
    rows = skewed.collect()
    actual = exact_quantiles(skewed, ["key"], "value", probabilities).collect()
    assert len(actual) == len({row.key for row in rows})
    for key, *quantiles in actual:
        values = [row.value for row in rows if row.key == key and row.value is not None]
        expected = (
            np.quantile(values, list(probabilities.values())) if values else [None] * 5
        )
        assert quantiles == pytest.approx(list(expected))


@pytest.mark.parametrize("max_group_rows", [0, 1000])
def test_chain_traversal_stops_at_missing_successor_or_cycle(
    spark, configure, max_group_rows
):
    configure(MAX_GROUP_ROWS.name, max_group_rows)
    paths = {
        "line": [9, 3, 5, 1, 8, 2, 7, 4, None],
        "lasso": [1, 2, 3, 4, 5, 3],
        "knot": [6, 6],
    }
    edges = [
        (name, node, successor, index == 0)
        for name, path in paths.items()
        for index, (node, successor) in enumerate(zip(path, path[1:]))
    ]
    edges += [("line", 77, 5, False), ("no start", 1, None, False)]
    df = make_df(
        spark, "name string, node bigint, successor bigint, is_start boolean", edges
    )
    assert collect_sorted_tuples(walk_chains(df, HotKeys(df, "name"))) == sorted(
        (name, node, hop)
        for name, path in paths.items()
        for hop, node in enumerate(path[:-1], 1)
    )


def test_cleaning_supports_arbitrary_schema(spark, caplog):
    people = [(1, "Ann", 65_000.0), (2, None, 71_000.0), (3, None, 75_000.0)]
    people += [
        (4, "Dee", 82_000.0),
        (5, "Eve", float("nan")),
        (6, "Ann", 65_000.0),
        (7, None, None),
    ]
    df = cleaning.replace_nan_with_null(
        make_df(spark, "no int, full_name string, salary double", people)
    )
    columns = ["full_name", "salary"]
    with caplog.at_level(logging.INFO, "tallyhouse"):
        deduplicated_df = cleaning.drop_empty_and_duplicate_rows(df, columns, "no")
        cleaning.log_dropped(df, deduplicated_df)
        imputed_df = cleaning.fill_missing(deduplicated_df, columns)
    assert collect_sorted_tuples(imputed_df) == [
        (1, "Ann", 65_000.0, 2),
        (2, "Unknown", 71_000.0, 1),
        (3, "Unknown", 75_000.0, 1),
        (4, "Dee", 82_000.0, 1),
        (5, "Eve", 73_000.0, 1),
    ]
    assert "Removed 1 empty and 1 repeated rows" in caplog.text
    assert "Filling 2 missing cells of full_name" in caplog.text
