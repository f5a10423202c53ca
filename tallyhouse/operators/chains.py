"""Traverse successor links from a start node, handling cycles and chains of any length."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys
from tallyhouse.workspace import materialize, spill


def walk_chains(edges_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return the distinct nodes reachable from each group's start node, with a 1-based ``hop``.

    Groups are defined by ``hot_keys.columns``. ``edges_df`` has one row per group and ``node``
    (bigint), with its ``successor`` (another node in the group, or null) and ``is_start`` (true at
    most once per group). Traversal stops at a node with no successor, or before revisiting a node.
    """
    keys = list(hot_keys.columns)
    return hot_keys.route(
        edges_df.select(*keys, "node", "successor", "is_start"),
        ordinary=lambda df: _walk_in_one_task(df, keys),
        oversized=lambda df: _walk_by_pointer_jumping(df, keys),
    )


def _walk_in_one_task(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    @F.pandas_udf("array<bigint>")
    def get_paths(
        starts: pd.Series, nodes: pd.Series, successors: pd.Series
    ) -> pd.Series:
        def traverse(node, sources, targets):
            successor_by_node = dict(zip(sources, targets))
            visited = []
            while node in successor_by_node:
                visited.append(node)
                node = successor_by_node.pop(node)
            return visited

        return pd.Series(list(map(traverse, starts, nodes, successors)), dtype=object)

    # Give terminal nodes a self-loop, since nulls would make pandas coerce the IDs to floats.
    edge = F.struct("node", F.coalesce("successor", "node").alias("successor"))
    grouped_df = edges_df.groupBy(*keys).agg(
        F.max(F.when(F.col("is_start"), F.col("node"))).alias("start"),
        F.collect_list(edge).alias("links"),
    )
    visited = F.posexplode(get_paths("start", "links.node", "links.successor")).alias(
        "hop", "node"
    )
    visited_df = grouped_df.where(F.col("start").isNotNull()).select(*keys, visited)
    return visited_df.select(*keys, "node", (F.col("hop") + 1).alias("hop"))


def _walk_by_pointer_jumping(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Traverse chains by pointer jumping, which takes log2(n) join iterations for n nodes.

    Each iteration starts with the first ``stride`` nodes of every path and with pointers that
    skip ``stride`` edges ahead, then doubles both.
    """
    node_keys = [*keys, "node"]
    edges_df = materialize(edges_df)
    visited_df = edges_df.where("is_start").select(*node_keys, F.lit(1).alias("hop"))
    jumps_df = edges_df.where(F.col("successor").isNotNull()).select(
        *node_keys, "successor"
    )
    stride = 1
    while True:
        frontier_df = visited_df.join(jumps_df, node_keys).select(
            *keys,
            F.col("successor").alias("node"),
            (F.col("hop") + stride).alias("hop")
        )
        visited_df = (
            visited_df.unionByName(frontier_df)
            .groupBy(*node_keys)
            .agg(F.min("hop").alias("hop"))
        )
        visited_df = materialize(visited_df)
        stride *= 2
        if visited_df.where(F.col("hop") == stride).isEmpty():
            return visited_df
        jumps_df = _double_jumps(jumps_df, keys)


def _double_jumps(jumps_df: DataFrame, keys: list[str]) -> DataFrame:
    # On a long path into a cycle, all pointers end up in the cycle, making its nodes hot keys.
    next_jumps_df = jumps_df.select(
        *keys, F.col("node").alias("successor"), F.col("successor").alias("onward")
    )
    joined_df = HotKeys(jumps_df, *keys, "successor").join(jumps_df, next_jumps_df)
    # A checkpoint would keep the planner's size estimate, which every self-join squares.
    return spill(joined_df.select(*keys, "node", F.col("onward").alias("successor")))
