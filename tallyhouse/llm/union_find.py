"""Compute connected components with a distributed union-find, using only DataFrame operations.

A forest is a table of ``node`` and ``root``, where the root is the smallest node of the component.
Roots themselves have no row. Each iteration is written to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import stored
from tallyhouse.operators.skew import HotKeys


def union_find(edges_df: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge list as a forest.

    Edges always point to the smaller node. In each iteration, a node keeps only its smallest parent
    and attaches its other parents to that one (union). Every edge is then redirected to its
    target's parent (path halving), so long chains converge in a logarithmic number of iterations.
    """
    while True:
        edges_df = stored(_orient_links(edges_df))
        n_edges, n_unconverged = _get_convergence_counts(edges_df)
        if not n_unconverged:
            return edges_df
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("root"))
        candidates_df = with_root(
            edges_df, parents_df, "node", "parent", at_most=n_edges
        )
        is_min_parent = F.col("root") == F.col("parent")
        child = F.when(is_min_parent, F.col("node")).otherwise(F.col("root"))
        merged_df = candidates_df.select(child.alias("child"), "parent")
        compressed_df = with_root(
            merged_df, parents_df, "parent", "grandparent", at_most=n_edges
        )
        edges_df = compressed_df.select("child", "grandparent")


def merge_components(forest_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the forest after adding edges between its roots. Unlisted nodes count as roots."""
    root_mapping_df = union_find(edges_df)
    remapped_df = with_root(forest_df, root_mapping_df, "root", "new_root")
    return stored(
        remapped_df.select("node", F.col("new_root").alias("root")).unionByName(
            root_mapping_df
        )
    )


def with_root(
    df: DataFrame,
    forest_df: DataFrame,
    node_col: str,
    root_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add the root of ``node_col`` as ``root_col``. ``at_most`` bounds the input rows per node."""
    lookup_df = forest_df.select(
        F.col("node").alias(node_col), F.col("root").alias(root_col)
    )
    joined_df = HotKeys(df, node_col, at_most=at_most).salted_join(
        df, lookup_df, "left"
    )
    return joined_df.withColumn(root_col, F.coalesce(root_col, node_col))


def _orient_links(edges_df: DataFrame) -> DataFrame:
    cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*cols).alias("node"), F.least(*cols).alias("root")
    )
    return directed_df.filter(F.col("node") != F.col("root")).distinct()


def _get_convergence_counts(edges_df: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes (those with a parent and any other edge)."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.sum("is_child").alias("parents"), F.count("*").alias("links")
    )
    is_unconverged = (F.col("parents") > 0) & (F.col("links") > 1)
    return degrees_df.agg(F.sum("parents"), F.count_if(is_unconverged)).first()
