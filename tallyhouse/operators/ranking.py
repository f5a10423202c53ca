"""Top-k selection, per group or across a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def top_k_per_group(df: DataFrame, keys: Columns, order: Columns, k: int) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark optimizes a rank filter with a small ``k`` into a partial group limit before the shuffle.
    Each map task then emits at most ``k`` rows per key, so a hot key cannot overload one task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_group(df: DataFrame, keys: Columns, order: Columns) -> DataFrame:
    """Return the first row of each group, with all its columns.

    Unlike ``max_by`` over a struct of all columns, this still allows column pruning.
    """
    return top_k_per_group(df, keys, order, 1).drop("place")


def collect_top_k(
    df: DataFrame, keys: Sequence[str], order: Columns, k: int, **array_cols: str
) -> DataFrame:
    """Collect each group's top ``k`` values into arrays, specified as ``output_col=source_col``."""
    sorted_structs = F.sort_array(
        F.collect_list(F.struct("place", *array_cols.values()))
    )
    top_k_df = (
        top_k_per_group(df, keys, order, k)
        .groupBy(*keys)
        .agg(sorted_structs.alias("top"))
    )
    return top_k_df.select(
        *keys,
        *[F.col("top")[column].alias(name) for name, column in array_cols.items()]
    )


def global_top_k(df: DataFrame, order: Columns, k: int) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based rank in ``place``.

    The limit is applied first, so the unpartitioned window processes at most ``k`` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")
