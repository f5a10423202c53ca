"""Reshaping helpers: union, unpivot, explode with position and percent of total."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.functions.text import named
from tallyhouse.workspace import materialize


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def cells(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    value_type: str,
) -> DataFrame:
    """Unpivot ``value_cols`` into ``column_name`` and ``value`` columns, keeping nulls.

    The long format lets one aggregation profile any number of columns in a single scan.
    """
    name_value_pairs = [
        F.struct(F.lit(name), named(name).cast(value_type)) for name in value_cols
    ]
    pairs_array = F.array(*name_value_pairs).cast(
        f"array<struct<column_name: string, value: {value_type}>>"
    )
    return df.select(*id_cols, F.inline(pairs_array))


def explode_with_position(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    array_col: Column | str,
    position_col: str,
    element_col: str,
) -> DataFrame:
    """Explode an array with 1-based positions. Null and empty arrays produce no rows."""
    exploded_df = df.select(
        *id_cols, F.posexplode(array_col).alias(position_col, element_col)
    )
    return exploded_df.withColumn(position_col, F.col(position_col).cast("bigint") + 1)


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, which would
    re-parse a large document for each predicate. Wrapping it in a generator prevents inlining.
    """
    return df.select("*", F.explode(F.array(expr)).alias(output_col))


def with_percent_of_total(
    df: DataFrame, count_col: str, output_col: str = "share_pct"
) -> DataFrame:
    """Add each group's count as a percentage of the total count."""
    df = materialize(df)
    return df.withColumn(
        output_col, percent(F.col(count_col), df.agg(F.sum(count_col)).scalar())
    )
