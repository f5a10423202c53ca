"""Exact, linearly interpolated quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import group_sum, scan_in_slices, preceding_sum
from tallyhouse.operators.skew import HotKeys

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "q3": 0.75}


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    also: Sequence[Column] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group, with a column per named quantile and the aggregates in ``also``.

    Nulls are ignored. Spark's ``percentile`` holds a group's distinct values in one task's memory,
    so it is only used for groups known to fit. Larger groups are reduced to value counts and
    ranked with a distributed running sum.
    """

    def compute_with_percentile(subset_df: DataFrame) -> DataFrame:
        percentile_agg = F.percentile(value_col, list(quantiles.values())).alias(
            "_found"
        )
        quantile_cols = {
            name: F.get("_found", index) for index, name in enumerate(quantiles)
        }
        return (
            subset_df.groupBy(*keys)
            .agg(*also, percentile_agg)
            .withColumns(quantile_cols)
            .drop("_found")
        )

    def compute_with_ranks(subset_df: DataFrame) -> DataFrame:
        value_counts_df = subset_df.groupBy(
            *keys, F.col(value_col).cast("double").alias("_value")
        ).agg(F.count(value_col).alias("_count"))
        rank_scans = {
            "_below": preceding_sum(F.col("_count")),
            "_total": group_sum(F.col("_count")),
        }
        quantiles_df = (
            scan_in_slices(value_counts_df, keys, ["_value"], rank_scans)
            .groupBy(*keys)
            .agg(
                *[
                    _interpolate_quantile(quantile).alias(name)
                    for name, quantile in quantiles.items()
                ]
            )
        )
        if not also:
            return quantiles_df
        join_key = F.struct(*keys)
        quantiles_df = quantiles_df.select(join_key.alias("_group"), *quantiles)
        return (
            subset_df.groupBy(*keys)
            .agg(*also)
            .join(quantiles_df, join_key == F.col("_group"))
            .drop("_group")
        )

    return (hot or HotKeys(df, *keys)).route(
        df, compute_with_percentile, compute_with_ranks
    )


def _interpolate_quantile(quantile: float) -> Column:
    """Aggregate ranked value counts to the value at zero-based rank ``quantile * (n - 1)``."""
    target_rank = (F.col("_total") - 1) * quantile

    def value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_below") <= rank, F.col("_value")))

    lower = value_at_rank(F.floor(target_rank))
    upper = value_at_rank(F.ceil(target_rank))
    weight = F.max(target_rank - F.floor(target_rank))
    return F.when(lower == upper, lower).otherwise(
        (1 - weight) * lower + weight * upper
    )
