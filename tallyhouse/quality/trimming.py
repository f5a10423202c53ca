"""Iterative z-score trimming (sigma clipping), which catches outliers masked by larger ones."""

from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.columns import ZSCORE_THRESHOLD, is_zscore_outlier, mean_and_std
from tallyhouse.workspace import materialize

_RESULT_SCHEMA = (
    "values_in bigint, values_kept bigint, rounds int, "
    "mean double, std double, min_kept double, max_kept double"
)


def trim_outliers(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Summarize each group after iteratively removing values beyond three standard deviations.

    Each iteration removes all current outliers and recomputes the statistics; ``rounds`` counts the
    iterations that removed at least one value. Rows with a null group or value are ignored.
    """
    values = materialize(
        df.select(group_col, F.col(value_col).cast("double").alias("value")).dropna()
    )
    hot_keys = HotKeys(values, group_col)
    return hot_keys.route(
        values,
        ordinary=lambda groups: _trim_in_one_task(groups, group_col),
        oversized=lambda groups: _trim_distributed(groups, group_col, hot_keys),
    )


def _trim_in_one_task(values: DataFrame, group_col: str) -> DataFrame:
    @F.pandas_udf(_RESULT_SCHEMA)
    def trim_udf(groups: pd.Series) -> pd.DataFrame:
        def trim_group(remaining):
            input_count = len(remaining)
            for iteration in count():
                min_value = remaining.min()
                max_value = remaining.max()
                mean = remaining.mean()
                std = remaining.std(ddof=1) if min_value < max_value else 0.0
                outlier_mask = (std > 0) & (
                    abs(remaining - mean) > ZSCORE_THRESHOLD * std
                )
                if not outlier_mask.any():
                    return (
                        input_count,
                        len(remaining),
                        iteration,
                        mean,
                        std,
                        min_value,
                        max_value,
                    )
                remaining = remaining[~outlier_mask]

        return pd.DataFrame(map(trim_group, groups))

    grouped = values.groupBy(group_col).agg(
        F.sort_array(F.collect_list("value")).alias("values")
    )
    return grouped.select(group_col, trim_udf("values").alias("result")).select(
        group_col, "result.*"
    )


def _trim_distributed(
    values: DataFrame, group_col: str, hot_keys: HotKeys
) -> DataFrame:
    """Trim outliers with one distributed aggregation per iteration.

    The remaining values always form an interval, so a group's state fits in one row and the input
    is never rewritten. A group has converged when neither its minimum nor maximum is an outlier.
    """
    aggregates = [
        F.count("*").alias("values_kept"),
        *mean_and_std(F.col("value")),
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
    ]

    def is_outlier(name: str) -> Column:
        return is_zscore_outlier(F.col(name), F.col("mean"), F.col("std"))

    has_outliers = is_outlier("min_kept") | is_outlier("max_kept")
    is_inlier = F.col("value").between(
        F.col("min_kept"), F.col("max_kept")
    ) & ~is_outlier("value")

    state = values.groupBy(group_col).agg(F.count("*").alias("values_in"), *aggregates)
    converged = []
    for iteration in count():
        state = materialize(state)
        converged.append(
            state.where(~has_outliers).withColumn("rounds", F.lit(iteration))
        )
        active = state.where(has_outliers)
        if active.isEmpty():
            break
        state = (
            hot_keys.join(values, active)
            .where(is_inlier)
            .groupBy(group_col, "values_in")
            .agg(*aggregates)
        )
    return stack(converged).select(
        group_col,
        "values_in",
        "values_kept",
        "rounds",
        "mean",
        "std",
        "min_kept",
        "max_kept",
    )
