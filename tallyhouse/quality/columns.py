"""Column-level quality rules, statistics and grouped summaries.

The summaries take long-format (unpivoted) input with ``column_name`` and ``value`` columns.
``group_cols`` names the columns that identify each profiled file or table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import named
from tallyhouse.functions.value_types import (
    has_mixed_types,
    collect_value_types,
    classify_value,
)
from tallyhouse.operators import reshape
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.operators.ranking import collect_top_k
from tallyhouse.operators.skew import HotKeys
from tallyhouse.workspace import materialize

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3
HIGH_MISSING_PCT = 20
ID_LIKE_PCT = 90
NUM_TOP_VALUES = 3


def is_iqr_outlier(value: Column, q1: Column, q3: Column) -> Column:
    """Check whether a value is more than 1.5 interquartile ranges below Q1 or above Q3."""
    margin = IQR_MULTIPLIER * (q3 - q1)
    return (value < q1 - margin) | (value > q3 + margin)


def is_zscore_outlier(value: Column, mean: Column, std: Column) -> Column:
    """Check whether a value's absolute z-score exceeds 3. Always false when ``std`` is 0."""
    return (std > 0) & (F.abs(value - mean) > ZSCORE_THRESHOLD * std)


def is_high_missing(missing: Column, rows: Column) -> Column:
    return missing * 100 > rows * HIGH_MISSING_PCT


def is_id_like(distinct_values: Column, rows: Column) -> Column:
    return distinct_values * 100 > rows * ID_LIKE_PCT


def mean_and_std(value: Column) -> list[Column]:
    """Return aggregates for mean and sample standard deviation (0 for fewer than two values)."""
    return [
        F.avg(value).alias("mean"),
        F.coalesce(F.stddev_samp(value), F.lit(0.0)).alias("std"),
    ]


def basic_statistics(value: Column) -> list[Column]:
    """Return aggregates for null count, min, max, mean and standard deviation."""
    return [
        F.count_if(value.isNull()).alias("missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *mean_and_std(value),
    ]


def outlier_counts(
    value: Column, q1: Column, q3: Column, mean: Column, std: Column
) -> list[Column]:
    """Return aggregates that count IQR and z-score outliers."""
    return [
        F.count_if(is_iqr_outlier(value, q1, q3)).alias("outliers_iqr"),
        F.count_if(is_zscore_outlier(value, mean, std)).alias("outliers_zscore"),
    ]


def numeric_summary(
    long_df: DataFrame, group_cols: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Compute basic statistics, exact quartiles and outlier counts per column."""
    keys = [*group_cols, "column_name"]
    value = F.col("value")
    statistics = basic_statistics(value)
    q1, q3, mean, std = map(F.col, ("q1", "q3", "mean", "std"))

    def summarize_one_pass(df: DataFrame) -> DataFrame:
        extra_aggs = [*statistics, F.collect_list(value).alias("values")]
        no_hot_keys = HotKeys(df, *group_cols, at_most=0)
        summary = exact_quantiles(
            df, keys, "value", QUARTILES, also=extra_aggs, hot=no_hot_keys
        )
        return _with_outlier_counts(summary)

    def summarize_two_pass(df: DataFrame) -> DataFrame:
        summary = exact_quantiles(
            df, keys, "value", QUARTILES, also=statistics, hot=hot_keys
        )
        joined = hot_keys.join(df, summary, on=keys)
        return joined.groupBy(*summary.columns).agg(
            *outlier_counts(value, q1, q3, mean, std)
        )

    return hot_keys.route(long_df, summarize_one_pass, summarize_two_pass)


def summarize_numeric_fields(
    rows: DataFrame, group_cols: Sequence[str], fields: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Compute ``numeric_summary`` for wide-format ``fields``, unpivoting only hot-key groups."""

    def build_stats_struct(name: str) -> Column:
        value = named(name).cast("double")
        quartiles = F.percentile(value, list(QUARTILES.values()))
        return F.struct(
            F.lit(name).alias("column_name"),
            *basic_statistics(value),
            F.collect_list(value).alias("values"),
            *[
                F.get(quartiles, index).alias(quartile)
                for index, quartile in enumerate(QUARTILES)
            ],
        )

    def summarize_wide(df: DataFrame) -> DataFrame:
        summaries = F.array(*map(build_stats_struct, fields)).alias("_summaries")
        aggregated = df.repartition(*group_cols).groupBy(*group_cols).agg(summaries)
        return _with_outlier_counts(
            aggregated.select(*group_cols, F.inline("_summaries"))
        )

    def summarize_long(df: DataFrame) -> DataFrame:
        return numeric_summary(
            reshape.cells(df, group_cols, fields, "double"), group_cols, hot_keys
        )

    return (
        hot_keys.route(rows, summarize_wide, summarize_long)
        if fields
        else summarize_long(rows)
    )


def text_summary(
    long_df: DataFrame, group_cols: Sequence[str], position: str | None = None
) -> DataFrame:
    """Compute row, null and distinct counts, value types and most frequent values per column.

    Frequency ties are broken by earliest ``position`` if given, otherwise by the value itself.
    """
    keys = [*group_cols, "column_name"]
    value = F.col("value")
    first_seen = [F.min(position).alias(position)] if position else []
    value_counts = materialize(
        long_df.groupBy(*keys, value).agg(F.count("*").alias("rows"), *first_seen)
    )
    classified = value_counts.withColumn("kind", classify_value(value))
    value_types = collect_value_types(F.col("kind"))
    summary = classified.groupBy(*keys).agg(
        F.sum("rows").alias("total_rows"),
        total(F.when(value.isNull(), F.col("rows"))).alias("missing"),
        F.count(value).alias("unique_values"),
        value_types.alias("value_types"),
        has_mixed_types(value_types).alias("mixed"),
    )
    top_values = collect_top_k(
        value_counts.filter(value.isNotNull()),
        keys,
        [F.desc("rows"), position or value],
        NUM_TOP_VALUES,
        top_values="value",
        top_counts="rows",
    )
    non_null_arrays = {
        name: F.coalesce(name, F.array()) for name in ("top_values", "top_counts")
    }
    return summary.join(top_values, keys, "left").withColumns(non_null_arrays)


def _with_outlier_counts(summary: DataFrame) -> DataFrame:
    """Replace each column's ``values`` array with its IQR and z-score outlier counts."""
    q1, q3, mean, std = map(F.col, ("q1", "q3", "mean", "std"))
    outliers = {
        "outliers_iqr": F.size(F.filter("values", lambda x: is_iqr_outlier(x, q1, q3))),
        "outliers_zscore": F.size(
            F.filter("values", lambda x: is_zscore_outlier(x, mean, std))
        ),
    }
    counts = {name: count.cast("bigint") for name, count in outliers.items()}
    return summary.withColumns(counts).drop("values")
