"""Approximate table profiles. Tasks exchange fixed-size sketches instead of shuffling rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.quality.columns import is_iqr_outlier, is_id_like
from tallyhouse.quality.subjects import Subject, aggregate_per_column, extend_profile

# The rank error of a quantile is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

# Retain 2^14 hashes: exact up to 16,384 distinct values, with a 0.8% standard error above that.
DISTINCT_SKETCH_BITS = 14


def numeric(subjects: Sequence[Subject]) -> DataFrame:
    """Estimate each numeric column's quartiles, then compute exact IQR outlier counts from them."""

    def quartile_aggregates(value: Column) -> list[Column]:
        estimates = F.percentile_approx(value, [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
        quartiles = [
            estimates[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))
        ]
        return [F.count(value).alias("value_count"), *quartiles]

    def outlier_aggregates(value: Column, stats: Mapping[str, Column]) -> list[Column]:
        return [
            F.count_if(is_iqr_outlier(value, stats["q1"], stats["q3"])).alias(
                "outliers_iqr"
            )
        ]

    numeric_subjects = [subject.numbers() for subject in subjects]
    return extend_profile(
        numeric_subjects,
        aggregate_per_column(numeric_subjects, quartile_aggregates),
        outlier_aggregates,
    )


def approx_distinct_counts(subjects: Sequence[Subject]) -> DataFrame:
    """Estimate the distinct count of each text column and flag likely ID columns.

    The theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    """

    def count_aggregates(value: Column) -> list[Column]:
        # Hash first because the sketch ignores empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        estimate = F.theta_sketch_estimate(
            F.theta_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        )
        return [
            F.count("*").alias("total_rows"),
            F.count_if(value.isNull()).alias("missing"),
            estimate.alias("approx_unique"),
        ]

    profile = aggregate_per_column(
        [subject.texts() for subject in subjects], count_aggregates
    )
    return profile.withColumn(
        "id_like", is_id_like(F.col("approx_unique"), F.col("total_rows"))
    )


def frequent_values(subject: Subject, support: float = 0.01) -> DataFrame:
    """Return the values in each text column whose relative frequency exceeds ``support``.

    The frequency error is less than ``support / 10``, so filtering at ``0.75 * support`` returns
    every value above ``support`` and none below ``support / 2``.
    """
    k = F.lit(round(2 / support))
    max_items_tracked = F.lit(round(40 / support))

    def top_k_aggregates(value: Column) -> list[Column]:
        top_k = F.call_function("approx_top_k", value, k, max_items_tracked)
        return [F.count("*").alias("rows"), top_k.alias("top")]

    return (
        aggregate_per_column([subject.texts()], top_k_aggregates)
        .select("column_name", "rows", F.inline("top").alias("value", "approx_count"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("approx_count") > 0.75 * support * F.col("rows"))
        )
        .drop("rows")
    )
