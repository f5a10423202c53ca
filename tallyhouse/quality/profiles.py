"""Exact table profiles, with one result row per table or per table and column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import rounded_percent, total
from tallyhouse.functions.text import named
from tallyhouse.operators.quantiles import QUARTILES, exact_quantiles
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality import columns
from tallyhouse.quality.subjects import (
    COLUMN_KEYS,
    Subject,
    unpivot_targets,
    collect_profile_literals,
    aggregate_per_column,
    extend_profile,
)


def profile_missing_values(subjects: Sequence[Subject]) -> DataFrame:
    """Return the null count, percentage and high-rate flag for each column that has nulls."""

    def count_aggregates(value: Column) -> list[Column]:
        return [F.count_if(value.isNull()).alias("missing"), F.count("*").alias("rows")]

    null_count = F.col("missing")
    row_count = F.col("rows")
    return (
        aggregate_per_column(subjects, count_aggregates)
        .filter(null_count > 0)
        .withColumn(
            "missing_pct", rounded_percent(null_count, row_count).cast("double")
        )
        .withColumn("high_missing", columns.is_high_missing(null_count, row_count))
        .drop("rows")
    )


def profile_duplicates(subjects: Sequence[Subject]) -> DataFrame:
    """Count exact duplicate rows and duplicate keys in each table."""

    def count_duplicates(subject: Subject) -> DataFrame:
        key = named(subject.key) if subject.key else F.lit(None).cast("string")
        distinct_rows = subject.rows.groupBy(*map(named, subject.fields)).agg(
            F.count("*").alias("_copies")
        )
        key_counts = distinct_rows.groupBy(key.alias("key")).agg(
            F.sum("_copies").alias("rows"), F.count("*").alias("distinct_rows")
        )
        row_count = F.col("rows")
        duplicate_count = total(row_count - F.col("distinct_rows"))
        return key_counts.agg(
            F.lit(subject.entity).alias("entity"),
            total(row_count).alias("total_rows"),
            duplicate_count.alias("duplicate_rows"),
            rounded_percent(duplicate_count, total(row_count))
            .cast("double")
            .alias("duplicate_pct"),
            total(F.when(F.col("key").isNotNull(), row_count - 1)).alias(
                "repeated_keys"
            ),
        )

    return stack(map(count_duplicates, subjects)).fillna({"duplicate_pct": 0.0})


def profile_numeric_columns(subjects: Sequence[Subject]) -> DataFrame:
    """Compute summary statistics, exact quartiles and outlier counts for each numeric column."""

    def outlier_aggregates(value: Column, stats: Mapping[str, Column]) -> list[Column]:
        return columns.outlier_counts(
            value, stats["q1"], stats["q3"], stats["mean"], stats["std"]
        )

    numeric_subjects = [subject.numbers() for subject in subjects]
    return extend_profile(
        numeric_subjects, _compute_statistics(numeric_subjects), outlier_aggregates
    )


def profile_categorical_columns(
    subjects: Sequence[Subject], position: str
) -> DataFrame:
    """Compute distinct counts and top values for each text column; ``position`` breaks ties."""
    text_subjects = [subject.texts() for subject in subjects]
    summary = columns.text_summary(
        unpivot_targets(text_subjects, "string", [position]), ["entity"], position
    )
    # An empty table unpivots to no rows, so its columns are absent from the summary.
    defaults = {"missing": 0, "unique_values": 0, "top_values": [], "top_counts": []}
    return (
        _row_counts(text_subjects)
        .join(summary, COLUMN_KEYS, "left")
        .withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
        .withColumn(
            "id_like", columns.is_id_like(F.col("unique_values"), F.col("rows"))
        )
        .select(*COLUMN_KEYS, *defaults, "id_like")
    )


def find_outlier_cells(subject: Subject, keep_cols: Sequence[str]) -> DataFrame:
    """Return each numeric column's IQR and z-score outliers, with ``keep_cols`` from their rows."""
    numeric_subject = subject.numbers()
    outlier_checks = [
        F.struct(
            F.lit(field).alias("column_name"),
            named(field).alias("value"),
            columns.is_iqr_outlier(named(field), stats["q1"], stats["q3"]).alias(
                "by_iqr"
            ),
            columns.is_zscore_outlier(named(field), stats["mean"], stats["std"]).alias(
                "by_zscore"
            ),
        )
        for (_, field), stats in collect_profile_literals(
            _compute_statistics([numeric_subject])
        ).items()
    ]
    flagged = numeric_subject.rows.select(
        *keep_cols, F.inline(F.array(*outlier_checks))
    )
    return flagged.filter(F.col("by_iqr") | F.col("by_zscore"))


def _row_counts(subjects: Sequence[Subject]) -> DataFrame:
    return aggregate_per_column(subjects, lambda _: [F.count("*").alias("rows")])


def _compute_statistics(subjects: Sequence[Subject]) -> DataFrame:
    hot_keys = HotKeys(_row_counts(subjects), *COLUMN_KEYS, weight="rows")
    quartiles = exact_quantiles(
        unpivot_targets(subjects, "double"),
        COLUMN_KEYS,
        "value",
        QUARTILES,
        hot=hot_keys,
    )
    return aggregate_per_column(subjects, columns.basic_statistics).join(
        quartiles, COLUMN_KEYS, "left"
    )
