"""Data quality checks across many files or batches, each evaluated independently."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import array_sum, exact_ratio, rounded_percent, total
from tallyhouse.functions.text import named
from tallyhouse.operators.cleaning import numeric_columns, text_columns
from tallyhouse.operators.reshape import cells
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality import columns

# Maximum points deducted from a score of 100 for each issue type.
MAX_DEDUCTIONS = {"missing": 20, "duplicates": 15, "outliers": 10}
OUTLIERS_PER_POINT = 10

_ISSUE_MESSAGES = {
    "high_missing": "Column '%1$s' has no value in %2$d of %3$d rows.",
    "duplicates": "%2$d of %3$d rows repeat another row.",
    "outliers": "Column '%1$s' has an outlying value in %2$d of %3$d rows.",
    "id_like": "Column '%1$s' has %2$d distinct values in %3$d rows and may be an id.",
    "mixed_types": "Column '%1$s' mixes %2$d kinds of values in %3$d rows.",
}


def score_batches(
    df: DataFrame,
    batch_col: str,
    fields: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per ``batch_col`` value with its ``quality_score`` and underlying counts.

    ``missing`` holds null counts per field, and ``numeric_summary`` describes each numeric field.
    """
    hot_keys = hot_keys or HotKeys(df, batch_col)
    counts = _count_rows(df, batch_col, fields, hot_keys)
    summary = columns.summarize_numeric_fields(
        df, [batch_col], numeric_columns(df, fields), hot_keys
    )
    return with_quality_score(
        attach_column_summaries(counts, summary, batch_col, "numeric_summary")
    )


def with_quality_score(counts: DataFrame) -> DataFrame:
    """Add ``quality_score`` and its component metrics.

    Requires the ``total_rows``, ``duplicate_rows``, ``missing`` and ``numeric_summary`` columns.
    """
    total_rows = F.col("total_rows")
    metrics = counts.withColumns(
        {
            "missing_cells": array_sum(F.col("missing.cells")),
            "duplicate_pct": rounded_percent(F.col("duplicate_rows"), total_rows),
            "outliers": array_sum(F.col("numeric_summary.outliers_iqr")),
        }
    )
    total_cells = total_rows * F.size("missing")
    penalties = {
        "missing": F.zeroifnull(exact_ratio(F.col("missing_cells") * 100, total_cells)),
        "duplicates": F.col("duplicate_pct"),
        "outliers": exact_ratio(F.col("outliers"), F.lit(OUTLIERS_PER_POINT)),
    }
    deductions = {
        name: F.least(p, F.lit(MAX_DEDUCTIONS[name])) for name, p in penalties.items()
    }
    return metrics.withColumns(
        {
            "deductions": F.struct(
                *[d.cast("double").alias(name) for name, d in deductions.items()]
            ),
            "quality_score": F.bround(100 - sum(deductions.values()), 1).cast("double"),
        }
    )


def check_batches(
    df: DataFrame, batch_col: str, fields: Sequence[str], mixed_types: bool = False
) -> DataFrame:
    """Build a report per batch: ``score_batches`` plus types, text summaries and ``issues``."""
    text_cells = cells(df, [batch_col], text_columns(df, fields), "string")
    summary = columns.text_summary(text_cells, [batch_col]).drop("total_rows")
    report = attach_column_summaries(
        score_batches(df, batch_col, fields), summary, batch_col, "categorical_summary"
    )
    dtypes = dict(df.dtypes)
    return report.withColumns(
        {
            "column_names": F.lit(list(fields)),
            "column_types": F.lit([dtypes[name] for name in fields]),
            "issues": build_issues_column(mixed_types),
        }
    )


def list_issues(df: DataFrame, batch_col: str, fields: Sequence[str]) -> DataFrame:
    """Return one row per ``check_batches`` issue, skipping the expensive text summaries."""
    text_cells = cells(df, [batch_col], text_columns(df, fields), "string")
    distinct_count = F.count_distinct("value").alias("unique_values")
    cardinalities = text_cells.groupBy(batch_col, "column_name").agg(distinct_count)
    report = attach_column_summaries(
        score_batches(df, batch_col, fields),
        cardinalities,
        batch_col,
        "categorical_summary",
    )
    return report.select(batch_col, F.inline(build_issues_column()))


def attach_column_summaries(
    batches: DataFrame, summaries: DataFrame, batch_col: str, output_col: str
) -> DataFrame:
    """Join column summaries to each batch as an array with one struct per column."""
    stats = F.struct(*[column for column in summaries.columns if column != batch_col])
    collected = summaries.groupBy(batch_col).agg(
        F.sort_array(F.collect_list(stats)).alias(output_col)
    )
    return batches.join(collected, batch_col, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


def build_issues_column(mixed_types: bool = False) -> Column:
    """Build the array of issues for a quality report.

    Enable ``mixed_types`` for raw files, whose text columns have no declared type.
    """
    total_rows = F.col("total_rows")

    def build_issue(issue_type: str, column_name: Column, affected: Column) -> Column:
        return F.struct(
            F.lit(issue_type).alias("issue"),
            column_name.alias("column_name"),
            affected.alias("affected"),
            F.format_string(
                _ISSUE_MESSAGES[issue_type], column_name, affected, total_rows
            ).alias("message"),
        )

    def find_issues(
        issue_type: str, summary_col: str, metric: str, predicate: Callable
    ) -> Column:
        flagged = F.filter(summary_col, lambda x: predicate(x[metric], total_rows))
        return F.transform(
            flagged, lambda x: build_issue(issue_type, x["column_name"], x[metric])
        )

    duplicate_rows = F.col("duplicate_rows")
    duplicate_issue = F.when(
        duplicate_rows > 0,
        build_issue("duplicates", F.lit(None).cast("string"), duplicate_rows),
    )
    mixed_type_issues = F.array()
    if mixed_types:
        mixed_type_issues = F.transform(
            F.filter("categorical_summary", lambda x: x["mixed"]),
            lambda x: build_issue(
                "mixed_types", x["column_name"], F.size(x["value_types"]).cast("long")
            ),
        )
    return F.concat(
        find_issues("high_missing", "missing", "cells", columns.is_high_missing),
        F.array_compact(F.array(duplicate_issue)),
        find_issues(
            "outliers", "numeric_summary", "outliers_iqr", lambda count, _: count > 0
        ),
        find_issues(
            "id_like", "categorical_summary", "unique_values", columns.is_id_like
        ),
        mixed_type_issues,
    )


def _count_rows(
    df: DataFrame, batch_col: str, fields: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    occurrences = F.col("_copies")
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            total(F.when(F.col("_nulls")[index], occurrences)).alias("cells"),
        )
        for index, name in enumerate(fields)
    ]

    def aggregate_counts(fingerprints: DataFrame) -> DataFrame:
        distinct = fingerprints.groupBy(batch_col, *fingerprints.columns[1:]).agg(
            F.count("*").alias("_copies")
        )
        return distinct.groupBy(batch_col).agg(
            F.sum(occurrences).alias("total_rows"),
            F.sum(occurrences - 1).alias("duplicate_rows"),
            F.array(*null_counts).alias("missing"),
        )

    # Repartition batches that fit in one task so both aggregations share a single shuffle.
    return hot_keys.route(
        _fingerprint_rows(df, batch_col, fields),
        lambda small_batches: aggregate_counts(small_batches.repartition(batch_col)),
        aggregate_counts,
    )


def _fingerprint_rows(
    df: DataFrame, batch_col: str, fields: Sequence[str]
) -> DataFrame:
    """Reduce each row to a null mask and a 128-bit hash of its string and numeric fields.

    Other fields pass through unhashed because Spark's hash ignores nulls inside nested values.
    """
    hashed_cols = [*text_columns(df, fields), *numeric_columns(df, fields)]
    passthrough_cols = [name for name in fields if name not in hashed_cols]
    return df.select(
        batch_col,
        F.array(*[named(name).isNull() for name in fields]).alias("_nulls"),
        *[
            named(name).alias(f"_other_{index}")
            for index, name in enumerate(passthrough_cols)
        ],
        *[
            F.xxhash64(F.lit(salt), *map(named, hashed_cols)).alias(f"_hash_{salt}")
            for salt in (0, 1)
        ],
    )
