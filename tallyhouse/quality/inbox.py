"""Run quality checks on many raw files at once, each with its own schema.

Records are maps from column name to string value, so one query plan handles all files. Column
types are inferred from the values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds.flat_files import parse_file_records
from tallyhouse.functions.maps import distinct_keys, entry
from tallyhouse.functions.numbers import plain_decimal
from tallyhouse.functions.value_types import infer_type
from tallyhouse.operators.reshape import stack, with_column_evaluated_once
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality import columns
from tallyhouse.quality.batches import (
    build_issues_column,
    attach_column_summaries,
    with_quality_score,
)
from tallyhouse.quality.file_check import publish_reports
from tallyhouse.sources.tabular import extract_sheet_rows
from tallyhouse.workspace import materialize

# CSV values treated as null. Matching is case- and whitespace-sensitive.
CSV_NULLS = ("", "null", "NULL", "None")


def inspect_inbox(
    files: DataFrame, output_dir: str, workbooks: DataFrame | None = None
) -> DataFrame:
    """Write and return a quality report for each CSV or JSON file (``file_name``, ``body``).

    Each sheet in ``workbooks`` (``file_name``, ``content``) is also reported, under the name
    ``workbook/sheet``. If a file is unreadable or has no records, ``loaded`` is false and its
    report contains only a ``load_error``.
    """
    parsed = materialize(parse_file_records(files, _to_raw_entry))
    with_headers = with_column_evaluated_once(
        parsed, "column_names", distinct_keys(F.col("records"))
    )
    rows = with_headers.select(
        "file_name", "column_names", F.explode("records").alias("record")
    )
    rows = rows.withColumn(
        "cells", F.transform("column_names", lambda name: F.col("record")[name])
    )
    sources = [(parsed.select("file_name", "problem"), rows.drop("record"))]
    if workbooks is not None:
        sheet_rows, read_errors = extract_sheet_rows(workbooks)
        sheets = stack([sheet_rows.select("workbook", "sheet").distinct(), read_errors])
        workbook_sheets = workbooks.select(F.col("file_name").alias("workbook")).join(
            sheets, "workbook", "left"
        )
        manifest = workbook_sheets.select(
            _qualified_sheet_name(), F.col("error").alias("problem")
        )
        sources.append((manifest, sheet_records(sheet_rows)))

    manifest, rows = map(stack, zip(*sources))
    is_loaded = F.col("total_rows").isNotNull()
    load_status = {
        "loaded": is_loaded,
        "load_error": F.when(~is_loaded, F.coalesce("problem", F.lit("no records"))),
    }
    reports = manifest.join(inspect_records(rows), "file_name", "left").withColumns(
        load_status
    )
    return publish_reports(reports.drop("problem"), output_dir)


def sheet_records(sheet_rows: DataFrame) -> DataFrame:
    """Return each sheet's data rows in the format ``inspect_records`` expects.

    A column whose header is empty or duplicates an earlier one is named after its position.
    """

    def resolve_column_name(header: Column, index: Column) -> Column:
        is_first = F.array_position("cells", header) == index + 1
        return F.when(is_first, header).otherwise(
            F.format_string("column %d", index + 1)
        )

    rows = sheet_rows.select(_qualified_sheet_name(), "row_no", "cells")
    headers = rows.filter("row_no = 1").select(
        "file_name", F.transform("cells", resolve_column_name).alias("names")
    )
    return (
        HotKeys(rows, "file_name")
        .join(rows.filter("row_no > 1"), headers)
        .select(
            "file_name",
            F.col("names").alias("column_names"),
            F.transform("names", lambda _, index: F.get("cells", index)).alias("cells"),
        )
    )


def inspect_records(df: DataFrame) -> DataFrame:
    """Build a quality report per ``file_name`` from ``column_names`` and string ``cells``."""
    df = materialize(df.hint("rebalance"))
    row_count = F.col("count")
    file_counts = materialize(
        df.groupBy("file_name", "column_names", "cells")
        .count()
        .groupBy("file_name", "column_names")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(row_count - 1).alias("duplicate_rows"),
        )
    )
    pairs = F.inline(F.arrays_zip("column_names", "cells")).alias(
        "column_name", "value"
    )
    cells = df.select("file_name", pairs)
    text_stats = columns.text_summary(cells, ["file_name"]).drop("total_rows")
    text_stats = text_stats.withColumn("type", infer_type(F.col("value_types")))
    numeric_cells = cells.withColumn("value", plain_decimal(F.col("value"))).dropna(
        subset="value"
    )
    hot_keys = HotKeys(file_counts, "file_name", weight="total_rows")
    numeric_stats = columns.numeric_summary(
        numeric_cells, ["file_name"], hot_keys
    ).drop("missing")

    report = attach_column_summaries(file_counts, text_stats, "file_name", "described")
    report = attach_column_summaries(report, numeric_stats, "file_name", "statistics")
    scored = with_quality_score(
        report.withColumns(_column_summary_exprs()).drop("described", "statistics")
    )
    return scored.withColumn("issues", build_issues_column(mixed_types=True))


def _column_summary_exprs() -> dict[str, Column]:
    def is_numeric(column: Column) -> Column:
        return column["type"].isin("integer", "float")

    def to_missing_count(column: Column) -> Column:
        return F.struct(
            column["column_name"].alias("column_name"), column["missing"].alias("cells")
        )

    numeric_cols = F.filter("described", is_numeric)["column_name"]
    return {
        "column_types": F.map_from_arrays("described.column_name", "described.type"),
        "numeric_columns": numeric_cols,
        "mixed_columns": F.filter("described", lambda column: column["mixed"])[
            "column_name"
        ],
        "missing": F.transform("described", to_missing_count),
        "numeric_summary": F.filter(
            "statistics", lambda c: F.array_contains(numeric_cols, c["column_name"])
        ),
        "categorical_summary": F.filter(
            "described", lambda c: ~is_numeric(c) | c["mixed"]
        ),
    }


def _to_raw_entry(field: Column) -> Column:
    is_null = F.col("file_name").endswith(".csv") & field["value"].isin(*CSV_NULLS)
    return entry(field["key"], F.when(~is_null, field["value"]))


def _qualified_sheet_name() -> Column:
    return F.concat_ws("/", "workbook", "sheet").alias("file_name")
