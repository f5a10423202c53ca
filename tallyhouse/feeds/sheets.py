"""Clean and profile workbook sheets with different schemas in a single DataFrame.

The input columns are ``workbook``, ``sheet``, ``row_no`` and ``cells`` (an array of strings).
Row 1 of each sheet is its header.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import plain_decimal, total
from tallyhouse.functions.text import UNKNOWN, snake_name
from tallyhouse.functions.value_types import (
    infer_type,
    has_mixed_types,
    collect_value_types,
    classify_value,
)
from tallyhouse.operators.quantiles import MEDIAN, exact_quantiles
from tallyhouse.operators.skew import HotKeys
from tallyhouse.workspace import materialize

SHEET_KEY_COLUMNS = ["workbook", "sheet"]


class SheetCleaner:
    """Cleaning pipeline for a set of sheets. Each stage is computed lazily and cached."""

    def __init__(self, sheet_rows: DataFrame):
        self._rows = sheet_rows.select(*SHEET_KEY_COLUMNS, "row_no", "cells")

    @cached_property
    def headers(self) -> DataFrame:
        """Normalized ``column_names``, row count and rejection reason (if any) for each sheet."""
        is_header = F.col("row_no") == 1
        row_counts = self._rows.groupBy(*SHEET_KEY_COLUMNS).agg(
            F.count_if(~is_header).alias("rows_in")
        )
        header_rows = self._rows.filter(is_header).select(
            *SHEET_KEY_COLUMNS, F.transform("cells", snake_name).alias("column_names")
        )
        sheets = row_counts.join(header_rows, SHEET_KEY_COLUMNS, "left")
        names = F.col("column_names")
        rejection_reason = (
            F.when(names.isNull() | (F.size(names) == 0), "no column names")
            .when(F.exists(names, lambda name: name.isNull()), "a column has no name")
            .when(F.array_contains(names, ""), "a column name has no letter or digit")
            .when(
                F.size(F.array_distinct(names)) < F.size(names),
                "a column name is repeated",
            )
        )
        return materialize(sheets.withColumn("refusal", rejection_reason))

    @cached_property
    def columns(self) -> DataFrame:
        """Numeric flag, median and null count for each column of the non-empty accepted sheets."""
        text = F.col("text")
        cells = self._kept.select(
            *SHEET_KEY_COLUMNS, F.posexplode("cells").alias("position", "text")
        )
        extra_aggs = [
            (F.count("number") == F.count(text)).alias("is_numeric"),
            F.count_if(text.isNull()).alias("gaps"),
        ]
        statistics = exact_quantiles(
            cells.withColumn("number", plain_decimal(text)),
            [*SHEET_KEY_COLUMNS, "position"],
            "number",
            MEDIAN,
            also=extra_aggs,
            hot=self._hot,
        )
        name = F.get("column_names", F.col("position")).alias("column_name")
        return materialize(
            statistics.join(self._accepted, SHEET_KEY_COLUMNS).select(
                *statistics.columns, name
            )
        )

    def cleaned(self) -> DataFrame:
        """Return cleaned rows with cells of ``struct<column_name, is_numeric, raw, number>``.

        ``number`` is the parsed decimal. Nulls in numeric columns are imputed with the median.
        """
        column_info = F.struct("position", "column_name", "is_numeric", "median")
        sheet_schemas = self.columns.groupBy(*SHEET_KEY_COLUMNS).agg(
            F.sort_array(F.collect_list(column_info)).alias("layout")
        )

        def build_cell(raw: Column, metadata: Column) -> Column:
            fill_value = F.when(metadata["is_numeric"], metadata["median"])
            return F.struct(
                metadata["column_name"].alias("column_name"),
                metadata["is_numeric"].alias("is_numeric"),
                raw.alias("raw"),
                F.coalesce(plain_decimal(raw), fill_value).alias("number"),
            )

        cells = F.zip_with("cells", "layout", build_cell).alias("cells")
        return self._hot.join(self._kept, sheet_schemas).select(
            *SHEET_KEY_COLUMNS, "row_no", cells
        )

    def audit(self) -> DataFrame:
        """Return each sheet's acceptance status and counts of dropped rows and missing cells."""
        copies = F.col("copies")
        is_empty = F.col("is_empty")
        null_count = F.size("cells") - F.size(F.array_compact("cells"))
        metrics = self._distinct.groupBy(*SHEET_KEY_COLUMNS).agg(
            total(F.when(is_empty, copies)).alias("empty_rows"),
            total(F.when(~is_empty, copies - 1)).alias("duplicate_rows"),
            F.count_if(~is_empty).alias("rows_out"),
            total(F.when(~is_empty, null_count)).alias("missing_cells"),
        )
        is_accepted = F.col("refusal").isNull()
        detail_columns = [
            "column_names",
            "rows_in",
            *metrics.drop(*SHEET_KEY_COLUMNS).columns,
        ]
        sheets = self.headers.join(metrics, SHEET_KEY_COLUMNS, "left").fillna(0)
        return sheets.select(
            *SHEET_KEY_COLUMNS,
            is_accepted.alias("accepted"),
            *[F.when(is_accepted, F.col(name)).alias(name) for name in detail_columns],
        )

    @property
    def _accepted(self) -> DataFrame:
        return self.headers.filter(F.col("refusal").isNull())

    @cached_property
    def _hot(self) -> HotKeys:
        return HotKeys(self.headers, *SHEET_KEY_COLUMNS, weight="rows_in")

    @cached_property
    def _distinct(self) -> DataFrame:
        """Deduplicated data rows of accepted sheets, padded or truncated to the header width."""
        widths = self._accepted.select(
            *SHEET_KEY_COLUMNS, F.size("column_names").alias("width")
        )
        resized = F.transform(
            F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.get("cells", i)
        )
        return materialize(
            self._hot.join(self._rows.filter(F.col("row_no") != 1), widths)
            .groupBy(*SHEET_KEY_COLUMNS, resized.alias("cells"))
            .agg(F.min("row_no").alias("row_no"), F.count("*").alias("copies"))
            .withColumn("is_empty", F.size(F.array_compact("cells")) == 0)
        )

    @property
    def _kept(self) -> DataFrame:
        return self._distinct.filter(~F.col("is_empty"))


def combine_sheets(
    sheet_rows: DataFrame,
    sheet_name: str,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Clean all sheets named ``sheet_name`` (case-insensitive) and select the given columns.

    Empty or missing text columns default to ``Unknown``. Missing numeric columns are null.
    """
    cleaned = SheetCleaner(
        sheet_rows.filter(F.lower("sheet") == sheet_name.lower())
    ).cleaned()
    return cleaned.select(
        *SHEET_KEY_COLUMNS,
        "row_no",
        *[
            F.coalesce(get_cell(name)["raw"], F.lit(UNKNOWN)).alias(name)
            for name in text_cols
        ],
        *[get_cell(name)["number"].alias(name) for name in numeric_cols],
    )


def get_cell(name: str) -> Column:
    """Look up a cleaned row's cell by column name; null if its sheet has no such column."""
    return F.get("cells", (F.array_position("cells.column_name", name) - 1).cast("int"))


def profile_column_types(sheet_rows: DataFrame) -> DataFrame:
    """Return the observed value types, inferred type and mixed-type flag for each column."""
    is_header = F.col("row_no") == 1
    cells = sheet_rows.select(
        *SHEET_KEY_COLUMNS, "row_no", F.posexplode("cells").alias("position", "text")
    )
    headers = cells.filter(is_header).select(
        *SHEET_KEY_COLUMNS, "position", F.col("text").alias("header")
    )
    observed_types = (
        cells.filter(~is_header)
        .withColumn("kind", classify_value(F.col("text")))
        .groupBy(*SHEET_KEY_COLUMNS, "position")
        .agg(
            collect_value_types(F.col("kind")).alias("found"),
            F.count("*").alias("cells"),
        )
    )
    row_counts = sheet_rows.groupBy(*SHEET_KEY_COLUMNS).agg(
        F.count_if(~is_header).alias("rows")
    )

    # Rows omit trailing empty cells, so a column with fewer cells than rows has implicit nulls.
    null_type = F.when(F.coalesce("cells", F.lit(0)) < F.col("rows"), "null")
    value_types = F.array_union(
        F.coalesce("found", F.array()), F.array_compact(F.array(null_type))
    )
    return (
        headers.join(observed_types, [*SHEET_KEY_COLUMNS, "position"], "left")
        .join(row_counts, SHEET_KEY_COLUMNS)
        .withColumn("value_types", F.sort_array(value_types))
        .select(
            *SHEET_KEY_COLUMNS,
            (F.col("position") + 1).alias("column_no"),
            "header",
            "value_types",
            infer_type(F.col("value_types")).alias("inferred_type"),
            has_mixed_types(F.col("value_types")).alias("mixed"),
        )
    )
