"""Read tabular files of unknown schema by file extension, and extract sheet rows from workbooks."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import INTEGER_PATTERN
from tallyhouse.functions.text import named
from tallyhouse.functions.value_types import (
    infer_type,
    collect_value_types,
    classify_value,
)
from tallyhouse.operators.cleaning import replace_nan_with_null
from tallyhouse.operators.reshape import cells
from tallyhouse.operators.skew import HotKeys, ensure_parallelism
from tallyhouse.sources.files import read_binary_files
from tallyhouse.sources.xlsx import decode_workbooks
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

# Null placeholders commonly written by spreadsheets and statistics tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "<NA>",
    "N/A",
    "n/a",
    "NA",
    "NaN",
    "nan",
    "None",
    "NULL",
    "null",
)

_SQL_TYPES = {
    "integer": "decimal(38,0)",
    "float": "double",
    "null": "double",
    "boolean": "boolean",
}


def read_tabular(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv``, ``.json``, ``.jsonl``, ``.parquet`` or ``.xlsx`` (first sheet only) file.

    Column types are inferred from all rows. Any other extension raises ``ValueError``.
    """
    extension = path.rstrip("/").rpartition(".")[2]
    if extension == "csv":
        multi_line = _needs_multiline(spark, path)
        return _infer_column_types(
            ensure_parallelism(
                spark.read.csv(path, header=True, escape='"', multiLine=multi_line)
            )
        )
    if extension in ("json", "jsonl"):
        records = spark.read.json(path, multiLine=extension == "json", mode="FAILFAST")
        return replace_nan_with_null(ensure_parallelism(records))
    if extension == "parquet":
        return replace_nan_with_null(spark.read.parquet(path))
    if extension == "xlsx":
        return _infer_column_types(_read_first_sheet(spark, path))
    raise ValueError(f"Unsupported file type: {path}")


def extract_sheet_rows(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of valid sheets, and the ``error`` for each corrupt ``workbook`` or ``sheet``.

    If a sheet fails to decode partway through, all of its rows are dropped.
    """
    decoded = materialize(decode_workbooks(files))
    errors = decoded.filter(F.col("error").isNotNull()).select(
        "workbook", "sheet", "error"
    )
    rows = decoded.filter(F.col("error").isNull()).drop("error")
    if error_count := errors.count():
        log.warning(
            "Skipping %d workbooks or sheets that could not be decoded", error_count
        )
        rows = HotKeys(rows, "workbook", "sheet").join(
            rows, errors.drop("error"), "left_anti"
        )
    return rows, errors


def _needs_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an unbalanced quote.

    Multiline mode reads the whole file in a single task, so it is only enabled when needed.
    """
    quote_count = F.regexp_count("value", F.lit('"'))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _read_first_sheet(spark: SparkSession, path: str) -> DataFrame:
    rows, errors = extract_sheet_rows(read_binary_files(spark, path))
    rows = rows.filter(F.col("sheet_no") == 1)
    header = rows.filter(F.col("row_no") == 1).first()
    if header is None:
        failure = errors.first()
        raise ValueError(
            failure.error if failure else "The first sheet has no header row"
        )
    column_names = [
        name if name and header.cells.count(name) == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header.cells)
    ]
    columns = [
        F.get("cells", index).alias(name) for index, name in enumerate(column_names)
    ]
    return rows.filter(F.col("row_no") > 1).select(*columns)


def _infer_column_types(raw_rows: DataFrame) -> DataFrame:
    """Replace missing-value markers with null, then cast each column to its inferred type."""
    rows = raw_rows.withColumns(
        {
            c: F.when(~named(c).isin(*MISSING_MARKERS), named(c))
            for c in raw_rows.columns
        }
    )
    value = F.trim("value")
    overflows = (
        value.rlike(INTEGER_PATTERN) & value.try_cast(_SQL_TYPES["integer"]).isNull()
    )
    column_types = (
        cells(rows, [], rows.columns, "string")
        .withColumn("kind", F.when(overflows, "float").otherwise(classify_value(value)))
        .groupBy("column_name")
        .agg(infer_type(collect_value_types(F.col("kind"))))
    )
    return rows.withColumns(
        {
            name: F.trim(named(name)).try_cast(_SQL_TYPES[inferred_type])
            for name, inferred_type in column_types.collect()
            if inferred_type in _SQL_TYPES
        }
    )
