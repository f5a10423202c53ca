"""Summarise sales CSV files, given as lines: ``file_name``, ``line_no`` and ``line_text``."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import split_fields
from tallyhouse.functions.numbers import plain_decimal
from tallyhouse.functions.text import UNKNOWN, trimmed
from tallyhouse.operators.ranking import collect_top_k
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

# Sum amounts as decimals so that totals do not depend on row order.
AMOUNT_TYPE = "decimal(38,18)"
TOP_CATEGORIES = 3
SAMPLE_RECORDS = 3


def analyze_sales(lines: DataFrame, output_dir: str) -> DataFrame:
    """Return each file's sales count, revenue, average sale, top categories and first records.

    Writes the summary as JSON under ``analysis`` and the rejected lines under ``rejected``. If a
    file's total overflows, ``total_revenue`` is null, a warning is logged, and the approximate
    total is reported as ``overflowing_revenue``.
    """
    sales = materialize(parse_sales(lines))
    analysis = materialize(
        _summarize(_extract_headers(lines).select("file_name"), sales)
    )
    rejected = sales.select("file_name", "line_no", "line_text", "reason").dropna(
        subset="reason"
    )
    with publishing(lines.sparkSession, output_dir) as run_dir:
        rejected.write.parquet(f"{run_dir}/rejected")
        write_json(analysis, f"{run_dir}/analysis")
    if overflow_row := analysis.dropna(subset="overflowing_revenue").first():
        log.warning(
            "Some revenue totals overflow, such as that of %s", overflow_row.file_name
        )
    return analysis


def parse_sales(lines: DataFrame) -> DataFrame:
    """Parse data lines into ``date``, ``category``, ``amount`` and ``product`` by header name.

    A missing amount column defaults to 0 and a missing category column to ``Unknown``. ``reason``
    holds the rejection reason, and only rejected lines keep their ``line_text``.
    """
    records = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    parsed = (
        HotKeys(lines, "file_name")
        .join(records, _extract_headers(lines))
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    amount_text = trimmed(_get_field("amount", absent="0"))
    amounts = {
        "amount": plain_decimal(amount_text),
        "exact_amount": plain_decimal(amount_text, AMOUNT_TYPE),
    }
    reason = (
        F.when(F.size("fields") < F.size("header"), "too few fields")
        .when(F.size("fields") > F.size("header"), "too many fields")
        .when(F.col("amount").isNull(), "amount is not a number")
    )
    return parsed.withColumns(amounts).select(
        "file_name",
        "line_no",
        _get_field("date").alias("date"),
        _get_field("category", absent=UNKNOWN).alias("category"),
        *amounts,
        _get_field("product").alias("product"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.filter((F.col("line_no") == 1) & (F.col("line_text") != ""))
    return first_lines.select(
        "file_name", split_fields(F.col("line_text")).alias("header")
    )


def _get_field(name: str, absent: str | None = None) -> Column:
    """Return the field at the last occurrence of ``name`` in the header, or ``absent`` if none."""
    position_from_end = F.array_position(F.reverse("header"), name).cast("int")
    return F.when(
        position_from_end > 0, F.get("fields", F.size("header") - position_from_end)
    ).otherwise(absent)


def _summarize(files: DataFrame, sales: DataFrame) -> DataFrame:
    is_accepted = F.col("reason").isNull()
    exact_amount = F.when(is_accepted, F.col("exact_amount"))
    totals = sales.groupBy("file_name").agg(
        F.count_if(is_accepted).alias("total_transactions"),
        F.count("reason").alias("rejected"),
        F.when(
            F.count(exact_amount) == F.count_if(is_accepted), F.try_sum(exact_amount)
        ).alias("revenue"),
        F.sum(F.when(is_accepted, F.col("amount"))).alias("rough_revenue"),
    )
    accepted = sales.filter(is_accepted)
    categories = collect_top_k(
        accepted.groupBy("file_name", "category").agg(
            F.count("*").alias("sales"), F.min("line_no").alias("first_line")
        ),
        ["file_name"],
        [F.desc("sales"), "first_line"],
        TOP_CATEGORIES,
        top_categories="category",
        top_counts="sales",
    )
    record = F.struct("date", "category", "amount", "product")
    samples = collect_top_k(
        accepted.withColumn("record", record),
        ["file_name"],
        ["line_no"],
        SAMPLE_RECORDS,
        sample_lines="line_no",
        sample_records="record",
    )

    joined = files
    for aggregate in (totals, categories, samples):
        joined = joined.join(aggregate, "file_name", "left")
    approx_revenue = F.col("rough_revenue")
    count = F.col("total_transactions")
    revenue = F.when(approx_revenue.isNull(), 0).otherwise(F.col("revenue"))
    total_revenue = F.bround(revenue, 2).try_cast("decimal(18,2)")
    average = F.bround(F.try_divide(revenue, count), 2).cast("double")
    array_columns = ("top_categories", "top_counts", "sample_lines", "sample_records")
    return joined.select(
        "file_name",
        "total_transactions",
        "rejected",
        total_revenue.alias("total_revenue"),
        F.coalesce(average, F.try_divide(approx_revenue, count)).alias("average_sale"),
        *[F.coalesce(name, F.array()).alias(name) for name in array_columns],
        F.when(total_revenue.isNull(), approx_revenue).alias("overflowing_revenue"),
    ).fillna(0, ["total_transactions", "rejected", "average_sale"])
