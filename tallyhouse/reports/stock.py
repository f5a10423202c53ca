"""Inventory reports. Each takes current, enriched stock items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.ordered import group_sum, scan_in_slices, preceding_sum
from tallyhouse.operators.ranking import global_top_k
from tallyhouse.operators.reshape import with_percent_of_total


def status_distribution(items: DataFrame) -> DataFrame:
    """Return the count and percentage of items per non-null status."""
    counts_df = (
        items.dropna(subset="status")
        .groupBy("status")
        .agg(F.count("*").alias("item_count"))
    )
    return with_percent_of_total(counts_df, "item_count")


def reorder_split(items: DataFrame) -> DataFrame:
    """Count the items that do and do not need reordering. Always returns two rows."""
    count_structs = [
        F.struct(
            F.lit(needs_reorder).alias("needs_reorder"),
            F.count_if(F.col("needs_reorder") == needs_reorder).alias("item_count"),
        )
        for needs_reorder in (True, False)
    ]
    return items.agg(F.array(*count_structs).alias("sides")).select(F.inline("sides"))


def category_value_margin(items: DataFrame) -> DataFrame:
    """Return inventory value and average margin per category, highest value first."""
    return (
        items.dropna(subset="category")
        .groupBy("category")
        .agg(
            F.count("*").alias("item_count"),
            total("inventory_value").alias("inventory_value"),
            F.avg("margin_percent").alias("avg_margin_pct"),
        )
        .orderBy(F.desc("inventory_value"), "category")
    )


def top_items(items: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` items by inventory value, breaking ties by earliest ingestion."""
    values_df = items.dropna(subset="inventory_value").select(
        "row_id", "item_id", "product", "inventory_value", "quantity", "status"
    )
    return global_top_k(values_df, [F.desc("inventory_value"), "row_id", "item_id"], k)


def value_concentration(items: DataFrame) -> DataFrame:
    """Rank positive-value items by inventory value and add the cumulative percentage of the total.

    The running sum uses decimal arithmetic, so rounding cannot make the percentage decrease and it
    ends at exactly 100. Values that overflow the decimal type are summed separately as doubles.
    """
    value = F.col("inventory_value")
    values_df = (
        items.select(
            "row_id", "item_id", "product", F.bround(value, 2).alias("inventory_value")
        )
        .filter(value > 0)
        .withColumn("descending", -value)
    )
    decimal_or_null = value.try_cast("decimal(26,2)")
    decimal_value = F.zeroifnull(decimal_or_null)
    overflow_value = F.when(decimal_or_null.isNull(), value).otherwise(0.0)
    scans = {
        "items_before": preceding_sum(F.lit(1)),
        "value_before": preceding_sum(decimal_value),
        "total_value": group_sum(decimal_value),
        "huge_before": preceding_sum(overflow_value),
        "total_huge": group_sum(overflow_value),
    }
    ranked_df = scan_in_slices(
        values_df, [], ["descending", "row_id", "item_id"], scans
    )
    running_total = (F.col("value_before") + decimal_value).cast("double") + (
        F.col("huge_before") + overflow_value
    )
    grand_total = F.col("total_value").cast("double") + F.col("total_huge")
    return ranked_df.select(
        "row_id",
        "item_id",
        "product",
        value,
        (F.col("items_before") + 1).alias("place"),
        (F.try_divide(running_total, grand_total) * 100).alias("cumulative_pct"),
    )
