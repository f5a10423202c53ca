"""Reports across deals, feedback and inventory. Each input is aggregated before any join."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import pearson, percent_true, total
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.enrichment import is_closed, is_won
from tallyhouse.operators.reshape import cells, stack
from tallyhouse.reports.deals import win_rate_pct
from tallyhouse.reports.feedback import is_negative

PRODUCT_METRICS = (
    "total_revenue",
    "units_sold",
    "inventory_value",
    "quantity",
    "margin_percent",
)


def executive_summary(
    deals: DataFrame, forms: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the eight top-level KPIs, one row per ``metric``."""
    sales_df = deals.agg(
        total("amount").alias("total_deal_value"),
        total("weighted_amount").alias("weighted_deal_value"),
        F.coalesce(win_rate_pct(), F.lit(0.0)).alias("win_rate_pct"),
    )
    feedback_df = forms.agg(
        F.avg("rating").alias("avg_rating"),
        percent_true(F.col("responded")).alias("response_rate_pct"),
    )
    inventory_df = items.agg(
        total("inventory_value").alias("total_inventory_value"),
        F.count_if("needs_reorder").alias("items_needing_reorder"),
        F.avg("margin_percent").alias("avg_margin_pct"),
    )
    metrics_df = stack(
        cells(df, [], df.columns, "double")
        for df in (sales_df, feedback_df, inventory_df)
    )
    return metrics_df.withColumnRenamed("column_name", "metric")


def customer_overview(deals: DataFrame, forms: DataFrame) -> DataFrame:
    """Join each customer's won and open deal totals with their feedback metrics."""

    def group_by_customer(df: DataFrame) -> GroupedData:
        trimmed_df = df.withColumn("customer", trimmed("customer"))
        return trimmed_df.filter(F.col("customer") != "").groupBy("customer")

    sales_df = group_by_customer(deals).agg(
        F.count("*").alias("deals"),
        F.sum(F.when(is_won(), F.col("amount"))).alias("won_amount"),
        F.sum(F.when(~is_closed(), F.col("amount"))).alias("open_amount"),
    )
    feedback_df = group_by_customer(forms).agg(
        F.count("*").alias("forms"),
        F.count_if(is_negative()).alias("negative_forms"),
        F.avg("rating").alias("avg_rating"),
    )
    zero_fill_columns = [
        "deals",
        "won_amount",
        "open_amount",
        "forms",
        "negative_forms",
    ]
    return sales_df.join(feedback_df, "customer", "full").fillna(0, zero_fill_columns)


def product_performance(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Full outer join won revenue and inventory by product, filling missing metrics with 0."""
    sales_df = (
        deals.filter(is_won() & F.col("product").isNotNull())
        .groupBy("product")
        .agg(
            F.bround(F.sum("amount"), 2).alias("total_revenue"),
            F.count("amount").alias("units_sold"),
        )
    )
    inventory_df = (
        items.dropna(subset="product")
        .groupBy("product")
        .agg(
            F.sum("inventory_value").alias("inventory_value"),
            F.sum("quantity").alias("quantity"),
            F.avg("margin_percent").alias("margin_percent"),
        )
    )
    return sales_df.join(inventory_df, "product", "full").fillna(
        0, list(PRODUCT_METRICS)
    )


def product_metric_correlation(deals: DataFrame, items: DataFrame) -> DataFrame:
    """Return the correlation matrix of the ``product_performance`` metrics across products."""
    return correlation_matrix(product_performance(deals, items), PRODUCT_METRICS)


def correlation_matrix(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of ``metrics`` in one aggregation."""
    correlations = {
        frozenset(pair): pearson(*map(F.col, pair))
        for pair in combinations_with_replacement(metrics, 2)
    }
    matrix = [
        F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            correlations[frozenset((a, b))].alias("correlation"),
        )
        for a, b in product(metrics, repeat=2)
    ]
    return df.agg(F.array(*matrix).alias("matrix")).select(F.inline("matrix"))
