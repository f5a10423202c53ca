"""Sales reports. Each takes current, enriched deals, such as the warehouse's deal table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import percent_true, total
from tallyhouse.operators.enrichment import is_closed, is_lost, is_won, deal_outcome
from tallyhouse.operators.ranking import global_top_k
from tallyhouse.operators.reshape import with_percent_of_total


def win_rate_pct() -> Column:
    """Return an aggregate for the percentage of closed deals won, or null if none are closed."""
    return percent_true(deal_outcome())


def sales_summary(deals: DataFrame) -> DataFrame:
    """Return deal count, amounts and win rate by creation month and region, keeping null keys."""
    return deals.groupBy(F.col("created_month").alias("report_date"), "region").agg(
        F.count("*").alias("total_opportunities"),
        F.sum("amount").alias("total_amount"),
        F.sum("weighted_amount").alias("weighted_amount"),
        F.sum(F.when(is_won(), F.col("actual_revenue")).otherwise(0.0)).alias(
            "won_amount"
        ),
        F.sum(F.when(is_lost(), F.col("amount")).otherwise(0.0)).alias("lost_amount"),
        _any_closed().alias("win_rate"),
        win_rate_pct().alias("win_rate_pct"),
        F.avg("amount").alias("avg_deal_size"),
    )


def monthly_deals(deals: DataFrame) -> DataFrame:
    """Return deal count, value and closed share by creation month and region, keeping null keys."""
    return deals.groupBy(
        month_start(F.col("created_date")).alias("month"), "region"
    ).agg(
        F.count("*").alias("total_deals"),
        F.sum("amount").alias("total_value"),
        F.sum("weighted_amount").alias("weighted_value"),
        _any_closed().alias("close_rate"),
        (F.count_if(is_closed()) / F.count("*")).alias("closed_share"),
    )


def stage_distribution(deals: DataFrame) -> DataFrame:
    """Return deal count, share and value by stage, ordered by total amount descending."""
    stage_totals = (
        deals.dropna(subset="stage")
        .groupBy("stage")
        .agg(F.count("*").alias("deals"), *_amount_aggregates())
    )
    return (
        with_percent_of_total(stage_totals, "deals")
        .select("stage", "deals", "share_pct", "total_amount", "weighted_amount")
        .orderBy(F.desc("total_amount"), "stage")
    )


def win_loss_overview(deals: DataFrame) -> DataFrame:
    """Return one row with the win rate, average amount by outcome and average sales cycle."""
    amount = F.col("amount")
    return deals.filter(is_closed()).agg(
        F.count_if(is_won()).alias("won_deals"),
        F.count_if(is_lost()).alias("lost_deals"),
        F.coalesce(win_rate_pct(), F.lit(0.0)).alias("win_rate_pct"),
        F.avg(F.when(is_won(), amount)).alias("avg_won_amount"),
        F.avg(F.when(is_lost(), amount)).alias("avg_lost_amount"),
        F.avg("days_to_close").alias("avg_cycle_days"),
    )


def region_performance(deals: DataFrame) -> DataFrame:
    """Return win rate and average days to close won deals by region, highest win rate first."""
    return (
        deals.filter(is_closed() & F.col("region").isNotNull())
        .groupBy("region")
        .agg(
            F.count("*").alias("closed_deals"),
            F.count_if(is_won()).alias("won_deals"),
            win_rate_pct().alias("win_rate_pct"),
            F.avg(F.when(is_won(), F.col("days_to_close"))).alias("avg_days_to_close"),
        )
        .orderBy(F.desc("win_rate_pct"), "region")
    )


def monthly_trends(deals: DataFrame) -> DataFrame:
    """Return the count of deals with a non-null ID and the value of all deals by creation month."""
    monthly_totals = deals.groupBy(F.col("created_month").alias("month")).agg(
        F.count("opportunity_id").alias("deals"),
        *_amount_aggregates(),
        total(F.when(is_won(), F.col("amount"))).alias("won_amount"),
    )
    return monthly_totals.dropna(subset="month").orderBy("month")


def top_regions(deals: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` regions by total deal value across all stages."""
    region_totals = (
        deals.dropna(subset="region")
        .groupBy("region")
        .agg(total("amount").alias("total_amount"))
    )
    return global_top_k(region_totals, [F.desc("total_amount"), "region"], k)


def deal_size_impact(deals: DataFrame) -> DataFrame:
    """Return the win rate, average amount and average sales cycle of closed deals by deal size."""
    return (
        deals.filter(is_closed())
        .groupBy("deal_size")
        .agg(
            F.count("*").alias("closed_deals"),
            win_rate_pct().alias("win_rate_pct"),
            F.avg("amount").alias("avg_amount"),
            F.avg("days_to_close").alias("avg_cycle_days"),
        )
    )


def _amount_aggregates() -> list[Column]:
    return [
        total("amount").alias("total_amount"),
        total("weighted_amount").alias("weighted_amount"),
    ]


def _any_closed() -> Column:
    """Aggregate to 1.0 if any deal is closed, else null. Legacy dashboards read this as a "rate"."""
    return F.max(F.when(is_closed(), 1.0))
