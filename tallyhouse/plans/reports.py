"""Business reports on deals, feedback, inventory and pipeline runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY
from tallyhouse.operators.enrichment import is_loadable
from tallyhouse.operators.reshape import stack
from tallyhouse.plans.inputs import (
    read_all_raw_records,
    read_enriched_versions,
    read_latest_records,
    read_loadable_records,
)
from tallyhouse.reports import (
    deal_history,
    deals,
    feedback,
    operations,
    overview,
    stock,
)
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.sources.landing import read_table
from tallyhouse.warehouse.store import create_view
from tallyhouse.workspace import materialize, new_scratch_folder


def monthly_deal_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a SQL view of deal count, value and closed share by month and region."""
    return create_view(
        "monthly_deal_view", read_loadable_records(spark, data_dir, OPPORTUNITIES)
    )


def stage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count, share and value by sales stage."""
    return deals.stage_distribution(read_latest_records(spark, data_dir, OPPORTUNITIES))


def win_loss_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall win rate, average deal size by outcome and average sales cycle."""
    return deals.win_loss_overview(read_latest_records(spark, data_dir, OPPORTUNITIES))


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's win rate and days to close for won deals."""
    return deals.region_performance(read_latest_records(spark, data_dir, OPPORTUNITIES))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal count and total, weighted and won value by creation month."""
    return deals.monthly_trends(read_latest_records(spark, data_dir, OPPORTUNITIES))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three regions by deal value."""
    return deals.top_regions(read_latest_records(spark, data_dir, OPPORTUNITIES))


def deal_size_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how time to close and win rate vary with deal size."""
    return deals.deal_size_impact(read_latest_records(spark, data_dir, OPPORTUNITIES))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each stage transition and the time spent in the prior stage."""
    return deal_history.stage_transitions(
        read_enriched_versions(spark, data_dir, OPPORTUNITIES)
    )


def month_end_open_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end snapshots of open deals and their value."""
    return deal_history.month_end_open_deals(
        read_enriched_versions(spark, data_dir, OPPORTUNITIES)
    )


def customer_satisfaction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a SQL view of ratings and response time by month and feedback type."""
    return create_view(
        "customer_satisfaction_view", read_latest_records(spark, data_dir, FEEDBACK)
    )


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feedback records by rating."""
    return feedback.rating_distribution(read_latest_records(spark, data_dir, FEEDBACK))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of feedback records by sentiment."""
    return feedback.sentiment_distribution(
        read_latest_records(spark, data_dir, FEEDBACK)
    )


def feedback_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average rating and response rate by feedback type."""
    return feedback.type_scorecard(read_latest_records(spark, data_dir, FEEDBACK))


def response_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall rating, comment and response metrics for feedback."""
    return feedback.response_overview(read_latest_records(spark, data_dir, FEEDBACK))


def response_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of feedback response time in days."""
    return feedback.response_time_histogram(
        read_latest_records(spark, data_dir, FEEDBACK)
    )


def response_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between response time and rating for each channel."""
    return feedback.response_rating_correlation(
        read_latest_records(spark, data_dir, FEEDBACK)
    )


def stock_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of inventory items by status."""
    return stock.status_distribution(read_latest_records(spark, data_dir, INVENTORY))


def reorder_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inventory items by whether they need reordering."""
    return stock.reorder_split(read_latest_records(spark, data_dir, INVENTORY))


def category_value_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory value and average margin by category."""
    return stock.category_value_margin(read_latest_records(spark, data_dir, INVENTORY))


def top_inventory_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten inventory items by value."""
    return stock.top_items(read_latest_records(spark, data_dir, INVENTORY))


def inventory_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all inventory items by value, with their cumulative share of the total."""
    return stock.value_concentration(read_latest_records(spark, data_dir, INVENTORY))


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join deal and feedback metrics by customer to identify dissatisfied high-value accounts."""
    return overview.customer_overview(
        read_latest_records(spark, data_dir, OPPORTUNITIES),
        read_latest_records(spark, data_dir, FEEDBACK),
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each product's won revenue with its inventory value, quantity and margin."""
    return overview.product_performance(
        read_latest_records(spark, data_dir, OPPORTUNITIES),
        read_latest_records(spark, data_dir, INVENTORY),
    )


def product_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return correlations between the five sales and inventory metrics across products."""
    return overview.product_metric_correlation(
        read_latest_records(spark, data_dir, OPPORTUNITIES),
        read_latest_records(spark, data_dir, INVENTORY),
    )


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count batches and records by day and entity, using the arrival date as the load date."""
    history = stack(
        records.filter(is_loadable(entity))
        .groupBy(
            "source_file", F.col("arrived_at").cast("date").alias("load_timestamp")
        )
        .agg(F.lit(entity.name).alias("entity"), F.count("*").alias("records_loaded"))
        for entity, records in read_all_raw_records(spark, data_dir).items()
    )
    return operations.load_summary(history)


def run_log_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each nightly run's duration, step outcomes and success rate; also write as JSON."""
    summaries = materialize(
        operations.run_summaries(read_table(spark, data_dir, "run_log"))
    )
    with publishing(
        spark, output_dir or new_scratch_folder(spark, "run-reports")
    ) as run_dir:
        write_json(summaries, f"{run_dir}/runs")
    return summaries


def step_duration_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly duration baselines for each step of the nightly run."""
    return operations.step_baselines(read_table(spark, data_dir, "run_log"))
