"""Run the business reports against the warehouse and publish them as JSON and CSV."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, FEEDBACK, INVENTORY
from tallyhouse.reports import deals, feedback, overview, stock
from tallyhouse.sinks.records import write_csv, write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize, run_concurrently

# Maps each report name to its builder function and input entities.
REPORTS = {
    "executive_summary": (
        overview.executive_summary,
        OPPORTUNITIES,
        FEEDBACK,
        INVENTORY,
    ),
    "stage_distribution": (deals.stage_distribution, OPPORTUNITIES),
    "win_loss_overview": (deals.win_loss_overview, OPPORTUNITIES),
    "region_performance": (deals.region_performance, OPPORTUNITIES),
    "monthly_trends": (deals.monthly_trends, OPPORTUNITIES),
    "top_regions": (deals.top_regions, OPPORTUNITIES),
    "deal_size_impact": (deals.deal_size_impact, OPPORTUNITIES),
    "rating_distribution": (feedback.rating_distribution, FEEDBACK),
    "sentiment_distribution": (feedback.sentiment_distribution, FEEDBACK),
    "feedback_type_scorecard": (feedback.type_scorecard, FEEDBACK),
    "response_overview": (feedback.response_overview, FEEDBACK),
    "response_time_histogram": (feedback.response_time_histogram, FEEDBACK),
    "response_rating_correlation": (feedback.response_rating_correlation, FEEDBACK),
    "stock_status_distribution": (stock.status_distribution, INVENTORY),
    "reorder_split": (stock.reorder_split, INVENTORY),
    "category_value_margin": (stock.category_value_margin, INVENTORY),
    "top_inventory_items": (stock.top_items, INVENTORY),
    "customer_overview": (overview.customer_overview, OPPORTUNITIES, FEEDBACK),
    "product_performance": (overview.product_performance, OPPORTUNITIES, INVENTORY),
    "product_metric_correlation": (
        overview.product_metric_correlation,
        OPPORTUNITIES,
        INVENTORY,
    ),
}


def publish_analysis(
    warehouse: Warehouse, output_dir: str, report_names: Sequence[str] = tuple(REPORTS)
) -> dict[str, DataFrame]:
    """Write the named reports to ``<name>/json`` and ``<name>/csv``, and return them.

    All reports read the table snapshots taken at the start of the run, even if a concurrent load
    commits.
    """
    tables = {entity: warehouse.read(entity) for entity in ENTITIES}

    def publish_report(name: str, run_dir: str) -> DataFrame:
        build_report, *entities = REPORTS[name]
        report_df = materialize(build_report(*[tables[entity] for entity in entities]))
        write_json(report_df, f"{run_dir}/{name}/json")
        write_csv(report_df, f"{run_dir}/{name}/csv")
        return report_df

    with publishing(warehouse.spark, output_dir) as run_dir:
        results = run_concurrently(
            warehouse.spark,
            [partial(publish_report, name, run_dir) for name in report_names],
        )
    return dict(zip(report_names, results))
