"""Streaming jobs that process all available files in the landing directory and then stop.

When rerun with the same ``output_dir``, each job resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.sources.landing import stream_table
from tallyhouse.streaming.export_ingest import ExportIngest
from tallyhouse.streaming.low_stock import LowStockAlerts
from tallyhouse.streaming.poor_feedback import PoorFeedbackAlerts
from tallyhouse.streaming.quality_monitor import QualityMonitor
from tallyhouse.streaming.run_alerts import RunAlerts
from tallyhouse.streaming.sales_kpis import SalesKpis
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import new_scratch_folder


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming export files into the warehouse and return each warehouse row's lineage."""
    job = ExportIngest(
        Warehouse(spark, output_dir or new_scratch_folder(spark, "warehouse"))
    )
    job.catch_up(stream_table(spark, data_dir, "export_files"))
    return job.loaded_records()


def stream_sales_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the sales dashboard KPIs by region."""
    job = SalesKpis(spark, output_dir or new_scratch_folder(spark, "sales-kpis"))
    job.catch_up(stream_table(spark, data_dir, OPPORTUNITIES.landing_table))
    return job.dashboard.read()


def stream_low_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert each time an item falls to its reorder point."""
    job = LowStockAlerts(spark, output_dir or new_scratch_folder(spark, "low-stock"))
    job.catch_up(stream_table(spark, data_dir, INVENTORY.landing_table))
    return job.alerts.read().drop("raised_month")


def stream_poor_feedback_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per customer and week with poor feedback."""
    job = PoorFeedbackAlerts(
        spark, output_dir or new_scratch_folder(spark, "poor-feedback")
    )
    job.catch_up(stream_table(spark, data_dir, FEEDBACK.landing_table))
    return job.alerts.read().drop("week_month")


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track missing, duplicate and late-arriving inventory data by export day."""
    path = output_dir or new_scratch_folder(spark, "quality-monitor")
    job = QualityMonitor(spark, path, INVENTORY, QualityLimits.from_session(spark))
    job.catch_up(stream_table(spark, data_dir, INVENTORY.landing_table))
    return job.daily.read()


def stream_run_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status of each nightly run: completed, failed, stalled or running."""
    job = RunAlerts(spark, output_dir or new_scratch_folder(spark, "run-alerts"))
    job.catch_up(stream_table(spark, data_dir, "run_log"))
    return job.runs()
