"""Raise an alert for each week in which a customer gives negative feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import FEEDBACK
from tallyhouse.functions.dates import format_month, week_start
from tallyhouse.functions.text import trimmed
from tallyhouse.operators.enrichment import enrich
from tallyhouse.operators.versions import Versioning
from tallyhouse.reports.feedback import is_negative
from tallyhouse.sinks.merges import refresh_derived_table, upsert
from tallyhouse.sources.landing import VERSION_ORDER
from tallyhouse.streaming.job import StreamJob


class PoorFeedbackAlerts(StreamJob):
    """Maintain weekly alerts from a stream of raw feedback records.

    Forms and alerts are both partitioned by the month in which their week starts, so alerts are
    only recomputed for partitions where forms were added or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.forms = self.table("forms", "week_month")
        self.alerts = self.table("alerts", "week_month")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Keep forms with no customer or date, since they can supersede a version that had them.
        week = week_start(F.col("submitted_date"))
        return enrich(FEEDBACK, stream_df).select(
            FEEDBACK.key,
            *VERSION_ORDER,
            trimmed("customer").alias("customer"),
            week.alias("week_start"),
            format_month(week).alias("week_month"),
            "rating",
            "sentiment",
            "responded",
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.forms, batch_df, Versioning(FEEDBACK.key, VERSION_ORDER))
        refresh_derived_table(self.alerts, self.forms, _build_alerts)


def _build_alerts(forms: DataFrame) -> DataFrame:
    is_unanswered = ~F.col("responded").eqNullSafe(True)
    return (
        forms.filter((F.col("customer") != "") & F.col("week_start").isNotNull())
        .groupBy("week_month", "customer", "week_start")
        .agg(
            F.count("*").alias("forms"),
            F.count_if(is_negative()).alias("negative_forms"),
            F.count_if(is_negative() & is_unanswered).alias("unanswered_negative"),
            F.avg("rating").alias("avg_rating"),
        )
        .filter(F.col("negative_forms") > 0)
    )
