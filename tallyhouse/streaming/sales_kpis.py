"""Incrementally update the sales dashboard's regional KPIs as deals change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES
from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import percent, total
from tallyhouse.operators.enrichment import deal_outcome
from tallyhouse.operators.versions import Versioning
from tallyhouse.sinks.merges import refresh_derived_table, upsert
from tallyhouse.sources.landing import VERSION_ORDER
from tallyhouse.streaming.job import StreamJob


class SalesKpis(StreamJob):
    """Maintain regional sales KPIs from a stream of raw deal records.

    Subtotals are partitioned by each deal's latest export month, and only partitions where deals
    were added or removed are recomputed. Unlike applying deltas, this never accumulates rounding
    error.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.deals = self.table("deals", "export_month")
        self.subtotals = self.table("subtotals", "export_month")
        self.dashboard = self.table("dashboard")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = format_month(F.col("export_date")).alias("export_month")
        is_won = deal_outcome().alias("won")
        return stream_df.select(
            OPPORTUNITIES.key, *VERSION_ORDER, "region", "amount", is_won, month
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert(self.deals, batch_df, Versioning(OPPORTUNITIES.key, VERSION_ORDER))
        refresh_derived_table(self.subtotals, self.deals, _compute_subtotals)
        self.dashboard.replace(_build_dashboard(self.subtotals.read()))


def _compute_subtotals(deals: DataFrame) -> DataFrame:
    return (
        deals.dropna(subset="region")
        .groupBy("export_month", "region")
        .agg(
            F.count("*").alias("deals"),
            F.sum("amount").alias("amount"),
            F.count("amount").alias("amounts"),
            F.count_if("won").alias("won"),
            F.count("won").alias("closed"),
        )
    )


def _build_dashboard(subtotals: DataFrame) -> DataFrame:
    return subtotals.groupBy("region").agg(
        F.sum("deals").alias("deals"),
        total("amount").alias("total_amount"),
        F.try_divide(F.sum("amount"), F.sum("amounts")).alias("avg_deal_size"),
        F.coalesce(percent(F.sum("won"), F.sum("closed")), F.lit(0.0)).alias(
            "win_rate_pct"
        ),
    )
