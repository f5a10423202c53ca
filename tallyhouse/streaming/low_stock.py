"""Raise an alert each time an item falls to its reorder point, and clear it when it recovers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.operators.ordered import (
    WindowScanner,
    next_row,
    previous_row,
    scan_repeatedly,
)
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.merges import append_idempotent, replace_groups
from tallyhouse.sources.landing import VERSION_ORDER
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import materialize

_STOCK_COUNT_COLUMNS = ("item_id", *VERSION_ORDER, "quantity", "reorder_point")


class LowStockAlerts(StreamJob):
    """Maintain low-stock alerts from a stream of raw stock counts.

    A late-arriving count can add, move or retract alerts from its export date onward, so the full
    count history is retained. Each micro-batch reprocesses its items from the month of its earliest
    count, seeded with the alerts open at the start of that month. Earlier counts are not read.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = self.table("counts", "export_month")
        self.alerts = self.table("alerts", "raised_month")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        month = format_month(F.col("export_date")).alias("export_month")
        return stream_df.select(*_STOCK_COUNT_COLUMNS, month).dropna()

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        append_idempotent(self.counts, batch_df, batch_id)

        (min_month,) = batch_df.agg(F.min("export_month")).first()
        start_month = F.lit(min_month).cast("string")
        counts = (
            self.counts.read()
            .filter(F.col("export_month") >= start_month)
            .select(*_STOCK_COUNT_COLUMNS)
        )
        hot_keys = HotKeys(counts, "item_id")
        if self.alerts.exists():
            counts = counts.unionByName(self._open_alerts_as_counts(start_month))
            counts = materialize(
                hot_keys.join(
                    counts, batch_df.select("item_id").distinct(), "left_semi"
                )
            )

        alerts = scan_repeatedly(counts, VERSION_ORDER, _build_alerts, hot_keys)
        replace_groups(
            self.alerts, alerts, ["row_id"], groups=counts.filter(_is_low_stock())
        )

    def _open_alerts_as_counts(self, month: Column) -> DataFrame:
        """Return the stock counts that triggered the alerts still open at the start of ``month``."""
        cleared_on = F.col("cleared_on")
        was_open = cleared_on.isNull() | (format_month(cleared_on) >= month)
        open_alerts = self.alerts.read().filter(
            (F.col("raised_month") < month) & was_open
        )
        return open_alerts.withColumnRenamed("raised_on", "export_date").select(
            *_STOCK_COUNT_COLUMNS
        )


def _is_low_stock() -> Column:
    return F.col("quantity") <= F.col("reorder_point")


def _build_alerts(counts: DataFrame, scan: WindowScanner) -> DataFrame:
    """Build one alert per run of consecutive low counts for an item, raised on the first count."""
    lagged_counts = scan(
        counts.withColumn("is_low", _is_low_stock()),
        {"previous": previous_row("is_low")},
    )
    transitions = lagged_counts.filter(
        ~F.col("is_low").eqNullSafe(F.col("previous.is_low"))
    )
    return (
        scan(transitions, {"next": next_row("export_date")})
        .filter("is_low")
        .select(
            "row_id",
            "item_id",
            "quantity",
            "reorder_point",
            F.col("export_date").alias("raised_on"),
            F.col("next.export_date").alias("cleared_on"),
            format_month(F.col("export_date")).alias("raised_month"),
        )
    )
