"""Forecast stock levels from stock counts. Both forecasts take the full enriched version history.

Stock follows a sawtooth pattern: it declines at the item's usage rate and is replenished on
delivery. The rate is the median over the item's declines, which makes it robust to miscounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_seconds
from tallyhouse.operators.cleaning import all_present
from tallyhouse.operators.ordered import next_row, previous_row, apply_window_scans
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import HotKeys

MIN_COUNTS = 4
SECONDS_PER_DAY = 86_400


def forecast_stock(versions_df: DataFrame) -> DataFrame:
    """Hold out each item's latest stock count, and forecast it from the item's earlier counts.

    An item that was out of stock, or at or below its lowest pre-delivery level, is expected to be
    fully restocked.
    """
    is_held_out = F.col("after").isNull()
    training_qty = F.when(~is_held_out, F.col("quantity").cast("double"))
    prev_qty = F.col("before.quantity")
    is_delivery = training_qty > F.greatest(prev_qty * 2.0, F.lit(0.0))
    held_out = F.struct(
        F.col("last_updated").alias("forecast_for"),
        F.col("quantity").alias("actual"),
        prev_qty.alias("previous"),
        _days_since_count().alias("days_ahead"),
    )
    items_df = _compute_usage_rates(
        versions_df,
        training_qty,
        F.count("*").alias("counts"),
        F.min(F.when(is_delivery, prev_qty)).alias("delivery_at"),
        F.coalesce(F.min(F.when(is_delivery, training_qty)), F.max(training_qty)).alias(
            "full_level"
        ),
        F.max(F.when(is_held_out, held_out)).alias("held_out"),
    )

    last_qty = F.col("previous")
    usage = F.coalesce("use_per_day", F.lit(0.0)) * F.col("days_ahead")
    is_restock_due = last_qty <= F.greatest("delivery_at", F.lit(0))
    forecast = F.when(is_restock_due, F.col("full_level")).otherwise(last_qty - usage)
    return (
        items_df.filter(F.col("counts") >= MIN_COUNTS)
        .select("*", "held_out.*")
        .withColumn("forecast", F.greatest(forecast, F.lit(0.0)))
        .select("item_id", "forecast_for", "actual", "previous", "forecast")
    )


def forecast_stockouts(versions_df: DataFrame) -> DataFrame:
    """Estimate days to stockout from each item's latest count, and flag those within lead time.

    The day estimates are null for in-stock items with no observed decline.
    """
    latest = F.struct("last_updated", "quantity", "reorder_point", "lead_time_days")
    qty = F.col("quantity").cast("double")
    items_df = _compute_usage_rates(versions_df, qty, F.max(latest).alias("latest"))

    def days_until(level: Column) -> Column:
        days = F.try_divide(qty - level, F.col("use_per_day"))
        return F.when(qty <= level, 0.0).otherwise(days)

    days_left = days_until(F.lit(0))
    return items_df.select(
        "item_id",
        "latest.*",
        "use_per_day",
        days_until(F.col("reorder_point")).alias("days_to_reorder"),
        days_left.alias("days_left"),
        F.coalesce(days_left <= F.col("lead_time_days"), F.lit(False)).alias(
            "order_now"
        ),
    )


def evaluate(forecasts: DataFrame) -> dict:
    """Return the approximate median absolute errors of the forecast and a no-change baseline."""

    def median_error(name: str) -> Column:
        error = F.abs(F.col(name).cast("double") - F.col("actual"))
        return F.percentile_approx(error, 0.5).alias(f"{name}_median_error")

    errors = map(median_error, ("forecast", "previous"))
    return forecasts.agg(F.count("*").alias("items"), *errors).first().asDict()


def _compute_usage_rates(
    versions_df: DataFrame, qty: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute each item's ``use_per_day`` from the stock counts where ``qty`` is not null.

    ``qty`` and ``extra_aggs`` can reference the adjacent counts as ``before`` and ``after``.
    """
    value_cols = ("quantity", "reorder_point", "lead_time_days")
    counts_df = (
        versions_df.filter(all_present("item_id", "quantity"))
        .groupBy("item_id", "last_updated")
        .agg(*[F.max_by(name, "row_id").alias(name) for name in value_cols])
        .dropna(subset="last_updated")
    )
    hot_keys = HotKeys(versions_df, "item_id")
    lag_lead = {
        "before": previous_row("last_updated", "quantity"),
        "after": next_row("quantity"),
    }
    windowed_df = apply_window_scans(
        counts_df, ["item_id"], ["last_updated"], lag_lead, hot_keys
    )

    prev_qty = F.col("before.quantity")
    usage_rate = F.when(
        (prev_qty > 0) & (qty <= prev_qty), (prev_qty - qty) / _days_since_count()
    )
    return exact_quantiles(
        windowed_df.withColumn("use", usage_rate),
        ["item_id"],
        "use",
        {"use_per_day": 0.5},
        also=extra_aggs,
        hot=hot_keys,
    )


def _days_since_count() -> Column:
    return (
        elapsed_seconds(F.col("before.last_updated"), F.col("last_updated"))
        / SECONDS_PER_DAY
    )
