"""Forecast won revenue per region and month."""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month, month_start
from tallyhouse.functions.numbers import total
from tallyhouse.operators.enrichment import is_won

# Half-life of the regression weights, which decay exponentially with age.
HALF_LIFE_MONTHS = 12


def forecast_revenue(
    deals_df: DataFrame, first_month: date, history_months: int, horizon: int = 3
) -> DataFrame:
    """Train on ``history_months`` months and forecast the next ``horizon`` months.

    Fits a weighted least-squares regression of monthly revenue on the log of the month index for
    each region, which suits growth that levels off. The output includes the ``forecast``, the
    ``actual`` revenue and the historical mean as ``baseline``.
    """
    start = F.lit(first_month)
    month_index = (
        F.months_between(month_start(F.col("close_date")), start).cast("int") + 1
    )
    monthly_df = (
        deals_df.filter(is_won() & F.col("region").isNotNull())
        .groupBy("region", month_index.alias("number"))
        .agg(total("amount").alias("revenue"))
        .filter(F.col("number").between(1, history_months + horizon))
    )

    # Months without revenue add nothing to these sums, so no gap filling is needed.
    weights, log_mean, log_var = _compute_regression_constants(history_months)
    past_revenue = F.when(F.col("number") <= history_months, F.col("revenue"))
    weighted = past_revenue * F.get(F.lit(weights), F.col("number") - 1)
    forecast_months = range(history_months + 1, history_months + horizon + 1)
    actuals = [
        F.struct(
            F.lit(month).alias("number"),
            total(F.when(F.col("number") == month, F.col("revenue"))).alias("actual"),
        )
        for month in forecast_months
    ]
    regions_df = monthly_df.groupBy("region").agg(
        (F.sum(past_revenue) / history_months).alias("baseline"),
        F.sum(weighted).alias("level"),
        F.try_divide(
            F.sum(weighted * (F.log("number") - log_mean)), F.lit(log_var)
        ).alias("slope"),
        F.array(*actuals).alias("months"),
    )

    trend = F.col("level") + F.coalesce("slope", F.lit(0.0)) * (
        F.log("number") - log_mean
    )
    horizon_df = regions_df.filter(F.col("baseline").isNotNull()).select(
        "*", F.inline("months")
    )
    return horizon_df.select(
        "region",
        format_month(F.add_months(start, F.col("number") - 1)).alias("month"),
        "actual",
        "baseline",
        F.when((trend > 0) & (trend < math.inf), trend)
        .otherwise(0.0)
        .alias("forecast"),
    )


def evaluate(forecasts: DataFrame) -> dict:
    """Return the total absolute error of the forecast and of the baseline."""
    errors = [
        total(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecasts.agg(*errors).first().asDict()


def _compute_regression_constants(n_months: int) -> tuple[list[float], float, float]:
    """Return the normalized weights and the weighted mean and variance of the log month index."""
    indices = np.arange(1, n_months + 1)
    weights = 2.0 ** (indices / HALF_LIFE_MONTHS)
    weights /= weights.sum()
    log_mean = weights @ np.log(indices)
    return (
        weights.tolist(),
        float(log_mean),
        float(weights @ (np.log(indices) - log_mean) ** 2),
    )
