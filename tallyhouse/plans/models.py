"""Model backtests that publish holdout error metrics, and forecasts that apply the models."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY
from tallyhouse.models import deal_win, revenue, sentiment, stock_level
from tallyhouse.models.evaluation import publish_evaluation
from tallyhouse.plans.inputs import read_enriched_versions, read_latest_records
from tallyhouse.workspace import materialize, new_scratch_folder

DEFAULT_CUTOFF = date(2024, 7, 1)


def deal_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict win probability for deals created since ``cutoff``, training on earlier deals."""
    predictions_df = deal_win.predict_wins(
        read_latest_records(spark, data_dir, OPPORTUNITIES), cutoff
    )
    return _evaluate_predictions(predictions_df, deal_win.evaluate, output_dir)


def comment_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the sentiment of each comment, training on rated comments before ``cutoff``."""
    predictions_df = sentiment.predict_sentiment(
        read_latest_records(spark, data_dir, FEEDBACK), cutoff
    )
    return _evaluate_predictions(predictions_df, sentiment.evaluate, output_dir)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = date(2023, 1, 1),
    history_months: int = 21,
) -> DataFrame:
    """Return forecast and actual won revenue per region for three months past the training period."""
    deals_df = read_latest_records(spark, data_dir, OPPORTUNITIES)
    forecasts_df = revenue.forecast_revenue(deals_df, first_month, history_months)
    return _evaluate_predictions(forecasts_df, revenue.evaluate, output_dir)


def stock_level_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's latest stock level from its earlier inventory counts."""
    forecasts_df = stock_level.forecast_stock(
        read_enriched_versions(spark, data_dir, INVENTORY)
    )
    return _evaluate_predictions(forecasts_df, stock_level.evaluate, output_dir)


def open_deal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast open deal revenue per region and month, with both sales team and model estimates."""
    return deal_win.forecast_open_deal_revenue(
        read_latest_records(spark, data_dir, OPPORTUNITIES)
    )


def stock_runout_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast days until stockout for each item and flag those that need reordering now."""
    return stock_level.forecast_stockouts(
        read_enriched_versions(spark, data_dir, INVENTORY)
    )


def _evaluate_predictions(
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], dict],
    output_dir: str | None,
) -> DataFrame:
    spark = predictions_df.sparkSession
    predictions_df = materialize(predictions_df)
    publish_evaluation(
        spark,
        evaluate(predictions_df),
        output_dir or new_scratch_folder(spark, "model"),
    )
    return predictions_df
