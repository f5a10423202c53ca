"""Test model performance on holdout data and check for target leakage."""

import json
from datetime import date

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, FEEDBACK, INVENTORY
from tallyhouse.models import deal_win, revenue, sentiment, stock_level
from tallyhouse.plans import models
from tallyhouse.plans.inputs import read_enriched_versions, read_latest_records
from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.runs import get_latest_run_dir
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

CUTOFF = models.DEFAULT_CUTOFF


def read_evaluation(spark, output_dir) -> dict:
    run_folder = Folder(spark, get_latest_run_dir(spark, str(output_dir)))
    return json.loads(run_folder.read_text("evaluation.json"))


def test_win_probabilities_rank_holdout_deals_without_leakage(
    spark, sample_dir, tmp_path
):
    predictions = models.deal_win_model(spark, sample_dir, str(tmp_path))
    deals = read_latest_records(spark, sample_dir, OPPORTUNITIES)
    is_holdout = F.col("created_date").cast("date") >= CUTOFF
    assert collect_sorted_tuples(predictions, "row_id") == collect_sorted_tuples(
        deals.where(is_holdout), "row_id"
    )

    rows = predictions.collect()
    won, lost = (
        [row.win_probability for row in rows if row.won is label]
        for label in (True, False)
    )
    roc_auc = sum((a > b) + (a == b) / 2 for a in won for b in lost) / (
        len(won) * len(lost)
    )
    assert roc_auc > 0.7
    assert read_evaluation(spark, tmp_path)["roc_auc"] == pytest.approx(roc_auc)

    relabeled_df = deals.withColumn(
        "stage", F.when(is_holdout, "Closed Lost").otherwise(F.col("stage"))
    )
    rerun_df = deal_win.predict_wins(relabeled_df, CUTOFF).select(
        "row_id", "win_probability"
    )
    original_probabilities = {row.row_id: row.win_probability for row in rows}
    assert dict(rerun_df.collect()) == pytest.approx(original_probabilities)


def test_open_deal_forecast_approximates_actual_revenue_in_backtest(spark, sample_dir):
    closed_df = read_latest_records(spark, sample_dir, OPPORTUNITIES).where(
        "stage in ('Closed Won', 'Closed Lost')"
    )
    is_holdout = F.col("created_date").cast("date") >= CUTOFF
    reopened_df = closed_df.withColumn(
        "stage", F.when(is_holdout, "Quoted").otherwise(F.col("stage"))
    )
    forecast_pdf = pd.DataFrame(
        collect_dicts(deal_win.forecast_open_deal_revenue(reopened_df))
    )

    holdout_pdf = pd.DataFrame(collect_dicts(closed_df.where(is_holdout)))
    assert forecast_pdf.open_deals.sum() == len(holdout_pdf)
    assert forecast_pdf.open_amount.sum() == pytest.approx(holdout_pdf.amount.sum())
    won_amount = holdout_pdf.amount[holdout_pdf.stage == "Closed Won"].sum()
    assert forecast_pdf.modelled_amount.sum() == pytest.approx(won_amount, rel=0.1)


def test_sentiment_is_predicted_from_comment_text_only(spark, sample_dir, tmp_path):
    predictions = models.comment_sentiment_model(spark, sample_dir, str(tmp_path))
    labeled_pdf = pd.DataFrame(collect_dicts(predictions)).dropna(
        subset="rated_sentiment"
    )
    accuracy = (labeled_pdf.rated_sentiment == labeled_pdf.predicted_sentiment).mean()
    assert accuracy > 0.8
    assert read_evaluation(spark, tmp_path)["accuracy"] == pytest.approx(accuracy)

    is_holdout = F.col("submitted_date").cast("date") >= CUTOFF
    perturbed_df = read_latest_records(spark, sample_dir, FEEDBACK).withColumns(
        {
            "rating": F.when(is_holdout, 1).otherwise(F.col("rating")),
            "sentiment": F.when(is_holdout, "Negative").otherwise(F.col("sentiment")),
            "comment": F.upper("comment"),
        }
    )
    columns = ("row_id", "predicted_sentiment")
    rerun_df = sentiment.predict_sentiment(perturbed_df, CUTOFF)
    assert collect_sorted_tuples(rerun_df, *columns) == collect_sorted_tuples(
        predictions, *columns
    )


def test_revenue_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = models.revenue_forecast(spark, data_dir)
    deals = read_latest_records(spark, data_dir, OPPORTUNITIES)
    won_df = deals.where("stage = 'Closed Won'").selectExpr(
        "region", "left(string(close_date), 7) AS month", "amount"
    )
    monthly_revenue = (
        pd.DataFrame(collect_dicts(won_df)).groupby(["region", "month"]).amount.sum()
    )
    historical_means = (
        monthly_revenue.loc[:, "2023-01":"2024-09"].groupby("region").sum() / 21
    )

    rows = result.collect()
    assert len(rows) == 3 * len(historical_means)
    for row in rows:
        expected = (
            monthly_revenue.get((row.region, row.month), 0),
            historical_means[row.region],
        )
        assert (row.actual, row.baseline) == pytest.approx(expected)
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error < 0.5 * sum(abs(row.baseline - row.actual) for row in rows)

    rerun_df = revenue.forecast_revenue(
        deals.where("close_date < '2024-10-01'"), date(2023, 1, 1), 21
    )
    assert_same_rows(
        collect_dicts(rerun_df.drop("actual")), collect_dicts(result.drop("actual"))
    )


def test_stock_forecast_outperforms_last_value_baseline(spark, sample_dir):
    result = models.stock_level_forecast(spark, sample_dir)
    versions = read_enriched_versions(spark, sample_dir, INVENTORY).dropna(
        subset=["item_id", "quantity", "last_updated"]
    )
    histories = {}
    for row in versions.orderBy("last_updated", "row_id").collect():
        histories.setdefault(row.item_id, {})[row.last_updated] = row.quantity
    assert collect_sorted_tuples(result.drop("forecast")) == sorted(
        (item_id, max(history), *list(history.values())[:-3:-1])
        for item_id, history in histories.items()
        if len(history) >= 4
    )
    result_pdf = pd.DataFrame(collect_dicts(result))
    median_errors = (
        result_pdf[["forecast", "previous"]]
        .sub(result_pdf.actual, axis=0)
        .abs()
        .median()
    )
    assert median_errors.forecast < 0.3 * median_errors.previous

    is_latest = F.col("last_updated") == F.max("last_updated").over(
        Window.partitionBy("item_id")
    )
    masked_df = versions.withColumn(
        "quantity", F.when(is_latest, 9999).otherwise(F.col("quantity"))
    )
    rerun_df = stock_level.forecast_stock(masked_df)
    assert_same_rows(
        collect_dicts(rerun_df.drop("actual")), collect_dicts(result.drop("actual"))
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    ("plan", "valid"),
    [
        (models.deal_win_model, "win_probability between 0 and 1"),
        (
            models.comment_sentiment_model,
            "predicted_sentiment rlike 'Negative|Neutral|Positive'",
        ),
        (models.open_deal_forecast, "not isnan(modelled_amount)"),
        (models.revenue_forecast, "forecast between 0 and 1e300"),
        (models.stock_level_forecast, "forecast between 0 and 1e300"),
    ],
)
def test_predictions_are_valid_for_edge_case_rows(spark, odd_dir, plan, valid):
    assert set(collect_sorted_tuples(plan(spark, odd_dir).selectExpr(valid))) == {
        (True,)
    }
