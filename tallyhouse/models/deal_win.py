"""Predict a deal's win probability from the features available when it is created.

The model is an L2-regularized logistic regression on the log amount and hashed categorical
features. Feature hashing needs no vocabulary, so it handles unseen values and bounds model size.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.enrichment import is_closed, deal_outcome
from tallyhouse.operators.ordered import scan_in_slices, preceding_sum
from tallyhouse.workspace import materialize

CATEGORICAL_COLUMNS = ("customer", "product", "region", "sales_rep")

# Centres the amount feature near 0, and is imputed for deals without a positive amount.
TYPICAL_AMOUNT = 50_000

# Regularization strength, in rows: a customer or product needs a few dozen closed deals before its
# own win rate outweighs the overall rate.
SHRINKAGE = 8.0

# Number of hash buckets, independent of data volume.
NUM_FEATURES = 2**18

# Training normally converges in far fewer iterations; reaching this limit raises an error.
MAX_ITERATIONS = 2_000


def predict_wins(deals_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on the closed deals created before ``cutoff``, and score all deals created since."""
    is_held_out = F.col("created_date").cast("date") >= cutoff
    return _score(deals_df, is_held_out, keep=["row_id", "opportunity_id"])


def forecast_open_deal_revenue(deals_df: DataFrame) -> DataFrame:
    """Return the expected revenue from open deals by region and planned close month.

    ``stated_amount`` weights each deal by the probability that sales staff entered, and
    ``modelled_amount`` by the probability from a model trained on all closed deals.
    """
    month = format_month(F.col("close_date")).alias("close_month")
    scored_df = _score(
        deals_df,
        ~is_closed(),
        keep=["region", "close_date", "amount", "weighted_amount"],
    )
    return scored_df.groupBy("region", month).agg(
        F.count("*").alias("open_deals"),
        total("amount").alias("open_amount"),
        total("weighted_amount").alias("stated_amount"),
        total(F.col("amount") * F.col("win_probability")).alias("modelled_amount"),
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute the exact ROC AUC over the scored deals that have closed."""
    won = F.col("won_deals")
    lost = F.col("lost_deals")
    counts_df = (
        predictions.dropna(subset="won")
        .groupBy("win_probability")
        .agg(
            F.count_if("won").alias("won_deals"),
            F.count_if(~F.col("won")).alias("lost_deals"),
        )
    )
    ranked_df = scan_in_slices(
        counts_df, [], ["win_probability"], {"lost_below": preceding_sum(lost)}
    )
    concordant_pairs = F.sum(won * (F.col("lost_below") + lost / 2))
    metrics_df = ranked_df.agg(
        F.sum(won + lost).alias("closed_deals"),
        F.try_divide(concordant_pairs, F.sum(won) * F.sum(lost).cast("double")).alias(
            "roc_auc"
        ),
    )
    return metrics_df.first().asDict()


def _score(deals_df: DataFrame, should_score: Column, keep: list[str]) -> DataFrame:
    """Score the deals matching ``should_score`` with a model trained on the other closed deals.

    Returns the ``keep`` columns, ``won`` and ``win_probability``.
    """
    amount = F.col("amount")
    log_amount = F.when(
        amount.between(1, 1e15), F.log(amount / TYPICAL_AMOUNT)
    ).otherwise(0.0)
    features_df = materialize(
        deals_df.select(
            *dict.fromkeys([*keep, *CATEGORICAL_COLUMNS]),
            log_amount.alias("log_amount"),
            deal_outcome().alias("won"),
            should_score.alias("is_scored"),
        )
    )
    training_df = features_df.filter(~F.col("is_scored") & F.col("won").isNotNull())
    scoring_df = features_df.filter("is_scored")
    n_closed, n_won = training_df.agg(F.count("*"), F.count_if("won")).first()

    if 0 < n_won < n_closed:
        hasher = FeatureHasher(
            inputCols=[*CATEGORICAL_COLUMNS, "log_amount"],
            outputCol="features",
            numFeatures=NUM_FEATURES,
        )
        estimator = LogisticRegression(
            regParam=SHRINKAGE / n_closed, standardization=False, maxIter=MAX_ITERATIONS
        )
        labelled_df = training_df.withColumn("label", F.col("won").cast("int"))
        model = estimator.fit(hasher.transform(labelled_df))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The win model has not converged in {MAX_ITERATIONS} steps"
            )
        scoring_df = model.transform(hasher.transform(scoring_df))
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((n_won + 1) / (n_closed + 2))
    return scoring_df.select(*keep, "won", probability.alias("win_probability"))
