"""Classify comment sentiment with a model trained on rated comments."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import materialize

FEATURE_BITS = 16
FALLBACK_SENTIMENT = "Neutral"

# Matches a word, or a single symbol such as an emoji.
_TOKEN = r"[\p{L}\p{N}']+|\p{So}"


def predict_sentiment(feedback_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on rated comments submitted before ``cutoff``, and classify all remaining comments.

    The model is multinomial naive Bayes on hashed unigrams and bigrams, so that ``not helpful``
    differs from ``helpful``. It trains in one pass and does not truncate comments.
    """
    is_rated = F.col("rating").isNotNull()
    is_training = is_rated & (F.col("submitted_date").cast("date") < cutoff)
    # Uppercase first, so letters such as the German sharp s case-fold like their uppercase forms.
    words = F.regexp_extract_all(F.lower(F.upper("comment")), F.lit(_TOKEN), 0)
    comments_df = materialize(
        feedback_df.filter(F.col("comment") != "").select(
            "row_id",
            "feedback_id",
            F.when(is_rated, F.col("sentiment")).alias("rated_sentiment"),
            words.alias("words"),
            F.coalesce(is_training, F.lit(False)).alias("is_training"),
        )
    )
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=2**FEATURE_BITS, binary=True
    )
    features_df = hasher.transform(
        comments_df.withColumn("terms", _append_bigrams(F.col("words")))
    )
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter(~F.col("is_training"))

    (classes,) = training_df.agg(F.sort_array(F.collect_set("rated_sentiment"))).first()
    if len(classes) > 1:
        label = F.array_position(F.lit(classes), F.col("rated_sentiment")) - 1
        scoring_df = (
            NaiveBayes()
            .fit(training_df.withColumn("label", label))
            .transform(scoring_df)
        )
        predicted = F.get(F.lit(classes), F.col("prediction").cast("int"))
    else:
        predicted = F.lit(classes[0] if classes else FALLBACK_SENTIMENT)
    return scoring_df.select(
        "row_id",
        "feedback_id",
        "rated_sentiment",
        predicted.alias("predicted_sentiment"),
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute accuracy over the classified feedback forms that have a rating."""
    is_correct = (F.col("predicted_sentiment") == F.col("rated_sentiment")).cast("int")
    metrics_df = predictions.agg(
        F.count("rated_sentiment").alias("rated_forms"),
        F.avg(is_correct).alias("accuracy"),
    )
    return metrics_df.first().asDict()


def _append_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    bigrams = F.zip_with(
        words, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.concat(words, F.array_compact(bigrams))
