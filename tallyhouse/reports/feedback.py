"""Customer feedback reports. Each takes current, enriched feedback forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.numbers import pearson, percent_true
from tallyhouse.operators.reshape import with_percent_of_total
from tallyhouse.workspace import materialize


def is_negative() -> Column:
    return F.col("sentiment") == "Negative"


def customer_satisfaction(forms: DataFrame) -> DataFrame:
    """Aggregate ratings, sentiment and response time by month and type, keeping null groups."""
    return forms.groupBy(
        month_start(F.col("submitted_date")).alias("month"), "feedback_type"
    ).agg(
        F.avg("rating").alias("avg_rating"),
        F.count("*").alias("total_feedback"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_count"),
        F.avg("response_days").alias("avg_response_days"),
    )


def rating_distribution(forms: DataFrame) -> DataFrame:
    """Count forms per rating, sorted by rating ascending."""
    rated_df = forms.dropna(subset="rating")
    return rated_df.groupBy("rating").agg(F.count("*").alias("forms")).orderBy("rating")


def sentiment_distribution(forms: DataFrame) -> DataFrame:
    """Return the count and percentage of forms per sentiment."""
    return with_percent_of_total(
        forms.groupBy("sentiment").agg(F.count("*").alias("forms")), "forms"
    )


def type_scorecard(forms: DataFrame) -> DataFrame:
    """Return the average rating and response rate per feedback type, highest rated first."""
    return (
        forms.dropna(subset="feedback_type")
        .groupBy("feedback_type")
        .agg(
            F.count("*").alias("forms"),
            F.avg("rating").alias("avg_rating"),
            percent_true(F.col("responded")).alias("response_rate_pct"),
        )
        .orderBy(F.desc("avg_rating"), "feedback_type")
    )


def response_overview(forms: DataFrame) -> DataFrame:
    """Summarize rating, comment coverage, response rate and response time in a single row."""
    has_comment = F.col("has_comment")
    is_fast_response = F.col("responded_within_2days")
    return forms.agg(
        F.count("*").alias("forms"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(has_comment).alias("with_comment"),
        percent_true(has_comment).alias("comment_pct"),
        percent_true(F.col("responded")).alias("response_rate_pct"),
        F.avg(F.when(F.col("responded"), F.col("response_days"))).alias(
            "avg_response_days"
        ),
        F.count_if(is_fast_response).alias("within_2days"),
        percent_true(is_fast_response).alias("within_2days_pct"),
    )


def response_time_histogram(forms: DataFrame, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram of response time in days, including empty bins.

    Bins are half-open, ``[start, end)``, except for the last, which includes the maximum.
    """
    days = F.col("response_days")
    counts_df = materialize(
        forms.filter(F.col("responded") & days.isNotNull()).groupBy(days).count()
    )
    low, high = counts_df.agg(F.min(days), F.max(days)).first()
    if low is not None and low == high:
        low, high = low - 0.5, high + 0.5

    def bin_edge(index: Column | int) -> Column:
        start = F.lit(low).cast("double")
        end = F.lit(high).cast("double")
        return start + index * (end - start) / bins

    # Count the edges at or below each value, so a boundary value falls in the bin starting there.
    assigned_bin = 1 + sum(
        (days >= bin_edge(index)).cast("int") for index in range(1, bins)
    )
    binned_df = counts_df.select(F.lit(assigned_bin).alias("bin"), "count")
    all_bins_df = forms.sparkSession.range(0 if low is None else bins, numPartitions=1)
    bin_id = F.col("bin")
    return (
        binned_df.union(all_bins_df.select((F.col("id") + 1).cast("int"), F.lit(0)))
        .groupBy(bin_id)
        .agg(F.sum("count").alias("forms"))
        .select(
            bin_id,
            bin_edge(bin_id - 1).alias("bin_start"),
            bin_edge(bin_id).alias("bin_end"),
            "forms",
        )
        .orderBy(bin_id)
    )


def response_rating_correlation(forms: DataFrame) -> DataFrame:
    """Correlate response time with rating per channel, for forms that received a response."""
    rating = F.col("rating")
    is_fast_response = F.col("responded_within_2days")
    return (
        forms.filter("responded")
        .dropna(subset=["source", "rating", "response_days"])
        .groupBy("source")
        .agg(
            F.count("*").alias("forms"),
            F.avg(F.when(is_fast_response, rating)).alias("avg_rating_fast"),
            F.avg(F.when(~is_fast_response, rating)).alias("avg_rating_slow"),
            pearson(F.col("response_days"), rating).alias("correlation"),
        )
    )
