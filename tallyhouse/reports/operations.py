"""Operational reports on loads and nightly runs, built from the load history and step log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_seconds, format_month
from tallyhouse.functions.numbers import percent
from tallyhouse.operators.ordered import next_row, apply_window_scans, preceding_sum
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.skew import HotKeys

STARTED = "STARTED"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

# Step name used for the final log entry of a run.
WHOLE_RUN = "run"

STEP_SLA_SECONDS = 30 * 60


def load_summary(history_df: DataFrame) -> DataFrame:
    """Count batches and records per load date and entity, most recent date first."""
    return (
        history_df.groupBy(
            F.col("load_timestamp").cast("date").alias("load_date"), "entity"
        )
        .agg(
            F.count("*").alias("batches"),
            F.sum("records_loaded").alias("total_records"),
        )
        .orderBy(F.desc("load_date"), "entity")
    )


def run_summaries(log_df: DataFrame) -> DataFrame:
    """Return each run's duration and its counts of completed and failed log entries.

    ``success_rate`` divides by all entries, including STARTED, as legacy dashboards expect.
    ``finished_success_pct`` divides by COMPLETED and FAILED entries only.
    """
    status = F.col("status")
    started_at = F.min("logged_at")
    ended_at = F.max("logged_at")
    num_completed = F.count_if(status == COMPLETED)
    num_failed = F.count_if(status == FAILED)
    return (
        _deduplicate_log(log_df)
        .groupBy("run_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            elapsed_seconds(started_at, ended_at).alias("duration_seconds"),
            F.count("*").alias("total_steps"),
            num_completed.alias("steps_completed"),
            num_failed.alias("steps_failed"),
            percent(num_completed, F.count("*")).alias("success_rate"),
            percent(num_completed, num_completed + num_failed).alias(
                "finished_success_pct"
            ),
        )
    )


def step_baselines(log_df: DataFrame) -> DataFrame:
    """Aggregate attempts, retries, failures, durations and SLA breaches by step and month.

    An attempt ends at the step's next log entry if that entry is COMPLETED or FAILED. Otherwise
    it counts as unfinished.
    """
    is_start = F.col("status") == STARTED
    month = format_month(F.col("logged_at")).alias("month")
    scans = {
        "next": next_row("status", "logged_at"),
        "earlier_starts": preceding_sum(is_start.cast("int")),
    }
    step_keys = ["run_id", "step"]
    entries_df = apply_window_scans(
        _deduplicate_log(log_df),
        step_keys,
        ["entry_no"],
        scans,
        HotKeys(log_df, *step_keys),
    )

    end_status = F.when(
        F.col("next.status").isin(COMPLETED, FAILED), F.col("next.status")
    )
    duration_seconds = elapsed_seconds(F.col("logged_at"), F.col("next.logged_at"))
    attempts_df = entries_df.filter(is_start).select(
        "step",
        month,
        "earlier_starts",
        end_status.alias("ending"),
        F.when(end_status.isNotNull(), duration_seconds).alias("seconds"),
        F.when(end_status == COMPLETED, duration_seconds).alias("completed_seconds"),
    )
    aggregations = [
        F.count("*").alias("attempts"),
        F.count_if(F.col("earlier_starts") > 0).alias("retries"),
        F.count_if(F.col("ending") == FAILED).alias("failed"),
        F.count_if(F.col("ending").isNull()).alias("unfinished"),
        F.avg("completed_seconds").alias("avg_seconds"),
        F.count_if(F.col("seconds") > STEP_SLA_SECONDS).alias("over_limit"),
    ]
    baselines_df = exact_quantiles(
        attempts_df,
        ["step", "month"],
        "completed_seconds",
        {"median_seconds": 0.5},
        also=aggregations,
        hot=HotKeys(log_df.filter(is_start).select("step", month), "step", "month"),
    )
    return baselines_df.select(*baselines_df.drop("over_limit").columns, "over_limit")


def _deduplicate_log(log_df: DataFrame) -> DataFrame:
    """Drop duplicate log entries caused by redelivery."""
    return log_df.select("run_id", "entry_no", "logged_at", "step", "status").distinct()
