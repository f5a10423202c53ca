"""Monitor the step log and report whether each nightly run completed, failed or stalled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import elapsed_seconds, format_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.operators.versions import Versioning
from tallyhouse.reports.operations import (
    COMPLETED,
    FAILED,
    STARTED,
    STEP_SLA_SECONDS,
    WHOLE_RUN,
)
from tallyhouse.sinks.merges import replace_groups, upsert
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import materialize

_STATE_KEY = ["run_id", "step", "status", "failure_no"]
_MAX_AGG_COLUMNS = ["entry_no", "logged_at"]


class RunAlerts(StreamJob):
    """Track run status from a stream of step log entries.

    The stream itself is stateless. A state table stores the latest entry per run, step and status,
    with a separate row for each failure. It holds only max aggregates, so duplicate, late and
    replayed entries need no special handling.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.states = self.table("states", "month")
        self.notices = self.table("notices", "month")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failure_no = F.when(F.col("status") == FAILED, F.col("entry_no"))
        return stream_df.withColumn("failure_no", failure_no).select(
            *_STATE_KEY, *_MAX_AGG_COLUMNS
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = materialize(_get_latest_entries(batch_df))
        if self.states.exists():
            join_key = F.struct(*_STATE_KEY)
            updated_keys = broadcast_if_small(updates.select(join_key.alias("_key")))
            existing_states = self.states.read().join(
                updated_keys, join_key == F.col("_key"), "left_semi"
            )
            updates = materialize(
                _get_latest_entries(updates.unionByName(existing_states))
            )
        replace_groups(self.states, updates, _STATE_KEY)
        run_outcomes = updates.filter(_is_run_end()).select(
            "run_id", "entry_no", "logged_at", F.col("status").alias("outcome"), "month"
        )
        upsert(self.notices, run_outcomes, Versioning("run_id", ("entry_no",)))

    def runs(self) -> DataFrame:
        """Return each run's outcome, failed attempt count and the step to resume from.

        A run with no outcome is stalled if its last entry is more than 30 minutes older than the
        latest entry in the log.
        """
        states = self.states.read()
        steps = states.groupBy("run_id", "step").agg(
            F.max("logged_at").alias("last_seen"),
            F.max("entry_no").alias("last_entry"),
            F.max_by("status", "entry_no").isin(STARTED, FAILED).alias("is_unfinished"),
            F.max_by("status", F.when(_is_run_end(), F.col("entry_no"))).alias(
                "outcome"
            ),
            F.count("failure_no").alias("failures"),
        )
        is_step = F.col("step") != WHOLE_RUN
        resume_entry = F.when(is_step & F.col("is_unfinished"), F.col("last_entry"))
        runs = steps.groupBy("run_id").agg(
            F.max("outcome").alias("outcome"),
            F.max("last_seen").alias("last_seen"),
            total(F.when(is_step, F.col("failures"))).alias("failed_attempts"),
            F.min_by("step", resume_entry).alias("resume_step"),
        )
        idle_seconds = elapsed_seconds(
            F.col("last_seen"), states.agg(F.max("logged_at")).scalar()
        )
        fallback_outcome = F.when(idle_seconds > STEP_SLA_SECONDS, "STALLED").otherwise(
            "RUNNING"
        )
        return runs.withColumn("outcome", F.coalesce("outcome", fallback_outcome))


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    latest = entries.groupBy(*_STATE_KEY).agg(
        *[F.max(name).alias(name) for name in _MAX_AGG_COLUMNS]
    )
    return latest.withColumn("month", format_month(F.col("logged_at")))


def _is_run_end() -> Column:
    return (F.col("step") == WHOLE_RUN) & F.col("status").isin(COMPLETED, FAILED)
