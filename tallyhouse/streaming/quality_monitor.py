"""Monitor a stream for null values, duplicates and late-arriving records per export date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import total
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.sinks.merges import append_idempotent, replace_groups
from tallyhouse.streaming.job import StreamJob
from tallyhouse.workspace import materialize

LATE_AFTER_DAYS = 1


class QualityMonitor(StreamJob):
    """Maintain daily data quality metrics from a stream of an entity's raw records.

    Duplicates can arrive at any time, so each distinct record is stored as a SHA-256 digest with
    its counts. A micro-batch only appends to this state and recomputes the affected export dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, entity: Entity, limits: QualityLimits
    ):
        super().__init__(spark, path)
        self.fields = list(entity.fields)
        self.limits = limits
        self.seen = self.table("seen", "export_month", "export_date")
        self.daily = self.table("daily")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            format_month(F.col("export_date")).alias("export_month"),
            "export_date",
            _digest(stream_df, self.fields).alias("digest"),
            F.array(*[F.col(name).isNull() for name in self.fields]).alias("nulls"),
            (F.datediff("arrived_at", "export_date") > LATE_AFTER_DAYS).alias(
                "is_late"
            ),
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        digest_counts = materialize(
            batch_df.groupBy("export_month", "export_date", "digest", "nulls").agg(
                F.count("*").alias("copies"), F.count_if("is_late").alias("late_copies")
            )
        )
        append_idempotent(self.seen, digest_counts, batch_id)

        months, dates = digest_counts.agg(
            *map(F.collect_set, ("export_month", "export_date"))
        ).first()
        affected_counts = self.seen.read(months).filter(
            F.col("export_date").isin(dates)
        )
        replace_groups(self.daily, self._figures(affected_counts), ["export_date"])

    def _figures(self, digest_counts: DataFrame) -> DataFrame:
        occurrences = F.col("copies")
        null_counts = [
            total(F.when(F.get("nulls", index), occurrences))
            for index in range(len(self.fields))
        ]
        record_count = F.sum(occurrences)
        duplicate_count = record_count - F.count_distinct("digest")
        exceeds_null_limit = (
            F.greatest(*null_counts) * 100 > record_count * self.limits.max_missing_pct
        )
        exceeds_duplicate_limit = (
            duplicate_count * 100 > record_count * self.limits.max_duplicate_pct
        )
        return digest_counts.groupBy("export_date").agg(
            record_count.alias("records"),
            sum(null_counts).alias("missing_cells"),
            duplicate_count.alias("duplicate_rows"),
            F.sum("late_copies").alias("late_rows"),
            (exceeds_null_limit | exceeds_duplicate_limit).alias("breach"),
        )


def _digest(df: DataFrame, fields: list[str]) -> Column:
    # Add 0.0 to normalize -0.0 to 0.0. They compare equal but would serialize differently.
    dtypes = dict(df.dtypes)
    columns = [
        (F.col(c) + 0.0).alias(c) if dtypes[c] == "double" else F.col(c) for c in fields
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
