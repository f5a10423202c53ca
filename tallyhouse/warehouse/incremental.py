"""Incrementally load landed rows by arrival date and track daily merge statistics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions.dates import format_month
from tallyhouse.functions.numbers import total
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.tables import Table
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize


def load_new_days(
    entity: Entity,
    records_df: DataFrame,
    warehouse: Warehouse,
    through: date | None = None,
) -> DataFrame:
    """Upsert pending rows up to and including ``through``; return merge statistics for all days.

    A checkpoint table tracks the key and version of each loaded row, so a day can be loaded over
    multiple runs. Statistics are recomputed from the earliest day with new rows. The checkpoint is
    written last, so an interrupted run is safe to retry.
    """
    spark = warehouse.spark
    prefix = f"{warehouse.path}/{entity.table}"
    stats_table = Table(spark, f"{prefix}_daily_loads")
    checkpoint_table = Table(spark, f"{prefix}_loaded_arrivals", "load_month")

    incoming_df = records_df.withColumn("load_date", F.col("arrived_at").cast("date"))
    incoming_df = incoming_df.withColumn("load_month", format_month(F.col("load_date")))
    if through:
        incoming_df = incoming_df.filter(F.col("load_date") <= through)
    checkpoint_cols = [entity.key, "export_date", "row_id", "load_date", "load_month"]

    if checkpoint_table.exists():
        loaded_df = checkpoint_table.read()
        incoming_df = materialize(_find_pending_arrivals(incoming_df, loaded_df))
        (start_date,) = incoming_df.agg(F.min("load_date")).first()
        if start_date is None:
            return stats_table.read()
        is_earlier = F.col("load_date") < start_date
        affected_df = stack(
            [loaded_df.filter(~is_earlier), incoming_df.select(*checkpoint_cols)]
        )
        new_stats_df = count_daily_merge_outcomes(
            entity, affected_df, earlier=loaded_df.filter(is_earlier)
        )
        stats_df = stack([stats_table.read().filter(is_earlier), new_stats_df])
    else:
        stats_df = count_daily_merge_outcomes(entity, incoming_df)

    warehouse.upsert(entity, incoming_df)
    # An unpartitioned window is safe here because there is only one row per day.
    stats_table.replace(
        stats_df.withColumn(
            "rows_after", F.sum("inserted").over(Window.orderBy("load_date"))
        )
    )
    checkpoint_table.append(incoming_df.select(*checkpoint_cols))
    return stats_table.read()


def count_daily_merge_outcomes(
    entity: Entity, incoming_df: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Count received, inserted, replaced, stale and superseded rows per ``load_date``.

    Each day's latest version of a key is compared with the latest from all previous days, including
    rows in ``earlier``. That day's other versions count as superseded. Rows with a null key always
    count as inserted.
    """
    key = F.col(entity.key)
    max_version = F.max(F.struct("export_date", "row_id")).alias("version")
    daily_df = incoming_df.groupBy(key, "load_date").agg(
        F.count("*").alias("received"), max_version
    )
    if earlier is not None:
        keys_df = incoming_df.select(key).distinct()
        prior_df = HotKeys(earlier, entity.key).join(earlier, keys_df, "left_semi")
        # Prior versions get a null load_date, so they sort first in the window.
        daily_df = stack([daily_df, prior_df.groupBy(key).agg(max_version)])

    # Window partitions are bounded: each key has at most one row per day.
    key_window = Window.partitionBy(key).orderBy("load_date")
    prior_days_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    compared_df = daily_df.withColumn(
        "best_before", F.max("version").over(prior_days_window)
    )
    received = F.col("received")
    prior_version = F.col("best_before")
    is_newer = F.col("version") > prior_version
    return (
        compared_df.dropna(subset="load_date")
        .groupBy("load_date")
        .agg(
            F.sum(received).alias("received"),
            total(F.when(key.isNull(), received).when(prior_version.isNull(), 1)).alias(
                "inserted"
            ),
            F.count_if(key.isNotNull() & is_newer).alias("replaced"),
            F.count_if(key.isNotNull() & ~is_newer).alias("stale"),
            total(F.when(key.isNotNull(), received - 1)).alias("superseded"),
        )
    )


def _find_pending_arrivals(incoming_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return rows not yet loaded, anti-joining only the days whose checksums differ."""

    def compute_daily_checksums(df: DataFrame) -> DataFrame:
        return df.groupBy("load_date").agg(
            F.bit_xor(F.xxhash64("row_id")).alias("checksum")
        )

    changed_days = [
        day
        for day, _ in compute_daily_checksums(incoming_df)
        .subtract(compute_daily_checksums(loaded_df))
        .collect()
    ]
    has_changed = F.col("load_date").isin(changed_days)
    return incoming_df.filter(has_changed).join(
        loaded_df.filter(has_changed), "row_id", "left_anti"
    )
