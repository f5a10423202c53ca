"""Validate each batch before loading any of its records into the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.transforms import build_transform_reports
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize, run_concurrently

PASS_SCORE = 95


def load_validated(
    entity: Entity,
    records_df: DataFrame,
    warehouse: Warehouse,
    pass_score: float = PASS_SCORE,
) -> DataFrame:
    """Upsert files that score at least ``pass_score`` and quarantine all rows of the other files.

    Returns one row per file with its quality score, ``loaded`` flag and current record count.
    Both writes are idempotent, so the load is safe to retry.
    """
    score = F.col("quality_score")
    results_df = materialize(
        build_transform_reports(entity, records_df).select(
            "source_file",
            F.col("rows_before").alias("records"),
            score,
            F.coalesce(score >= pass_score, F.lit(False)).alias("loaded"),
        )
    )
    hot_keys = HotKeys(results_df, "source_file", weight="records")
    accepted_df = hot_keys.join(
        records_df, results_df.filter("loaded").select("source_file"), "left_semi"
    )
    rejected_df = hot_keys.join(
        records_df, results_df.filter(~F.col("loaded")).select("source_file", score)
    )

    quarantine_table = warehouse.quarantine(f"held_{entity.name}")
    run_concurrently(
        warehouse.spark,
        [
            partial(
                replace_groups,
                quarantine_table,
                rejected_df,
                ["source_file"],
                results_df,
            ),
            partial(warehouse.upsert, entity, accepted_df),
        ],
    )
    current_counts_df = warehouse.current_per_file(entity).drop("entity")
    return results_df.join(current_counts_df, "source_file", "left").fillna(
        {"records_current": 0}
    )
