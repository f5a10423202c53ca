"""Load source files into the warehouse, applying the quality gate to each file independently."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.operators.reshape import stack
from tallyhouse.quality.gate import get_blocked_files, has_breach, with_breaches
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.reports.operations import COMPLETED, FAILED, SKIPPED
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.warehouse.load import load_processed
from tallyhouse.warehouse.processed import BATCH_KEYS, ProcessedArea
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize


def load_with_quality_gate(
    entity_dfs: Mapping[Entity, DataFrame],
    staging: ProcessedArea,
    warehouse: Warehouse,
    limits: QualityLimits,
) -> DataFrame:
    """Load the files that pass the quality gate. A breach in any batch blocks its entire file.

    If the limits are warn-only, every file is loaded. Returns one row per batch with its
    ``breaches``, ``loaded`` flag and current record count. Also writes one JSON line of step
    statuses per file to ``gate_reports`` in the warehouse. The load is idempotent.
    """
    staging.stage(entity_dfs)
    # Window partitions are bounded: each file has one row per entity.
    is_blocked = (
        F.some(has_breach()).over(Window.partitionBy("source_file"))
        & limits.fail_on_breach
    )
    gate_results_df = materialize(
        with_breaches(staging.measures.read(), limits).withColumn("loaded", ~is_blocked)
    )
    load_processed(staging, warehouse, held=get_blocked_files(gate_results_df, limits))
    with publishing(warehouse.spark, f"{warehouse.path}/gate_reports") as run_dir:
        write_json(_build_file_reports(gate_results_df), f"{run_dir}/files")

    current_counts_df = stack(warehouse.current_per_file(entity) for entity in ENTITIES)
    records_current = F.zeroifnull("records_current").alias("records_current")
    joined_df = gate_results_df.join(current_counts_df, BATCH_KEYS, "left")
    return joined_df.select(
        "source_file", "entity", "breaches", "loaded", records_current
    )


def _build_file_reports(gate_results_df: DataFrame) -> DataFrame:
    def build_step(name: str, blocked_status: str) -> Column:
        status = F.when(F.col("loaded"), COMPLETED).otherwise(blocked_status)
        return F.struct(F.lit(name).alias("step"), status.alias("status"))

    details = F.struct(*gate_results_df.drop("source_file", "loaded").columns)
    steps = [
        build_step("transform", COMPLETED),
        build_step("quality_gate", FAILED),
        build_step("load", SKIPPED),
    ]
    return gate_results_df.groupBy("source_file", "loaded").agg(
        F.array(*steps).alias("steps"),
        F.sort_array(F.collect_list(F.when(has_breach(), details))).alias(
            "breaching_batches"
        ),
    )
