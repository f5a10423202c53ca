"""Load each staged batch into the warehouse exactly once."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, ENTITY_NAMES, Entity
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.gate import enforce_limits, with_breaches
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.sinks.tables import ROW_LOCATION_COLUMNS, Table
from tallyhouse.warehouse.processed import (
    BATCH_KEYS,
    ProcessedArea,
    find_unmatched_batches,
)
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)


def check_pending(
    staging: ProcessedArea, warehouse: Warehouse, limits: QualityLimits
) -> None:
    """Check pending batches against the limits; warn or raise ``QualityError`` on a breach."""
    metrics_df = staging.measures.read()
    if warehouse.history.exists():
        pending_df = find_unmatched_batches(warehouse.history, staging.catalogue.read())
        metrics_df = metrics_df.join(pending_df, BATCH_KEYS, "left_semi")
    enforce_limits(with_breaches(metrics_df, limits), "source_file", limits)


def load_processed(
    staging: ProcessedArea,
    warehouse: Warehouse,
    strict: bool = False,
    held: DataFrame | None = None,
) -> None:
    """Load the files whose batches differ from the load history, then rebuild the sales summary.

    A corrected file replaces all of its previous rows, so the result matches a full reload. Only
    the export-day partitions of the pending files are read, unless one of them is a correction.
    Batches of unknown entities and files listed in ``held`` are skipped.
    """
    is_full_load = held is None and not warehouse.history.exists()
    pending_df = staging.catalogue.read()
    files_df = pending_df.select("source_file").distinct()
    if not is_full_load:
        files_df = materialize(
            _exclude_files(_find_changed_files(staging, warehouse), held)
        )
        pending_df = materialize(pending_df.join(files_df, "source_file", "left_semi"))

    is_known_entity = F.col("entity").isin(ENTITY_NAMES)
    if unknown_batch := pending_df.filter(~is_known_entity).first():
        log.warning(
            "Skipping the batches of unknown entities, such as %s", unknown_batch.entity
        )

    def load_entity(entity: Entity) -> None:
        staged_df = all_versions_df = staging.read(entity, places=True)
        if not is_full_load:
            batches_df = pending_df.filter(F.col("entity") == entity.name)
            days_df = batches_df.select(
                F.explode(F.col("export_days").cast("array<string>"))
            ).distinct()
            staged_df = staging.read(
                entity, {None, *(day for (day,) in days_df.collect())}, places=True
            )
            hot_keys = HotKeys(batches_df, "source_file", weight="records")
            staged_df = hot_keys.join(
                staged_df, batches_df.select("source_file"), "left_semi"
            )
        candidates_df = _exclude_files(all_versions_df, held).filter(
            ~_should_quarantine(strict)
        )
        _quarantine_rows(
            warehouse,
            entity,
            staged_df.filter(_should_quarantine(strict)).drop(*ROW_LOCATION_COLUMNS),
            files_df,
        )
        warehouse.replace_files(
            entity,
            files_df,
            staged_df.filter(~_should_quarantine(strict)),
            candidates_df,
        )

    run_concurrently(
        warehouse.spark, [partial(load_entity, entity) for entity in ENTITIES]
    )
    # Write the history after the data so an interrupted load is retried in full. The writes above
    # are idempotent.
    record_batches(warehouse, pending_df.filter(is_known_entity), files_df)
    warehouse.rebuild_sales_summary()


def record_batches(
    warehouse: Warehouse, batches_df: DataFrame, files_df: DataFrame | None = None
) -> None:
    """Record catalogue entries in the load history with their loaded and quarantined row counts."""
    quarantine_tables = {
        entity.name: _get_quarantine_table(warehouse, entity) for entity in ENTITIES
    }
    failed_dfs = [
        table.read().select(F.lit(name).alias("entity"), "source_file")
        for name, table in quarantine_tables.items()
        if table.folders()
    ]
    failed_count = F.lit(0).cast("bigint")
    if failed_dfs:
        batches_df = batches_df.join(
            stack(failed_dfs).groupBy(*BATCH_KEYS).count(), BATCH_KEYS, "left"
        )
        failed_count = F.zeroifnull("count")
    entries_df = batches_df.select(
        *BATCH_KEYS,
        (F.col("records") - failed_count).alias("records_loaded"),
        failed_count.alias("records_failed"),
        F.when(failed_count == 0, "success").otherwise("partial").alias("status"),
        "fingerprint",
    )
    warehouse.record_loads(entries_df, files_df)


def history_with_retained_counts(warehouse: Warehouse) -> DataFrame:
    """Return the load history with each batch's count of records still in the warehouse."""
    current_counts_df = stack(warehouse.current_per_file(entity) for entity in ENTITIES)
    return (
        warehouse.history.read()
        .join(current_counts_df, BATCH_KEYS, "left")
        .fillna({"records_current": 0})
    )


def _find_changed_files(staging: ProcessedArea, warehouse: Warehouse) -> DataFrame:
    """Return staged files with batches added, changed or removed relative to the load history."""
    staged_df = staging.catalogue.read()
    if not warehouse.history.exists():
        return staged_df.select("source_file").distinct()
    known_files_df = staged_df.select("source_file")
    if staging.seen_files.exists():
        known_files_df = known_files_df.union(
            staging.seen_files.read().select("file_name")
        )
    removed_df = find_unmatched_batches(staging.catalogue, warehouse.history.read())
    added_df = find_unmatched_batches(
        warehouse.history, staged_df.filter(F.col("entity").isin(ENTITY_NAMES))
    )
    changed_dfs = [
        added_df,
        removed_df.join(known_files_df, "source_file", "left_semi"),
    ]
    return stack(df.select("source_file") for df in changed_dfs).distinct()


def _exclude_files(df: DataFrame, files_df: DataFrame | None) -> DataFrame:
    return (
        df
        if files_df is None
        else HotKeys(df, "source_file").join(df, files_df, "left_anti")
    )


def _should_quarantine(strict: bool) -> Column:
    """Return a predicate matching unversioned rows or, with ``strict``, rows with any defect."""
    return F.col("defect").isNotNull() if strict else F.col("export_day").isNull()


def _get_quarantine_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.quarantine(f"failed_{entity.name}")


def _quarantine_rows(
    warehouse: Warehouse, entity: Entity, failed_df: DataFrame, files_df: DataFrame
) -> None:
    table = _get_quarantine_table(warehouse, entity)
    if table.folders() or not failed_df.isEmpty():
        replace_groups(table, failed_df, ["source_file"], files_df)
