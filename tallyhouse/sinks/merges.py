"""Idempotent strategies for merging rows into a stored table.

A merge writes the new rows plus position deletes for the rows they replace. A partition is only
rewritten when a merge deletes at least half of its rows, or it has enough folders to compact.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys, broadcast_if_small, can_broadcast
from tallyhouse.operators.versions import Versioning
from tallyhouse.sinks.tables import ROW_LOCATION_COLUMNS, Table, partition_of
from tallyhouse.workspace import materialize

MAX_FOLDERS_PER_PARTITION = 32


def upsert(table: Table, rows: DataFrame, versioning: Versioning, **notes) -> None:
    """Upsert the latest version of each record, creating the table if it does not exist.

    Versions older than the stored one are ignored, so load order does not matter. A record whose
    partition value changes is deleted from its previous partition.
    """
    upsert_deduplicated(table, versioning.newest(rows), versioning, **notes)


def upsert_deduplicated(
    table: Table,
    rows: DataFrame,
    versioning: Versioning,
    retracted_df: DataFrame | None = None,
    **notes,
) -> None:
    """Like ``upsert``, for input that has at most one version of each record.

    Versions are compared using only the key columns. If the batch's keys are small enough to
    broadcast, replaced rows are found without shuffling the table. ``retracted_df`` holds
    materialized stored rows with their location columns. These are deleted in the same commit
    and excluded from version comparison.
    """
    if not table.exists():
        table.replace(rows, **notes)
        return

    rows = materialize(rows)
    target_df = table.read(places=True)
    if retracted_df is not None:
        target_df = target_df.join(
            broadcast_if_small(retracted_df.select(*ROW_LOCATION_COLUMNS)),
            ROW_LOCATION_COLUMNS,
            "left_anti",
        )
    merge_key = F.struct(*versioning.identity())
    version = versioning.version()
    source_keys_df = rows.select(
        merge_key.alias("_identity"), version.alias("_version")
    )
    maybe_broadcast = F.broadcast if can_broadcast(source_keys_df) else lambda df: df
    join_condition = merge_key == F.col("_identity")
    location_columns = [*ROW_LOCATION_COLUMNS, *table.partitioning]
    supersedes_target = (F.col("_version") >= version).alias("_wins")
    matched_df = materialize(
        target_df.join(maybe_broadcast(source_keys_df), join_condition).select(
            "_identity", supersedes_target, *location_columns
        )
    )

    inserts_df = rows.join(
        maybe_broadcast(matched_df.filter("NOT _wins").select("_identity")),
        join_condition,
        "left_anti",
    )
    deletes_df = matched_df.filter("_wins").select(*location_columns)
    if retracted_df is not None:
        deletes_df = deletes_df.unionByName(retracted_df.select(*location_columns))
    _delete_and_insert(table, deletes_df, inserts_df, notes)


def replace_groups(
    table: Table, rows: DataFrame, keys: Sequence[str], groups: DataFrame | None = None
) -> None:
    """Replace all stored rows whose keys match those in ``rows``, using null-safe equality.

    Pass ``groups`` to list the keys to replace when some of them may have no replacement rows.
    """
    if not table.folders():
        table.replace(rows)
        return

    if groups is None:
        rows = groups = materialize(rows)
    group_key = F.struct(*keys).alias("_group")
    target_df = table.read(places=True).select(
        group_key, *ROW_LOCATION_COLUMNS, *table.partitioning
    )
    deletes_df = HotKeys(target_df, "_group").join(
        target_df, groups.select(group_key).distinct(), "left_semi"
    )
    _delete_and_insert(table, materialize(deletes_df.drop("_group")), rows, {})


def append_idempotent(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a streaming micro-batch, skipping replays of batches that are already committed."""
    if not table.exists() or table.notes().get("last_batch_id", -1) < batch_id:
        table.append(rows, last_batch_id=batch_id)


def refresh_derived_table(
    table: Table, source: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Incrementally refresh a derived table by recomputing partitions that changed in the source.

    Both tables must share a partition column, and ``transform`` must process each partition
    independently.
    """
    source_folders = source.folders()
    changed_folders = set(source_folders).symmetric_difference(
        table.notes().get("source_folders", [])
    )
    changed_partitions = {partition_of(folder) for folder in changed_folders}
    if changed_partitions or not table.exists():
        table.replace(
            transform(source.read(changed_partitions)),
            changed_partitions,
            source_folders=source_folders,
        )


def _delete_and_insert(
    table: Table, deletes_df: DataFrame, inserts_df: DataFrame, notes: dict
) -> None:
    """Apply position deletes and inserts in one commit. ``deletes_df`` must be materialized."""
    delete_counts = _count_rows_per_partition(table, deletes_df)
    row_counts = (
        _count_rows_per_partition(table, table.read(delete_counts))
        if delete_counts
        else {}
    )
    folder_counts = Counter(map(partition_of, table.folders()))
    rewrite_partitions = {
        name for name, count in delete_counts.items() if 2 * count >= row_counts[name]
    }
    rewrite_partitions |= {
        name
        for name, count in folder_counts.items()
        if count >= MAX_FOLDERS_PER_PARTITION
    }

    if rewrite_partitions:
        retained_df = table.read(rewrite_partitions, places=True)
        retained_df = retained_df.join(
            broadcast_if_small(deletes_df.select(*ROW_LOCATION_COLUMNS)),
            ROW_LOCATION_COLUMNS,
            "left_anti",
        )
        inserts_df = inserts_df.unionByName(
            retained_df.drop(*ROW_LOCATION_COLUMNS), allowMissingColumns=True
        )
    added_folders = table.write(inserts_df)
    if delete_counts.keys() - rewrite_partitions:
        added_folders += [
            f
            for f in table.write(deletes_df, "removed")
            if partition_of(f) not in rewrite_partitions
        ]
    table.commit(added_folders, inserts_df.schema, rewrite_partitions, **notes)


def _count_rows_per_partition(table: Table, rows: DataFrame) -> dict[str | None, int]:
    partition_value = F.col(table.partition_by) if table.partition_by else F.lit(None)
    return dict(rows.groupBy(partition_value.cast("string")).count().collect())
