"""Upsert records from an external system into team-site lists.

A record updates an item if its ``item_ref`` matches one that existed before the sync. Any other
record creates a new item, identified by the record's id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds.sites import get_latest_results
from tallyhouse.functions import json_values as J
from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.sinks.runs import publishing
from tallyhouse.sinks.tables import Table
from tallyhouse.workspace import materialize

LIST_KEY_COLUMNS = ["site_url", "list_title"]

# Maps the fields that a record may set to their names on the site.
SYNCED_FIELDS = {"title": "Title", "status": "Status"}


def get_lists_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the table that stores list items as of the last sync."""
    return Table(spark, f"{output_dir}/list_items", sort_by=LIST_KEY_COLUMNS)


def sync_lists(records: DataFrame, payloads: DataFrame, output_dir: str) -> DataFrame:
    """Sync all records received so far and return the create and update counts per list.

    The create and update sets are published under ``changes``. The merged lists overwrite their
    stored copies, so reruns create no duplicates and items of an emptied list are deleted.
    """
    snapshot = materialize(_get_latest_list_items(payloads))
    items = snapshot.filter(F.col("item_id").isNotNull())
    changes = materialize(classify_records(records, items))
    with publishing(records.sparkSession, output_dir) as run_dir:
        changes.write.parquet(f"{run_dir}/changes", partitionBy="action")
        lists_table = get_lists_table(records.sparkSession, output_dir)
        synced_keys = stack(
            [snapshot.select(*LIST_KEY_COLUMNS), changes.select(*LIST_KEY_COLUMNS)]
        )
        replace_groups(
            lists_table, merge_items(items, changes), LIST_KEY_COLUMNS, synced_keys
        )

    item_counts = items.groupBy(*LIST_KEY_COLUMNS).agg(F.count("*").alias("known"))
    change_counts = changes.groupBy(*LIST_KEY_COLUMNS).agg(
        *[
            F.count_if(F.col("action") == action).alias(action)
            for action in ("created", "updated")
        ]
    )
    items_after = F.coalesce("known", F.lit(0)) + F.col("created")
    return (
        change_counts.join(item_counts, LIST_KEY_COLUMNS, "left")
        .withColumn("items_after", items_after)
        .drop("known")
    )


def classify_records(records: DataFrame, items: DataFrame) -> DataFrame:
    """Deduplicate records and add their ``action``, plus the matching ``item_id`` for updates."""
    item_ids = items.select(
        *LIST_KEY_COLUMNS, F.col("item_id").cast("string").alias("item_ref"), "item_id"
    )
    joined = HotKeys(records, *LIST_KEY_COLUMNS, "item_ref").join(
        records.distinct(), item_ids, "left"
    )
    action = F.when(F.col("item_id").isNull(), "created").otherwise("updated")
    return joined.withColumn("action", action)


def merge_items(items: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the list items. Each field takes its latest non-null update, if any."""
    record_id = F.col("record_id")

    def get_latest_value(name: str):
        latest_update = F.max_by(name, F.when(F.col(name).isNotNull(), record_id))
        return F.coalesce(
            latest_update, F.max(F.when(record_id.isNull(), F.col(name)))
        ).alias(name)

    is_update = F.col("action") == "updated"
    existing = (
        stack([items, changes.filter(is_update)])
        .groupBy(*LIST_KEY_COLUMNS, "item_id")
        .agg(
            F.max(record_id).alias("record_id"),
            F.when(F.count(record_id) > 0, "updated").otherwise("kept").alias("action"),
            *map(get_latest_value, SYNCED_FIELDS),
        )
    )
    return existing.unionByName(changes.filter(~is_update).select(*existing.columns))


def _get_latest_list_items(payloads: DataFrame) -> DataFrame:
    """Return the items in each list's latest payload, keeping the last occurrence of each id.

    An empty list, or a list's items without a valid id, yield a single row with a null ``item_id``.
    """
    element = F.col("element")
    elements = get_latest_results(payloads, "items").select(
        "site_url", "target", F.posexplode_outer("results").alias("item_no", "element")
    )
    items = elements.select(
        "site_url",
        F.col("target").alias("list_title"),
        F.nullifzero(J.as_integer(J.get_path(element, "Id"))).alias("item_id"),
        *[
            J.as_text(J.get_path(element, key)).alias(name)
            for name, key in SYNCED_FIELDS.items()
        ],
        "item_no",
    )
    return first_per_group(
        items, [*LIST_KEY_COLUMNS, "item_id"], [F.desc("item_no")]
    ).drop("item_no")
