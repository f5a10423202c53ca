"""Staging area for enriched records: one Parquet table per entity, partitioned by export day."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.operators.enrichment import is_loadable, add_missing_fields
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import HotKeys
from tallyhouse.quality.gate import compute_batch_metrics
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.sinks.tables import Partitions, Table
from tallyhouse.warehouse.records import to_processed_rows
from tallyhouse.workspace import materialize, run_concurrently

BATCH_KEYS = ["entity", "source_file"]


class ProcessedArea:
    """Staged records and the batch catalogue that the loader uses to find them.

    A batch is the records of one entity from one source file. Restaging a file replaces only that
    file's batches. The catalogue is written after the data, so it never references missing rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.catalogue = Table(spark, f"{path}/catalogue")
        self.measures = Table(spark, f"{path}/quality_measures")
        self.other_entities = Table(
            spark, f"{path}/other_entities", "export_day", ["entity"]
        )
        self.seen_files = Table(spark, f"{path}/seen_files")
        self.unreadable_files = Table(spark, f"{path}/unreadable_files")

    def table(self, entity: Entity) -> Table:
        return Table(self.spark, f"{self.path}/{entity.name}", "export_day")

    def read(
        self,
        entity: Entity,
        export_days: Partitions | None = None,
        places: bool = False,
    ) -> DataFrame:
        """Read an entity's staged rows, optionally for given export days; empty if never staged."""
        table = self.table(entity)
        if not table.exists():
            return to_processed_rows(entity, self.spark.range(0))
        return table.read(export_days, places)

    def write(self, entity: Entity, records_df: DataFrame, files_df: DataFrame) -> None:
        """Enrich and stage raw records, replacing existing rows from the files in ``files_df``."""
        replace_groups(
            self.table(entity),
            to_processed_rows(entity, records_df),
            ["source_file"],
            files_df,
        )

    def stage(self, entity_dfs: Mapping[Entity, DataFrame]) -> None:
        """Write new or changed batches of landed rows and register them in the catalogue."""
        entity_dfs = {
            entity: add_missing_fields(entity, df) for entity, df in entity_dfs.items()
        }
        if self.catalogue.exists():
            entity_dfs = {
                entity: self._unstaged(entity, df) for entity, df in entity_dfs.items()
            }
        batches_df, *_ = run_concurrently(
            self.spark,
            [
                lambda: materialize(describe_batches(entity_dfs)),
                lambda: replace_groups(
                    self.measures, compute_batch_metrics(entity_dfs), BATCH_KEYS
                ),
                *[
                    partial(self.write, entity, df, df)
                    for entity, df in entity_dfs.items()
                ],
            ],
        )
        replace_groups(self.catalogue, batches_df, BATCH_KEYS)

    def _unstaged(self, entity: Entity, records_df: DataFrame) -> DataFrame:
        batches_df = describe_batches({entity: records_df})
        files_df = find_unmatched_batches(self.catalogue, batches_df).select(
            "source_file"
        )
        unstaged_df = HotKeys(records_df, "source_file").join(
            records_df, files_df, "left_semi"
        )
        return unstaged_df.select(*records_df.columns)


def find_unmatched_batches(table: Table, batches_df: DataFrame) -> DataFrame:
    """Return batches with no matching key and fingerprint in a catalogue or history table."""
    return batches_df.join(table.read(), [*BATCH_KEYS, "fingerprint"], "left_anti")


def describe_batches(
    entity_dfs: Mapping[Entity, DataFrame], unknown_df: DataFrame | None = None
) -> DataFrame:
    """Return export days, record count and content fingerprint per ``entity`` and ``source_file``.

    The fingerprint lets the loader distinguish a corrected file from one it has already loaded.
    ``unknown_df`` holds records of unknown entities, identified by its ``entity`` column.
    """

    def hash_rows(df: DataFrame, entity_col: Column, is_counted: Column) -> DataFrame:
        export_day = F.col("export_date").cast("date")
        hashed_df = df.select(
            entity_col, "source_file", export_day, is_counted, F.xxhash64(*df.columns)
        )
        return hashed_df.toDF(*BATCH_KEYS, "day", "counts", "hash")

    hashed_dfs = [
        hash_rows(df, F.lit(e.name), is_loadable(e, df)) for e, df in entity_dfs.items()
    ]
    if unknown_df is not None:
        hashed_dfs.append(hash_rows(unknown_df, F.col("entity"), F.lit(True)))
    daily_df = (
        stack(hashed_dfs)
        .groupBy(*BATCH_KEYS, "day")
        .agg(
            F.count_if("counts").alias("records"),
            F.bit_xor("hash").alias("fingerprint"),
        )
    )
    return daily_df.groupBy(*BATCH_KEYS).agg(
        F.collect_list("day").alias("export_days"),
        F.sum("records").alias("records"),
        F.bit_xor("fingerprint").alias("fingerprint"),
    )
