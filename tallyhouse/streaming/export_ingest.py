"""Load export files into the warehouse as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITIES, Entity
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import ensure_parallelism
from tallyhouse.quality.gate import (
    get_blocked_files,
    has_breach,
    compute_batch_metrics,
    with_breaches,
)
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.sources.exports import (
    convert_exports,
    extract_entity_records,
    parse_exports,
)
from tallyhouse.streaming.job import StreamJob
from tallyhouse.warehouse.load import record_batches
from tallyhouse.warehouse.processed import describe_batches
from tallyhouse.warehouse.records import measure
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.transform import quarantine_unreadable
from tallyhouse.workspace import materialize, run_concurrently


class ExportIngest(StreamJob):
    """Ingest a stream of export files with columns ``file_name``, ``arrived_at`` and ``body``.

    If the quality gate is configured to fail on a breach, the entire failing file is quarantined
    in ``held_files`` and the stream continues with the remaining files.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.path)
        self.warehouse = warehouse
        self._limits = QualityLimits.from_session(self.spark)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        converted_exports = materialize(
            convert_exports(parse_exports(ensure_parallelism(batch_df)))
        )
        quarantine_unreadable(
            converted_exports, self.warehouse.quarantine("unreadable_files")
        )
        records_by_entity = self._admitted_records(batch_df, converted_exports)
        run_concurrently(
            self.spark,
            [
                partial(self.warehouse.upsert, *args)
                for args in records_by_entity.items()
            ],
        )
        record_batches(self.warehouse, describe_batches(records_by_entity))

    def loaded_records(self) -> DataFrame:
        """Return the lineage, key and entity measure of each warehouse row."""
        return stack(
            self.warehouse.read(entity).select(
                F.lit(entity.name).alias("entity"),
                F.col("source_file").alias("file_name"),
                "record_no",
                F.col(entity.key).alias("record_key"),
                "export_date",
                measure(entity).alias("measure"),
            )
            for entity in ENTITIES
        )

    def _admitted_records(
        self, files: DataFrame, converted_exports: DataFrame
    ) -> dict[Entity, DataFrame]:
        records_by_entity = extract_entity_records(converted_exports)
        quality_results = materialize(
            with_breaches(compute_batch_metrics(records_by_entity), self._limits)
        )
        if get_blocked_files(quality_results, self._limits) is None:
            return records_by_entity
        blocked_files = (
            quality_results.filter(has_breach())
            .groupBy(F.col("source_file").alias("file_name"))
            .agg(
                F.sort_array(F.collect_list(F.struct("entity", "breaches"))).alias(
                    "reasons"
                )
            )
        )
        quarantine = self.warehouse.quarantine("held_files")
        replace_groups(
            quarantine, files.join(blocked_files, "file_name"), ["file_name"], files
        )
        return extract_entity_records(
            materialize(converted_exports.join(blocked_files, "file_name", "left_anti"))
        )
