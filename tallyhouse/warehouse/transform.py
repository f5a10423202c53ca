"""Transform raw export files into enriched Parquet per entity and day, with a quality report."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import ENTITY_NAMES
from tallyhouse.functions.numbers import total
from tallyhouse.operators.reshape import stack
from tallyhouse.quality.gate import compute_batch_metrics
from tallyhouse.quality.transforms import (
    publish_combined_report,
    build_transform_reports,
)
from tallyhouse.sinks.merges import replace_groups
from tallyhouse.sinks.records import write_parquet
from tallyhouse.sinks.runs import publishing
from tallyhouse.sinks.tables import Table
from tallyhouse.sources import exports
from tallyhouse.warehouse.processed import ProcessedArea, describe_batches
from tallyhouse.workspace import materialize, run_concurrently, spill

log = logging.getLogger(__name__)


def transform_exports(files_df: DataFrame, staging: ProcessedArea) -> DataFrame:
    """Stage export files (``file_name``, ``arrived_at``, ``body``) and return the quality reports.

    Unreadable files are quarantined, and unknown entities and fields are preserved as JSON.
    Reprocessing a file replaces only that file's output.
    """
    return _transform_and_stage(_convert_and_materialize(files_df), staging)


def transform_with_drift(files_df: DataFrame, staging: ProcessedArea) -> DataFrame:
    """Stage export files like ``transform_exports``, but return the schema drift report.

    The report and all type-mismatched values are published under ``schema_drift``.
    """
    converted = _convert_and_materialize(files_df)
    _transform_and_stage(converted, staging)
    with publishing(staging.spark, f"{staging.path}/schema_drift") as run_dir:
        write_parquet(
            exports.find_type_mismatches(converted), f"{run_dir}/misfit_values"
        )
        return write_parquet(
            exports.detect_schema_drift(converted), f"{run_dir}/fields"
        )


def find_unprocessed_files(
    files_df: DataFrame, staging: ProcessedArea
) -> DataFrame | None:
    """Return new or redelivered files, or None if all files have already been processed."""
    if not staging.seen_files.exists():
        return files_df
    unprocessed_df = files_df.join(
        staging.seen_files.read(), ["file_name", "arrived_at"], "left_anti"
    )
    # This needs only names and timestamps. Filtering on it avoids reading older files' contents.
    (min_arrived_at,) = unprocessed_df.agg(F.min("arrived_at").cast("string")).first()
    if min_arrived_at is None:
        return None
    return unprocessed_df.filter(
        F.col("arrived_at") >= F.lit(min_arrived_at).cast("timestamp_ntz")
    )


def quarantine_unreadable(converted: DataFrame, quarantine: Table) -> None:
    """Quarantine unreadable files with a failure reason. A readable redelivery clears the entry."""
    replace_groups(
        quarantine, exports.unreadable_files(converted), ["file_name"], converted
    )


def _convert_and_materialize(files_df: DataFrame) -> DataFrame:
    return spill(exports.convert_exports(exports.parse_exports(files_df)))


def _transform_and_stage(converted: DataFrame, staging: ProcessedArea) -> DataFrame:
    source_files_df = converted.select(F.col("file_name").alias("source_file"))
    max_array_size = _inspect_exports(converted)
    entity_dfs = exports.extract_entity_records(converted, max_array_size)
    unknown_df = exports.extract_unknown_entity_records(converted).drop("field_names")
    unknown_df = unknown_df.withColumn("export_day", F.col("export_date").cast("date"))

    def publish_quality_report() -> DataFrame:
        reports_df = materialize(
            stack(build_transform_reports(*item) for item in entity_dfs.items())
        )
        publish_combined_report(reports_df, f"{staging.path}/quality_report")
        return reports_df

    def replace_file_rows(table: Table, df: DataFrame) -> None:
        replace_groups(table, df, ["source_file"], source_files_df)

    reports_df, batches_df, *_ = run_concurrently(
        staging.spark,
        [
            publish_quality_report,
            lambda: materialize(describe_batches(entity_dfs, unknown_df)),
            *[
                partial(staging.write, entity, df, source_files_df)
                for entity, df in entity_dfs.items()
            ],
            lambda: replace_file_rows(
                staging.measures, compute_batch_metrics(entity_dfs, max_array_size)
            ),
            partial(replace_file_rows, staging.other_entities, unknown_df),
            partial(quarantine_unreadable, converted, staging.unreadable_files),
        ],
    )
    replace_file_rows(staging.catalogue, batches_df)
    # Mark files as seen last, so they are reprocessed if any step above fails.
    replace_groups(
        staging.seen_files, converted.select("file_name", "arrived_at"), ["file_name"]
    )
    return reports_df


def _inspect_exports(converted: DataFrame) -> int:
    """Log warnings for empty entities and schema drift, and return the largest array size."""

    def summarize_rescued_data(col_name: str) -> Column:
        arrays = [F.coalesce(F.col(name)[col_name], F.array()) for name in ENTITY_NAMES]
        count = F.size(F.array_compact(F.concat(*arrays)))
        return F.struct(total(count), F.min(F.when(count > 0, F.col("file_name"))))

    empty_entities = F.map_keys(F.map_filter("sizes", lambda _, size: size == 0))
    example = F.when(
        F.array_size(empty_entities) > 0,
        F.struct(F.array_min(empty_entities), "file_name"),
    )
    max_array_size, empty_count, example, extra_fields, type_mismatches = converted.agg(
        F.max(F.array_max(F.map_values("sizes"))),
        total(F.array_size(empty_entities)),
        F.min(example),
        summarize_rescued_data("extra_fields"),
        summarize_rescued_data("misfits"),
    ).first()
    if empty_count:
        log.warning(
            "Not writing %d entities without records, such as %s of %s",
            empty_count,
            *example,
        )
    if extra_fields[0]:
        log.warning(
            "Keeping undeclared fields of %d records as extra_fields, as in %s",
            *extra_fields,
        )
    if type_mismatches[0]:
        log.warning(
            "Keeping ill-typed values of %d records as misfits, as in %s",
            *type_mismatches,
        )
    return max_array_size or 0
