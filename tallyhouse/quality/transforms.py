"""Audit enrichment per ``source_file``: before/after row and null counts, and a quality score."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.functions.numbers import array_sum, exact_ratio, total
from tallyhouse.operators.enrichment import add_derived_columns, is_loadable
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.workspace import materialize

# Points deducted from 100 at a 100% null rate and a 100% duplicate rate, respectively.
NULL_PENALTY = 50
DUPLICATE_PENALTY = 30


def build_transform_reports(entity: Entity, records: DataFrame) -> DataFrame:
    """Build one report per file in a single pass over the raw records.

    ``quality_score`` is computed on the enriched rows and is null if no rows remain.
    """
    enriched, columns = _enrich_with_null_flags(entity, records)
    distinct_rows = enriched.groupBy("source_file", "_kept", *columns).agg(
        F.max("export_date").alias("export_date"),
        F.count("*").alias("_copies"),
        *[
            F.sum(_raw_null_flag_name(name)).alias(_raw_null_flag_name(name))
            for name in entity.fields
        ],
    )
    row_count = F.col("_copies")
    reports = distinct_rows.groupBy("source_file").agg(
        F.max("export_date").alias("export_date"),
        *_audit_aggregates(entity, columns, row_count),
        total(F.when(F.col("_kept"), row_count - 1)).alias("duplicate_rows"),
    )

    null_count = array_sum(F.map_values("nulls_after"))
    penalty = NULL_PENALTY * null_count + DUPLICATE_PENALTY * len(columns) * F.col(
        "duplicate_rows"
    )
    score = 100 - exact_ratio(penalty, F.col("rows_after") * len(columns))
    return reports.select(
        F.lit(entity.name).alias("entity"),
        "*",
        F.lit([name for name in columns if name not in entity.fields]).alias(
            "columns_added"
        ),
        F.bround(score, 2).cast("double").alias("quality_score"),
    )


def null_audit(entity: Entity, records: DataFrame) -> DataFrame:
    """Count nulls per file and column before and after enrichment; ``added`` flags new columns."""
    enriched, columns = _enrich_with_null_flags(entity, records)
    counts = enriched.groupBy("source_file").agg(
        *_audit_aggregates(entity, columns, F.lit(1))
    )
    column_name = F.col("column_name")
    return counts.select(
        "*", F.explode("nulls_after").alias("column_name", "nulls")
    ).select(
        "source_file",
        column_name,
        (~column_name.isin(*entity.fields)).alias("added"),
        "rows_before",
        "rows_after",
        F.try_element_at("nulls_before", column_name).alias("nulls_before"),
        F.col("nulls").alias("nulls_after"),
    )


def publish_combined_report(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write materialized reports and their summary as JSON, and return the summary."""
    summary = materialize(
        reports.agg(
            F.count_distinct("source_file").alias("files_processed"),
            F.count("quality_score").alias("total_quality_reports"),
            F.avg("quality_score").alias("average_quality_score"),
        )
    )
    with publishing(reports.sparkSession, output_dir) as run_dir:
        write_json(reports, f"{run_dir}/reports")
        write_json(summary, f"{run_dir}/summary")
    return summary


def _enrich_with_null_flags(
    entity: Entity, records: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return enriched rows with flags for nulls in the raw data, and the enriched column names."""
    flags = {
        _raw_null_flag_name(name): F.col(name).isNull().cast("int")
        for name in entity.fields
    }
    flags["_kept"] = is_loadable(entity, records)
    passthrough_cols = ["source_file", "export_date", *flags]
    enriched = add_derived_columns(
        entity, records.withColumns(flags).select(*passthrough_cols, *entity.fields)
    )
    return enriched, [name for name in enriched.columns if name not in passthrough_cols]


def _audit_aggregates(
    entity: Entity, columns: list[str], row_count: Column
) -> list[Column]:
    loadable_count = F.when(F.col("_kept"), row_count)
    nulls_before = [F.sum(_raw_null_flag_name(name)) for name in entity.fields]
    nulls_after = [
        total(F.when(F.col(name).isNull(), loadable_count)) for name in columns
    ]
    return [
        F.sum(row_count).alias("rows_before"),
        total(loadable_count).alias("rows_after"),
        F.map_from_arrays(F.lit(list(entity.fields)), F.array(*nulls_before)).alias(
            "nulls_before"
        ),
        F.map_from_arrays(F.lit(columns), F.array(*nulls_after)).alias("nulls_after"),
    ]


def _raw_null_flag_name(field: str) -> str:
    return f"_raw_null_{field}"
