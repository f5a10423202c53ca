"""Data profiling, quality checks and quality gates for landed records and submitted files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, INVENTORY, Entity
from tallyhouse.operators.reshape import stack
from tallyhouse.operators.skew import ensure_parallelism
from tallyhouse.plans.inputs import (
    read_all_raw_records,
    read_enriched_versions,
    read_latest_records,
)
from tallyhouse.quality import batches, profiles, rules, sketches, transforms
from tallyhouse.quality.file_check import check_rows
from tallyhouse.quality.gate import apply_gate
from tallyhouse.quality.inbox import inspect_inbox
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.quality.routing import route_batches
from tallyhouse.quality.subjects import Subject
from tallyhouse.quality.trimming import trim_outliers
from tallyhouse.sources.landing import read_records, read_table
from tallyhouse.workspace import materialize, new_scratch_folder

STAFF_FIELDS = ("name", "age", "salary", "department", "join_date")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the three entities."""
    return profiles.profile_missing_values(_read_profile_targets(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows and duplicate keys for each entity."""
    return profiles.profile_duplicates(_read_profile_targets(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics, quartiles and outlier counts for each entity's numeric columns."""
    return profiles.profile_numeric_columns(_read_profile_targets(spark, data_dir))


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts and top values for each entity's string columns."""
    return profiles.profile_categorical_columns(
        _read_profile_targets(spark, data_dir), position="row_id"
    )


def outlier_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory values that are outliers within their column."""
    outliers = profiles.find_outlier_cells(
        _read_profile_target(spark, data_dir, INVENTORY), ["row_id", INVENTORY.key]
    )
    return outliers.select(
        "row_id", "column_name", INVENTORY.key, "value", "by_iqr", "by_zscore"
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and outlier counts for each entity's numeric columns."""
    return sketches.numeric(_read_profile_targets(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts for each entity's string columns."""
    return sketches.approx_distinct_counts(_read_profile_targets(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the string values that occur in more than 1% of deal records."""
    return sketches.frequent_values(
        _read_profile_target(spark, data_dir, OPPORTUNITIES)
    )


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively trim outliers, including masked ones, from each region's deal amounts."""
    return trim_outliers(
        read_latest_records(spark, data_dir, OPPORTUNITIES), "region", "amount"
    )


def file_quality_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a full quality report for each submitted staff file and return summary metrics."""
    reports = check_rows(
        read_table(spark, data_dir, "staff_rows"),
        "file_name",
        output_dir or new_scratch_folder(spark, "file-reports"),
    )
    return reports.select(
        "file_name",
        "total_rows",
        "missing_cells",
        "duplicate_rows",
        "outliers",
        F.size("issues").cast("bigint").alias("issue_count"),
        "quality_score",
    )


def inbox_inspection_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each inbox file without a predefined schema and write a JSON report for it."""
    files = ensure_parallelism(read_table(spark, data_dir, "drop_files"))
    return inspect_inbox(
        files, output_dir or new_scratch_folder(spark, "inbox-reports")
    ).select(
        "file_name",
        "loaded",
        "total_rows",
        "numeric_columns",
        "mixed_columns",
        "missing_cells",
        "duplicate_rows",
        "outliers",
        "quality_score",
    )


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staff file's quality issues by column, for the sender to review."""
    staff = read_table(spark, data_dir, "staff_rows")
    return batches.list_issues(staff, "file_name", STAFF_FIELDS)


def quality_gate(
    spark: SparkSession, data_dir: str, limits: QualityLimits | None = None
) -> DataFrame:
    """Check each staff file against ``limits``, which default to the session configuration."""
    staff = read_table(spark, data_dir, "staff_rows")
    scores = batches.score_batches(staff, "file_name", STAFF_FIELDS)
    return apply_gate(scores, "file_name", limits or QualityLimits.from_session(spark))


def quality_routing_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each deal file and route its rows to the good, clean or alert output."""
    return route_batches(
        read_records(spark, data_dir, OPPORTUNITIES),
        "source_file",
        list(OPPORTUNITIES.fields),
        output_dir or new_scratch_folder(spark, "routed-deals"),
    )


def transform_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in each deal file, before and after enrichment."""
    return transforms.null_audit(
        OPPORTUNITIES, read_records(spark, data_dir, OPPORTUNITIES)
    )


def batch_quality_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a quality report for each landed batch and return the batch count and mean score."""
    entity_dfs = read_all_raw_records(spark, data_dir)
    reports = stack(
        transforms.build_transform_reports(entity, df)
        for entity, df in entity_dfs.items()
    )
    return transforms.publish_combined_report(
        materialize(reports), output_dir or new_scratch_folder(spark, "batch-reports")
    )


def deal_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deal records with inconsistent probability, revenue or dates."""
    violations = rules.find_deal_rule_violations(
        read_enriched_versions(spark, data_dir, OPPORTUNITIES)
    )
    return violations.select("row_id", "rule", OPPORTUNITIES.key)


def stock_status_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory records whose status is inconsistent with their quantity."""
    mismatches = rules.find_stock_status_mismatches(
        read_records(spark, data_dir, INVENTORY)
    )
    return mismatches.select(
        "row_id", INVENTORY.key, "quantity", "status", "expected_status"
    )


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split out and return the records that would fail strict schema validation."""
    rejects = rules.split_rejects(
        read_all_raw_records(spark, data_dir),
        output_dir or new_scratch_folder(spark, "rejects"),
    )
    return rejects.select("entity", "row_id", "source_file", "record_key", "reason")


def _read_profile_targets(spark: SparkSession, data_dir: str) -> list[Subject]:
    return [_read_profile_target(spark, data_dir, entity) for entity in ENTITIES]


def _read_profile_target(spark: SparkSession, data_dir: str, entity: Entity) -> Subject:
    records = read_records(spark, data_dir, entity)
    return Subject(entity.name, records, list(entity.fields), entity.key)
