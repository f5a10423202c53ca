"""Plans that load export files and landed records into the warehouse and query it."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.entities import OPPORTUNITIES, ENTITIES, FEEDBACK, INVENTORY, Entity
from tallyhouse.feeds.workbooks import load_workbooks
from tallyhouse.operators.cleaning import apply_optional_filters
from tallyhouse.operators.skew import ensure_parallelism
from tallyhouse.plans.inputs import read_all_raw_records, read_loadable_records
from tallyhouse.quality.limits import QualityLimits
from tallyhouse.sinks.records import write_partitioned_by_label
from tallyhouse.sinks.runs import publishing
from tallyhouse.sources import exports
from tallyhouse.sources.landing import read_records, read_table
from tallyhouse.warehouse.analysis import publish_analysis
from tallyhouse.warehouse.gated import load_with_quality_gate
from tallyhouse.warehouse.incremental import load_new_days
from tallyhouse.warehouse.load import history_with_retained_counts, load_processed
from tallyhouse.warehouse.nightly import run_nightly
from tallyhouse.warehouse.processed import ProcessedArea
from tallyhouse.warehouse.records import BUSINESS_COLUMNS
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.transform import transform_exports, transform_with_drift
from tallyhouse.warehouse.validated import load_validated
from tallyhouse.workspace import materialize, run_concurrently, new_scratch_folder

DEMAND_VS_STOCK_SQL = """
    WITH won AS (
        SELECT product, count(*) AS won_deals, sum(amount) AS won_amount
        FROM opportunities WHERE stage = 'Closed Won' GROUP BY product
    ), stocked AS (
        SELECT product, sum(quantity) AS units_in_stock, count_if(needs_reorder) AS items_to_reorder
        FROM inventory GROUP BY product
    ), ordered AS (
        SELECT string(product) AS product,
            double(sum(try_cast(quantity AS DECIMAL(28, 6)))) AS units_ordered
        FROM sheet_sales GROUP BY ALL
    )
    SELECT * FROM won JOIN stocked USING (product) LEFT JOIN ordered USING (product)
"""


def export_manifest_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each export file against its manifest header and quarantine unreadable files."""
    parsed = exports.parse_exports(_read_export_files(spark, data_dir))
    checked = materialize(exports.check_manifests(parsed))
    with publishing(
        spark, output_dir or new_scratch_folder(spark, "manifest-check")
    ) as run_dir:
        exports.unreadable_files(checked).write.parquet(f"{run_dir}/unreadable_files")
    return checked.select(
        "file_name", "status", "export_day", "declared_records", "found_records"
    )


def export_records_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all export records as raw JSON, partitioned by entity and export day."""
    parsed = exports.parse_exports(_read_export_files(spark, data_dir))
    export_day = F.col("export_date").cast("date")
    records = exports.extract_raw_records(parsed).withColumn("export_day", export_day)
    with publishing(
        spark, output_dir or new_scratch_folder(spark, "raw-records")
    ) as run_dir:
        written = write_partitioned_by_label(
            records, f"{run_dir}/records", "entity", "export_day"
        )
    return written.drop("export_day")


def export_transform_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_name: str | None = None,
) -> DataFrame:
    """Transform all exports, or only ``file_name``, to enriched Parquet and score each batch."""
    files = apply_optional_filters(
        _read_export_files(spark, data_dir), file_name=file_name
    )
    staging = ProcessedArea(spark, output_dir or new_scratch_folder(spark, "processed"))
    return transform_exports(files, staging).select(
        F.col("source_file").alias("file_name"),
        "entity",
        F.col("rows_before").alias("records_in"),
        F.col("rows_after").alias("records_out"),
        "quality_score",
    )


def export_schema_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform all export files and report schema drift: extra, missing and mistyped fields."""
    staging = ProcessedArea(spark, output_dir or new_scratch_folder(spark, "processed"))
    drift = transform_with_drift(_read_export_files(spark, data_dir), staging)
    return drift.withColumnRenamed("source_file", "file_name")


def export_to_warehouse_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the nightly pipeline on the landed export files and return warehouse table counts."""
    root = output_dir or new_scratch_folder(spark, "nightly")
    files = _read_export_files(spark, data_dir)
    return run_nightly(files, f"{root}/processed", f"{root}/warehouse")


def warehouse_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the landed batches of all entities, load them, and return the load history."""
    root = output_dir or new_scratch_folder(spark, "load")
    staging = ProcessedArea(spark, f"{root}/processed")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    staging.stage(read_all_raw_records(spark, data_dir))
    load_processed(staging, warehouse)
    return history_with_retained_counts(warehouse).select(
        "entity", "source_file", "records_loaded", "records_current", "status"
    )


def gated_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: QualityLimits | None = None,
) -> DataFrame:
    """Load the landed files that pass the quality gate.

    ``limits`` defaults to the session configuration with ``fail_on_breach`` enabled.
    """
    root = output_dir or new_scratch_folder(spark, "gated-load")
    return load_with_quality_gate(
        read_all_raw_records(spark, data_dir),
        ProcessedArea(spark, f"{root}/processed"),
        Warehouse(spark, f"{root}/warehouse"),
        limits or replace(QualityLimits.from_session(spark), fail_on_breach=True),
    )


def validated_load_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feedback files with a quality score of at least 95 and quarantine the rest."""
    records = read_records(spark, data_dir, FEEDBACK)
    return load_validated(FEEDBACK, records, _open_warehouse(spark, output_dir))


def incremental_daily_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally load new inventory rows and return a summary for each day."""
    records = read_records(spark, data_dir, INVENTORY)
    return load_new_days(
        INVENTORY, records, _open_warehouse(spark, output_dir), through
    )


def upsert_opportunities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed opportunities into the warehouse and return the updated table."""
    return _upsert(data_dir, OPPORTUNITIES, _open_warehouse(spark, output_dir))


def upsert_feedback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed feedback into the warehouse and return the updated table."""
    return _upsert(data_dir, FEEDBACK, _open_warehouse(spark, output_dir))


def upsert_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed inventory records into the warehouse and return the updated table."""
    return _upsert(data_dir, INVENTORY, _open_warehouse(spark, output_dir))


def sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse's monthly sales summary per region from the current deals."""
    warehouse = _open_warehouse(spark, output_dir)
    warehouse.rebuild_sales_summary(
        read_loadable_records(spark, data_dir, OPPORTUNITIES)
    )
    return warehouse.sales_summary.read().drop("generated_at")


def executive_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the warehouse and export its eight executive KPIs as JSON and CSV."""
    warehouse = _open_warehouse(spark, output_dir)
    run_concurrently(spark, _build_upsert_jobs(data_dir, warehouse))
    reports = publish_analysis(
        warehouse, f"{warehouse.path}/analysis", ["executive_summary"]
    )
    return reports["executive_summary"]


def warehouse_adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = DEMAND_VS_STOCK_SQL,
) -> DataFrame:
    """Load all records and sheets into the warehouse and run a SQL statement against it.

    The default query joins won deals, sales sheet orders and inventory by product.
    """
    warehouse = _open_warehouse(spark, output_dir)
    sheets = read_table(spark, data_dir, "sheet_rows")
    load_sheets = partial(load_workbooks, sheets, warehouse, if_exists="replace")
    run_concurrently(spark, [load_sheets, *_build_upsert_jobs(data_dir, warehouse)])
    if not warehouse.sheet_table("sales").exists():
        empty_sales = spark.sql("SELECT '' AS product, 0 AS quantity LIMIT 0")
        empty_sales.createOrReplaceTempView("sheet_sales")
    return warehouse.sql(statement)


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "export_files"))


def _open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    return Warehouse(spark, output_dir or new_scratch_folder(spark, "warehouse"))


def _build_upsert_jobs(data_dir: str, warehouse: Warehouse) -> list[partial]:
    return [partial(_upsert, data_dir, entity, warehouse) for entity in ENTITIES]


def _upsert(data_dir: str, entity: Entity, warehouse: Warehouse) -> DataFrame:
    records = read_records(warehouse.spark, data_dir, entity)
    warehouse.upsert(entity, records)
    return warehouse.read(entity).select("row_id", *BUSINESS_COLUMNS[entity])
