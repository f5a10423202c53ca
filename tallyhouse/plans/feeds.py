"""Ingestion plans for workbooks, flat files, REST responses and team-site lists."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import list_sync, paging, responses, sheets, sites
from tallyhouse.feeds.flat_files import convert_files
from tallyhouse.feeds.sales_csv import analyze_sales
from tallyhouse.feeds.workbooks import load_workbooks, read_workbooks
from tallyhouse.operators.skew import ensure_parallelism
from tallyhouse.sources.landing import read_table
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.workspace import new_scratch_folder


def workbook_binary_read(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse uploaded workbooks into rows per sheet and report corrupt files."""
    files_df = ensure_parallelism(read_table(spark, data_dir, "workbook_files"))
    report_dir = output_dir or new_scratch_folder(spark, "damaged-workbooks")
    return read_workbooks(files_df, report_dir).drop("sheet_no")


def workbook_to_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Clean each sheet, append it to its warehouse table and return the loaded cells."""
    warehouse = Warehouse(spark, output_dir or new_scratch_folder(spark, "warehouse"))
    return load_workbooks(
        read_table(spark, data_dir, "sheet_rows"), warehouse, table_name
    )


def sheet_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that cleaning would make to each sheet, without loading any data."""
    return sheets.SheetCleaner(read_table(spark, data_dir, "sheet_rows")).audit()


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each sheet column and flag columns with mixed types."""
    return sheets.profile_column_types(read_table(spark, data_dir, "sheet_rows"))


def employees_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and average salary per department via the ``employee_sheets`` temp view."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    employees_df = sheets.combine_sheets(
        sheet_rows_df, "employees", ["department"], ["salary"]
    )
    employees_df.createOrReplaceTempView("employee_sheets")
    return spark.sql("""
        SELECT department, count(*) AS employees, avg(salary) AS avg_salary
        FROM employee_sheets GROUP BY department
        """)


def sheet_sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and average price per product via the ``sales_sheets`` temp view."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    sales_df = sheets.combine_sheets(
        sheet_rows_df, "sales", ["product"], ["quantity", "unit_price"]
    )
    sales_df.createOrReplaceTempView("sales_sheets")
    return spark.sql("""
        SELECT product, sum(quantity) AS total_sold, avg(unit_price) AS avg_price
        FROM sales_sheets GROUP BY product
        """)


def sales_csv_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each sales CSV file: count, revenue, average sale, top categories and first rows."""
    lines_df = read_table(spark, data_dir, "transaction_csv")
    analysis_df = analyze_sales(
        lines_df, output_dir or new_scratch_folder(spark, "sales-analysis")
    )
    return analysis_df.drop("sample_records", "overflowing_revenue")


def flat_file_etl(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize incoming CSV and JSON files. Writes CSV unless the output path ends in .json."""
    target_dir = output_dir or f"{new_scratch_folder(spark, 'flat-files')}.json"
    return convert_files(
        ensure_parallelism(read_table(spark, data_dir, "drop_files")), target_dir
    )


def api_paged_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Extract records, in order, from each REST fetch that uses page-number pagination."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return paging.extract_pages(
        responses_df, output_dir or new_scratch_folder(spark, "pages"), max_pages
    )


def api_failed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return REST fetches with a missing page, along with the page to retry."""
    return paging.find_incomplete_fetches(read_table(spark, data_dir, "api_responses"))


def api_cursor_walk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ordered responses and final status of each cursor-paginated REST fetch."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return paging.extract_cursor_pages(
        responses_df, output_dir or new_scratch_folder(spark, "cursors")
    )


def api_filtered_records(
    spark: SparkSession,
    data_dir: str,
    user_id: int | None = None,
    post_id: int | None = None,
    completed: bool | None = True,
) -> DataFrame:
    """Filter saved API records. Defaults to all posts, all comments and completed todos."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return responses.filter_records(responses_df, user_id, post_id, completed)


def api_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed REST responses by error type, including how many succeeded on retry."""
    return responses.summarize_errors(read_table(spark, data_dir, "api_responses"))


def list_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the lists on all team sites."""
    return sites.build_list_catalog(read_table(spark, data_dir, "site_payloads"))


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog of the files in all document libraries."""
    return sites.file_catalog(read_table(spark, data_dir, "site_payloads"))


def search_results_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of every saved site search result."""
    return sites.extract_search_fields(read_table(spark, data_dir, "site_payloads"))


def list_export_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one CSV file per team-site list and return the exported cells."""
    payloads_df = read_table(spark, data_dir, "site_payloads")
    return sites.export_lists(
        payloads_df, output_dir or new_scratch_folder(spark, "list-exports")
    )


def list_sync_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert external records into the lists and return the inserts and updates per list."""
    return list_sync.sync_lists(
        read_table(spark, data_dir, "sync_records"),
        read_table(spark, data_dir, "site_payloads"),
        output_dir or new_scratch_folder(spark, "list-sync"),
    )


def list_merged_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert external records into the lists and return the resulting stored items."""
    output_dir = output_dir or new_scratch_folder(spark, "list-sync")
    list_sync_run(spark, data_dir, output_dir)
    return list_sync.get_lists_table(spark, output_dir).read()
