"""Command-line interface for the ETL jobs: ``python -m tallyhouse --help``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.feeds.flat_files import convert_files
from tallyhouse.feeds.sales_csv import analyze_sales
from tallyhouse.feeds.workbooks import IF_EXISTS_MODES, load_workbook_files
from tallyhouse.plans.catalog import PLANS
from tallyhouse.quality.file_check import check_file
from tallyhouse.quality.gate import apply_gate
from tallyhouse.quality.inbox import inspect_inbox
from tallyhouse.quality.limits import QualityError, QualityLimits
from tallyhouse.reports.operations import load_summary
from tallyhouse.session import build_session
from tallyhouse.sinks.records import write_csv, write_json, write_parquet
from tallyhouse.sinks.retention import find_tables, find_unreferenced_folders
from tallyhouse.sinks.runs import publishing
from tallyhouse.sources import files
from tallyhouse.streaming.export_ingest import ExportIngest
from tallyhouse.warehouse.analysis import publish_analysis
from tallyhouse.warehouse.load import check_pending, load_processed
from tallyhouse.warehouse.nightly import run_nightly
from tallyhouse.warehouse.processed import ProcessedArea
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.transform import transform_exports
from tallyhouse.workspace import materialize

log = logging.getLogger("tallyhouse")

Arguments = argparse.Namespace

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def nightly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Transform and load new export files, and write a run report."""
    exports = files.read_text_files(spark, args.input)
    return run_nightly(exports, args.processed, args.warehouse, args.strict)


def transform(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn export files into enriched Parquet with a quality report."""
    exports = files.read_text_files(spark, args.input)
    reports = transform_exports(exports, ProcessedArea(spark, args.processed))
    return reports.select("source_file", "entity", "rows_after", "quality_score")


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load processed batches into the warehouse, and show the load summary."""
    staging = ProcessedArea(spark, args.processed)
    warehouse = Warehouse(spark, args.warehouse)
    check_pending(staging, warehouse, QualityLimits.from_session(spark))
    load_processed(staging, warehouse, args.strict)
    return load_summary(warehouse.history.read())


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load export files into the warehouse as they appear in a folder."""
    job = ExportIngest(Warehouse(spark, args.warehouse))
    job.start(files.stream_text_files(spark, args.input), args.every).awaitTermination()


def analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all business reports on the warehouse as JSON and CSV."""
    return publish_analysis(Warehouse(spark, args.warehouse), args.output)[
        "executive_summary"
    ]


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement over the warehouse's tables and views."""
    return _write_result(Warehouse(spark, args.warehouse).sql(args.statement), args)


def unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that the tables under a folder no longer need."""
    for table in find_tables(spark, args.folder):
        for folder in find_unreferenced_folders(table):
            print(folder)


def check(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the quality report of a file, and check it against the configured limits."""
    report = check_file(spark, args.input, args.output)
    if "load_error" in report.columns:
        raise QualityError(report.first().load_error)
    verdict = apply_gate(report, "file_name", QualityLimits.from_session(spark))
    return report.join(verdict, "file_name").select(
        "total_rows",
        "quality_score",
        "verdict",
        F.explode_outer("issues.message").alias("issue"),
    )


def inbox(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write a quality report on each CSV, JSON and workbook file of a folder."""
    is_workbook = F.col("file_name").endswith(".xlsx")
    text_files = files.read_text_files(spark, args.input).filter(~is_workbook)
    workbook_files = files.read_binary_files(spark, args.input).filter(is_workbook)
    reports = inspect_inbox(text_files, args.output, workbook_files)
    return reports.select(
        "file_name", "total_rows", "quality_score", "issues.issue", "load_error"
    )


def workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Clean the sheets of .xlsx workbooks and add them to warehouse tables."""
    workbook_files = files.read_binary_files(spark, args.input)
    warehouse = Warehouse(spark, args.warehouse)
    loaded = load_workbook_files(workbook_files, warehouse, args.table, args.if_exists)
    return loaded.groupBy("table_name").agg(F.count("*").alias("cells_loaded"))


def sales_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Summarise sales CSV files."""
    return analyze_sales(files.read_lines(spark, args.input), args.output).drop(
        "sample_records"
    )


def flat_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Standardise CSV and JSON files; writes JSON if the output ends in .json, else CSV."""
    return convert_files(files.read_text_files(spark, args.input), args.output)


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a plan over a landing folder."""
    plan = PLANS[args.plan]
    if "output_dir" in inspect.signature(plan).parameters:
        return plan(spark, args.landing, output_dir=args.output_dir)
    return _write_result(plan(spark, args.landing), args)


def _write_result(result: DataFrame, args: Arguments) -> DataFrame:
    """Publish a whole result under ``--output-dir``, if that is given."""
    if args.output_dir is None:
        return result
    result = materialize(result)
    with publishing(result.sparkSession, args.output_dir) as run_dir:
        WRITERS[args.format](result, f"{run_dir}/result")
    return result


ARGUMENTS = {
    "input": {"help": "a file, or a folder of files"},
    "output": {"help": "the folder under which each run publishes its results"},
    "processed": {"help": "the folder for processed Parquet"},
    "warehouse": {"help": "the warehouse folder"},
    "folder": {"help": "a warehouse, a processed area or a stream's folder"},
    "landing": {"help": "the folder of landed Parquet tables"},
    "statement": {"help": "Spark SQL"},
    "plan": {"choices": PLANS, "metavar": "plan", "help": "one of " + ", ".join(PLANS)},
    "--output-dir": {"help": "where the whole result and any tables are kept"},
    "--format": {"choices": WRITERS, "default": "parquet", "help": "of a saved result"},
    "--strict": {
        "action": "store_true",
        "help": "set aside rows that a strict schema refuses",
    },
    "--every": {"help": "keep polling at this interval, such as '5 minutes'"},
    "--table": {"help": "load all sheets into this one table"},
    "--if-exists": {"choices": IF_EXISTS_MODES, "default": "append"},
}

COMMANDS = {
    nightly: ("input", "processed", "warehouse", "--strict"),
    transform: ("input", "processed"),
    load: ("processed", "warehouse", "--strict"),
    ingest: ("input", "warehouse", "--every"),
    analyze: ("warehouse", "output"),
    sql: ("warehouse", "statement", "--output-dir", "--format"),
    unused: ("folder",),
    check: ("input", "output"),
    inbox: ("input", "output"),
    workbooks: ("input", "warehouse", "--table", "--if-exists"),
    sales_csv: ("input", "output"),
    flat_files: ("input", "output"),
    run: ("plan", "landing", "--output-dir", "--format"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result and return the exit code."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Business ETL on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except (
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
        QualityError,
    ) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False)
    return 0
