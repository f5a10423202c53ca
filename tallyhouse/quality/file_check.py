"""Run quality checks on submitted files and publish one JSON report per file."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.quality.batches import check_batches
from tallyhouse.sinks.records import write_json
from tallyhouse.sinks.runs import publishing
from tallyhouse.sources.tabular import read_tabular
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)


def check_rows(
    df: DataFrame, file_col: str, output_dir: str, mixed_types: bool = False
) -> DataFrame:
    """Check rows from files that share a schema and write one JSON line per file."""
    fields = [name for name in df.columns if name != file_col]
    reports = check_batches(df, file_col, fields, mixed_types)
    return publish_reports(reports.withColumnRenamed(file_col, "file_name"), output_dir)


def check_file(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Check one CSV, JSON, Parquet or workbook file of any size and schema.

    If the file cannot be loaded, its report contains ``load_error`` instead of quality metrics.
    """
    file_name = F.lit(path.rstrip("/").rsplit("/", 1)[-1])
    try:
        df = materialize(read_tabular(spark, path))
        if not df.columns or df.isEmpty():
            raise ValueError("The file holds no records")
    except (ValueError, OSError, PySparkException, Py4JJavaError) as error:
        log.error("Could not load %s: %s", path, error)
        error_report = spark.range(1).select(
            file_name.alias("file_name"), F.lit(str(error)).alias("load_error")
        )
        return publish_reports(error_report, output_dir)
    tagged_df = df.withColumn("_checked_file", file_name)
    return check_rows(tagged_df, "_checked_file", output_dir, mixed_types=True)


def publish_reports(reports: DataFrame, output_dir: str) -> DataFrame:
    """Add a ``checked_at`` timestamp and write one JSON line per file."""
    reports = materialize(reports.withColumn("checked_at", F.localtimestamp()))
    with publishing(reports.sparkSession, output_dir) as run_dir:
        write_json(reports, f"{run_dir}/reports")
    return reports
