"""Nightly pipeline: load raw exports, rebuild the sales summary and write a run report."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.quality.limits import QualityLimits
from tallyhouse.reports.operations import (
    COMPLETED,
    FAILED,
    SKIPPED,
    STARTED,
    WHOLE_RUN,
    run_summaries,
)
from tallyhouse.sinks.folders import Folder
from tallyhouse.warehouse.load import check_pending, load_processed
from tallyhouse.warehouse.processed import ProcessedArea
from tallyhouse.warehouse.store import Warehouse
from tallyhouse.warehouse.transform import transform_exports, find_unprocessed_files

log = logging.getLogger(__name__)

_LOG_ENTRY_SCHEMA = """struct<
    run_id: bigint, entry_no: bigint, logged_at: timestamp_ntz,
    step: string, status: string, details: string
>"""


class StepLog:
    """Step log for a single run, in the schema expected by run reports and alerts."""

    def __init__(self):
        self.run_id = int(f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}") // 1000
        self.entries: list[dict] = []

    def add(self, step: str, status: str, details: str | None = None) -> None:
        log.info("%s: %s", step, status)
        self.entries.append(
            {
                "run_id": self.run_id,
                "entry_no": len(self.entries) + 1,
                "logged_at": f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%S.%f}",
                "step": step,
                "status": status,
                "details": details,
            }
        )

    @contextmanager
    def step(self, name: str) -> Iterator[None]:
        """Log a step's start and outcome. Exceptions are re-raised, so later steps do not run."""
        self.add(name, STARTED)
        try:
            yield
        except Exception as error:
            self.add(name, FAILED, f"{type(error).__name__}: {error}")
            raise
        self.add(name, COMPLETED)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        entries = F.from_json(
            F.lit(json.dumps(self.entries)), f"array<{_LOG_ENTRY_SCHEMA}>"
        )
        return spark.range(1, numPartitions=1).select(F.inline(entries))


def run_nightly(
    files_df: DataFrame, staging_dir: str, warehouse_dir: str, strict: bool = False
) -> DataFrame:
    """Transform and load new export files, and return the warehouse's table counts.

    The run aborts on the first failed step, including the quality gate if it is configured to fail
    on a breach. A JSON report is written to ``run_reports`` in the warehouse on success or failure.
    A retry completes the remaining work without loading duplicates.
    """
    spark = files_df.sparkSession
    staging = ProcessedArea(spark, staging_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    step_log, counts_df = StepLog(), None
    try:
        with step_log.step("collect"):
            new_files_df = find_unprocessed_files(files_df, staging)
        if new_files_df is None:
            step_log.add("transform", SKIPPED, "No new files")
        else:
            with step_log.step("transform"):
                transform_exports(new_files_df, staging)
        with step_log.step("quality_gate"):
            check_pending(staging, warehouse, QualityLimits.from_session(spark))
        with step_log.step("load"):
            load_processed(staging, warehouse, strict)
            counts_df = warehouse.table_counts()
    finally:
        step_log.add(WHOLE_RUN, FAILED if counts_df is None else COMPLETED)
        _write_report(warehouse, step_log, counts_df)
    return counts_df


def _write_report(
    warehouse: Warehouse, step_log: StepLog, counts_df: DataFrame | None
) -> None:
    report = {
        "summary": run_summaries(step_log.to_frame(warehouse.spark)).first().asDict(),
        "steps": step_log.entries,
        "tables": (
            [] if counts_df is None else [row.asDict() for row in counts_df.collect()]
        ),
    }
    reports_folder = Folder(warehouse.spark, f"{warehouse.path}/run_reports")
    reports_folder.create_text(
        f"{step_log.run_id}.json", json.dumps(report, indent=2, default=str)
    )
