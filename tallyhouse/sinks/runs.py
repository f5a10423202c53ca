"""Publish each job run to its own output folder.

A rerun supersedes earlier output by publishing a newer folder, so readers never see partial
results and a failed run leaves the last successful output intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tallyhouse.sinks.folders import Folder

_SUCCESS_MARKER = "_SUCCESS"


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run path in ``output_dir``, and write a success marker if the block succeeds."""
    started_at = datetime.now(timezone.utc)
    run_folder = Folder(
        spark, f"{output_dir}/run-{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    )
    yield run_folder.path
    run_folder.create_text(_SUCCESS_MARKER, "")


def get_latest_run_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the output path of the latest successful run."""
    output_folder = Folder(spark, output_dir)
    for name in reversed(output_folder.names()):
        if name.startswith("run-") and output_folder.exists(
            f"{name}/{_SUCCESS_MARKER}"
        ):
            return f"{output_folder.path}/{name}"
    raise FileNotFoundError(f"No complete run in {output_dir}")
