"""Shared scratch space and concurrent job submission.

Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sinks.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")

_LIBRARY_ARCHIVE = "tallyhouse-library.zip"
_ship_library_lock = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, defaulting to a temp directory in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = f"{tempfile.gettempdir()}/tallyhouse-{uuid.uuid4().hex[:12]}"
        Folder(spark, folder).create_temporary()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder to avoid recomputation or truncate lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spill(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, enabling column pruning and accurate size statistics.

    The files are kept until the application ends, so avoid this in long-running streams.
    """
    path = new_scratch_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_scratch_table_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate table that is deleted when the application ends."""
    folder = Folder(spark, new_scratch_folder(spark, "intermediate"))
    folder.create_temporary()
    return f"{folder.path}/rows"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package so Python tasks can import it on executors that lack it."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_library_lock:
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if not package_dir.is_dir() or any(
            f.endswith(_LIBRARY_ARCHIVE) for f in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        folder = Folder(spark, new_scratch_folder(spark, "library"))
        folder.create_temporary()
        folder.create_file(_LIBRARY_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.uri(_LIBRARY_ARCHIVE))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
