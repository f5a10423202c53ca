"""Parquet tables with atomic partition replacement.

Overwriting Parquet in place deletes the old data before the new data is committed, and cannot read
from the path being overwritten. Instead, each write goes to a new folder, and a small versioned
manifest then lists the folders that make up the table::

    opportunities/write=w3f9a.../created_month=2024-01/part-...parquet
    opportunities/removed=w71c0.../created_month=2024-01/part-...parquet
    opportunities/_listings/0000000007.json

A ``removed`` folder holds position deletes, applied on read until the partition is rewritten.
A load that fails before writing its manifest leaves the table unchanged. Concurrent writers to the
same table are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.layout import repartition_for_write

# Partition values as strings, with None for null.
Partitions = Collection[str | None]

# Physical location of a stored row: a hash identifying its file, and its row index in that file.
ROW_LOCATION_COLUMNS = ["_file", "_row"]

MANIFEST_DIR = "_listings"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)


class Table:
    """A Parquet table tracked by versioned manifests.

    Args:
        partition_by: A low-cardinality partition column, such as a month or a day.
        sort_by: Columns to sort each file by, so readers can skip row groups using statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.partitioning = [partition_by] if partition_by else []
        self._sort_by = sort_by
        self._root = Folder(spark, path)
        self._listings = Folder(spark, f"{path}/{MANIFEST_DIR}")
        self._known = _Manifest()
        self.path = self._root.path

    def exists(self) -> bool:
        return self._listing().number > 0

    def notes(self) -> dict:
        """Return the metadata that writers committed with their data, such as load progress."""
        return self._listing().notes

    def folders(self) -> list[str]:
        """Return the folders in the current manifest, relative to the table root."""
        return self._listing().folders

    def read(
        self, partitions: Partitions | None = None, places: bool = False
    ) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect the result.

        Set ``places`` to include the row location columns.
        """
        manifest = self._listing()
        if manifest.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        schema, folders = StructType.fromJson(manifest.schema), manifest.folders
        folders = [
            f for f in folders if partitions is None or partition_of(f) in partitions
        ]
        df = self._scan(folders, "write", schema)
        has_deletes = any(folder.startswith("removed=") for folder in folders)
        if places or has_deletes:
            file_id = F.xxhash64("_metadata.file_name", *self.partitioning)
            df = df.withColumns(
                {"_file": file_id, "_row": F.col("_metadata.row_index")}
            )
        if has_deletes:
            df = df.join(
                self._scan(folders, "removed", df[ROW_LOCATION_COLUMNS].schema),
                ROW_LOCATION_COLUMNS,
                "left_anti",
            )
        return df.select(*schema.names, *(ROW_LOCATION_COLUMNS if places else ()))

    def replace(
        self, rows: DataFrame, partitions: Partitions | None = None, **notes
    ) -> None:
        """Atomically drop the given partitions (all if None) and add ``rows``."""
        self.commit(self.write(rows), rows.schema, partitions, **notes)

    def append(self, rows: DataFrame, **notes) -> None:
        """Append rows, which must have all existing columns. New columns are null in older rows."""
        self.replace(rows, (), **notes)

    def write(self, rows: DataFrame, prefix: str = "write") -> list[str]:
        """Stage rows in new folders, which are not visible to readers until committed."""
        write_dir = new_write_dir_name(prefix)
        output_df = repartition_for_write(rows, self.partitioning)
        if self._sort_by and prefix == "write":
            output_df = output_df.sortWithinPartitions(
                *self.partitioning, *self._sort_by
            )
        writer = output_df.write.partitionBy(self.partitioning)
        writer.parquet(f"{self.path}/{write_dir}", compression="snappy")
        return self.folders_of(write_dir)

    def commit(
        self,
        added_folders: list[str],
        schema: StructType,
        dropped_partitions: Partitions | None,
        **notes,
    ):
        """Atomically add staged folders and drop the given partitions (all if None)."""
        base = self._listing()
        retained_folders = [
            f
            for f in base.folders
            if dropped_partitions is not None
            and partition_of(f) not in dropped_partitions
        ]
        manifest = _Manifest(
            base.number + 1,
            schema.jsonValue(),
            retained_folders + added_folders,
            base.notes | notes,
        )
        self._listings.create_text(
            _manifest_file_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._known = manifest

    def folders_of(self, write_dir: str) -> list[str]:
        names = self._root.names(write_dir)
        partition_folders = [f"{write_dir}/{name}" for name in names if "=" in name]
        return (
            [write_dir]
            if any(name.endswith(".parquet") for name in names)
            else partition_folders
        )

    def _scan(self, folders: list[str], prefix: str, schema: StructType) -> DataFrame:
        paths = [
            f"{self.path}/{folder}"
            for folder in folders
            if folder.startswith(f"{prefix}=")
        ]
        read_options = {"basePath": self.path} if self.partition_by else {}
        return self.spark.read.schema(schema).options(**read_options).parquet(*paths)

    def _listing(self) -> _Manifest:
        """Return the latest manifest.

        Versions are consecutive, so one existence check shows whether the cached one is stale.
        """
        if self._known.number == 0 or self._listings.exists(
            _manifest_file_name(self._known.number + 1)
        ):
            names = [name for name in self._listings.names() if name.endswith(".json")]
            if names:
                self._known = _Manifest(
                    **json.loads(self._listings.read_text(names[-1]))
                )
        return self._known


def new_write_dir_name(prefix: str = "write") -> str:
    return f"{prefix}=w{uuid.uuid4().hex[:12]}"


def partition_of(folder: str) -> str | None:
    """Parse the partition value from a folder path, returning None if null or unpartitioned."""
    _, _, partition = folder.partition("/")
    _, _, value = partition.partition("=")
    return None if value in ("", _NULL_PARTITION) else unquote(value)


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
