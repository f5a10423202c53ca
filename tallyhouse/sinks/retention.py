"""Find table folders that the current manifest does not reference."""

from pyspark.sql import SparkSession

from tallyhouse.sinks.folders import Folder
from tallyhouse.sinks.tables import MANIFEST_DIR, Table


def find_tables(spark: SparkSession, path: str, max_depth: int = 2) -> list[Table]:
    """Recursively find tables at ``path`` or up to ``max_depth`` levels below it."""
    folder = Folder(spark, path)
    if folder.exists(MANIFEST_DIR):
        return [Table(spark, path)]
    child_paths = (
        [f"{folder.path}/{name}" for name in folder.names()] if max_depth else []
    )
    return [
        table
        for child in child_paths
        for table in find_tables(spark, child, max_depth - 1)
    ]


def find_unreferenced_folders(table: Table) -> list[str]:
    """Return folders left by superseded or uncommitted writes.

    They are safe to delete only while no job is using the table.
    """
    referenced_folders = set(table.folders())
    write_dirs = [
        name for name in Folder(table.spark, table.path).names() if "=" in name
    ]
    all_folders = [
        folder for write_dir in write_dirs for folder in table.folders_of(write_dir)
    ]
    return [
        f"{table.path}/{folder}"
        for folder in all_folders
        if folder not in referenced_folders
    ]
