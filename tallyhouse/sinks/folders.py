"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder on local disk, HDFS or an object store. For metadata only; use Spark for data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._files.makeQualified(self._at(name)).toUri().toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._at(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def files_passed_over(self) -> dict[str, int]:
        """Map the empty and hidden files that Spark skips to their modification time (epoch ms)."""
        return {
            name: entry.getModificationTime()
            for entry in self._files.listStatus(self._at(""))
            if (name := entry.getPath().getName()).startswith(HIDDEN_PREFIXES)
            or not entry.getLen()
            if entry.isFile() and name != "_SUCCESS"
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._at(name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def move_in(self, source: str, name: str) -> None:
        """Move a folder just written by the current job into this folder as ``name``."""
        self._files.mkdirs(self._at(""))
        if self.exists(name) or not self._files.rename(
            self._hadoop_path(source), self._at(name)
        ):
            raise OSError(f"Could not move {source} to {self.path}/{name}")

    def create_temporary(self) -> None:
        """Create this folder and mark it for deletion on exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._at(""))
        self._files.deleteOnExit(self._at(""))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
