"""Batch and streaming readers for files on disk or in an object store."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import HotKeys
from tallyhouse.settings import MAX_FILES_PER_BATCH
from tallyhouse.sinks.folders import HIDDEN_PREFIXES, Folder
from tallyhouse.workspace import materialize

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as one row per file: ``file_name``, ``arrived_at``, ``body``."""
    return _decode_content(read_binary_files(spark, path))


def stream_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream files as they arrive in a directory, with the same schema as ``read_text_files``."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH.of(spark))
    return _decode_content(
        _select_file_columns(reader.load(_require_existing_path(spark, input_dir)))
    )


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file, with ``file_name``, ``arrived_at`` and binary ``content``.

    Spark skips empty files and hidden files such as ``_a.json``. These are added with null
    content so that jobs can report them.
    """
    readable_files = _select_file_columns(
        spark.read.format("binaryFile").load(_require_existing_path(spark, path))
    )
    skipped_files = Folder(spark, path).files_passed_over()
    if not skipped_files:
        return readable_files
    skipped_table = pa.table(
        {"path": list(skipped_files), "millis": list(skipped_files.values())}
    )
    missing_columns = {
        "modificationTime": F.timestamp_millis("millis"),
        "content": F.lit(None),
    }
    return readable_files.unionByName(
        _select_file_columns(
            spark.createDataFrame(skipped_table).withColumns(missing_columns)
        )
    )


def missing_content_reason(file_name: Column) -> Column:
    """Return the reason to report for a file without content."""
    is_hidden = F.substring(file_name, 1, 1).isin(*HIDDEN_PREFIXES)
    return F.when(is_hidden, "hidden file name").otherwise("empty file")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line of each file: ``file_name``, 1-based ``line_no`` and ``line_text``.

    Large files are read in parallel blocks. IDs are consecutive within a block, so a line's number
    is its position in the block plus the line count of the file's preceding blocks.
    """
    lines = materialize(
        spark.read.text(_require_existing_path(spark, path)).select(
            _file_name().alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_id"),
            F.col("value").alias("line_text"),
        )
    )
    block_stats = lines.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_offsets = block_stats.select(
        "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
    )
    return (
        HotKeys(lines, "file_name", "block")
        .join(lines, block_offsets)
        .select(
            "file_name",
            (F.col("line_id") + F.col("shift")).alias("line_no"),
            "line_text",
        )
    )


def _require_existing_path(spark: SparkSession, path: str) -> str:
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"Input not found: {path}")
    return str(path)


def _file_name() -> Column:
    """Return the decoded file name. Spark percent-encodes it but leaves plus signs unescaped."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _select_file_columns(files: DataFrame) -> DataFrame:
    return files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        "content",
    )


def _decode_content(files: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(F.col("content").cast("string"))
    body = F.regexp_replace(text, _BYTE_ORDER_MARK, "")
    return files.select("file_name", "arrived_at", body.alias("body"))
