"""Landing zone readers. Each raw table is a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import Entity
from tallyhouse.operators.cleaning import replace_nan_with_null
from tallyhouse.operators.versions import Versioning
from tallyhouse.settings import MAX_FILES_PER_BATCH

# Files can arrive late, so order versions by export date and use the landing row ID to break ties.
VERSION_ORDER = ("export_date", "row_id")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table, replacing NaN with null."""
    return replace_nan_with_null(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a landing table as a stream that processes each file once."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table_name).schema)
    reader = reader.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH.of(spark))
    # Streaming requires a plain path to be a directory, but a glob can also match a single file.
    return replace_nan_with_null(reader.parquet(f"{data_dir}/{{{table_name}.parquet}}"))


def read_records(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read all versions of an entity's raw records from its landing table."""
    return read_table(spark, data_dir, entity.landing_table)


def get_latest_records(entity: Entity, records: DataFrame) -> DataFrame:
    """Deduplicate to the latest exported version per key, keeping all records without a key."""
    return Versioning(entity.key, VERSION_ORDER).newest(records)
