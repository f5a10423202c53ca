"""Size limits configured through the Spark session. They do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum number of rows in a group processed by a single task.
MAX_GROUP_ROWS = ConfigLimit("spark.tallyhouse.maxGroupRows", 100_000)

# Maximum size of a lookup table that is broadcast in full.
MAX_BROADCAST_BYTES = ConfigLimit("spark.tallyhouse.maxBroadcastBytes", 16 * 2**20)

# Maximum number of files per streaming micro-batch.
MAX_FILES_PER_BATCH = ConfigLimit("spark.tallyhouse.maxFilesPerBatch", 10_000)

# Maximum total columns in the tables a workbook load creates or adds to. Exceeding it is an error.
MAX_SHEET_COLUMNS = ConfigLimit("spark.tallyhouse.maxSheetColumns", 100_000)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run inside the block, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
