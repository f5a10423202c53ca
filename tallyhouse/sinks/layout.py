"""Repartition DataFrames before writing to control output file sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

_SMALL_WRITE_BYTES = 32 * 2**20


def repartition_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition so small output partitions get one file and large ones are split across tasks.

    Rebalancing is size-based, so it would send a small write to a single task. The cost of such a
    write is dominated by opening one file per partition, so it is spread across all cores instead.
    """
    if partition_columns and estimate_size_bytes(df) < _SMALL_WRITE_BYTES:
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *partition_columns
        )
    return df.hint("rebalance", *partition_columns)


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
