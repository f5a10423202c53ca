"""Handle data skew in joins and per-group operations."""

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.text import named
from tallyhouse.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tallyhouse.workspace import materialize

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

Transform = Callable[[DataFrame], DataFrame]


def can_broadcast(rows: DataFrame) -> bool:
    """Check whether a materialized DataFrame's estimated size is within the broadcast threshold."""
    (size_bytes,) = rows.agg(F.sum(sum(map(_estimate_cell_bytes, rows.schema)))).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the broadcast threshold."""
    return F.broadcast(rows) if can_broadcast(rows) else rows


def _estimate_cell_bytes(column: StructField) -> Column:
    """Estimate a cell's size as a fixed 8-byte slot plus any variable-length data."""
    value = named(column.name)
    if isinstance(column.dataType, (ArrayType, MapType, StructType, VariantType)):
        value = F.to_json(value)
    elif not isinstance(column.dataType, (StringType, BinaryType)):
        return F.lit(8)
    return 8 + F.zeroifnull(F.octet_length(value).cast("bigint"))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan or checkpoint if its partition count would leave most cores idle."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 3 * rows.rdd.getNumPartitions() < parallelism
        else rows
    )


class HotKeys:
    """Detect and handle keys whose groups are too large for a single task.

    Group sizes are computed lazily from the key columns alone. They remain valid for any derived
    DataFrame whose groups are no larger, so a job can profile its raw input once and reuse this
    object. It only affects how work is distributed, never the result.

    Args:
        weight: The row count column, if the input is pre-aggregated.
        at_most: A known upper bound on group size. If it fits in one task, counting is skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        *columns: str,
        weight: str | None = None,
        at_most: int | None = None,
    ):
        self.columns = columns
        self._rows = rows
        self._weight = weight
        self._at_most = at_most

    def route(
        self, rows: DataFrame, ordinary: Transform, oversized: Transform
    ) -> DataFrame:
        """Apply ``ordinary`` to groups that fit in one task and ``oversized`` to all others.

        Both must return the same result for any group and differ only in how they distribute work.
        """
        if self._heaviest.num_rows == 0:
            return ordinary(rows)
        if self._heaviest.num_rows == MAX_HOT_KEYS:
            # The hot key list may be truncated, so treat every group as oversized.
            return oversized(rows)
        return ordinary(self._cold(rows)).unionByName(oversized(self._hot(rows)))

    def scatter(self, rows: DataFrame, position: str) -> DataFrame:
        """Repartition rows with hot keys by ``position``; other rows are not shuffled."""
        return self.route(
            rows, lambda cold_df: cold_df, lambda hot_df: hot_df.repartition(position)
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``rows`` to a lookup table with one row per key, or per key and profiled column.

        Broadcasts the lookup table if it is small enough, and otherwise uses ``salted_join``.
        ``how`` must be ``inner`` or a left join type, and ``on`` may add columns to the join key.
        """
        lookup_df = materialize(lookup_df)
        if can_broadcast(lookup_df):
            return rows.join(F.broadcast(lookup_df), list(on or self.columns), how)
        return self.salted_join(rows, lookup_df, how, on)

    def salted_join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like ``join``, but use a shuffle join that salts hot keys to spread them across tasks.

        Lookup rows for a hot key are replicated once per salt value.
        """
        on = list(on or self.columns)
        if self._heaviest.num_rows == 0:
            return rows.join(lookup_df, on, how)
        num_salts = F.col("_salts")
        salted_df = self._salted(rows, F.spark_partition_id() % num_salts)
        replicated_df = self._salted(
            lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")

    @cached_property
    def _heaviest(self) -> pa.Table:
        """The hot keys and their salt counts, in descending order of group size."""
        max_group_rows = MAX_GROUP_ROWS.of(self._rows.sparkSession)
        if self._at_most is not None and self._at_most <= max_group_rows:
            return pa.table({})
        group_size = F.sum(self._weight) if self._weight else F.count("*")
        group_sizes_df = self._rows.groupBy(*self.columns).agg(
            group_size.alias("_size")
        )
        hot_keys_df = group_sizes_df.filter(F.col("_size") > max_group_rows).orderBy(
            F.desc("_size")
        )
        num_salts = (
            F.ceil(F.col("_size") / max(max_group_rows, 1)).cast("int").alias("_salts")
        )
        return (
            hot_keys_df.limit(MAX_HOT_KEYS)
            .select(self._key.alias("_hot_key"), num_salts)
            .toArrow()
        )

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        # If the hot key list hit its cap, an unlisted key may be as frequent as the last one listed.
        is_capped = self._heaviest.num_rows == MAX_HOT_KEYS
        default_num_salts = (
            min(self._heaviest["_salts"].to_pylist()) if is_capped else 1
        )
        with_salt_counts_df = self._matched(rows, "left").fillna(
            default_num_salts, ["_salts"]
        )
        return with_salt_counts_df.select("*", salt.alias("_salt")).drop(
            "_hot_key", "_salts"
        )

    @property
    def _key(self) -> Column:
        # Struct fields use null-safe equality, so null can be a hot key too.
        return F.struct(*self.columns)

    def _hot(self, rows: DataFrame) -> DataFrame:
        return self._matched(rows, "left_semi")

    def _cold(self, rows: DataFrame) -> DataFrame:
        return self._matched(rows, "left_anti")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(self._heaviest))
        return rows.join(hot_keys_df, self._key == F.col("_hot_key"), how)
