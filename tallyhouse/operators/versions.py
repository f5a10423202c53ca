"""Deduplicate exported records, keeping the latest version of each."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import first_per_group
from tallyhouse.operators.skew import broadcast_if_small
from tallyhouse.workspace import materialize

# Number of bits in a Spark bitmap.
_BLOCK_ROWS = 32_768


@dataclass(frozen=True)
class Versioning:
    """The key and ordering used to identify the latest version of a record.

    Attributes:
        key: The record ID column. Rows with a null key are treated as distinct records.
        order: Columns that together uniquely order rows; the highest combination is the latest.
    """

    key: str
    order: tuple[str, ...]

    def version(self) -> Column:
        return F.struct(*self.order)

    def identity(self) -> list[Column]:
        """Return grouping columns that match exactly when rows are versions of the same record."""
        fallback_key = F.when(F.col(self.key).isNull(), self.version())
        return [F.col(self.key), fallback_key.alias("keyless")]

    def newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key, plus every row with a null key."""
        return first_per_group(
            df, self.identity(), [F.desc(name) for name in self.order]
        )

    def newest_in_place(
        self, df: DataFrame, file_col: str, row_number_col: str
    ) -> DataFrame:
        """Like ``newest``, for stored rows uniquely identified by file and row number.

        Only keys and versions are shuffled. The latest rows are flagged in bitmaps, one bit per row,
        which filter a second scan. Full rows are shuffled only if the bitmaps are too large to
        broadcast.
        """
        block_key = F.struct(
            file_col, F.floor(F.col(row_number_col) / _BLOCK_ROWS).alias("number")
        )
        bit_index = (F.col(row_number_col) % _BLOCK_ROWS).cast("int")
        latest_df = self.newest(df).select(
            block_key.alias("_block"), bit_index.alias("_bit")
        )
        bitmap = F.substring(
            F.bitmap_construct_agg("_bit"), 1, F.shiftright(F.max("_bit"), 3) + 1
        )
        bitmaps_df = (
            latest_df.repartition("_block").groupBy("_block").agg(bitmap.alias("_bits"))
        )

        bitmap_byte = F.conv(
            F.hex(F.substring("_bits", F.shiftright(bit_index, 3) + 1, 1)), 16, 10
        )
        is_latest = (block_key == F.col("_block")) & (
            F.getbit(bitmap_byte.cast("int"), bit_index % 8) == 1
        )
        return df.join(
            broadcast_if_small(materialize(bitmaps_df)), is_latest, "left_semi"
        )
