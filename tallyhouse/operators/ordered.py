"""Lag, lead and running sums over groups of any size.

A window function processes each group in a single task, so oversized groups are range-partitioned
into ordered slices. The window runs within each slice, and a second window over one summary row
per slice carries values across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.skew import HotKeys, Transform
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed over range-partitioned slices.

    Attributes:
        value: The input expression, evaluated for each row.
        over: Applies the window function to a value over an ordered window.
        summarize: Aggregates a slice to one value, given the input value and sort key.
        combine: Merges a row's within-slice and cross-slice results. The cross-slice result
            is null if the group has only one slice.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


WindowScanner = Callable[[DataFrame, Mapping[str, WindowScan]], DataFrame]


def previous_row(*columns: str) -> WindowScan:
    """Build a lag scan over a struct of ``columns``; null for a group's first row."""
    return WindowScan(
        F.struct(*columns), lambda row, w: F.lag(row).over(w), F.max_by, F.coalesce
    )


def next_row(*columns: str) -> WindowScan:
    """Build a lead scan over a struct of ``columns``; null for a group's last row."""
    return WindowScan(
        F.struct(*columns), lambda row, w: F.lead(row).over(w), F.min_by, F.coalesce
    )


def preceding_sum(value: Column) -> WindowScan:
    """Build a running-sum scan that excludes the current row; 0 for a group's first row."""
    return _build_sum_scan(
        -1, value, lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0))
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan that sums ``value`` over the whole group."""
    return _build_sum_scan(
        Window.unboundedFollowing,
        value,
        lambda slice_sum, group_total: F.coalesce(group_total, slice_sum),
    )


def apply_window_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per scan. ``order`` is ascending and must be unique within a group."""
    return (hot or HotKeys(rows, *keys)).route(
        rows,
        ordinary=lambda df: scan_whole(df, keys, order, scans),
        oversized=lambda df: scan_in_slices(df, keys, order, scans),
    )


def scan_repeatedly(
    rows: DataFrame,
    order: Sequence[str],
    steps: Callable[[DataFrame, WindowScanner], DataFrame],
    hot: HotKeys,
) -> DataFrame:
    """Run ``steps`` with a scanner that it can call repeatedly, grouping by ``hot.columns``.

    Non-skewed groups are shuffled only once across all scans.
    """

    def make_transform(scan_fn: Callable[..., DataFrame]) -> Transform:
        return lambda df: steps(
            df, lambda step_df, scans: scan_fn(step_df, hot.columns, order, scans)
        )

    return hot.route(rows, make_transform(scan_whole), make_transform(scan_in_slices))


def scan_whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Like ``apply_window_scans``, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {name: scan.over(scan.value, window) for name, scan in scans.items()}
    )


def scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    """Like ``apply_window_scans``, for oversized groups. With no keys, the table is one group."""
    num_slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled, so materialize to ensure both reads see the same slices.
    sliced_df = materialize(
        rows.repartitionByRange(num_slices, *keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    join_key = F.struct("_slice", *keys)
    cross_slice_cols = {name: f"_beyond_{name}" for name in scans}

    summary_df = sliced_df.groupBy("_slice", *keys).agg(
        *[
            scan.summarize(scan.value, F.struct(*order)).alias(name)
            for name, scan in scans.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    cross_slice_window = group_window.orderBy("_slice")
    # Only a slice's first and last groups can span slices, so at most two rows per slice remain.
    boundary_df = (
        summary_df.select(
            join_key.alias("_piece"),
            F.count("*").over(group_window).alias("_pieces"),
            *[
                scan.over(F.col(name), cross_slice_window).alias(cross_slice_cols[name])
                for name, scan in scans.items()
            ],
        )
        .filter(F.col("_pieces") > 1)
        .drop("_pieces")
    )

    repartitioned_df = sliced_df.repartitionById(num_slices, "_slice")
    return (
        scan_whole(repartitioned_df, ["_slice", *keys], order, scans)
        .join(F.broadcast(boundary_df), join_key == F.col("_piece"), "left")
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col(cross_slice_cols[name]))
                for name, scan in scans.items()
            }
        )
        .drop("_slice", "_piece", *cross_slice_cols.values())
    )


def _build_sum_scan(
    frame_end: int, value: Column, combine: Callable[[Column, Column], Column]
) -> WindowScan:
    def sum_over_window(column: Column, window: WindowSpec) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    return WindowScan(
        value, sum_over_window, lambda column, _sort_key: total(column), combine
    )
