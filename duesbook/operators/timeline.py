"""Skew-aware window functions for keys with too many events for a single task.

Non-skewed keys use a regular window. The events of hot keys are range-partitioned into slices of
roughly equal size, and each function is then computed in three steps:

1. ``within``: evaluate it within each slice;
2. ``across``: evaluate it across a key's slices, using only the first and last row of each;
3. ``combine``: merge the two results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
)

from duesbook.operators.skew import HotKeys, is_broadcastable, salt_bucket_count, shared
from duesbook.sources.scratch import materialize


@dataclass(frozen=True)
class WindowScan:
    """A window function split into the three steps described in the module docstring."""

    within: Callable[[WindowSpec], Column]
    across: Callable[[WindowSpec, Column], Column]
    combine: Callable[[WindowSpec, Column, Column], Column]


def _offset_scan(
    offset_fn: Callable[[str], Column], column: str, boundary_flag: str
) -> WindowScan:
    return WindowScan(
        within=lambda window: offset_fn(column).over(window),
        across=lambda boundary_window, _: offset_fn(column).over(boundary_window),
        combine=lambda _, local, carry: when(col(boundary_flag), carry).otherwise(
            local
        ),
    )


def _cumulative_scan(
    agg_fn: Callable[[Column], Column],
    column: str,
    merge_fn: Callable[[Column, Column], Column],
) -> WindowScan:
    def frame_up_to(window: WindowSpec, end: int) -> WindowSpec:
        return window.rowsBetween(Window.unboundedPreceding, end)

    return WindowScan(
        within=lambda window: agg_fn(col(column)).over(frame_up_to(window, 0)),
        across=lambda boundary_window, local: agg_fn(when(col("_last"), local)).over(
            frame_up_to(boundary_window, -1)
        ),
        combine=lambda window, local, carry: merge_fn(
            first(carry).over(frame_up_to(window, 0)), local
        ),
    )


def lag_scan(column: str) -> WindowScan:
    """Build a scan that returns the column's value from the previous event."""
    return _offset_scan(lag, column, "_first")


def lead_scan(column: str) -> WindowScan:
    """Build a scan that returns the column's value from the next event."""
    return _offset_scan(lead, column, "_last")


def running_sum(column: str) -> WindowScan:
    """Build a scan that sums a non-null column up to and including the current event."""
    return _cumulative_scan(
        F.sum, column, lambda carry, local: coalesce(carry, lit(0)) + local
    )


def forward_fill(column: str) -> WindowScan:
    """Build a scan that returns the latest non-null value up to and including the current event."""
    return _cumulative_scan(
        lambda value: last(value, ignorenulls=True),
        column,
        lambda carry, local: coalesce(local, carry),
    )


def apply_window_scans(
    events: DataFrame, key: str, order_by: Sequence[str], **scans: WindowScan
) -> DataFrame:
    """Add one column per scan. ``key`` must be non-null and ``order_by`` unique within each key."""
    key_window = Window.partitionBy(key).orderBy(*order_by)
    window_columns = {name: scan.within(key_window) for name, scan in scans.items()}
    events = shared(events)
    hot_keys = HotKeys(events, [key])
    if is_broadcastable(events) or not hot_keys:
        return events.withColumns(window_columns)
    is_hot_key = hot_keys.lanes([key]) > 1
    hot_key_results = _scan_slices(events.filter(is_hot_key), key, order_by, scans)
    return (
        events.filter(~is_hot_key)
        .withColumns(window_columns)
        .unionByName(hot_key_results)
    )


def _scan_slices(
    events: DataFrame, key: str, order_by: Sequence[str], scans: dict[str, WindowScan]
) -> DataFrame:
    # Range bounds are sampled, so materialize the slices to keep them stable for later steps.
    partitioned_df = events.repartitionByRange(
        salt_bucket_count(events), key, *order_by
    )
    sliced_df = materialize(partitioned_df.withColumn("_slice", spark_partition_id()))

    slice_window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    # A key's boundary rows share one window partition; interior rows stay partitioned by slice.
    boundary_window = Window.partitionBy(
        key, expr("if(_first OR _last, NULL, _slice)")
    ).orderBy(*order_by)
    sliced_df = sliced_df.withColumns(
        {
            "_first": lag(key).over(slice_window).isNull(),
            "_last": lead(key).over(slice_window).isNull(),
            **{name: scan.within(slice_window) for name, scan in scans.items()},
        }
    ).withColumns(
        {
            f"_carried_{name}": scan.across(boundary_window, col(name))
            for name, scan in scans.items()
        }
    )
    result_columns = [
        scan.combine(slice_window, col(name), col(f"_carried_{name}")).alias(name)
        for name, scan in scans.items()
    ]
    return sliced_df.select(*events.columns, *result_columns)
