"""Merge intervals and detect overlaps per key with a sweep-line algorithm.

Intervals are half-open integer ranges ``[start, stop)``, in days or months. They are first
aggregated per key and endpoint. Each window partition then holds at most one row per calendar day,
regardless of the number of intervals, and no pairwise comparison is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duesbook.operators.skew import HotKeys, shared, skew_join


def day_intervals(lines: DataFrame) -> DataFrame:
    """Keep lines with a partner and a valid date range, adding ``start`` and ``stop`` in days."""
    return lines.filter("partner IS NOT NULL AND date_from <= date_to").selectExpr(
        "*", "unix_date(date_from) AS start", "unix_date(date_to) + 1 AS stop"
    )


def _window_clause(key: str) -> str:
    return f"OVER (PARTITION BY {key} ORDER BY point)"


def _sweep_endpoints(intervals: DataFrame, key: str) -> DataFrame:
    """Count the intervals that open and close per key and ``point``, with running totals."""
    endpoints = intervals.selectExpr(
        key, "stack(2, start, 1, 0, stop, 0, 1) AS (point, opens, closes)"
    )
    return (
        endpoints.groupBy(key, "point")
        .agg(expr("sum(opens) AS opens"), expr("sum(closes) AS closes"))
        .selectExpr(
            "*",
            f"sum(opens) {_window_clause(key)} AS opened",
            f"sum(closes) {_window_clause(key)} AS closed",
        )
        .selectExpr(
            "*",
            "opened - closed AS depth",
            "opened - closed - opens + closes AS depth_before",
        )
    )


def merge_intervals(intervals: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent intervals per key.

    Each output row has a 1-based ``number``, ``start``, ``stop``, the count of merged
    ``intervals``, and the ``gap`` since the previous merged interval.
    """
    boundaries = _sweep_endpoints(intervals, key).filter(
        "depth_before = 0 OR depth = 0"
    )
    return (
        boundaries.selectExpr(
            key,
            "depth_before",
            f"CAST((row_number() {_window_clause(key)} + 1) DIV 2 AS int) AS number",
            "point AS start",
            f"lead(point) {_window_clause(key)} AS stop",
            f"lead(closed) {_window_clause(key)} - closed AS intervals",
            f"point - lag(point) {_window_clause(key)} AS gap",
        )
        .filter("depth_before = 0")
        .drop("depth_before")
    )


def overlapping_intervals(intervals: DataFrame, key: str, identity: str) -> DataFrame:
    """Return intervals that overlap another with the same key. ``identity`` is their id column.

    Adds ``others``, the number of overlapping intervals, and ``shared``, the length covered by at
    least one of them. Both are differences between running totals at the interval's endpoints.
    """
    totals = shared(
        _sweep_endpoints(intervals, key)
        .selectExpr(
            "*",
            f"if(depth_before > 1, point - lag(point) {_window_clause(key)}, 0) AS stretch",
        )
        .selectExpr(
            "*",
            f"sum(stretch) {_window_clause(key)} AS crowded",
            f"max(depth) OVER (PARTITION BY {key}) AS deepest",
        )
        .filter("deepest > 1")
        .select(key, "point", "opens", "closes", "opened", "closed", "crowded")
    )
    start_totals = totals.filter("opens > 0").selectExpr(
        key, "point AS start", "opens", "closed AS ended", "crowded AS crowded_before"
    )
    stop_totals = totals.filter("closes > 0").selectExpr(
        key, "point AS stop", "closes", "opened - opens AS begun", "crowded"
    )
    joined = intervals
    for endpoint, lookup, count_column in (
        ("start", start_totals, "opens"),
        ("stop", stop_totals, "closes"),
    ):
        hot_keys = HotKeys(lookup, [key, endpoint], weight=count_column)
        joined = skew_join(
            joined, lookup, [key, endpoint], "inner", spread_by=[identity], hot=hot_keys
        )
    return joined.selectExpr(
        *intervals.columns,
        "begun - ended - 1 AS others",
        "crowded - crowded_before AS shared",
    ).filter("others > 0")
