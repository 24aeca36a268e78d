"""Incident aggregations by month and by time window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import (
    COUNTERS_SCHEMA,
    exceeds_threshold,
    index_crime_percentage,
    sum_columns,
)
from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig, format_window_bound

STATS_KEYS = ("month", "category", "district")
STATS_SCHEMA = f"month string, category string, district string, {COUNTERS_SCHEMA}"

WINDOW_KEYS = ("district", "window_start")
ANOMALY_COLUMNS = (*WINDOW_KEYS, "window_end", "total", "index_crimes", "percentage")

# Label for a rolled-up key column in a subtotal row.
ALL = "ALL"


def with_counters(incidents: DataFrame) -> DataFrame:
    """Add the four counter increments to each categorized incident. A null flag counts as 0."""
    increments = {
        "total": "1L",
        "arrests": "if(arrest, 1L, 0L)",
        "domestic": "if(domestic, 1L, 0L)",
        "index_crimes": "if(is_index, 1L, 0L)",
    }
    return incidents.withColumns(
        {counter: F.expr(increment) for counter, increment in increments.items()}
    )


def count_by(incidents: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate the four counters by ``keys``."""
    return with_counters(incidents).groupBy(*keys).agg(*sum_columns())


def monthly_stats(incidents: DataFrame) -> DataFrame:
    """Aggregate the four counters by month, category and district."""
    return count_by(incidents, *STATS_KEYS)


def assign_windows(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    time_col: str = "event_ts",
) -> DataFrame:
    """Return one row per incident and window containing its ``time_col``, adding ``window_start``."""
    window_start = (
        windows.start(time_col)
        if windows.overlap == 1
        else F.explode(windows.starts(time_col))
    )
    return incidents.filter(f"{time_col} IS NOT NULL").withColumn(
        "window_start", window_start
    )


def with_end_and_percentage(
    counts: DataFrame, windows: WindowConfig = WEEKLY_WINDOWS
) -> DataFrame:
    """Add ``window_end`` and ``percentage`` to windowed counts."""
    return counts.withColumns(
        {
            "window_end": windows.end("window_start"),
            "percentage": index_crime_percentage(),
        }
    )


def window_stats(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    time_col: str = "event_ts",
) -> DataFrame:
    """Compute the four counters and index crime percentage per district and window, including late incidents."""
    return with_end_and_percentage(
        count_by(assign_windows(incidents, windows, time_col), *WINDOW_KEYS), windows
    )


def anomalies(
    counts: DataFrame, threshold: float, windows: WindowConfig = WEEKLY_WINDOWS
) -> DataFrame:
    """Return windows whose index crime percentage is strictly above the threshold, regardless of incident count."""
    return with_end_and_percentage(counts.filter(exceeds_threshold(threshold)), windows)


def format_window_bounds(counts: DataFrame) -> DataFrame:
    """Format ``window_start`` and ``window_end`` as they appear in alerts."""
    return counts.withColumns(
        {bound: format_window_bound(bound) for bound in ("window_start", "window_end")}
    )


def subtotal_labels(keys: Sequence[str]) -> dict[str, Column]:
    """Build ``withColumns`` expressions that label a cube's rolled-up keys as ``ALL``. Source keys must be non-null."""
    return {key: F.coalesce(key, F.lit(ALL)) for key in keys}
