"""Reports on anomalous windows: streak duration, contributing categories and deviation from a baseline.

Incidents are aggregated first, so window functions see at most one row per time window, district and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.counters import DEFAULT_THRESHOLD, exceeds_threshold
from blotter.functions.evaluation import named
from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig
from blotter.operators.statistics import (
    WINDOW_KEYS,
    count_by,
    assign_windows,
    window_stats,
)


def streaks(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each district's streaks of consecutive anomalous windows, including single-window streaks."""
    anomalous = window_stats(incidents, windows).filter(exceeds_threshold(threshold))
    row_number = F.row_number().over(
        Window.partitionBy("district").orderBy("window_start")
    )
    by_streak = anomalous.withColumn(
        "run", windows.number("window_start") - row_number
    ).groupBy("district", "run")
    return by_streak.agg(
        *named(
            streak_start="min(window_start)",
            streak_end="max(window_end)",
            windows="count(*)",
            total="sum(total)",
            index_crimes="sum(index_crimes)",
            peak_percentage="max(percentage)",
        )
    ).drop("run")


def category_drilldown(
    incidents: DataFrame,
    top_n: int = 3,
    windows: WindowConfig = WEEKLY_WINDOWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each anomalous window's top categories by increase in index crimes over the previous window."""
    # Repartition by district so the per-category and per-window calculations share one shuffle.
    counts = count_by(
        assign_windows(incidents, windows), *WINDOW_KEYS, "category"
    ).repartition("district")
    category_spec = Window.partitionBy("district", "category").orderBy(
        windows.number("window_start")
    )
    previous_count = F.sum("index_crimes").over(category_spec.rangeBetween(-1, -1))
    deltas = counts.withColumn(
        "previous_index_crimes", F.coalesce(previous_count, F.lit(0))
    ).withColumn("rise", F.expr("index_crimes - previous_index_crimes"))
    window_spec = Window.partitionBy(*WINDOW_KEYS)
    return (
        deltas.withColumns(
            {
                "all_total": F.sum("total").over(window_spec),
                "all_index": F.sum("index_crimes").over(window_spec),
            }
        )
        .filter(
            exceeds_threshold(threshold, "all_index", "all_total")
            & (F.col("index_crimes") > 0)
        )
        .withColumn(
            "place",
            F.row_number().over(window_spec.orderBy(F.desc("rise"), "category")),
        )
        .filter(F.col("place") <= top_n)
        .select(
            *WINDOW_KEYS,
            "place",
            "category",
            "index_crimes",
            "previous_index_crimes",
            "rise",
        )
    )


def baseline_scores(
    incidents: DataFrame,
    lookback_windows: int = 26,
    windows: WindowConfig = WEEKLY_WINDOWS,
) -> DataFrame:
    """Compute the z-score of each window's index crime count against its district's baseline.

    The baseline is the index crime rate over the preceding ``lookback_windows``. The score is null if it is 0 or 1.
    """
    lookback_spec = (
        Window.partitionBy("district")
        .orderBy(windows.number("window_start"))
        .rangeBetween(-lookback_windows, -1)
    )
    baseline_cols = {
        f"base_{name}": F.coalesce(F.sum(name).over(lookback_spec), F.lit(0))
        for name in ("total", "index_crimes")
    }
    scaled_deviation = (
        "double(index_crimes) * base_total - double(total) * base_index_crimes"
    )
    scaled_stddev = (
        "sqrt(double(total) * base_index_crimes * (base_total - base_index_crimes))"
    )
    counts = window_stats(incidents, windows).select(
        *WINDOW_KEYS, "total", "index_crimes"
    )
    return counts.withColumns(baseline_cols).withColumn(
        "score", F.expr(f"try_divide({scaled_deviation}, {scaled_stddev})")
    )
