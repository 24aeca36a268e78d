"""Backtests of alternative alert settings. Each report evaluates all its settings in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import DEFAULT_THRESHOLD, exceeds_threshold, sum_columns
from blotter.functions.evaluation import named
from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig
from blotter.operators.alerts import counts_so_far
from blotter.operators.lateness import (
    is_late,
    on_time,
    window_close_offsets,
    with_close_offset,
)
from blotter.operators.running import RangeBlocks
from blotter.operators.statistics import WINDOW_KEYS, count_by, assign_windows
from blotter.storage import cut_lineage


def _explode_distinct(values: Sequence[float]) -> Column:
    return F.explode(F.array(*map(F.lit, dict.fromkeys(values))))


def _totals_per_setting(metrics: DataFrame, **settings: Sequence[float]) -> DataFrame:
    """Sum the metric columns for each combination of settings. Combinations without data get a row of zeros."""
    param_grid = metrics.sparkSession.range(1, numPartitions=1).drop("id")
    for name, values in settings.items():
        param_grid = param_grid.withColumn(name, _explode_distinct(values))
    aggs = {
        name: f"coalesce(sum({name}), 0)"
        for name in metrics.columns
        if name not in settings
    }
    return (
        metrics.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*settings)
        .agg(*named(**aggs))
    )


def false_alerts(
    incidents: DataFrame,
    blocks: RangeBlocks,
    min_totals: Sequence[int] = (1, 5, 20, 100),
    windows: WindowConfig = WEEKLY_WINDOWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count false positive and false negative windows per district when alerts require ``min_total`` incidents."""
    projected = blocks.prepare(
        incidents.select("msg_offset", "district", "event_ts", "is_index")
    )
    running_counts = counts_so_far(on_time(projected, windows), blocks).withColumn(
        "alerting", exceeds_threshold(threshold)
    )
    final_counts = running_counts.groupBy(*WINDOW_KEYS).agg(
        *named(
            last_alert="max(if(alerting, total, 0))",
            total="max(total)",
            index_crimes="max(index_crimes)",
        )
    )
    classified = final_counts.withColumn(
        "anomalous", exceeds_threshold(threshold)
    ).withColumn("min_total", _explode_distinct(min_totals))
    return classified.groupBy("min_total", "district").agg(
        *named(
            windows="count(*)",
            alerted="count_if(last_alert >= min_total)",
            false_alerts="count_if(last_alert >= min_total AND NOT anomalous)",
            missed="count_if(last_alert < min_total AND anomalous)",
        )
    )


def threshold_sweep(
    incidents: DataFrame,
    window_days: Sequence[int] = (1, 7, 14, 30),
    thresholds: Sequence[float] = (30, 40, 50, 60),
) -> DataFrame:
    """Count anomalies and the districts and incidents involved, for each window length and threshold.

    Incidents are aggregated once by day, and the daily counts are rolled up into longer windows.
    """
    daily_counts = count_by(assign_windows(incidents, WindowConfig(1)), *WINDOW_KEYS)
    window_structs = (
        F.struct(
            F.lit(length).alias("window_days"),
            WindowConfig(length).start("window_start").alias("window_start"),
        )
        for length in set(window_days)
    )
    counts = (
        daily_counts.select(
            "district", "total", "index_crimes", F.inline(F.array(*window_structs))
        )
        .groupBy("window_days", *WINDOW_KEYS)
        .agg(*sum_columns(["total", "index_crimes"]))
    )
    classified = counts.withColumn(
        "threshold", _explode_distinct(thresholds)
    ).withColumn("anomalous", exceeds_threshold(F.col("threshold")))
    district_stats = classified.groupBy("window_days", "threshold", "district").agg(
        *named(
            windows="count(*)",
            anomalies="count_if(anomalous)",
            districts="bigint(bool_or(anomalous))",
            incidents="sum(total) FILTER (WHERE anomalous)",
        )
    )
    return _totals_per_setting(
        district_stats.drop("district"), window_days=window_days, threshold=thresholds
    )


def grace_sweep(
    incidents: DataFrame,
    grace_hours: Sequence[int] = (0, 1, 6, 24, 72, 168, 720),
    windows: WindowConfig = WEEKLY_WINDOWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count the incidents dropped as late and the windows misclassified as a result, for each grace period."""
    grace_by_col = {f"closed_after_{hours}": hours for hours in grace_hours}
    pivot_aggs = {
        name: f"min(closed_by) FILTER (WHERE grace_hours = {hours})"
        for name, hours in grace_by_col.items()
    }
    close_offsets = window_close_offsets(
        incidents, windows, grace_hours=grace_hours
    ).groupBy("window_start")
    windowed = with_close_offset(
        assign_windows(incidents, windows),
        cut_lineage(close_offsets.agg(*named(**pivot_aggs))),
    )
    on_time_aggs = (
        F.struct(
            F.lit(hours).alias("grace_hours"),
            F.count_if(~is_late(offset_col)).alias("kept"),
            F.count_if(~is_late(offset_col) & F.col("is_index")).alias("kept_index"),
        )
        for offset_col, hours in grace_by_col.items()
    )
    counts = windowed.groupBy(*WINDOW_KEYS).agg(
        *named(total="count(*)", index_crimes="count_if(is_index)"),
        F.array(*on_time_aggs).alias("outcomes"),
    )
    classified = counts.select(
        "total", exceeds_threshold(threshold).alias("anomalous"), F.inline("outcomes")
    )
    metrics = classified.withColumn(
        "raised", exceeds_threshold(threshold, "kept_index", "kept")
    ).select(
        "grace_hours",
        "kept",
        *named(
            dropped="total - kept",
            flagged="bigint(raised)",
            false_flags="bigint(raised AND NOT anomalous)",
            missed="bigint(anomalous AND NOT raised)",
        ),
    )
    return _totals_per_setting(metrics, grace_hours=grace_hours)


def compare_event_and_broker_time(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the windows that are anomalous by event time, by broker time, or by both."""
    window_starts = (
        windows.start("event_ts").alias("by_event"),
        windows.start("broker_ts").alias("by_broker"),
    )
    metric_cols = (
        "event_total",
        "event_index_crimes",
        "broker_total",
        "broker_index_crimes",
    )
    unpivot_sql = "stack(2, by_event, total, index_crimes, 0L, 0L, by_broker, 0L, 0L, total, index_crimes)"
    counts = (
        count_by(incidents, "district", *window_starts)
        .selectExpr(
            "district", f"{unpivot_sql} AS (window_start, {', '.join(metric_cols)})"
        )
        .filter("window_start IS NOT NULL")
        .groupBy(*WINDOW_KEYS)
        .agg(*sum_columns(metric_cols))
    )
    is_event_anomaly = exceeds_threshold(threshold, "event_index_crimes", "event_total")
    is_broker_anomaly = exceeds_threshold(
        threshold, "broker_index_crimes", "broker_total"
    )
    verdict = (
        F.when(~is_broker_anomaly, "event_only")
        .when(~is_event_anomaly, "broker_only")
        .otherwise("both")
    )
    return counts.filter(is_event_anomaly | is_broker_anomaly).withColumn(
        "verdict", verdict
    )
