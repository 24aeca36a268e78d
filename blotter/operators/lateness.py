"""Detect incidents that arrive after their window has closed.

Stream time is the maximum timestamp of all earlier incidents, and a window closes when stream time
reaches its end plus the grace period. Spark's watermarks advance only between micro-batches, so what
they drop depends on batch boundaries. Here lateness is evaluated exactly for each incident.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig
from blotter.operators.joins import join_lookup
from blotter.operators.running import RangeBlocks, running
from blotter.operators.statistics import assign_windows
from blotter.storage import cut_lineage


def window_close_offsets(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    time_col: str = "event_ts",
    grace_hours: Iterable[int] = (),
) -> DataFrame:
    """Return the close offset, ``closed_by``, for each ``window_start`` in use; it is null while the window is open.

    Each window has one row per value in ``grace_hours``, which defaults to the grace period of ``windows``.

    Incidents need not be sorted: a window's close offset is the minimum offset of the incidents that
    close it or any later window. The result size is bounded by the range of four-digit years, regardless
    of the number of incidents and districts, so a single task can sort the rows of each grace period.
    """
    window_offsets = _non_empty_windows(
        incidents.withColumn("partition", F.lit(0)), windows, time_col, grace_hours
    )
    return _with_closed_by(window_offsets).drop("partition")


def partition_close_offsets(
    incidents: DataFrame, num_partitions: int, windows: WindowConfig, time_col: str
) -> DataFrame:
    """Return ``window_close_offsets`` per topic ``partition``, each of which has its own stream time.

    A window ends only once every partition has closed it; ``ended_by`` is then the maximum close offset.
    ``latest`` is the partition's maximum timestamp, or null if that precedes the window.
    """
    window_offsets = _non_empty_windows(incidents, windows, time_col)
    if num_partitions == 1:
        return _with_closed_by(window_offsets, "latest").withColumn(
            "ended_by", F.col("closed_by")
        )
    partition_ids = F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    window_partitions = (
        window_offsets.select("grace_hours", "window_start")
        .distinct()
        .withColumn("partition", partition_ids)
    )
    close_offsets = _with_closed_by(
        window_offsets.unionByName(window_partitions, allowMissingColumns=True),
        "latest",
    )
    window_spec = Window.partitionBy("window_start")
    is_ended = F.count("closed_by").over(window_spec) == num_partitions
    return close_offsets.withColumn(
        "ended_by", F.when(is_ended, F.max("closed_by").over(window_spec))
    )


def with_close_offset(windowed: DataFrame, close_offsets: DataFrame) -> DataFrame:
    """Join cached or materialized close offsets for a single grace period to rows that have a ``window_start``."""
    join_keys = [
        column
        for column in ("partition", "window_start")
        if column in close_offsets.columns
    ]
    return join_lookup(windowed, close_offsets.drop("grace_hours"), join_keys, "left")


def is_late(close_offset_col: str = "closed_by") -> Column:
    """Return a predicate for rows from ``with_close_offset`` that arrived after their window closed."""
    return F.expr(f"coalesce({close_offset_col} < msg_offset, false)")


def on_time(
    incidents: DataFrame,
    windows: WindowConfig = WEEKLY_WINDOWS,
    time_col: str = "event_ts",
    close_offsets: DataFrame | None = None,
) -> DataFrame:
    """Return one row per incident for each of its windows that is still open when it arrives."""
    if close_offsets is None:
        close_offsets = cut_lineage(window_close_offsets(incidents, windows, time_col))
    return (
        with_close_offset(assign_windows(incidents, windows, time_col), close_offsets)
        .filter(~is_late())
        .drop("closed_by")
    )


def late(
    incidents: DataFrame, blocks: RangeBlocks, windows: WindowConfig = WEEKLY_WINDOWS
) -> DataFrame:
    """Return the late incidents with their ``window_end`` and the ``stream_time`` at arrival."""
    if windows.overlap > 1:
        raise ValueError(
            "an incident is late or on time as a whole only if windows tumble"
        )
    windowed = blocks.prepare(assign_windows(incidents, windows)).withColumn(
        "stream_time", F.col("event_ts")
    )
    with_stream_time = running(
        windowed, [], {"stream_time": "max"}, blocks, include_own=False
    )
    late_incidents = with_stream_time.filter(
        F.col("window_start") <= windows.last_closed("stream_time")
    )
    return late_incidents.withColumn("window_end", windows.end("window_start"))


def _non_empty_windows(
    incidents: DataFrame,
    windows: WindowConfig,
    time_col: str,
    grace_hours: Iterable[int] = (),
) -> DataFrame:
    """Pre-aggregate incidents to minimum offsets, then explode each group to its windows and the last one it ``closes``."""
    grace_periods = set(grace_hours) or {windows.grace_hours}
    last_closed_cols = {
        f"closes_{hours}": replace(windows, grace_hours=hours).last_closed(time_col)
        for hours in grace_periods
    }
    min_offsets = (
        incidents.filter(f"{time_col} IS NOT NULL")
        .withColumns({"own": windows.start(time_col), **last_closed_cols})
        .groupBy("partition", "own", *last_closed_cols)
        .agg(F.expr("min(msg_offset) AS msg_offset"), F.max(time_col).alias("latest"))
    )
    stack_args = ", ".join(f"{hours}, closes_{hours}" for hours in grace_periods)
    unpivoted = min_offsets.selectExpr(
        "*", f"stack({len(grace_periods)}, {stack_args}) AS (grace_hours, closes)"
    )
    return unpivoted.withColumn(
        "window_start", F.explode(F.concat(windows.starts("own"), F.array("closes")))
    )


def _with_closed_by(window_offsets: DataFrame, *columns: str) -> DataFrame:
    """Return each window's close offset and the maximum of each of ``columns`` over that window and all later ones."""
    window_spec = "PARTITION BY grace_hours, partition ORDER BY window_start DESC"
    closed_by = f"min(if(window_start = closes, msg_offset, NULL)) OVER ({window_spec}) AS closed_by"
    max_exprs = (
        f"max({column}) OVER ({window_spec}) AS {column}" for column in columns
    )
    return window_offsets.selectExpr(
        "grace_hours", "partition", "window_start", closed_by, *max_exprs
    ).distinct()
