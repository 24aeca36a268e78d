"""Queries for windowed aggregations and streaming alerts over the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, exceeds_threshold, sum_columns
from blotter.functions.messages import ALERT, THRESHOLD_CROSSING
from blotter.functions.times import WindowConfig
from blotter.operators.lateness import late
from blotter.operators.messages import readable
from blotter.operators.running import RangeBlocks
from blotter.operators.statistics import (
    ANOMALY_COLUMNS,
    WINDOW_KEYS,
    window_stats,
    format_window_bounds,
)
from blotter.sources.capture import Capture
from blotter.sources.inputs import TopicSource
from blotter.sources.topics import create_topic
from blotter.storage import new_work_folder
from blotter.streaming.job import reset

PARTITIONS = 8


def district_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four counters and index crime percentage per district and week, including late incidents."""
    capture = Capture(spark, data_dir)
    weekly_stats = window_stats(capture.categorized(capture.topic_incidents()))
    return weekly_stats.select(*WINDOW_KEYS, "window_end", *COUNTERS, "percentage")


def late_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents the alert stream drops because their weekly window had closed, with the stream time on arrival."""
    capture = Capture(spark, data_dir)
    blocks = RangeBlocks.of(
        capture.messages(), at_least=spark.sparkContext.defaultParallelism
    )
    incidents = capture.topic_incidents().select(
        "msg_offset", "incident_id", "district", "event_ts"
    )
    return late(incidents, blocks).select(
        *incidents.columns, "window_end", "stream_time"
    )


def _with_typed_start(alerts: DataFrame) -> DataFrame:
    return alerts.withColumn(
        "window_start", F.col("window_start").cast("timestamp_ltz")
    )
