"""Queries for tuning the alert window, threshold, grace period and time basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.running import RangeBlocks
from blotter.reports import tuning
from blotter.sources.capture import Capture


def false_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how a minimum incident count per alert trades false positives against false negatives."""
    capture = Capture(spark, data_dir)
    return tuning.false_alerts(
        capture.categorized(capture.topic_incidents()),
        RangeBlocks.of(capture.messages()),
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the anomalies detected in the folder for each combination of four window lengths and four thresholds."""
    capture = Capture(spark, data_dir)
    return tuning.threshold_sweep(capture.categorized(capture.file_incidents()))


def grace_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's dropped incidents and misclassified weeks for each of seven grace periods."""
    capture = Capture(spark, data_dir)
    return tuning.grace_sweep(capture.categorized(capture.topic_incidents()))


def time_basis_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks where broker-time and event-time windows disagree about an anomaly."""
    capture = Capture(spark, data_dir)
    return tuning.compare_event_and_broker_time(
        capture.categorized(capture.topic_incidents())
    )
