"""Queries over the statistics and alerts that a deployment has published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.counters import COUNTERS
from blotter.functions.messages import ALERT, STATS
from blotter.jobs.readback import read_back
from blotter.operators.messages import readable
from blotter.operators.published import ALERT_HISTORY, LATEST_STATS
from blotter.operators.running import RangeBlocks
from blotter.operators.statistics import STATS_KEYS
from blotter.reports import published
from blotter.sources.capture import Capture
from blotter.storage import new_work_folder
from blotter.streaming.published import TopicMirror


def stats_readback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the statistics topic into typed columns, flagging malformed messages."""
    messages = read_back(
        spark,
        Capture(spark, data_dir).path("stats_topic"),
        STATS,
        new_work_folder(spark),
    )
    return messages.select("msg_offset", "readable", *STATS_KEYS, *COUNTERS, "event_ts")


def alerts_readback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the alert topic into typed columns, flagging malformed messages."""
    return read_back(
        spark,
        Capture(spark, data_dir).path("alert_topic"),
        ALERT,
        new_work_folder(spark),
    )


def stats_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the statistics topic into a table holding the latest message per group."""
    topic = Capture(spark, data_dir).path("stats_topic")
    work_dir = new_work_folder(spark)
    return (
        TopicMirror(
            spark, topic, LATEST_STATS, f"{work_dir}/stats", f"{work_dir}/state"
        )
        .run()
        .current()
    )


def alerts_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert topic into a table holding the latest metrics and alert history per district and window."""
    topic = Capture(spark, data_dir).path("alert_topic")
    work_dir = new_work_folder(spark)
    job = TopicMirror(
        spark, topic, ALERT_HISTORY, f"{work_dir}/alerts", f"{work_dir}/state"
    ).run()
    return job.current().drop("first_offset", "last_offset")


def published_stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published updates whose total did not increase by exactly one, indicating a gap, duplicate or reset."""
    messages = Capture(spark, data_dir).table("stats_topic")
    return published.find_sequence_errors(
        readable(messages, STATS), RangeBlocks.of(messages)
    )


def published_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each district's monthly total changed after month end."""
    return published.month_end_revisions(
        readable(Capture(spark, data_dir).table("stats_topic"), STATS)
    )


def alerts_with_monthly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each window's first alert to the district's published monthly statistics as of that alert."""
    capture = Capture(spark, data_dir)
    alerts = readable(capture.table("alert_topic"), ALERT)
    stats = readable(capture.table("stats_topic"), STATS)
    return published.first_alerts_in_context(alerts, stats)
