"""Queries that process the input topic line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.messages import build_event_time_header
from blotter.jobs.readback import quarantine_rejected
from blotter.operators.incidents import parse_incidents
from blotter.sources.capture import Capture
from blotter.sources.topics import create_topic
from blotter.storage import new_work_folder
from blotter.streaming.follow import TopicLog
from blotter.streaming.history import CorrectionHistory
from blotter.streaming.incidents import EnrichStream
from blotter.streaming.repeats import DeduplicationStream


def incident_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid incident line into typed columns."""
    incidents = parse_incidents(Capture(spark, data_dir).messages())
    return incidents.select(
        "msg_offset",
        "incident_id",
        "date_text",
        "offense_code",
        "arrest",
        "domestic",
        "district",
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that are not valid incidents and return them with the rejection reason."""
    return quarantine_rejected(
        spark, Capture(spark, data_dir).path("incident_topic"), new_work_folder(spark)
    )


def bad_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents with an unparseable date, which cannot be assigned to a month or window."""
    undated = Capture(spark, data_dir).topic_incidents().filter("event_ts IS NULL")
    return undated.select("msg_offset", "incident_id", "date_text", "district")


def event_time_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's event time and the record header that encodes it in published messages."""
    with_headers = (
        Capture(spark, data_dir)
        .topic_incidents()
        .withColumn("msg_headers", build_event_time_header())
    )
    return with_headers.select(
        "msg_offset", "msg_key", "event_ts", F.inline_outer("msg_headers")
    )


def incident_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed incident with its category, index flag, month and statistics key."""
    work_dir = new_work_folder(spark)
    job = EnrichStream(
        spark,
        Capture(spark, data_dir).feed(),
        f"{work_dir}/incidents",
        f"{work_dir}/state",
    ).run()
    return job.enriched().select(
        "msg_offset", "offense_code", "category", "is_index", "month", "stats_key"
    )


def repeated_line_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the input stream, keeping the first occurrence of each line."""
    work_dir = new_work_folder(spark)
    job = DeduplicationStream(
        spark,
        Capture(spark, data_dir).path("incident_topic"),
        f"{work_dir}/lines",
        f"{work_dir}/state",
    ).run()
    return job.output.read().select("msg_offset", "msg_key", "msg_value", "broker_ts")


def correction_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each incident in the input topic, for auditing corrections and downgrades."""
    work_dir = new_work_folder(spark)
    return (
        CorrectionHistory(
            spark,
            Capture(spark, data_dir).feed(),
            f"{work_dir}/history",
            f"{work_dir}/state",
        )
        .run()
        .history()
    )
