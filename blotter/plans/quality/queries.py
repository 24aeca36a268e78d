"""Queries that measure the completeness, validity and timeliness of the folder and the input topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.incidents import parse_incidents
from blotter.reports import duplicates, feed, summaries
from blotter.sources.capture import Capture
from blotter.sources.tables import write_table
from blotter.storage import new_work_folder


def replay_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what a replay reads from each file and flag where skipping the header drops an incident."""
    return feed.file_manifest(Capture(spark, data_dir).table("incident_files"))


def copied_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate files uploaded under a different name, which a replay would double-count."""
    return duplicates.find_duplicate_files(Capture(spark, data_dir).sent_lines())


def folder_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the folder with the topic by month, reporting missing or extra lines on either side."""
    capture = Capture(spark, data_dir)
    return duplicates.reconcile(capture.sent_lines(), capture.messages())


def backfill_live_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one statistics table from the folder and the topic, deduplicating their overlap."""
    capture = Capture(spark, data_dir)
    combined = duplicates.deduplicated_stats(
        capture.sent_lines(), capture.messages(), capture.codes()
    )
    return write_table(combined, new_work_folder(spark))


def distinct_incidents_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incident counts from persisted, mergeable sketches."""
    capture = Capture(spark, data_dir)
    columns = ["month", "district", "incident_id"]
    incidents = (
        capture.file_incidents()
        .select(columns)
        .union(capture.topic_incidents().select(columns))
    )
    return duplicates.distinct_ids(
        write_table(duplicates.id_sketches(incidents), new_work_folder(spark))
    )


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected, undated, unlisted-code, late and duplicate messages per arrival date."""
    capture = Capture(spark, data_dir)
    return feed.daily_quality(capture.messages(), capture.codes())


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per arrival date that lack the key a replay would have assigned."""
    return feed.key_audit(Capture(spark, data_dir).messages())


def district_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day in a district's feed, during which its alerts are unreliable."""
    return feed.feed_gaps(parse_incidents(Capture(spark, data_dir).messages()))


def reporting_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-district quantiles of the delay between event time and arrival on the topic."""
    return feed.delay_quantiles(Capture(spark, data_dir).topic_incidents())


def district_spelling_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the folder's monthly statistics per normalized district, merging variants such as 7, 07 and 7.0."""
    capture = Capture(spark, data_dir)
    return summaries.stats_by_normalized_district(
        capture.categorized(capture.file_incidents())
    )
