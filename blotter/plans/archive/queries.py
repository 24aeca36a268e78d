"""Queries over the archive of typed historical incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.jobs.archive import IncidentRegistry
from blotter.jobs.export import export_archive
from blotter.operators.files import with_send_no
from blotter.reports import anomalies, duplicates, places, repeats, summaries
from blotter.sources.capture import Capture
from blotter.storage import cut_lineage, new_work_folder


def archive_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the input topic into the archive and return the current version of each incident."""
    capture = Capture(spark, data_dir)
    registry = IncidentRegistry(spark, new_work_folder(spark))
    registry.load(capture.archive())
    registry.merge(capture.messages())
    return registry.current()


def archive_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as feed files and return the lines a replay would send, with numeric coordinates."""
    folder = export_archive(Capture(spark, data_dir).archive(), new_work_folder(spark))
    coordinate_exprs = (
        f"try_cast(split_part(line_text, ',', {field_no}) AS double)"
        for field_no in (8, 9)
    )
    with folder.numbered(spark) as numbered:
        lines = with_send_no(*numbered).selectExpr(
            "send_no", "substring_index(line_text, ',', 7)", *coordinate_exprs
        )
        return cut_lineage(lines.toDF("send_no", "line_start", "latitude", "longitude"))


def anomaly_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive anomalous weeks to distinguish sustained anomalies from isolated spikes."""
    return anomalies.streaks(_load_incidents_with_district(spark, data_dir))


def anomaly_category_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three categories with the largest increase in index crimes for each anomalous district-week."""
    return anomalies.category_drilldown(_load_incidents_with_district(spark, data_dir))


def baseline_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each district-week against that district's trailing six-month baseline."""
    return anomalies.baseline_scores(_load_incidents_with_district(spark, data_dir))


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the four counters with all subtotals over month, category and district."""
    return summaries.rollup(_load_incidents(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent categories per district and month."""
    return summaries.top_categories(_load_incidents_with_district(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly totals month over month, year over year and against the trailing twelve months."""
    return summaries.monthly_trends(_load_incidents_with_district(spark, data_dir))


def community_area_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly statistics per community area, with the district that handles most of its incidents."""
    return summaries.area_stats(_load_incidents(spark, data_dir))


def frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that account for at least one percent of their district's incidents."""
    return places.frequent_addresses(Capture(spark, data_dir).archive())


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions with a high density of index crimes, regardless of district boundaries."""
    return places.dense_regions(_load_incidents(spark, data_dir).filter("is_index"))


def near_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near repeats of each index crime: those in the same category within 200 metres and the prior two weeks."""
    return repeats.near_repeats(_load_incidents(spark, data_dir).filter("is_index"))


def linked_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into cases by transitively linking corrections and duplicate reports."""
    return duplicates.link_records(Capture(spark, data_dir).archive())


def _load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    capture = Capture(spark, data_dir)
    return capture.categorized(capture.archive())


def _load_incidents_with_district(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_incidents(spark, data_dir).filter("district IS NOT NULL")
