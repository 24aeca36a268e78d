"""Queries that stream the input topic into the monthly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.counters import COUNTERS
from blotter.functions.evaluation import latest, named
from blotter.functions.messages import ALERT, STATS
from blotter.jobs.repair import RepairableStats
from blotter.operators.messages import decode, readable
from blotter.operators.statistics import STATS_KEYS
from blotter.sources.capture import Capture
from blotter.storage import new_work_folder
from blotter.streaming.application import Application
from blotter.streaming.corrections import CorrectedStatsStream
from blotter.streaming.statistics import StatsStream, StatsUpdateStream


def incident_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full application with broker-time windows; return each output's message count and latest counters per group."""
    work_dir = new_work_folder(spark)
    job = Application(
        spark,
        Capture(spark, data_dir).feed(),
        f"{work_dir}/stats",
        f"{work_dir}/alerts",
        f"{work_dir}/state",
    ).run()

    common_cols = ("district", "msg_offset", "total", "index_crimes")
    stats = readable(job.stats.output.read(), STATS).selectExpr(
        "'stats' feed", "month period", "category", *common_cols
    )
    alerts = readable(job.alerts.output.read(), ALERT).selectExpr(
        "'alerts'", "window_start", "''", *common_cols
    )
    grouped = stats.union(alerts).groupBy("feed", "period", "category", "district")
    return grouped.agg(*named(messages="count(*)"), *latest("total", "index_crimes"))


def monthly_stats_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts of incidents, arrests, domestic cases and index crimes per month, category and district."""
    work_dir = new_work_folder(spark)
    job = StatsStream(
        spark, Capture(spark, data_dir).feed(), f"{work_dir}/stats", f"{work_dir}/state"
    ).run()
    return job.current().select(*STATS_KEYS, STATS.key().alias("stats_key"), *COUNTERS)


def stats_update_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed JSON message published to the statistics topic for each incident."""
    work_dir = new_work_folder(spark)
    job = StatsUpdateStream(
        spark, Capture(spark, data_dir).feed(), f"{work_dir}/stats", f"{work_dir}/state"
    ).run()
    return decode(job.stats.output.read(), STATS).select(
        "msg_offset", "msg_key", "msg_value", "total"
    )


def stats_restore_and_continue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume counting from the last published statistics and return the result alongside each restored total."""
    capture = Capture(spark, data_dir)
    work_dir = new_work_folder(spark)
    job = StatsStream(spark, capture.feed(), f"{work_dir}/stats", f"{work_dir}/state")
    job.restore(capture.path("stats_topic"))
    return _beside_total(job.run().current(), job.restored.read(), "restored_total")


def corrected_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming statistics that count only the latest version of each incident ID."""
    work_dir = new_work_folder(spark)
    job = CorrectedStatsStream(
        spark, Capture(spark, data_dir).feed(), f"{work_dir}/stats", f"{work_dir}/state"
    ).run()
    return job.current()


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined lines with invalid delimiters or date formats and return the updated statistics."""
    capture = Capture(spark, data_dir)
    job = RepairableStats(spark, new_work_folder(spark))
    job.count(capture.messages(), capture.codes())
    job.repair(capture.codes())
    return job.stats.read()


def _beside_total(
    stats: DataFrame, previous_stats: DataFrame, output_col: str
) -> DataFrame:
    previous_totals = previous_stats.selectExpr(*STATS_KEYS, f"total AS {output_col}")
    return stats.join(previous_totals, list(STATS_KEYS), "left").fillna({output_col: 0})
