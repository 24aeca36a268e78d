"""Queries that restore the captured export to a folder and run a job on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.counters import COUNTERS
from blotter.functions.evaluation import latest, named
from blotter.functions.messages import ALERT, STATS
from blotter.jobs.backfill import backfill_anomalies, backfill_stats
from blotter.jobs.replay import FolderReplay, replay_folder, with_source_metadata
from blotter.operators.joins import broadcast_if_small
from blotter.operators.messages import readable
from blotter.operators.statistics import ANOMALY_COLUMNS, STATS_KEYS, WINDOW_KEYS
from blotter.sources.capture import Capture
from blotter.sources.inputs import FolderSource, TopicSource
from blotter.sources.restore import restore_files, with_captured_line_numbers
from blotter.sources.topics import KAFKA_SCHEME, create_topic, open_topic
from blotter.storage import Location, cut_lineage, new_work_folder, scratch_folder
from blotter.streaming.application import Application
from blotter.streaming.ingest import FolderIngest

# Session config keys for ``live_broker_job``: the Kafka broker as host:port[?option=value],
# and the partition count for new topics, which defaults to one per core.
BROKER_SETTING = "spark.blotter.broker"
PARTITIONS_SETTING = "spark.blotter.broker.partitions"


def folder_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the folder to the input topic and return the messages with their sequence numbers."""
    capture = Capture(spark, data_dir)
    topic = f"{new_work_folder(spark)}/lines"
    _replay(capture, topic)
    messages = _with_captured_origin(open_topic(spark, topic).read(), capture)
    return messages.selectExpr(
        "file_name", "line_no", "msg_offset AS send_no", "msg_key", "msg_value"
    )


def paced_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay files of any name, stopping halfway and rerunning twice; return each file's run and delivery metrics."""
    capture = Capture(spark, data_dir)
    work_dir = new_work_folder(spark)
    topic = create_topic(spark, f"{work_dir}/lines")
    with scratch_folder(spark) as scratch:
        folder = capture.restore_incident_files(scratch, pattern="*")
        for max_files in ((folder.files(spark).count() + 1) // 2, None, None):
            replay = FolderReplay(
                spark, folder, f"{work_dir}/lines", f"{work_dir}/state"
            )
            replay.run(max_files=max_files)
    metrics = named(
        sent="count(*)", key_sum="sum(bigint(msg_key))", first_send_no="min(msg_offset)"
    )
    delivery_stats = (
        with_source_metadata(topic.read()).groupBy("file_name").agg(*metrics)
    )
    return (
        replay.taken()
        .join(delivery_stats, "file_name", "left")
        .fillna({"sent": 0, "key_sum": 0})
    )


def folder_to_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly statistics table from the entire folder."""
    with Capture(spark, data_dir).restored_export() as source:
        return backfill_stats(spark, source, new_work_folder(spark))


def folder_to_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all district-weeks in the folder where index crimes exceed 40 percent of incidents."""
    with Capture(spark, data_dir).restored_export() as source:
        return backfill_anomalies(spark, source, new_work_folder(spark)).select(
            *ANOMALY_COLUMNS
        )


def incremental_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all files in two incremental runs, out of file name order, and return the statistics table."""
    capture = Capture(spark, data_dir)
    work_dir = new_work_folder(spark)
    lines = capture.table("incident_files")
    with scratch_folder(spark) as scratch:
        for batch_filter in ("xxhash64(file_name) < 0", "xxhash64(file_name) >= 0"):
            source = FolderSource(
                restore_files(scratch, lines.filter(batch_filter), joined=False),
                capture.path("code_lines"),
            )
            job = FolderIngest(
                spark, source, f"{work_dir}/stats", f"{work_dir}/state"
            ).run()
    return job.current()


def live_broker_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the replay and application on three new topics and return the final counters a consumer sees per group.

    The topics are on the broker set in ``spark.blotter.broker``, which must have topic auto-creation
    enabled. If it is unset, folder-backed topics are used. A broker may redeliver messages after
    a failure: ``redelivered`` counts these duplicates, and each counter's maximum is its current value.
    """
    capture = Capture(spark, data_dir)
    work_dir = new_work_folder(spark)
    lines, stats, alerts = (
        _new_topic_address(Location(spark, work_dir), name)
        for name in ("lines", "stats", "alerts")
    )
    _replay(capture, lines)
    job = Application(
        spark,
        TopicSource(lines, capture.path("code_lines")),
        stats,
        alerts,
        f"{work_dir}/state",
    ).run()

    max_counters = {counter: f"max({counter})" for counter in COUNTERS}
    grouped = readable(job.stats.output.read(), STATS).groupBy(*STATS_KEYS)
    return grouped.agg(*named(**max_counters, redelivered="count(*) - max(total)"))


def _new_topic_address(work_dir: Location, name: str) -> str:
    conf = work_dir.spark.conf
    if broker := conf.get(BROKER_SETTING, None):
        num_partitions = (
            conf.get(PARTITIONS_SETTING, None)
            or work_dir.spark.sparkContext.defaultParallelism
        )
        servers, _, options = broker.partition("?")
        return f"{KAFKA_SCHEME}{servers}/{work_dir.name}-{name}?partitions={num_partitions}&{options}"
    return (work_dir / name).path


def _replay(capture: Capture, topic: str) -> None:
    create_topic(capture.spark, topic)
    with scratch_folder(capture.spark) as scratch:
        replay_folder(capture.spark, capture.restore_incident_files(scratch), topic)


def _with_captured_origin(messages: DataFrame, capture: Capture) -> DataFrame:
    return with_captured_line_numbers(
        with_source_metadata(messages), capture.table("incident_files")
    )
