"""Materialized views of published topics, for consumers that need the current state rather than the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.published import Summary, summarize
from blotter.session import run_concurrently
from blotter.sources.topics import open_topic
from blotter.storage import Location
from blotter.streaming.job import StreamJob


class TopicMirror(StreamJob):
    """Upsert a topic's messages into a table, aggregated by a summary such as ``LATEST_STATS`` or ``ALERT_HISTORY``."""

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        summary: Summary,
        table: str,
        state_dir: str,
    ):
        super().__init__(spark, topic, [table], state_dir, schema=summary.schema)
        self.topic = open_topic(spark, topic)
        self.summary = summary
        self.mirror = self.table(Location(spark, table), summary.schema, summary.keys)

    def writer(self) -> tuple[str, DataStreamWriter]:
        return "mirror", self.topic.stream().drop(
            "msg_key", "msg_headers"
        ).writeStream.foreachBatch(self._upsert)

    def current(self) -> DataFrame:
        """Return one row per group of successfully parsed messages."""
        return self.mirror.read()

    def _upsert(self, messages_df: DataFrame, batch_id: int) -> None:
        with summarize(messages_df, self.summary) as result:
            run_concurrently(
                self.spark,
                lambda: self.mirror.merge(
                    result.summary, self.summary.combine(), batch_id
                ),
                lambda: self.report(result.unreadable, batch_id),
            )
