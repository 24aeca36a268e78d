"""Streaming deduplication of a topic by message value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.sources.topics import create_topic, open_topic
from blotter.streaming.job import StreamJob


class DeduplicationStream(StreamJob):
    """Publish the earliest message for each distinct value, dropping null values.

    ``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle all duplicates of
    a value to one task. An aggregation keeps the earliest row and combines duplicates before the shuffle.
    Spark's state store holds the full values, so hash collisions cannot cause false duplicates.
    """

    def __init__(self, spark: SparkSession, topic: str, output: str, state_dir: str):
        super().__init__(spark, topic, [output], state_dir)
        self.topic = open_topic(spark, topic)
        self.output = create_topic(spark, output)

    def writer(self) -> tuple[str, DataStreamWriter]:
        # In a streaming query, current_timestamp() is the micro-batch timestamp and is stable across retries.
        lines_df = (
            self.topic.stream()
            .filter("msg_value IS NOT NULL")
            .withColumn("batch_ts", F.current_timestamp())
        )
        deduplicated_df = lines_df.groupBy(
            F.xxhash64("msg_value").alias("sort_prefix"), "msg_value"
        ).agg(
            F.expr(
                "min_by(struct(msg_offset, msg_key, broker_ts, msg_headers), msg_offset) AS earliest"
            ),
            F.expr("min(batch_ts) = max(batch_ts) AS is_new"),
        )
        new_messages_df = deduplicated_df.filter("is_new").select(
            "msg_value", "earliest.*"
        )
        return "first_copies", new_messages_df.writeStream.outputMode(
            "update"
        ).foreachBatch(self._pass_on)

    def _pass_on(self, new_messages_df: DataFrame, batch_id: int) -> None:
        if not self.output.publish(new_messages_df, self.batch_name(batch_id)):
            # The state store commits only when the batch is evaluated, so force an action if a retry skips the write.
            new_messages_df.count()
