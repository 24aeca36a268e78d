"""Archive a topic with sequence numbers and arrival dates for later inspection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.times import utc_date
from blotter.operators.running import RangeBlocks, running_sums
from blotter.session import run_concurrently
from blotter.sources.tables import AppendLog
from blotter.storage import Location, cached
from blotter.streaming.steps import Step, SteppedJob

LOG_SCHEMA = "msg_offset bigint, seq_no bigint, day date, phase string, msg_key string, msg_value string, broker_ts timestamp"


class TopicLog(SteppedJob):
    """Append every message in a topic, unchanged, to a Parquet directory.

    ``seq_no`` is a gapless sequence number starting at 1, and ``day`` is the UTC arrival date. ``phase`` is
    ``backlog`` for messages already in the topic when the job first started, and ``live`` for later ones.
    """

    message_columns = ("msg_key", "msg_value", "broker_ts")

    def __init__(self, spark: SparkSession, topic: str, output: str, state_dir: str):
        super().__init__(spark, topic, [output], state_dir)
        self.log = AppendLog(Location(spark, output), LOG_SCHEMA)
        self.counted = self.table(self.state / "counted", "seq_no bigint", [])
        self._backlog = self.state / "backlog.json"

    def prepare(self) -> None:
        if not self._backlog.exists():
            partition = F.col("partition") if self.partitions > 1 else F.lit("0")
            self._backlog.write_json(
                dict(self.topic.read().groupBy(partition).max("msg_offset").collect())
            )

    def messages(self, day: date | None = None) -> DataFrame:
        """Return the archived messages, optionally filtered to a single day."""
        return (
            self.log.read()
            if day is None
            else self.log.read().filter(F.col("day") == day)
        )

    def take(self, step: Step) -> None:
        predicates = (
            f"partition = {part} AND msg_offset <= {end}"
            for part, end in self._backlog.read_json().items()
        )
        phase = F.expr(f"if({' OR '.join(predicates) or 'false'}, 'backlog', 'live')")
        previous_df = self.counted.read(before=step.number)
        with cached(
            step.messages.withColumns({"seq_no": F.expr("1L"), "phase": phase})
        ) as messages_df:
            numbered_df = running_sums(
                messages_df,
                [],
                ["seq_no"],
                RangeBlocks.of(messages_df),
                start=previous_df,
            )
            count_df = previous_df.union(messages_df.select("seq_no")).agg(
                F.sum("seq_no").alias("seq_no")
            )
            run_concurrently(
                self.spark,
                lambda: self.log.append(
                    numbered_df.withColumn("day", utc_date("broker_ts")), step.name
                ),
                lambda: self.counted.replace(count_df, step.number),
            )
