"""Streaming statistics by month, category and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, sum_columns
from blotter.functions.messages import STATS
from blotter.operators.messages import encode
from blotter.operators.published import LATEST_STATS, summarize
from blotter.operators.running import running_sums
from blotter.operators.statistics import (
    STATS_KEYS,
    STATS_SCHEMA,
    monthly_stats,
    with_counters,
)
from blotter.session import run_concurrently
from blotter.sources.inputs import TopicSource
from blotter.sources.tables import AppendLog
from blotter.sources.topics import create_topic, open_topic
from blotter.storage import Location, cached
from blotter.streaming.incidents import IncidentBatch, IncidentStream
from blotter.streaming.job import StreamJob


class StatsStream(IncidentStream):
    """Maintain the four counters for each group, and publish the groups updated by each step.

    Incidents are pre-aggregated before the shuffle. The counters are stored in ``table``, by default
    under the state directory, and never expire because a report can arrive years late.
    """

    columns = (*STATS_KEYS, "arrest", "domestic", "is_index")

    def __init__(
        self,
        spark: SparkSession,
        source: TopicSource,
        output: str,
        state_dir: str,
        table: str | None = None,
    ):
        super().__init__(
            spark, source, [output, table] if table else [output], state_dir
        )
        self.output = create_topic(spark, output)
        self.counters = self.table(
            Location(spark, table) if table else self.state / "stats",
            STATS_SCHEMA,
            STATS_KEYS,
        )
        self.restored = AppendLog(self.state / "restored", STATS_SCHEMA)

    def restore(self, stats_topic: str) -> None:
        """Bootstrap each group's counters from its latest published statistics. Call before the first run.

        Further calls are no-ops once the job has been restored, so every start can use the same command.
        """
        if self.restored.location.names():
            return
        if self.checkpoints.exists():
            raise ValueError(
                f"the job in {self.state.path} has counted already; reset it before restoring"
            )
        with summarize(
            open_topic(self.spark, stats_topic).read(), LATEST_STATS
        ) as result:
            self.problem_log.append(result.unreadable, "restore")
            self.counters.replace(result.summary, version=0)
            self.restored.append(result.summary, "restore")

    def current(self) -> DataFrame:
        """Return one row per group with its current counters."""
        return self.counters.read()

    def process(self, batch: IncidentBatch) -> None:
        agg_exprs = *sum_columns(), F.expr("max(msg_offset) AS msg_offset")
        with cached(
            with_counters(batch.incidents).groupBy(*STATS_KEYS).agg(*agg_exprs),
            eager=True,
        ) as deltas_df:
            state_df = self.counters.lookup(deltas_df, batch.number)
            updated_df = (
                deltas_df.unionByName(state_df, allowMissingColumns=True)
                .groupBy(*STATS_KEYS)
                .agg(*agg_exprs)
            )
            run_concurrently(
                self.spark,
                lambda: self.counters.upsert(updated_df, batch.number),
                lambda: batch.publish(self.output, encode(updated_df, STATS)),
            )


class StatsUpdatePublisher:
    """Publish one message per incident with its group's running totals, including that incident."""

    columns = (*STATS_KEYS, "arrest", "domestic", "is_index", "event_ts")

    def __init__(self, job: StreamJob, output: str):
        self.spark = job.spark
        self.output = create_topic(job.spark, output)
        self.counters = job.table(job.state / "stats", STATS_SCHEMA, STATS_KEYS)

    def process(self, batch: IncidentBatch) -> None:
        with cached(monthly_stats(batch.incidents)) as deltas_df:
            run_concurrently(
                self.spark,
                lambda: self._publish(
                    batch, self.counters.lookup(deltas_df, batch.number)
                ),
                lambda: self.counters.merge(deltas_df, sum_columns(), batch.number),
            )

    def _publish(self, batch: IncidentBatch, state_df: DataFrame) -> None:
        increments_df = with_counters(batch.incidents).select(
            "msg_offset", "event_ts", *STATS_KEYS, *COUNTERS
        )
        running_totals_df = running_sums(
            increments_df, STATS_KEYS, COUNTERS, batch.blocks, start=state_df
        )
        batch.publish(self.output, encode(running_totals_df, STATS))


class StatsUpdateStream(IncidentStream):
    """Publish one statistics message per incident, for consumers that need every intermediate value."""

    columns = StatsUpdatePublisher.columns

    def __init__(
        self, spark: SparkSession, source: TopicSource, output: str, state_dir: str
    ):
        super().__init__(spark, source, [output], state_dir)
        self.stats = StatsUpdatePublisher(self, output)

    def process(self, batch: IncidentBatch) -> None:
        self.stats.process(batch)
