"""Streaming jobs that parse incidents from a topic of raw lines."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.messages import STATS
from blotter.operators.incidents import filter_accepted, validate_lines, with_category
from blotter.operators.running import RangeBlocks
from blotter.operators.statistics import STATS_KEYS
from blotter.session import run_concurrently
from blotter.sources.codes import CodeSnapshots
from blotter.sources.inputs import TopicSource
from blotter.sources.tables import AppendLog
from blotter.sources.topics import Topic
from blotter.storage import Location, cached
from blotter.streaming.steps import Step, SteppedJob

ENRICHED_SCHEMA = (
    "msg_offset bigint, incident_id string, event_ts timestamp, offense_code string, arrest boolean, "
    "domestic boolean, district string, category string, is_index boolean, month string, stats_key string"
)


@dataclass(frozen=True)
class IncidentBatch:
    """The cached incidents for one step. ``lines`` is the step's input line count."""

    number: int
    name: str
    incidents: DataFrame
    lines: int
    shift: int

    @cached_property
    def blocks(self) -> RangeBlocks:
        return RangeBlocks.of(self.incidents, count=self.lines)

    def publish(self, topic: Topic, messages_df: DataFrame) -> None:
        """Publish this step's output, shifting offsets so that it follows the output of all earlier steps."""
        topic.publish(
            messages_df.withColumn("msg_offset", F.col("msg_offset") + self.shift),
            self.name,
        )


class IncidentStream(SteppedJob):
    """Base class for jobs that parse each source line once and log invalid lines.

    Offense codes are looked up in a snapshot of the code file taken each time the job starts.

    Spark's stateful operators would send all incidents for a key to one task and provide no ordering
    across keys, so each step is processed as a batch DataFrame against state stored in tables.
    """

    message_columns = ("msg_value", "broker_ts")

    # The incident columns that ``process`` needs besides ``msg_offset``. Only these are cached.
    columns: tuple[str, ...]

    # SQL expression for the validation error to log for a line; null if there is none.
    problem = "problem"

    def __init__(
        self,
        spark: SparkSession,
        source: TopicSource,
        outputs: Sequence[str],
        state_dir: str,
        **settings: object,
    ):
        super().__init__(
            spark,
            source.topic,
            outputs,
            state_dir,
            source.until,
            source.step_messages,
            **settings,
        )
        self.codes = CodeSnapshots(
            self.state / "codes", source.code_file, source.quoted
        )

    @abstractmethod
    def process(self, batch: IncidentBatch) -> None:
        """Write the output and state for one step. Must be idempotent, since a step may be retried."""

    def prepare(self) -> str:
        return self.codes.install()

    def take(self, step: Step) -> None:
        parsed_df = with_category(
            validate_lines(step.messages), self.codes.load(step.plan.prepared)
        )
        error_cols = (
            "rejection",
            "problem",
            "if(problem IS NULL, NULL, msg_value) AS msg_value",
        )
        df = parsed_df.withColumn("problem", F.expr(self.problem)).selectExpr(
            "msg_offset", *self.columns, *error_cols
        )
        with cached(df):
            incidents_df = filter_accepted(df).drop("problem", "msg_value")
            batch = IncidentBatch(
                step.number, step.name, incidents_df, df.count(), step.plan.shift
            )
            run_concurrently(
                self.spark,
                lambda: self.process(batch),
                lambda: self.report(df, step.number),
            )


class EnrichStream(IncidentStream):
    """Append each parsed incident, enriched with its category, index flag and month, to a Parquet directory."""

    columns = (
        "incident_id",
        "event_ts",
        "offense_code",
        "arrest",
        "domestic",
        "is_index",
        *STATS_KEYS,
    )

    def __init__(
        self, spark: SparkSession, source: TopicSource, output: str, state_dir: str
    ):
        super().__init__(spark, source, [output], state_dir)
        self.output = AppendLog(Location(spark, output), ENRICHED_SCHEMA)

    def process(self, batch: IncidentBatch) -> None:
        self.output.append(
            batch.incidents.withColumn("stats_key", STATS.key()), batch.name
        )

    def enriched(self) -> DataFrame:
        """Return the enriched incidents written so far."""
        return self.output.read()
