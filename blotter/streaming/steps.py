"""Process a topic in bounded-size steps, in ascending offset order.

Spark's file source reads whole files in timestamp order, so a micro-batch can contain an arbitrarily large
backlog. A large batch is staged once, partitioned by offset range, and processed in steps. Each step publishes
and commits independently, so output is emitted during catch-up and a crash loses only the in-progress step.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.operators.running import RangeBlocks
from blotter.sources.topics import open_topic, get_partition_count
from blotter.streaming.job import StreamJob
from blotter.streaming.journal import JournalEntry

# Default step size: roughly this many messages per core, capped at MAX_STEP_MESSAGES.
STEP_MESSAGES_PER_CORE = 1_000_000
MAX_STEP_MESSAGES = 2_000_000_000


@dataclass(frozen=True)
class BatchPlan:
    """Processing plan for a micro-batch. A leg is the offset range between consecutive configured end offsets."""

    leg: int = 0
    after: int | None = None
    until: int | None = None
    prepared: str | None = None
    first_step: int = 0
    cuts: Sequence[float] = ()
    last_offset: int | None = None
    shift: int = 0

    @property
    def steps(self) -> int:
        return len(self.cuts) + 1


@dataclass(frozen=True)
class Step:
    """One step's messages, with a number and name that identify its output and are stable across retries."""

    number: int
    name: str
    messages: DataFrame
    plan: BatchPlan


class SteppedJob(StreamJob):
    """A job that consumes a topic from the earliest offset up to ``until`` (exclusive)."""

    # Columns required by ``take`` in addition to ``partition`` and ``msg_offset``.
    message_columns: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        topic: str,
        outputs: Sequence[str],
        state_dir: str,
        until: int | None = None,
        step_messages: int | None = None,
        **settings: object,
    ):
        self.partitions = get_partition_count(topic)
        if step_messages is not None and step_messages < 1:
            raise ValueError(
                f"a step must take at least one message, not {step_messages}"
            )
        if until is not None and self.partitions > 1:
            raise ValueError("only a topic of one partition has one offset to stop at")
        super().__init__(
            spark, topic, outputs, state_dir, partitions=self.partitions, **settings
        )
        self.topic = open_topic(spark, topic)
        self.until = until
        self.step_messages = step_messages

    @abstractmethod
    def take(self, step: Step) -> None:
        """Write one step's output and state. Must be idempotent, as a step may be retried."""

    def writer(self) -> tuple[str, DataStreamWriter]:
        leg, messages = self._leg(), self.topic.stream()
        if leg.after is not None:
            messages = messages.filter(F.col("msg_offset") > leg.after)
        if leg.until is not None:
            messages = messages.filter(F.col("msg_offset") < leg.until)
        partition_expr = "partition" if self.partitions > 1 else "0 AS partition"
        writer = messages.selectExpr(
            partition_expr, "msg_offset", *self.message_columns
        ).writeStream
        return f"leg-{leg.leg}", writer.foreachBatch(
            lambda batch_df, batch_id: self._take_batch(batch_df, batch_id, leg)
        )

    def _leg(self) -> BatchPlan:
        """Return the current leg, or start a new one after the last consumed offset if ``until`` has changed."""
        last_entry = self.journal.last()
        plan = (
            BatchPlan(**last_entry.plan) if last_entry else BatchPlan(until=self.until)
        )
        if plan.until == self.until:
            return plan
        if not last_entry.is_done(plan.steps - 1):
            raise ValueError(
                f"first finish the interrupted run, whose end offset was {plan.until}"
            )
        return BatchPlan(plan.leg + 1, after=plan.last_offset, until=self.until)

    def _plan(self, messages: DataFrame, leg: BatchPlan) -> BatchPlan:
        prev_plan = (
            BatchPlan(**last.plan) if (last := self.journal.last()) else BatchPlan()
        )
        count, first, last = messages.agg(
            F.count("*"), F.min("msg_offset"), F.max("msg_offset")
        ).first()
        default_step_size = min(
            STEP_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism,
            MAX_STEP_MESSAGES,
        )
        boundaries = RangeBlocks.even(
            messages,
            count,
            math.ceil(count / (self.step_messages or default_step_size)),
        ).cuts
        # A lagging partition delivers low offsets late. Their output must still be published after all earlier output.
        may_lag = self.partitions > 1 and None not in (first, prev_plan.last_offset)
        return replace(
            leg,
            prepared=self.prepared,
            first_step=prev_plan.first_step + prev_plan.steps,
            cuts=boundaries,
            last_offset=last if count else prev_plan.last_offset,
            shift=(
                max(0, prev_plan.last_offset + prev_plan.shift + 1 - first)
                if may_lag
                else prev_plan.shift
            ),
        )

    def _take_batch(self, messages: DataFrame, batch_id: int, leg: BatchPlan) -> None:
        entry = self.journal.entry(
            f"{leg.leg:06d}-{batch_id:012d}", lambda: asdict(self._plan(messages, leg))
        )
        plan = BatchPlan(**entry.plan)
        for step_index, step_df in _pending_steps(messages, entry, plan):
            step_number = plan.first_step + step_index
            self.take(Step(step_number, self.batch_name(step_number), step_df, plan))
            entry.mark_done(step_index)
        self.journal.forget_earlier()


def _pending_steps(
    messages: DataFrame, entry: JournalEntry, plan: BatchPlan
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the index and messages of each incomplete step in the batch."""
    pending_indices = [
        step_index for step_index in range(plan.steps) if not entry.is_done(step_index)
    ]
    if not plan.cuts or not pending_indices:
        yield from ((step_index, messages) for step_index in pending_indices)
        return
    staging_dir = entry.location / "backlog"
    owns_staging_dir = not staging_dir.exists()
    if owns_staging_dir:
        bucketed_df = RangeBlocks("msg_offset", tuple(plan.cuts)).assign(
            messages, "step"
        )
        staging_dir.write_rows(bucketed_df.hint("rebalance", "step"), folder_by="step")
    for step_index in pending_indices:
        step_dir = staging_dir / f"step={step_index}"
        reader = messages.sparkSession.read.schema(messages.schema)
        yield step_index, (
            reader.parquet(step_dir.path) if step_dir.exists() else messages.limit(0)
        )
    if owns_staging_dir:
        staging_dir.discard()
