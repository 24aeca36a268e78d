"""Common streaming job infrastructure: state directory, invalid record log, query lifecycle and reset."""

from __future__ import annotations

import itertools
import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from blotter.session import defaults, is_local
from blotter.sources.tables import AppendLog, VersionedTable
from blotter.sources.topics import (
    resolve_topic_folder,
    is_broker_address,
    canonical_address,
)
from blotter.storage import CACHE_COALESCE_SETTINGS, SMALL_SPLIT_SETTINGS, Location
from blotter.streaming.journal import Journal

log = logging.getLogger(__name__)

PROBLEMS_SCHEMA = "msg_offset bigint, problem string, msg_value string"

JOB_FILE = "_job.json"
PROBLEMS_FOLDER = "problems"

STREAM_DEFAULT_SETTINGS = {
    **CACHE_COALESCE_SETTINGS,
    # When a backlog is split into steps, Spark cannot subdivide the input read by a single task.
    **SMALL_SPLIT_SETTINGS,
    # Use RocksDB because state that never expires can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Base class for a single-source streaming query that stores its checkpoints and state under ``state_dir``.

    ``settings`` are the options that the stored state depends on. Restarting with different settings,
    a different source or different outputs is rejected until the job is ``reset``.
    """

    problems_schema = PROBLEMS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        outputs: Sequence[str],
        state_dir: str,
        **settings: object,
    ):
        self.spark = spark
        self.state = Location(spark, state_dir)
        self.checkpoints = self.state / "checkpoints"
        if not is_broker_address(source):
            resolve_topic_folder(spark, source).existing()
        source, *outputs = (
            canonical_address(spark, address) for address in (source, *outputs)
        )
        _require_disjoint_paths([source, *outputs, self.state.uri()])
        self.id = self._identify(
            {
                "job": type(self).__name__,
                "source": source,
                "outputs": outputs,
                **settings,
            }
        )
        self.problem_log = AppendLog(self.state / PROBLEMS_FOLDER, self.problems_schema)
        self.journal = Journal(self.state / "journal")
        self.prepared: str | None = None

    @abstractmethod
    def writer(self) -> tuple[str, DataStreamWriter]:
        """Return the query name and its writer, fully configured except for the trigger and checkpoint location."""

    def prepare(self) -> str | None:
        """Snapshot any inputs that may change between runs, such as the code file, and return the snapshot ID.

        Each batch records this ID in the journal, so a partially written batch is retried with the same snapshot.
        """

    @contextmanager
    def following(self, interval_seconds: float | None) -> Iterator[StreamingQuery]:
        """Run the query within the context, triggering at the given interval or with ``availableNow`` if it is None."""
        if interval_seconds is not None and not interval_seconds >= 0:
            raise ValueError(
                f"the interval must be 0 or more seconds, not {interval_seconds!r}"
            )
        interval_trigger = {"processingTime": f"{interval_seconds} seconds"}
        with defaults(self.spark, self._session_defaults()):
            self.prepared = self.prepare()
            name, base_writer = self.writer()
            writer = base_writer.trigger(
                **(
                    {"availableNow": True}
                    if interval_seconds is None
                    else interval_trigger
                )
            )
            query = writer.start(
                queryName=f"{name}-{self.id}",
                checkpointLocation=(self.checkpoints / name).path,
            )
            try:
                yield query
            finally:
                query.stop()

    def run(self, interval_seconds: float | None = None) -> Self:
        """Process all available input and stop, or keep polling if an interval is given."""
        with self.following(interval_seconds) as query:
            query.awaitTermination()
        return self

    def problems(self) -> DataFrame:
        """Return the rejected or only partially usable input records, each with its ``problem``."""
        return self.problem_log.read()

    def batch_name(self, batch_id: int) -> str:
        """Return a micro-batch's output name, which is stable across retries and unique across jobs."""
        return f"{batch_id:012d}-{self.id}"

    def table(
        self, location: Location, schema: str, keys: Sequence[str], alive: str = "true"
    ) -> VersionedTable:
        """Return a table versioned by this job's micro-batch IDs."""
        return VersionedTable(location, schema, keys, self.id, alive)

    def report(self, df: DataFrame, batch_id: int) -> None:
        """Store the micro-batch rows that have a ``problem``, and log the count for each problem type."""
        segment = self.batch_name(batch_id)
        self.problem_log.append(df.filter("problem IS NOT NULL"), segment)
        if log.isEnabledFor(logging.INFO):
            problem_counts = dict(
                self.problem_log.read(segment).groupBy("problem").count().collect()
            )
            log.info(
                "faulty input in batch %d of %s: %s",
                batch_id,
                self.state.path,
                problem_counts or "none",
            )

    def _identify(self, settings: dict) -> str:
        job_file = self.state / JOB_FILE
        if not job_file.exists():
            job_file.write_json({"id": uuid.uuid4().hex[:12], "settings": settings})
        metadata = job_file.read_json()
        if metadata["settings"] != settings:
            mismatches = {
                name: value
                for name, value in metadata["settings"].items()
                if settings.get(name) != value
            }
            raise ValueError(
                f"the state in {self.state.path} was made with {mismatches}; reset it first"
            )
        return metadata["id"]

    def _session_defaults(self) -> dict[str, object]:
        num_cores = self.spark.sparkContext.defaultParallelism
        # List a batch's files with one task per core instead of Spark's default of one task per file.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores
        }
        # Each shuffle partition gets its own state store, and the default of 200 is too many for local mode.
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": num_cores} if is_local(self.spark) else {}
        )
        return STREAM_DEFAULT_SETTINGS | listing_settings | shuffle_settings


def read_problems(spark: SparkSession, state_dir: str) -> DataFrame:
    """Read the invalid records logged by the job that owns this state directory."""
    problems_dir = (Location(spark, state_dir) / PROBLEMS_FOLDER).existing()
    return spark.read.parquet(problems_dir.path, recursiveFileLookup=True)


def reset(spark: SparkSession, state_dir: str) -> list[str]:
    """Move a stopped job's state, checkpoints and output directories to backup paths, and return those paths.

    The next run starts from the earliest message and may use different settings. Nothing is deleted
    and the input is untouched. The state is moved last, so an interrupted reset can be retried.
    """
    state = Location(spark, state_dir)
    metadata = (state / JOB_FILE).existing().read_json()
    if any(
        (query.name or "").endswith(metadata["id"]) for query in spark.streams.active
    ):
        raise ValueError(
            f"the job in {state_dir} is running; stop it before resetting it"
        )

    backup_dirs = []
    for address in (*metadata["settings"]["outputs"], state_dir):
        if is_broker_address(address):
            log.warning(
                "%s keeps its messages; let the next run publish to a new topic",
                address,
            )
        elif (directory := Location(spark, address)).exists():
            backup_dirs.append(
                directory.sibling(f"{directory.name}.before-reset-{metadata['id']}")
            )
            directory.move_to(backup_dirs[-1])
    return [directory.path for directory in backup_dirs]


def _require_disjoint_paths(paths: Sequence[str]) -> None:
    """Reject overlapping paths, which could make a job read its own output or a reset move the input."""
    for parent, child in itertools.permutations(paths, 2):
        if f"{child}/".startswith(f"{parent}/"):
            raise ValueError(
                f"the input, the outputs and the state folder must lie apart, but {child} is in {parent}"
            )
