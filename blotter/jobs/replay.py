"""Replay a folder of exported files into the input topic."""

from __future__ import annotations

import logging
import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import batched
from threading import Event
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.lines import line_key, matches_pattern
from blotter.functions.messages import header_value, headers
from blotter.operators.files import with_send_no
from blotter.sources.files import TextFolder
from blotter.sources.tables import MAX_FILE_AGE
from blotter.sources.topics import is_broker_address, open_topic, get_partition_count
from blotter.storage import Location, empty_dataframe, scratch_folder
from blotter.streaming.journal import PLAN_FILE, JournalEntry, Journal

log = logging.getLogger(__name__)

# Record headers that identify the source of a replayed line.
FILE_HEADER = "source-file"
LINE_HEADER = "source-line"

# Maximum number of files per parallel write when no pause is configured.
FILES_PER_BATCH = 10_000

# Approximate lines per broker partition in each chunk. A single task writes each partition to preserve ordering.
PORTION_LINES_PER_PARTITION = 1_000_000


class ReplayReport(NamedTuple):
    """File counts for a run: processed, skipped as already processed, and excluded by the name pattern."""

    run_no: int
    taken: int
    taken_before: int
    unmatched: int


class FolderReplay:
    """Publishes each file's non-header lines, ordered by file name and line number and keyed by line hash.

    Blank, malformed and duplicate lines are published too. Processed files are tracked in the state directory,
    so a later run first completes any interrupted batch and then continues with the remaining files.
    """

    def __init__(
        self, spark: SparkSession, folder: TextFolder, target: str, state_dir: str
    ):
        self.spark = spark
        self.folder = folder
        self.topic = open_topic(spark, target)
        self.portion = (
            PORTION_LINES_PER_PARTITION * get_partition_count(target)
            if is_broker_address(target)
            else math.inf
        )
        self.journal = Journal(Location(spark, state_dir) / "turns")

    def run(
        self, pause_seconds: float = 0, max_files: int | None = None
    ) -> ReplayReport:
        """Publish unprocessed files, up to ``max_files`` if set, waiting ``pause_seconds`` between files.

        The target is left untouched if there is nothing to publish.
        """
        if not pause_seconds >= 0 or (max_files or 0) < 0:
            raise ValueError("the pause and the number of files must be 0 or more")
        last_entry = self.journal.last()
        if last_entry and not last_entry.is_done():
            self._send(last_entry)
        run_no = last_entry.plan["run_no"] + 1 if last_entry else 1

        # Spark already holds the file listing on the driver, so collecting the names is safe.
        files_df = (
            replace(self.folder, pattern="*")
            .files(self.spark)
            .join(self._turns(), "file", "left")
        )
        matches = matches_pattern("file_name", self.folder.pattern).alias("matches")
        all_files = files_df.select("file_name", "file", "run_no", matches).collect()
        matched_files = sorted(row for row in all_files if row.matches)
        new_files = [row.file for row in matched_files if row.run_no is None]
        selected_files = new_files[:max_files]
        sent_flags = []

        def process_files(files: Sequence[str]) -> None:
            sent_flags.append(self._send(self._begin(files, run_no)))

        if pause_seconds:
            _process_files_at_intervals(
                self.spark, selected_files, process_files, pause_seconds
            )
        else:
            for files in batched(selected_files, FILES_PER_BATCH):
                process_files(files)

        report = ReplayReport(
            run_no,
            len(selected_files),
            len(matched_files) - len(new_files),
            len(all_files) - len(matched_files),
        )
        log.info(
            "run %d took %d files, skipped %d as taken before and %d for their names",
            *report,
        )
        if not any(sent_flags):
            log.warning(
                "nothing was sent from %s%s",
                self.folder.path,
                "" if all_files else ", which is empty",
            )
        return report

    def taken(self) -> DataFrame:
        """Return the ``file_name`` and ``run_no`` of every processed file. Runs with no files are not counted."""
        return self._turns().select(
            self.folder.file_name().alias("file_name"), "run_no"
        )

    def _turns(self) -> DataFrame:
        if not self.journal.location.names():
            return empty_dataframe(self.spark, "file string, run_no int")
        reader = self.spark.read.schema("run_no int, files array<string>").option(
            "multiLine", True
        )
        plans_df = reader.json(
            self.journal.location.path,
            recursiveFileLookup=True,
            pathGlobFilter=PLAN_FILE,
        )
        return plans_df.selectExpr("explode(files) AS file", "run_no")

    def _begin(self, files: Sequence[str], run_no: int) -> JournalEntry:
        first_offset = self.topic.next_offset()
        name = f"replay-{first_offset:020d}-{uuid.uuid4().hex[:12]}"
        plan = {
            "run_no": run_no,
            "files": files,
            "first_offset": first_offset,
            "name": name,
        }
        return self.journal.entry(
            f"{len(self.journal.location.names()):012d}", lambda: plan
        )

    def _send(self, turn: JournalEntry) -> bool:
        """Publish the files in a journal entry and return whether any lines were sent."""
        with self.folder.numbered(self.spark, turn.plan["files"]) as numbered:
            # A batch has few enough files for one task to sum and sort their sizes, which avoids a shuffle.
            sizes_df = numbered.sizes.coalesce(1)
            file_count, line_count = sizes_df.selectExpr(
                "count(*)", "coalesce(sum(line_count), 0)"
            ).first()
            if line_count:
                messages = with_send_no(numbered.lines, sizes_df, file_count).select(
                    (F.col("send_no") + (turn.plan["first_offset"] - 1)).alias(
                        "msg_offset"
                    ),
                    line_key("line_text").alias("msg_key"),
                    F.col("line_text").alias("msg_value"),
                    headers({FILE_HEADER: "file_name", LINE_HEADER: "line_no"}).alias(
                        "msg_headers"
                    ),
                )
                self._publish(messages, line_count, turn)
        turn.mark_done()
        return line_count > 0

    def _publish(self, messages: DataFrame, count: int, turn: JournalEntry) -> None:
        """Publish a batch of messages. Oversized batches are staged once, chunked by offset and sent in order."""
        if count <= self.portion:
            self.topic.publish(messages, turn.plan["name"])
            return
        chunk_col = F.expr(
            f"(msg_offset - {turn.plan['first_offset']}) DIV {self.portion}"
        )
        with scratch_folder(self.spark) as temp_dir:
            (temp_dir / "turn").write_rows(
                messages.withColumn("portion", chunk_col), folder_by="portion"
            )
            for chunk_index in range(math.ceil(count / self.portion)):
                chunk_df = self.spark.read.schema(messages.schema).parquet(
                    f"{temp_dir.path}/turn/portion={chunk_index}"
                )
                self.topic.publish(chunk_df, f"{turn.plan['name']}-{chunk_index}")


def replay_folder(
    spark: SparkSession, folder: TextFolder, target: str, pause_seconds: float = 0
) -> ReplayReport:
    """Replay an entire folder, ignoring previous runs and persisting no state."""
    with scratch_folder(spark) as state_dir:
        return FolderReplay(spark, folder, target, state_dir.path).run(pause_seconds)


def with_source_metadata(messages_df: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``line_no`` columns from the headers of replayed messages."""
    source_columns = {
        "file_name": header_value(FILE_HEADER),
        "line_no": header_value(LINE_HEADER).try_cast("bigint"),
    }
    return messages_df.withColumns(source_columns)


def _process_files_at_intervals(
    spark: SparkSession,
    files: Sequence[str],
    take: Callable[[list[str]], None],
    pause: float,
) -> None:
    """Call ``take`` for each file in order by streaming one single-file manifest per trigger.

    The trigger interval only spaces out batch start times, and fires immediately after a slow batch. Each
    batch therefore waits until ``pause`` seconds have elapsed since the previous batch finished.
    """
    if not files:
        return
    next_start_time, finished = -math.inf, Event()

    def process_batch(manifest_df: DataFrame, _: int) -> None:
        nonlocal next_start_time
        batch_files = [file for (file,) in manifest_df.collect()]
        time.sleep(max(next_start_time - time.monotonic(), 0))
        take(batch_files)
        next_start_time = time.monotonic() + pause
        if files[-1] in batch_files:
            finished.set()

    with scratch_folder(spark) as temp_dir:
        manifest_dir = temp_dir / "manifests"
        for index, file in enumerate(files, 1):
            manifest = manifest_dir / f"{index:012d}.json"
            manifest.write_json({"file": file})
            # The file source orders by modification time, which has one-second resolution on some file systems.
            manifest.set_modified(1000 * index)
        reader = spark.readStream.schema("file string").options(
            maxFilesPerTrigger=1, maxFileAge=MAX_FILE_AGE
        )
        writer = reader.json(
            manifest_dir.path, multiLine=True
        ).writeStream.foreachBatch(process_batch)
        throttled_writer = writer.trigger(processingTime=f"{pause:.3f} seconds")
        query = throttled_writer.start(
            checkpointLocation=(temp_dir / "checkpoint").path
        )
        try:
            while not finished.is_set() and not query.awaitTermination(timeout=1):
                continue
        finally:
            query.stop()
