"""Compute statistics incrementally from export files as they arrive in a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from blotter.functions.counters import COUNTERS, sum_columns
from blotter.operators.incidents import validate_lines, with_category
from blotter.operators.statistics import STATS_KEYS, STATS_SCHEMA
from blotter.operators.tally import FILE_PROBLEMS_SCHEMA, summarize_scan
from blotter.session import run_concurrently
from blotter.sources.codes import CodeSnapshots
from blotter.sources.inputs import FolderSource
from blotter.storage import Location
from blotter.streaming.job import StreamJob

INGEST_SCHEMA = f"{STATS_SCHEMA}, files bigint, last_file string"

FILES_PER_BATCH = 10_000


class FolderIngest(StreamJob):
    """Merge each file in a directory into the statistics table exactly once, regardless of when it arrives.

    Files are tracked by name, so they must appear atomically, e.g. via a rename. For each group, the
    table also stores the number of contributing ``files`` and the maximum file name. A backlog is
    processed ``files_per_batch`` files at a time, and stopping loses only the in-flight batch's work.
    """

    problems_schema = FILE_PROBLEMS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        source: FolderSource,
        table: str,
        state_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        if files_per_batch < 1:
            raise ValueError(
                f"a batch must take at least one file, not {files_per_batch}"
            )
        super().__init__(spark, source.folder.path, [table], state_dir)
        self.codes = CodeSnapshots(
            self.state / "codes", source.code_file, source.quoted
        )
        self.files_per_batch = files_per_batch
        self.folder = source.folder
        self.counters = self.table(Location(spark, table), INGEST_SCHEMA, STATS_KEYS)

    def prepare(self) -> str:
        return self.codes.install()

    def writer(self) -> tuple[str, DataStreamWriter]:
        return "files", self.folder.arrivals(
            self.spark, self.files_per_batch
        ).writeStream.foreachBatch(self._merge)

    def current(self) -> DataFrame:
        """Return one row per month, category and district."""
        return self.counters.read()

    def _merge(self, new_files_df: DataFrame, batch_id: int) -> None:
        snapshot_id = self.journal.entry(
            f"{batch_id:012d}", lambda: {"prepared": self.prepared}
        ).plan["prepared"]
        agg_exprs = [
            *sum_columns([*COUNTERS, "files"]),
            F.expr("max(last_file) AS last_file"),
        ]
        with self.folder.scan(
            self.spark, [file for (file,) in new_files_df.collect()]
        ) as lines_df:
            parsed_df = with_category(
                validate_lines(lines_df, "line_text"), self.codes.load(snapshot_id)
            )
            summary = summarize_scan(
                parsed_df, [*STATS_KEYS, "file"], self.folder.header_lines
            )
        file_counts_df = summary.counts.withColumns(
            {"files": F.expr("1L"), "last_file": self.folder.file_name()}
        )
        run_concurrently(
            self.spark,
            lambda: self.counters.merge(
                file_counts_df.groupBy(*STATS_KEYS).agg(*agg_exprs), agg_exprs, batch_id
            ),
            lambda: self.report(
                summary.problems.withColumn("file_name", self.folder.file_name()),
                batch_id,
            ),
        )
        self.journal.forget_earlier()
