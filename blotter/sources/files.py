"""Read folders of export files in parallel splits, tracking each line's source file and position."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.files import (
    EXPORT_PATTERN,
    SPLIT_KEYS,
    validate_header_lines,
    with_line_no,
    with_lines_before,
)
from blotter.session import defaults
from blotter.sources.tables import MAX_FILE_AGE
from blotter.storage import SMALL_SPLIT_SETTINGS, Location, cut_lineage

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

ROW_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1}"

# Subfolder of an escaped folder that holds line-aligned continuation chunks, named <file>@<byte offset>.
CONTINUATION_CHUNKS_PATH = "_continued/pieces"


class ReplayLines(NamedTuple):
    """The numbered lines of the selected files, excluding headers, and their ``file_line_stats``."""

    lines: DataFrame
    sizes: DataFrame


def escape_name(name: str) -> str:
    """Percent-encode a name for any file system, prefixing ``%`` if it would be hidden or empty."""
    return re.sub(r"^(?=[._]|$)", "%", quote(name, safe=""))


@dataclass(frozen=True)
class TextFolder:
    """The text files in a folder whose full names match ``pattern``, each with a header of ``header_lines`` lines.

    Following Hadoop convention, names starting with a dot or an underscore are hidden. In an ``escaped`` folder,
    names are encoded with ``escape_name`` and large files may continue in ``CONTINUATION_CHUNKS_PATH``. Spark's
    CSV reader is not used because it drops blank lines.
    """

    path: str
    pattern: str = EXPORT_PATTERN
    header_lines: int = 1
    escaped: bool = False

    def __post_init__(self) -> None:
        validate_header_lines(self.header_lines)

    def file_name(self, file_col: str = "file") -> Column:
        """Decode the original file name from a column of URI-encoded names, as reported by Spark."""
        stored_name = f"url_decode(replace({file_col}, '+', '%2B'))"
        return F.expr(
            f"url_decode(regexp_replace({stored_name}, '^%(?=[._]|$)', ''))"
            if self.escaped
            else stored_name
        )

    def files(self, spark: SparkSession) -> DataFrame:
        """List ``file`` and ``file_name`` for each non-empty matching file, without reading its contents."""
        listing = spark.read.format("binaryFile").load(
            self._existing(spark), pathGlobFilter=self._glob()
        )
        # Coalesce because Spark plans tasks by file size, even though only metadata is read.
        names = listing.selectExpr("_metadata.file_name AS file").coalesce(
            spark.sparkContext.defaultParallelism
        )
        return names.withColumn("file_name", self.file_name())

    def arrivals(self, spark: SparkSession, files_per_batch: int) -> DataFrame:
        """Return a stream that emits one ``file`` row for each matching file as it arrives."""
        reader = spark.readStream.format("binaryFile").options(
            maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=files_per_batch
        )
        listing = reader.schema(LISTING_SCHEMA).load(
            self._existing(spark), pathGlobFilter=self._glob()
        )
        return listing.selectExpr("_metadata.file_name AS file")

    @contextmanager
    def scan(
        self, spark: SparkSession, files: Sequence[str] | None = None
    ) -> Iterator[DataFrame]:
        """Yield all lines of ``files`` (default: all matching files). Use the result only inside the context.

        Each row has ``line_text``, ``file``, ``split_start`` and ``place``, its row index within the partition.
        A task reads its splits sequentially, up to ``spark.sql.files.maxPartitionBytes`` in total (32 MB unless
        set in the session).
        """
        # Every scan must assign splits to the same partitions, even if executors are added or removed in between.
        with defaults(
            spark,
            SMALL_SPLIT_SETTINGS
            | {
                "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
            },
        ):
            lines = spark.read.text(
                self._existing(spark), pathGlobFilter=self._glob()
            ).selectExpr(
                "value AS line_text",
                "_metadata.file_name AS file",
                "_metadata.file_block_start AS split_start",
            )
            if (
                self.escaped
                and (Location(spark, self.path) / CONTINUATION_CHUNKS_PATH).exists()
            ):
                lines = lines.unionByName(self._later_lines(spark))
            if files is not None:
                lines = lines.filter(F.col("file").isin(list(files)))
            yield lines.withColumn("place", F.expr(ROW_IN_PARTITION))

    @contextmanager
    def numbered(
        self, spark: SparkSession, files: Sequence[str] | None = None
    ) -> Iterator[ReplayLines]:
        """Yield the non-header lines with their ``line_no``. Requires an initial pass to count lines per split."""
        with self.scan(spark, files) as lines:
            split_counts = lines.groupBy(SPLIT_KEYS).agg(
                *named(lines="count(*)", first_place="min(place)")
            )
            file_cols = {
                "file_name": self.file_name(),
                "last_line_no": F.expr("sum(lines) OVER (PARTITION BY file)"),
            }
            splits = cut_lineage(with_lines_before(split_counts).withColumns(file_cols))
            data_lines = with_line_no(lines, splits.drop("last_line_no")).filter(
                f"line_no > {self.header_lines}"
            )
            yield ReplayLines(
                data_lines.select("file_name", "line_no", "line_text"),
                self._sizes(splits),
            )

    def _later_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.text(
            f"{self.path}/{CONTINUATION_CHUNKS_PATH}",
            pathGlobFilter=f"{self._glob()}@*",
        ).selectExpr(
            "value AS line_text",
            "substring_index(_metadata.file_name, '@', 1) AS file",
            "bigint(substring_index(_metadata.file_name, '@', -1)) + _metadata.file_block_start AS split_start",
        )

    def _existing(self, spark: SparkSession) -> str:
        return Location(spark, self.path).existing().path

    def _glob(self) -> str:
        if self.escaped:
            return "{,%}" + quote(self.pattern, safe="*")
        return re.sub(r"([\\?\[\]{}])", r"\\\1", self.pattern)

    def _sizes(self, splits: DataFrame) -> DataFrame:
        first_splits = splits.filter("lines_before = 0")
        return first_splits.filter(f"last_line_no > {self.header_lines}").selectExpr(
            "file_name",
            f"last_line_no - {self.header_lines} AS line_count",
            f"{self.header_lines + 1}L AS first_line_no",
            "last_line_no",
        )
