"""Access to a capture: a folder of Parquet tables holding a snapshot of the entire feed."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.files import EXPORT_PATTERN, sent_lines
from blotter.operators.incidents import parse_timed_incidents, with_category
from blotter.session import run_concurrently
from blotter.sources.codes import load_codes
from blotter.sources.files import LINES_SCHEMA, TextFolder
from blotter.sources.inputs import FolderSource, TopicSource
from blotter.sources.restore import restore_file, restore_files
from blotter.sources.topics import MESSAGE_SCHEMA
from blotter.storage import Location, scratch_folder

CODE_LINES_SCHEMA = "line_no bigint, line_text string"
ARCHIVE_SCHEMA = (
    "record_no bigint, incident_id string, event_ts timestamp, offense_code string, arrest boolean, "
    "domestic boolean, district string, com_area int, latitude double, longitude double"
)

TABLE_SCHEMAS = {
    "incident_files": LINES_SCHEMA,
    "incident_topic": MESSAGE_SCHEMA,
    "stats_topic": MESSAGE_SCHEMA,
    "alert_topic": MESSAGE_SCHEMA,
    "code_lines": CODE_LINES_SCHEMA,
    "code_lines_revised": CODE_LINES_SCHEMA,
    "incident_archive": ARCHIVE_SCHEMA,
}


class Capture:
    """Reader for the tables in ``TABLE_SCHEMAS``, stored at ``<data_dir>/<name>.parquet``, and their common views.

    A captured topic's path can be used as a topic address, and a captured code table's path as a code file.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def codes(self, table: str = "code_lines", quoted: bool = False) -> DataFrame:
        return load_codes(self.spark, self.path(table), quoted)

    def messages(self) -> DataFrame:
        """Return the messages in the input topic."""
        return self.table("incident_topic")

    def sent_lines(self) -> DataFrame:
        """Return the lines published by a replay of the export folder."""
        return sent_lines(self.table("incident_files"))

    def archive(self) -> DataFrame:
        """Return the typed historical records from previous years."""
        return self.table("incident_archive")

    def topic_incidents(self) -> DataFrame:
        """Parse the input topic into incidents with event timestamps."""
        return parse_timed_incidents(self.messages())

    def file_incidents(self) -> DataFrame:
        """Parse the replayed lines into incidents with event timestamps."""
        return parse_timed_incidents(self.sent_lines(), "line_text")

    def categorized(self, incidents: DataFrame) -> DataFrame:
        """Enrich incidents with their category and index flag from the current code list."""
        return with_category(incidents, self.codes())

    def feed(
        self, code_table: str = "code_lines", until: int | None = None
    ) -> TopicSource:
        """Return a streaming source for the input topic and the given code table, optionally bounded by an offset."""
        return TopicSource(
            self.path("incident_topic"), self.path(code_table), until=until
        )

    def restore_incident_files(
        self, folder: Location, pattern: str = EXPORT_PATTERN
    ) -> TextFolder:
        """Restore the export files matching ``pattern`` under ``folder``, leaving large files in chunks."""
        return restore_files(
            folder / "incidents", self.table("incident_files"), pattern, joined=False
        )

    def restore_code_file(self, folder: Location) -> str:
        """Restore the code file under ``folder`` and return its path."""
        return restore_file(folder / "codes", self.table("code_lines"), "codes.csv")

    @contextmanager
    def restored_export(self) -> Iterator[FolderSource]:
        """Restore the export files and the code file to a temporary folder and yield them as a source."""
        with scratch_folder(self.spark) as temp_dir:
            folder, code_file = run_concurrently(
                self.spark,
                lambda: self.restore_incident_files(temp_dir),
                lambda: self.restore_code_file(temp_dir),
            )
            yield FolderSource(folder, code_file)
