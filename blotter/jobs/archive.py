"""Maintain a table of the current version of every incident, updated from the input topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.operators.incidents import (
    FACT_COLUMNS,
    FACTS_SCHEMA,
    NO_ID,
    parse_lines,
    parse_timed_incidents,
)
from blotter.session import run_concurrently
from blotter.sources.tables import VersionedTable, write_table
from blotter.storage import Location

REGISTRY_SCHEMA = f"incident_id string, record_no bigint, msg_offset bigint, version struct<{FACTS_SCHEMA}>"
QUARANTINE_SCHEMA = "msg_offset bigint, digest bigint, msg_value string, reason string"
QUARANTINE_KEYS = ("msg_offset", "digest")


class IncidentRegistry:
    """Table at ``<path>/incidents`` with one row per incident ID. Records without an ID are quarantined.

    Each row tracks the latest archive record number and message offset for its ID. A message takes
    precedence over archive records and earlier messages, so merges are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.table = VersionedTable(
            self.location / "incidents", REGISTRY_SCHEMA, ["incident_id"]
        )
        self._quarantine = VersionedTable(
            self.location / "quarantined_messages", QUARANTINE_SCHEMA, QUARANTINE_KEYS
        )

    def load(self, archive: DataFrame) -> None:
        """Rebuild the table from the latest archive record for each incident ID."""
        records_with_id = archive.filter("incident_id <> ''").withColumn(
            "msg_offset", F.expr("CAST(NULL AS bigint)")
        )
        records_without_id = archive.filter(
            "coalesce(incident_id, '') = ''"
        ).withColumn("reason", F.lit(NO_ID))
        run_concurrently(
            self.spark,
            lambda: self.table.replace(
                _get_latest_versions(_versions(records_with_id))
            ),
            lambda: write_table(
                records_without_id, (self.location / "quarantined_records").path
            ),
        )

    def merge(self, messages: DataFrame) -> None:
        """Upsert new and corrected incidents from a topic's messages without rewriting other incidents."""
        incidents_with_id = parse_timed_incidents(messages).filter("incident_id <> ''")
        versions = _versions(
            incidents_with_id.withColumn("record_no", F.expr("CAST(NULL AS bigint)"))
        )
        rejected_messages = (
            parse_lines(messages)
            .filter("rejection IS NOT NULL OR incident_id = ''")
            .selectExpr(
                "msg_offset", "msg_value", f"coalesce(rejection, '{NO_ID}') AS reason"
            )
            .withColumn("digest", F.xxhash64("msg_value"))
        )
        run_concurrently(
            self.spark,
            lambda: self.table.merge(
                _get_latest_versions(versions), _newest(), self.table.next_version()
            ),
            lambda: self._quarantine.upsert(
                rejected_messages.distinct(), self._quarantine.next_version()
            ),
        )

    def quarantined_messages(self) -> DataFrame:
        """Return the messages from all merges that were rejected or had no ID, with the ``reason``."""
        return self._quarantine.read().drop("digest")

    def current(self) -> DataFrame:
        """Return the current version of each incident with its merge ``action``: ``inserted``, ``updated`` or ``kept``."""
        action_sql = "CASE WHEN msg_offset IS NULL THEN 'kept' WHEN record_no IS NULL THEN 'inserted' ELSE 'updated' END"
        return self.table.read().selectExpr(
            "incident_id", "version.*", f"{action_sql} AS action"
        )


def _versions(incidents: DataFrame) -> DataFrame:
    return incidents.select(
        "incident_id",
        "record_no",
        "msg_offset",
        F.struct(*FACT_COLUMNS).alias("version"),
    )


def _newest() -> list[Column]:
    latest_version_sql = "max_by(version, struct(msg_offset, record_no))"
    return named(
        record_no="max(record_no)",
        msg_offset="max(msg_offset)",
        version=latest_version_sql,
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("incident_id").agg(*_newest())
