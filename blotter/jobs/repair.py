"""Repair quarantined lines with incorrect delimiters or date formats, and update the statistics accordingly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, sum_columns
from blotter.functions.evaluation import evaluate_once
from blotter.functions.times import parse_timestamp
from blotter.operators.incidents import (
    filter_accepted,
    validate_lines,
    parse_incidents,
    parse_timed_incidents,
    with_category,
)
from blotter.operators.statistics import (
    STATS_KEYS,
    STATS_SCHEMA,
    count_by,
    with_counters,
)
from blotter.session import run_concurrently
from blotter.sources.tables import AppendLog, VersionedTable
from blotter.storage import Location, cached
from blotter.streaming.job import PROBLEMS_SCHEMA

# Suffixes to try for a date that is complete, missing its time zone, or missing its time entirely.
DATE_SUFFIXES = ("", "Z", "T00:00Z")


def repair_messages(invalid_messages: DataFrame) -> DataFrame:
    """Return ``msg_offset``, ``original`` and ``mended`` for messages that can be repaired into incidents with valid dates.

    Lines without commas are treated as semicolon-delimited. Dates are trimmed and may use ``MM/dd/yyyy`` or a
    space instead of ``T``. A missing time zone defaults to UTC, and a missing time to midnight UTC.
    """
    normalized_line_sql = (
        "if(contains(msg_value, ','), msg_value, replace(msg_value, ';', ',')) AS line"
    )
    incidents = parse_incidents(
        invalid_messages.selectExpr(
            "msg_offset", "msg_value AS original", normalized_line_sql
        ),
        "line",
    )
    iso_date = F.regexp_replace(
        F.trim("date_text"), r"^(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"
    )
    normalized = incidents.withColumn(
        "date", evaluate_once(F.regexp_replace(iso_date, "^(.{10}) ", "$1T"))
    )
    date_candidates = F.explode(
        F.array(*(F.concat("date", F.lit(suffix)) for suffix in DATE_SUFFIXES))
    )
    with_valid_date = normalized.withColumn("attempt", date_candidates).filter(
        parse_timestamp("attempt").isNotNull()
    )
    remaining_fields_sql = "substr(line, length(incident_id) + length(date_text) + 2)"
    return with_valid_date.selectExpr(
        "msg_offset",
        "original",
        f"concat(incident_id, ',', attempt, {remaining_fields_sql}) AS mended",
    )


class RepairableStats:
    """Monthly ``stats``, a ``quarantine`` of invalid messages and a ``repairs`` log, stored under one base path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        location = Location(spark, path)
        schema = f"{STATS_SCHEMA}, repaired bigint"
        self.stats = VersionedTable(
            location / "stats", schema, STATS_KEYS, alive="total > 0"
        )
        self.quarantine = VersionedTable(location / "quarantine", PROBLEMS_SCHEMA)
        self.repairs = AppendLog(
            location / "repairs", "msg_offset bigint, original string, mended string"
        )

    def count(self, messages: DataFrame, codes: DataFrame) -> None:
        """Rebuild ``stats`` and ``quarantine`` from messages in one pass. Incidents without a valid date appear in both."""
        version = self.quarantine.next_version()
        quarantine_cols = (
            F.expr(f"if(problem IS NULL, NULL, {name}) AS {name}")
            for name in ("msg_offset", "msg_value")
        )
        validated = with_category(validate_lines(messages), codes)
        with cached(
            count_by(validated, *STATS_KEYS, "rejection", "problem", *quarantine_cols)
        ) as groups:
            counts = filter_accepted(groups).groupBy(*STATS_KEYS).agg(*sum_columns())
            self.stats.replace(counts.withColumn("repaired", F.expr("0L")), version)
            self.quarantine.replace(groups.filter("problem IS NOT NULL"), version)

    def repair(self, codes: DataFrame) -> None:
        """Count repaired messages in place of their originals and remove them from the quarantine.

        The quarantine is written last, so rerunning a completed or interrupted repair does not double-count.
        """
        version = self.quarantine.next_version()
        invalid_messages = self.quarantine.read()
        with cached(repair_messages(invalid_messages), eager=True) as repaired_messages:
            signed_lines = repaired_messages.selectExpr(
                "stack(2, mended, 1L, original, -1L) AS (line, sign)"
            )
            incidents = with_counters(
                with_category(parse_timed_incidents(signed_lines, "line"), codes)
            )
            signed_sums = (
                F.sum(F.col(counter) * F.col("sign")).alias(counter)
                for counter in COUNTERS
            )
            deltas = incidents.groupBy(*STATS_KEYS).agg(
                *signed_sums, F.expr("count_if(sign > 0) AS repaired")
            )
            run_concurrently(
                self.spark,
                lambda: self.stats.merge(
                    deltas, sum_columns([*COUNTERS, "repaired"]), version
                ),
                lambda: self.repairs.append(repaired_messages, f"{version:012d}"),
            )
            self.quarantine.replace(
                invalid_messages.join(repaired_messages, "msg_offset", "left_anti"),
                version,
            )
