"""Parse raw lines into typed, timestamped and categorized incidents. All operators also support streaming.

The line format is ``id,date,code,arrest,domestic,district``; any additional fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import evaluate_once
from blotter.functions.lines import is_true, split_fields
from blotter.functions.times import UNKNOWN, parse_timestamp, extract_local_month
from blotter.operators.joins import join_lookup

INCIDENT_FIELD_COUNT = 6

# Validation error codes. The first two reject the line; a line with a bad date is still an incident.
NULL_VALUE = "null_value"
TOO_FEW_FIELDS = "too_few_fields"
BAD_DATE = "bad_date"

# Quarantine reason for incidents without an ID, used by the jobs that key on it.
NO_ID = "no_id"

# Columns that a correction to an incident may update.
FACT_COLUMNS = ("event_ts", "offense_code", "arrest", "domestic", "district")
FACTS_SCHEMA = "event_ts: timestamp, offense_code: string, arrest: boolean, domestic: boolean, district: string"

# Column metadata marking a stored code list as too large to broadcast without a size check. Its common codes are hot keys.
LARGE_LIST_METADATA = {"large": True}

# Predicate for archive rows with valid coordinates; a missing position is exported as (0, 0).
HAS_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)"


def parse_lines(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Add the raw incident columns to every line. Invalid lines get nulls and a ``rejection`` reason."""
    has_all_fields = f"size(fields) >= {INCIDENT_FIELD_COUNT}"

    def field_sql(index: int) -> str:
        return f"if({has_all_fields}, fields[{index}], NULL)"

    parsed_cols = {
        "rejection": F.expr(
            f"if({has_all_fields}, NULL, if(fields IS NULL, '{NULL_VALUE}', '{TOO_FEW_FIELDS}'))"
        ),
        "incident_id": F.expr(field_sql(0)),
        "date_text": F.expr(field_sql(1)),
        "offense_code": F.expr(field_sql(2)),
        "arrest": is_true(field_sql(3)),
        "domestic": is_true(field_sql(4)),
        "district": F.expr(field_sql(5)),
    }
    return (
        lines.withColumn(
            "fields", evaluate_once(split_fields(line_col, INCIDENT_FIELD_COUNT + 1))
        )
        .withColumns(parsed_cols)
        .drop("fields")
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that were not rejected."""
    return parsed.filter("rejection IS NULL").drop("rejection")


def parse_incidents(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Parse lines into incidents, dropping rejected lines."""
    return filter_accepted(parse_lines(lines, line_col))


def get_rejected_lines(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Return the rejected lines with their rejection ``reason`` and ``field_count``."""
    field_count = F.when(F.isnotnull(line_col), F.size(split_fields(line_col)))
    rejected = parse_lines(lines, line_col).filter("rejection IS NOT NULL")
    return rejected.select(
        *lines.columns, F.expr("rejection AS reason"), field_count.alias("field_count")
    )


def with_event_time(incidents: DataFrame) -> DataFrame:
    """Add ``event_ts``, null if the date cannot be parsed, and the local ``month`` from the date string."""
    timestamped = incidents.withColumn(
        "event_ts", evaluate_once(parse_timestamp("date_text"))
    )
    return timestamped.withColumn("month", extract_local_month("date_text", "event_ts"))


def parse_timed_incidents(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Parse lines into incidents with their event time and month, dropping rejected lines."""
    return with_event_time(parse_incidents(lines, line_col))


def filter_dated(incidents: DataFrame) -> DataFrame:
    """Return the incidents with a non-null event time."""
    return incidents.filter("event_ts IS NOT NULL")


def with_category(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Look up ``category`` and ``is_index`` by exact offense code, defaulting to ``UNKNOWN`` and false."""
    join_fn = (
        join_lookup
        if codes.schema["offense_code"].metadata == LARGE_LIST_METADATA
        else type(incidents).join
    )
    enriched = join_fn(
        incidents,
        codes.select("offense_code", "category", "is_index"),
        ["offense_code"],
        "left",
    )
    return enriched.fillna({"category": UNKNOWN, "is_index": False})


def validate_lines(lines: DataFrame, line_col: str = "msg_value") -> DataFrame:
    """Parse all lines, including rejected ones, and add the event time and a ``problem`` code (null if valid)."""
    problem = F.expr(f"coalesce(rejection, if(event_ts IS NULL, '{BAD_DATE}', NULL))")
    return with_event_time(parse_lines(lines, line_col)).withColumn("problem", problem)
