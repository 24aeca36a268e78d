"""Parse the lines of an offense code file into the code lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import evaluate_once
from blotter.functions.lines import parse_csv_fields, split_fields
from blotter.operators.joins import latest_per_key

CODE_FIELD_COUNT = 4
CODE_LENGTH = 4

# The index code that marks a serious crime.
INDEX_CRIME = "I"


def _with_fields(lines: DataFrame, quoted: bool) -> DataFrame:
    fields = (
        parse_csv_fields("line_text", CODE_FIELD_COUNT)
        if quoted
        else split_fields("line_text")
    )
    return (
        lines.filter("line_no > 1")
        .withColumn("fields", evaluate_once(fields))
        .withColumn("usable", F.expr(f"size(fields) <=> {CODE_FIELD_COUNT}"))
    )


def parse_code_list(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse the lines after the header and deduplicate by code, keeping the last occurrence.

    By default lines are split on every comma, which drops those with a comma inside quotes; this
    matches how the published statistics have always been computed. ``quoted`` enables proper CSV parsing.
    Short codes are prefixed with a single zero to restore the one that spreadsheets strip.
    """
    entries = (
        _with_fields(lines, quoted)
        .filter("usable")
        .selectExpr(
            f"if(length(fields[0]) < {CODE_LENGTH}, concat('0', fields[0]), fields[0]) AS offense_code",
            "fields[1] AS category",
            "fields[2] AS description",
            "fields[3] AS index_code",
            f"fields[3] = '{INDEX_CRIME}' AS is_index",
            "line_no",
        )
    )
    return latest_per_key(entries, ["offense_code"], "line_no")


def invalid_code_lines(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Return the lines after the header that do not parse into the expected number of fields."""
    return (
        _with_fields(lines, quoted).filter("NOT usable").select("line_no", "line_text")
    )
