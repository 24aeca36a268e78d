"""Column expressions for raw comma-separated lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field: either unquoted with no quotes or commas, or fully quoted with inner quotes doubled.
CSV_FIELD = r'([^",]*+|"(?:[^"]++|"")*+")'


def split_fields(line_col: str, limit: int = -1) -> Column:
    """Split a line on commas and drop trailing empty fields, without quote handling or whitespace trimming.

    With a ``limit``, return at most that many fields, with the unsplit remainder in the last one.
    """
    trimmed = (
        f"if(endswith({line_col}, ','), trim(TRAILING ',' FROM {line_col}), {line_col})"
    )
    return F.expr(f"if({trimmed} = '', array(), split({trimmed}, ',', {limit}))")


def parse_csv_fields(line_col: str, num_fields: int) -> Column:
    """Parse a line into unquoted fields; null unless it is an RFC 4180 record with exactly ``num_fields`` fields."""
    record_regex = "^" + ",".join([CSV_FIELD] * num_fields) + r"\z"
    raw_fields = ", ".join(
        f"regexp_extract({line_col}, r'{record_regex}', {group})"
        for group in range(1, num_fields + 1)
    )
    unquoted = """if(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return F.expr(
        f"CASE WHEN {line_col} RLIKE r'{record_regex}' THEN transform(array({raw_fields}), field -> {unquoted}) END"
    )


def is_true(flag_col: str) -> Column:
    """Return whether a flag equals ``true``, ignoring case; ``1``, ``yes`` and padded values do not match."""
    return F.expr(rf"{flag_col} RLIKE r'(?i)^true\z'")


def matches_pattern(name_col: str, pattern: str) -> Column:
    """Return whether the full name matches a case-sensitive pattern with ``*`` as the only wildcard."""
    regex = ".*".join(re.escape(part) for part in pattern.split("*"))
    return F.regexp_like(name_col, F.lit(rf"(?s)^{regex}\z"))


def line_key(line_col: str) -> Column:
    """Return a line's message key: its Java ``hashCode`` (base 31 over UTF-16 code units) as a decimal string."""
    return F.expr(f"java_method('java.util.Objects', 'hashCode', {line_col})")
