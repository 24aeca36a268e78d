"""Expressions for the four incident counters and the index crime percentage."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNTERS = ("total", "arrests", "domestic", "index_crimes")
COUNTERS_SCHEMA = ", ".join(f"{counter} bigint" for counter in COUNTERS)

# Default index crime percentage above which a district's window is anomalous.
DEFAULT_THRESHOLD = 40.0


def sum_columns(columns: Iterable[str] = COUNTERS) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def index_crime_percentage(
    index_crimes_col: str = "index_crimes", total_col: str = "total"
) -> Column:
    """Return index crimes as a percentage of all incidents, or null if there are no incidents.

    Keep the division before the multiplication: the order affects floating-point rounding at the threshold.
    """
    return F.expr(f"try_divide({index_crimes_col}, {total_col}) * 100")


def exceeds_threshold(
    threshold: float | Column,
    index_crimes_col: str = "index_crimes",
    total_col: str = "total",
) -> Column:
    """Return whether the index crime percentage is strictly above the threshold; false if there are no incidents."""
    return F.coalesce(
        index_crime_percentage(index_crimes_col, total_col) > threshold, F.lit(False)
    )


def validate_threshold(threshold: float) -> None:
    """Raise ``ValueError`` unless the threshold is a number from 0 to 100."""
    is_number = isinstance(threshold, (int, float)) and not isinstance(threshold, bool)
    if not (is_number and math.isfinite(threshold) and 0 <= threshold <= 100):
        raise ValueError(
            f"the threshold must be a percentage from 0 to 100, not {threshold!r}"
        )
