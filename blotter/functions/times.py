"""Timestamp, month and window expressions, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Placeholder for a month, category or district that cannot be determined.
UNKNOWN = "UNKNOWN"

# ISO 8601 date and time with a mandatory offset of at most 18:00; seconds and fraction are optional.
OFFSET_DATE_TIME = (
    r"^\d{4}-\d\d-\d\d[Tt](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{0,9})?)?"
    r"(?:[Zz]|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"
)


def parse_timestamp(date_text_col: str) -> Column:
    """Parse an ISO 8601 offset date-time into a timestamp truncated to milliseconds; null if invalid."""
    normalized = f"replace(replace({date_text_col}, 't', 'T'), 'z', 'Z')"
    with_seconds = f"if(substr({date_text_col}, 17, 1) = ':', {normalized}, overlay({normalized} PLACING ':00' FROM 17 FOR 0))"
    timestamp = (
        f"timestamp_millis(unix_millis(try_cast({with_seconds} AS TIMESTAMP_LTZ)))"
    )
    return F.expr(
        f"CASE WHEN {date_text_col} RLIKE r'{OFFSET_DATE_TIME}' THEN {timestamp} END"
    )


def extract_local_month(date_text_col: str, event_ts_col: str) -> Column:
    """Extract the year and month from a date string, ignoring its offset; ``UNKNOWN`` if the event time is null."""
    month = f"concat(string(int(substr({date_text_col}, 1, 4))), substr({date_text_col}, 5, 3))"
    return F.expr(f"if({event_ts_col} IS NULL, '{UNKNOWN}', {month})")


def _floor_ms(millis_sql: str, step_ms: int) -> str:
    return f"(({millis_sql}) - pmod({millis_sql}, {step_ms}L))"


def _utc_date_sql(ts_col: str) -> str:
    return f"date_from_unix_date(int({_floor_ms(f'unix_millis({ts_col})', DAY_MS)} DIV {DAY_MS}))"


def utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_utc_date_sql(ts_col))


def month_number(ts_col: str) -> Column:
    """Return a timestamp's UTC month as the number of months since January of year 0, for month arithmetic."""
    return F.expr(
        f"year({_utc_date_sql(ts_col)}) * 12 + month({_utc_date_sql(ts_col)}) - 1"
    )


def format_month(month_number_col: str) -> Column:
    """Format a month number as ``yyyy-MM``, or ``UNKNOWN`` if it is null."""
    formatted = f"format_string('%04d-%02d', int(floor({month_number_col} / 12)), pmod({month_number_col}, 12) + 1)"
    return F.expr(f"if({month_number_col} IS NULL, '{UNKNOWN}', {formatted})")


def format_window_bound(bound_col: str) -> Column:
    """A window bound, which is always a UTC midnight, as text such as ``2023-03-16T00:00:00Z``."""
    return F.expr(f"concat(string({_utc_date_sql(bound_col)}), 'T00:00:00Z')")


def format_timestamp(ts_col: str) -> Column:
    """Format a timestamp in years 1 to 9999, truncated to milliseconds, like ``2021-03-04T05:06:07.000Z``."""
    ms = f"pmod(unix_millis({ts_col}), {DAY_MS})"
    parts = f"string({_utc_date_sql(ts_col)}), {ms} DIV {HOUR_MS}, {ms} DIV 60000 % 60, {ms} DIV 1000 % 60, {ms} % 1000"
    return F.expr(f"format_string('%sT%02d:%02d:%02d.%03dZ', {parts})")


def _is_int_at_least(value: object, minimum: int) -> bool:
    return isinstance(value, int) and not isinstance(value, bool) and value >= minimum


@dataclass(frozen=True)
class WindowConfig:
    """Windows of whole days, aligned to 1970-01-01T00:00Z, that include their start and not their end.

    They tumble unless ``slide_days`` starts a new one sooner. A window stays open for late
    incidents until the stream's time reaches its end plus ``grace_hours``.
    """

    days: int = 7
    slide_days: int | None = None
    grace_hours: int = 0

    def __post_init__(self) -> None:
        if not _is_int_at_least(self.days, 1):
            raise ValueError(
                f"a window must last a whole number of days, at least 1, not {self.days!r}"
            )
        if self.slide_days is not None and not (
            _is_int_at_least(self.slide_days, 1) and self.days % self.slide_days == 0
        ):
            raise ValueError(
                f"the slide must be a whole number of days dividing {self.days}, not {self.slide_days!r}"
            )
        if not _is_int_at_least(self.grace_hours, 0):
            raise ValueError(
                f"the grace must be a whole number of hours, at least 0, not {self.grace_hours!r}"
            )

    @property
    def length_ms(self) -> int:
        return self.days * DAY_MS

    @property
    def slide_ms(self) -> int:
        return (self.slide_days or self.days) * DAY_MS

    @property
    def overlap(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length_ms // self.slide_ms

    def _start(self, ts_col: str, lookback_ms: int = 0) -> str:
        return f"timestamp_millis({_floor_ms(f'unix_millis({ts_col}) - {lookback_ms}L', self.slide_ms)})"

    def start(self, ts_col: str) -> Column:
        """Return the start of the latest window containing a timestamp (the only one for tumbling windows)."""
        return F.expr(self._start(ts_col))

    def starts(self, ts_col: str) -> Column:
        """Return an array of the start times of all windows containing a timestamp."""
        starts = ", ".join(
            self._start(ts_col, i * self.slide_ms) for i in range(self.overlap)
        )
        return F.expr(f"array({starts})")

    def end(self, start: str) -> Column:
        """Return the end of the window with the given start."""
        return F.expr(f"timestamp_millis(unix_millis({start}) + {self.length_ms}L)")

    def number(self, start: str) -> Column:
        """Return a window's index relative to the Unix epoch. Consecutive windows differ by one."""
        return F.expr(f"unix_millis({start}) DIV {self.slide_ms}L")

    def number_of(self, start: datetime) -> int:
        """Return the index (see ``number``) of the window beginning at ``start``, which must be timezone-aware."""
        window_index, remainder = divmod(round(start.timestamp() * 1000), self.slide_ms)
        if remainder or start.tzinfo is None:
            raise ValueError(
                f"no window of {self.days} days starts at {start.isoformat()}"
            )
        return window_index

    def last_closed(self, ts_col: str) -> Column:
        """Return the start of the latest window that is closed at the given stream time."""
        return F.expr(self._start(ts_col, self.length_ms + self.grace_hours * HOUR_MS))


WEEKLY_WINDOWS = WindowConfig(7)
