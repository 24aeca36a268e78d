"""Summarize published topics by aggregating the messages received so far for each group."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS
from blotter.functions.messages import ALERT, STATS, MessageFormat
from blotter.operators.messages import UNREADABLE, decode
from blotter.operators.statistics import STATS_KEYS
from blotter.storage import cached


class Measure(NamedTuple):
    """A summary column: its data type, its per-message SQL expression, and the aggregate that merges summaries."""

    type: str
    of_message: str
    combined: str


@dataclass(frozen=True)
class Summary:
    """An aggregation with one row per message group. Partial summaries can be merged into that of the whole topic."""

    message_format: MessageFormat
    keys: tuple[str, ...]
    measures: Mapping[str, Measure]

    @property
    def schema(self) -> str:
        column_types = dict.fromkeys(self.keys, "string") | {
            name: measure.type for name, measure in self.measures.items()
        }
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def combine(self) -> list[Column]:
        return [
            F.expr(f"{measure.combined} AS {name}")
            for name, measure in self.measures.items()
        ]

    def of(self, decoded: DataFrame, *extra_keys: Column) -> DataFrame:
        """Aggregate decoded messages by the summary's keys and any ``extra_keys``."""
        per_message = decoded.withColumns(
            {
                name: F.expr(measure.of_message)
                for name, measure in self.measures.items()
            }
        )
        return per_message.groupBy(*self.keys, *extra_keys).agg(*self.combine())


def _latest_measures(**column_types: str) -> dict[str, Measure]:
    measures = {
        name: Measure(data_type, name, f"max_by({name}, last_offset)")
        for name, data_type in column_types.items()
    }
    return measures | {
        "last_offset": Measure("bigint", "msg_offset", "max(last_offset)")
    }


LATEST_STATS = Summary(
    STATS, STATS_KEYS, _latest_measures(**dict.fromkeys(COUNTERS, "bigint"))
)

ALERT_HISTORY = Summary(
    ALERT,
    ("district", "window_start", "window_end"),
    {
        **_latest_measures(total="bigint", index_crimes="bigint", percentage="double"),
        "messages": Measure("bigint", "1L", "sum(messages)"),
        "first_offset": Measure("bigint", "msg_offset", "min(first_offset)"),
        "first_seen": Measure(
            "timestamp", "broker_ts", "min_by(first_seen, first_offset)"
        ),
        "peak_percentage": Measure("double", "percentage", "max(peak_percentage)"),
    },
)


class SummaryResult(NamedTuple):
    summary: DataFrame
    unreadable: DataFrame


@contextmanager
def summarize(messages: DataFrame, summary: Summary) -> Iterator[SummaryResult]:
    """Yield the summary of the readable messages together with the unreadable messages.

    Each unreadable message forms its own group, so both results come from a single decoding pass.
    """
    unreadable_keys = [
        F.expr(f"if(readable, NULL, {column}) AS {column}")
        for column in ("msg_offset", "msg_value")
    ]
    with cached(
        summary.of(decode(messages, summary.message_format), *unreadable_keys),
        eager=True,
    ) as groups:
        unreadable = groups.filter("msg_offset IS NOT NULL")
        yield SummaryResult(
            summary=groups.filter("msg_offset IS NULL").drop("msg_offset", "msg_value"),
            unreadable=unreadable.selectExpr(
                "msg_offset", f"'{UNREADABLE}' AS problem", "msg_value"
            ),
        )
