"""Serialize rows to keyed JSON messages and deserialize messages to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import evaluate_once
from blotter.functions.messages import ALERT, MessageFormat, build_event_time_header
from blotter.functions.times import WindowConfig
from blotter.operators.statistics import format_window_bounds, with_end_and_percentage

UNREADABLE = "unreadable"


def encode(rows: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Encode each row as a message, keeping its ``msg_offset``. ``event_ts``, if present, becomes a header."""
    columns = [
        F.col("msg_offset"),
        message_format.key().alias("msg_key"),
        message_format.encode().alias("msg_value"),
    ]
    if "event_ts" in rows.columns:
        columns.append(build_event_time_header().alias("msg_headers"))
    return rows.select(columns)


def encode_alerts(
    counts: DataFrame, windows: WindowConfig, message_format: MessageFormat = ALERT
) -> DataFrame:
    """Encode each row of window counters as an alert keyed by district."""
    return encode(
        format_window_bounds(with_end_and_percentage(counts, windows)), message_format
    )


def decode(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add a ``readable`` flag and the format's columns, which are all null for unreadable messages.

    A message is readable if its value is a single JSON object containing every field with the expected type.
    """
    parsed = (
        messages.withColumn(
            "is_plain", evaluate_once(message_format.is_plain("msg_value"))
        )
        .withColumn("unusual", F.expr("if(is_plain, NULL, msg_value)"))
        .withColumn("parsed", evaluate_once(message_format.parse("unusual")))
        .withColumn(
            "members", evaluate_once(message_format.members("parsed", "unusual"))
        )
        .withColumn(
            "pieces",
            evaluate_once(F.when(F.col("is_plain"), F.split("msg_value", '"'))),
        )
    )
    plain_values = message_format.plain_values("pieces")
    return parsed.select(
        *messages.columns,
        F.expr("is_plain OR members IS NOT NULL AS readable"),
        *(
            F.coalesce(value, f"members.{column}").alias(column)
            for column, value in plain_values.items()
        ),
    )


def readable(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return ``msg_offset``, ``broker_ts`` and the format's columns for the messages that decode successfully."""
    decoded = decode(messages, message_format).filter("readable")
    return decoded.select("msg_offset", "broker_ts", *message_format.columns)
