"""Load topics into tables, starting from the earliest offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.messages import MessageFormat, parse_event_time_header
from blotter.operators.incidents import get_rejected_lines
from blotter.operators.messages import decode
from blotter.sources.tables import write_table
from blotter.sources.topics import open_topic


def read_back(
    spark: SparkSession, topic: str, message_format: MessageFormat, output_path: str
) -> DataFrame:
    """Decode every published message into the table ``<output_path>/messages`` and return its typed columns.

    ``event_ts`` comes from the record headers. Malformed messages are retained with ``readable`` set
    to false, and are also written with their raw value to ``<output_path>/unreadable``.
    """
    decoded = decode(open_topic(spark, topic).read(), message_format).select(
        "msg_offset",
        "readable",
        *message_format.columns,
        parse_event_time_header().alias("event_ts"),
        F.expr("if(readable, NULL, msg_value) AS raw_value"),
    )
    stored_messages = write_table(decoded, f"{output_path}/messages")
    write_table(
        stored_messages.filter("NOT readable").select("msg_offset", "raw_value"),
        f"{output_path}/unreadable",
    )
    return stored_messages.drop("raw_value")


def quarantine_rejected(spark: SparkSession, topic: str, output_path: str) -> DataFrame:
    """Write and return a table of input messages that cannot be parsed as incidents, with the rejection reason."""
    return write_table(
        get_rejected_lines(
            open_topic(spark, topic).read().select("msg_offset", "msg_value")
        ),
        output_path,
    )
