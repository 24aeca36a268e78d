"""Topics: ordered logs of keyed messages, backed by a Kafka broker or a folder.

Both backends are read as ``MESSAGE_SCHEMA``, plus a ``partition`` column for multi-partition topics.
``msg_offset`` defines the order within a partition, and streams deliver messages in that order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.messages import HEADERS_TYPE, headers
from blotter.sources.tables import AppendLog
from blotter.storage import Location

MESSAGE_SCHEMA = f"msg_offset bigint, msg_key string, msg_value string, broker_ts timestamp, msg_headers {HEADERS_TYPE}"

KAFKA_SCHEME = "kafka://"
FOLDER_PARTITIONS = re.compile(r"\?partitions=([1-9]\d*)\Z")

# Data source format name of Spark's Kafka connector.
CONNECTOR = "kafka"

# Wait for all in-sync replicas, and enable idempotence so producer retries cannot reorder or duplicate messages.
PRODUCER_DEFAULTS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""

    def publish(self, messages: DataFrame, batch_name: str) -> bool:
        """Publish ``msg_key``, ``msg_value`` and optional ``msg_headers`` in ``msg_offset`` order.

        Messages are routed by the ``partition`` column if present, otherwise by key hash.
        Returns False, without evaluating the messages, if the topic detects a duplicate batch.
        """

    def next_offset(self) -> int:
        """Return the lowest ``msg_offset`` that a new publisher may use."""


class FolderTopic:
    """A topic stored as Parquet files, each belonging to one partition. Publishing is idempotent per batch name."""

    def __init__(self, spark: SparkSession, path: str, partitions: int = 1):
        self.partitions = partitions
        schema = (
            f"{MESSAGE_SCHEMA}, partition int" if partitions > 1 else MESSAGE_SCHEMA
        )
        self.log = AppendLog(Location(spark, path), schema)

    def read(self) -> DataFrame:
        self.log.location.existing()
        return self.log.read()

    def stream(self) -> DataFrame:
        return self.log.stream()

    def publish(self, messages: DataFrame, batch_name: str) -> bool:
        partition_col = "partition" if self.partitions > 1 else None
        return self.log.append(
            _with_defaults(messages, self.partitions), batch_name, partition_col
        )

    def next_offset(self) -> int:
        max_offset = (
            self.read().agg(F.max("msg_offset")).first()[0]
            if self.log.location.names()
            else None
        )
        return 1 if max_offset is None else max_offset + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, with at-least-once delivery.

    A single partition guarantees total ordering. With multiple partitions, each is written by its own
    task and ordering holds only within a partition. ``options`` are passed through to the connector.
    """

    spark: SparkSession
    servers: str
    name: str
    partitions: int = 1
    options: dict[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        return self._as_messages(
            self.spark.read.format(CONNECTOR).options(**self._reader_options()).load()
        )

    def stream(self) -> DataFrame:
        return self._as_messages(
            self.spark.readStream.format(CONNECTOR)
            .options(**self._reader_options())
            .load()
        )

    def publish(self, messages: DataFrame, batch_name: str) -> bool:
        # Use one task per Kafka partition, since ordering is only preserved with a single producer.
        records = (
            _with_defaults(messages, self.partitions)
            .repartitionById(self.partitions, "partition")
            .sortWithinPartitions("msg_offset")
            .selectExpr(
                "partition",
                "msg_key AS key",
                "msg_value AS value",
                "CAST(msg_headers AS array<struct<key: string, value: binary>>) AS headers",
            )
        )
        options = {
            **PRODUCER_DEFAULTS,
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records.write.format(CONNECTOR).options(**options).mode("append").save()
        return True

    def next_offset(self) -> int:
        """Return 1. The broker assigns its own offsets, so any ascending sequence is valid."""
        return 1

    def _reader_options(self) -> dict[str, str]:
        source_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        # Offsets define the order, so even a single-partition topic can be read in parallel on all cores.
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {
            **source_options,
            **parallelism,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }

    def _as_messages(self, records: DataFrame) -> DataFrame:
        error_expr = f"raise_error('the topic has more than the {self.partitions} partitions given in its address')"
        return records.selectExpr(
            f"offset * {self.partitions} + if(partition < {self.partitions}, partition, {error_expr}) AS msg_offset",
            "string(key) AS msg_key",
            "string(value) AS msg_value",
            "timestamp AS broker_ts",
            f"CAST(headers AS {HEADERS_TYPE}) AS msg_headers",
            *(["partition"] if self.partitions > 1 else []),
        )


def _with_defaults(messages: DataFrame, partitions: int) -> DataFrame:
    hash_partition = F.expr(f"pmod(hash(msg_key), {partitions})")
    defaults = {
        "broker_ts": F.current_timestamp(),
        "msg_headers": headers({}),
        "partition": hash_partition,
    }
    return messages.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
    )


def is_broker_address(address: str) -> bool:
    return str(address).startswith(KAFKA_SCHEME)


def resolve_topic_folder(spark: SparkSession, address: str) -> Location:
    """Resolve the address of a folder-backed topic to its location."""
    return Location(spark, FOLDER_PARTITIONS.sub("", str(address)))


def canonical_address(spark: SparkSession, address: str) -> str:
    """Normalize an address so it is stable across runs, dropping broker hosts and options since they may change."""
    return (
        f"{KAFKA_SCHEME}{urlsplit(address).path}"
        if is_broker_address(address)
        else resolve_topic_folder(spark, address).uri()
    )


def get_partition_count(address: str) -> int:
    """Parse an address's partition count. Required for Kafka, where a wrong guess would hurt ordering or throughput."""
    if not is_broker_address(address):
        return int(match[1]) if (match := FOLDER_PARTITIONS.search(str(address))) else 1
    parts = urlsplit(address)
    partitions = int(dict(parse_qsl(parts.query)).get("partitions", 0))
    if not parts.netloc or not parts.path.strip("/") or partitions < 1:
        raise ValueError(
            f"{address!r} is not of the form {KAFKA_SCHEME}host:port/name?partitions=N"
        )
    return partitions


def create_topic(spark: SparkSession, address: str) -> Topic:
    """Open a topic, creating its folder if needed. Kafka topics must be created by the cluster administrator."""
    if not is_broker_address(address):
        resolve_topic_folder(spark, address).make_folder()
    return open_topic(spark, address)


def open_topic(spark: SparkSession, address: str) -> Topic:
    """The topic at ``kafka://host:port[,host:port]/name?partitions=N[&option=value]`` or ``folder[?partitions=N]``."""
    partitions = get_partition_count(address)
    if not is_broker_address(address):
        return FolderTopic(spark, resolve_topic_folder(spark, address).path, partitions)
    parts = urlsplit(address)
    options = {
        name: value for name, value in parse_qsl(parts.query) if name != "partitions"
    }
    return KafkaTopic(spark, parts.netloc, parts.path.strip("/"), partitions, options)
