"""A file-backed Spark data source that mimics the Kafka connector's schema and options."""

import json
import pickle
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

RECEIVED_AT = datetime(2024, 2, 1, tzinfo=UTC)


class FakeConnector(DataSource):
    def schema(self):
        return (
            "key binary, value binary, partition int, offset bigint, timestamp timestamp, "
            "headers array<struct<key: string, value: binary>>"
        )

    def reader(self, schema):
        return FakeReader(self.options)

    def streamReader(self, schema):
        return FakeStreamReader(self.options)

    def writer(self, schema, overwrite):
        assert (
            schema["headers"].dataType.simpleString()
            == "array<struct<key:string,value:binary>>"
        )
        assert schema["partition"].dataType.simpleString() == "int"
        Path(self.options["folder"], "producer.json").write_text(
            json.dumps(dict(self.options))
        )
        return FakeWriter(self.options)


class FakeReader(DataSourceReader):
    def __init__(self, options):
        assert (options["startingOffsets"], options["includeHeaders"]) == (
            "earliest",
            "true",
        )
        self.options = options

    def logs(self):
        paths = Path(self.options["folder"]).glob(f"{self.options['subscribe']}.*")
        return {path.name: pickle.loads(path.read_bytes()) for path in paths}

    def read(self, partition):
        for records in self.logs().values():
            yield from records


class FakeStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.topic = FakeReader(options)

    def initialOffset(self):
        return {}

    def latestOffset(self):
        return {
            name: len(records) for name, records in sorted(self.topic.logs().items())
        }

    def partitions(self, start, end):
        return [
            InputPartition(self.topic.logs()[name][start.get(name, 0) : end_offset])
            for name, end_offset in end.items()
        ]

    def read(self, partition):
        yield from partition.value


class FakeWriter(DataSourceWriter):
    def __init__(self, options):
        self.options = options

    def write(self, rows):
        for row in rows:
            path = Path(
                self.options["folder"], f"{self.options['topic']}.{row.partition}"
            )
            records = pickle.loads(path.read_bytes()) if path.exists() else []
            headers = [(header.key, bytes(header.value)) for header in row.headers]
            records.append(
                (
                    row.key.encode(),
                    row.value.encode(),
                    row.partition,
                    len(records),
                    RECEIVED_AT,
                    headers,
                )
            )
            path.write_bytes(pickle.dumps(records))
        return WriterCommitMessage()
