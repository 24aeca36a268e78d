"""Kafka topic tests using a fake connector. No real broker is involved."""

import json

import pytest
from pyspark import cloudpickle
from pyspark.errors import StreamingQueryException

from blotter.functions.messages import ALERT, STATS, parse_event_time_header
from blotter.jobs import replay
from blotter.jobs.replay import replay_folder, with_source_metadata
from blotter.operators.messages import decode
from blotter.plans.folders.queries import (
    BROKER_SETTING,
    PARTITIONS_SETTING,
    live_broker_job,
)
from blotter.session import defaults
from blotter.sources import topics
from blotter.sources.files import TextFolder
from blotter.sources.inputs import TopicSource
from blotter.sources.topics import open_topic
from blotter.streaming.application import Application
from blotter.streaming.journal import JournalEntry
from tests import fake_connector
from tests.support import CODE_LINES, MINOR, line, rows, utc, write_capture


@pytest.fixture
def address(spark, tmp_path, monkeypatch):
    cloudpickle.register_pickle_by_value(fake_connector)
    spark.dataSource.register(fake_connector.FakeConnector)
    monkeypatch.setattr(topics, "CONNECTOR", fake_connector.FakeConnector.name())
    return (
        lambda name, partitions=1: f"kafka://one:9092,two:9092/{name}?partitions={partitions}&folder={tmp_path}"
    )


def test_replay_and_application_over_three_topics(spark, tmp_path, code_file, address):
    lines = [
        line("2024-01-04"),
        line("2024-01-05", MINOR),
        line("2024-01-06"),
        line("never", MINOR, district="8"),
    ]
    (tmp_path / "part-1-a.csv").write_text("\n".join(["header", *lines]))
    replay_folder(spark, TextFolder(str(tmp_path)), address("lines"))
    source = TopicSource(address("lines"), code_file)
    job = Application(
        spark, source, address("stats", 3), address("alerts"), f"{tmp_path}/state"
    ).run()

    assert rows(
        open_topic(spark, source.topic).read(), "msg_offset", "msg_value"
    ) == list(enumerate(lines))
    stats = rows(
        decode(job.stats.output.read(), STATS),
        "msg_key",
        "msg_offset",
        "total",
        parse_event_time_header(),
    )
    assert [(key, total, event_time) for key, _, total, event_time in stats] == [
        ("2024-01_FRAUD_7", 1, utc("2024-01-05T12:00")),
        ("2024-01_ROBBERY_7", 1, utc("2024-01-04T12:00")),
        ("2024-01_ROBBERY_7", 2, utc("2024-01-06T12:00")),
        ("UNKNOWN_FRAUD_8", 1, None),
    ]
    alerts = rows(
        decode(job.alerts.output.read(), ALERT),
        "msg_offset",
        "msg_key",
        "window_start",
        "total",
    )
    assert alerts == [
        (offset, "7", "2024-02-01T00:00:00Z", offset + 1) for offset in range(3)
    ]

    producer_config = json.loads((tmp_path / "producer.json").read_text())
    assert (
        producer_config["kafka.acks"],
        producer_config["kafka.bootstrap.servers"],
    ) == ("all", "one:9092,two:9092")
    assert "folder=" not in (tmp_path / "state" / "_job.json").read_text()


def test_crash_before_commit_redelivers_without_double_counting(
    spark, tmp_path, address, monkeypatch
):
    lines = [
        "header",
        line("2024-01-04", arrest=True),
        line("2024-01-05"),
        line("never", MINOR, district="8"),
    ]
    file_rows = [
        ("part-1-a.csv", *numbered_line) for numbered_line in enumerate(lines, 1)
    ]
    capture_dir = write_capture(
        tmp_path / "capture",
        incident_files=file_rows,
        code_lines=enumerate(CODE_LINES, 1),
    )
    original_run, jobs = Application.run, []

    def crash_and_restart(job):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="mark_done"
        ):
            patch.delattr(JournalEntry, "mark_done")
            original_run(job)
        jobs.append(job)
        return original_run(job)

    monkeypatch.setattr(Application, "run", crash_and_restart)
    with defaults(
        spark, {BROKER_SETTING: f"one:9092?folder={tmp_path}", PARTITIONS_SETTING: 2}
    ):
        delivered = rows(
            live_broker_job(spark, capture_dir),
            "category",
            "total",
            "arrests",
            "redelivered",
        )
    assert delivered == [("FRAUD", 1, 0, 1), ("ROBBERY", 2, 1, 2)]
    alerts = rows(
        decode(jobs[0].alerts.output.read(), ALERT),
        "msg_key",
        "total",
        parse_event_time_header(),
    )
    assert [alert[:2] for alert in alerts] == [
        ("7", 1),
        ("7", 1),
        ("7", 2),
        ("7", 2),
    ] and len(set(alerts)) == 2
    assert {event_time for *_, event_time in alerts} == {
        utc("2024-01-04T12:00"),
        utc("2024-01-05T12:00"),
    }


def test_large_replay_publishes_bounded_batches_in_order(
    spark, tmp_path, address, monkeypatch
):
    positions = [
        (f"part-{file_no}-a.csv", line_no)
        for file_no, length in enumerate([60, 1, 11])
        for line_no in range(1, length + 1)
    ]
    file_rows = [
        (name, line_no, line("2024-01-04", incident_id=line_no))
        for name, line_no in positions
    ]
    capture_dir = write_capture(
        tmp_path / "capture",
        incident_files=file_rows,
        code_lines=enumerate(CODE_LINES, 1),
    )
    original_publish = topics.KafkaTopic.publish
    batches = []

    def record_and_publish(topic, messages, batch_name):
        if topic.name.endswith("lines"):
            batches.append((topic, messages.count()))
        return original_publish(topic, messages, batch_name)

    monkeypatch.setattr(topics.KafkaTopic, "publish", record_and_publish)
    monkeypatch.setattr(replay, "PORTION_LINES_PER_PARTITION", 10)
    with defaults(
        spark, {BROKER_SETTING: f"one:9092?folder={tmp_path}", PARTITIONS_SETTING: 2}
    ):
        assert rows(live_broker_job(spark, capture_dir), "total", "redelivered") == [
            (69, 0)
        ]
    assert [count for _, count in batches] == [20, 20, 20, 9]
    received = rows(
        with_source_metadata(batches[0][0].read()),
        "partition",
        "msg_offset",
        "file_name",
        "line_no",
        "msg_value",
    )
    assert sorted(message[2:] for message in received) == [
        row for row in file_rows if row[1] > 1
    ]
    assert received == sorted(received, key=lambda message: (message[0], message[2:]))


@pytest.mark.parametrize(
    "faulty",
    ["host:9092?partitions=1", "/name?partitions=1", "host/a?partitions=0", "host/a"],
)
def test_rejects_invalid_topic_uri(spark, faulty):
    with pytest.raises(ValueError):
        open_topic(spark, f"kafka://{faulty}")
