"""Tests for streaming job output, state and validation, using inputs small enough to verify by hand."""

import json
import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from blotter.functions.messages import STATS
from blotter.operators.messages import readable
from blotter.sources.files import TextFolder
from blotter.sources.inputs import FolderSource, TopicSource
from blotter.streaming import steps
from blotter.streaming.follow import TopicLog
from blotter.streaming.history import CorrectionHistory
from blotter.streaming.ingest import FolderIngest
from blotter.streaming.job import reset
from blotter.streaming.statistics import StatsStream
from tests.support import MINOR, line, rows, append_messages, utc


@pytest.fixture
def feed(tmp_path, code_file):
    (tmp_path / "lines").mkdir()
    return TopicSource(f"{tmp_path}/lines", code_file)


@pytest.fixture
def places(tmp_path):
    """Return the output and state directory paths."""
    return f"{tmp_path}/output", f"{tmp_path}/state"


def test_running_stream_publishes_updates_without_reloading_codes(spark, feed, places):
    job = StatsStream(spark, feed, *places)
    with job.following(interval_seconds=0.1) as query:
        for batch in (
            [line("2024-01-04"), line("never"), "cut,short"],
            [None, line("2024-01-05")],
        ):
            append_messages(feed.topic, *batch)
            query.processAllAvailable()
            Path(feed.code_file).write_text("no codes any more")
        with pytest.raises(ValueError, match="running"):
            reset(spark, job.state.path)

    published = rows(
        readable(job.output.read(), STATS), "msg_offset", "month", "category", "total"
    )
    assert published == [
        (1, "2024-01", "ROBBERY", 1),
        (2, "UNKNOWN", "ROBBERY", 1),
        (5, "2024-01", "ROBBERY", 2),
    ]
    assert rows(job.problems(), "msg_offset", "problem") == [
        (2, "bad_date"),
        (3, "too_few_fields"),
        (4, "null_value"),
    ]


def test_restore_from_published_stats_is_idempotent(spark, tmp_path, feed, places):
    payload = dict(
        zip(
            (field.name for field in STATS.fields),
            ("2024-01", "7", "ROBBERY", 10, 3, 2, 10),
        )
    )
    stats_topic = append_messages(
        tmp_path / "published", json.dumps(payload), "not a message"
    )
    for _ in range(2):
        append_messages(feed.topic, line("2024-01-04"))
        job = StatsStream(spark, feed, *places)
        job.restore(stats_topic)
        job.run()
    assert rows(job.current(), "total", "arrests") == [(12, 3)]
    assert rows(job.problems(), "problem", "msg_value") == [
        ("unreadable", "not a message")
    ]


def test_invalid_paths_are_rejected_before_any_write(spark, tmp_path, feed, places):
    for output_path in (f"file:{feed.topic}/", f"{feed.topic}/below", str(tmp_path)):
        with pytest.raises(ValueError, match="must lie apart"):
            StatsStream(spark, feed, output_path, places[1])
    with pytest.raises(ValueError, match="must be given"):
        StatsStream(spark, feed, "", places[1])
    with pytest.raises(FileNotFoundError):
        StatsStream(spark, TopicSource(f"{tmp_path}/misspelt", feed.code_file), *places)
    with pytest.raises(FileNotFoundError):
        reset(spark, feed.topic)
    assert sorted(os.listdir(tmp_path)) == ["codes.csv", "lines"]


def test_folder_ingest_counts_each_file_once_regardless_of_modification_time(
    spark, tmp_path, code_file, places
):
    folder = tmp_path / "export"
    folder.mkdir()

    def run_ingest():
        job = FolderIngest(
            spark, FolderSource(TextFolder(str(folder)), code_file), *places
        ).run()
        return rows(job.current(), "total", "files", "last_file")

    (folder / "part-2-a.csv").write_text(f"header\n{line('2024-01-04')}\n")
    assert run_ingest() == run_ingest() == [(1, 1, "part-2-a.csv")]
    (folder / "part-1-a.csv").write_text(f"header\n{line('2024-01-04')}\n")
    os.utime(folder / "part-1-a.csv", (1, 1))
    assert run_ingest() == [(2, 2, "part-2-a.csv")]


def test_folder_ingest_processes_backlog_in_batches(spark, tmp_path, code_file, places):
    folder = tmp_path / "export"
    folder.mkdir()
    for i in range(3):
        (folder / f"part-{i}-a.csv").write_text(f"header\n{line('2024-01-04')}\n")
    job = FolderIngest(
        spark,
        FolderSource(TextFolder(str(folder)), code_file),
        *places,
        files_per_batch=2,
    ).run()
    assert [rows(job.counters.read(before=step), "files") for step in (1, 2)] == [
        [(2,)],
        [(3,)],
    ]


def test_stream_stops_at_end_offset_resumes_and_snapshots_unchanged_code_file_once(
    spark, feed, places
):
    append_messages(feed.topic, *[line("2024-01-04")] * 3)

    def run_until(end_offset):
        return rows(
            StatsStream(spark, replace(feed, until=end_offset), *places)
            .run()
            .current(),
            "total",
        )

    assert (run_until(3), run_until(2), run_until(9)) == ([(2,)], [(2,)], [(3,)])
    append_messages(feed.topic, *[line("2024-01-04")] * 7)
    assert run_until(None) == [(10,)] and len(os.listdir(f"{places[1]}/codes")) == 1


def test_topic_log_continues_sequence_after_restart_and_filters_by_date(
    spark, feed, places
):
    append_messages(feed.topic, "a", None)
    TopicLog(spark, feed.topic, *places).run()
    append_messages(feed.topic, "a", "", at=utc("2024-01-05T23:59"))
    job = TopicLog(spark, feed.topic, *places).run().run()
    expected = [
        (1, "backlog", "a"),
        (2, "backlog", None),
        (3, "live", "a"),
        (4, "live", ""),
    ]
    assert rows(job.messages(), "seq_no", "phase", "msg_value") == expected
    assert rows(job.messages(date(2024, 1, 5)), "seq_no") == [(3,), (4,)]


def test_reverted_values_create_new_version_but_reformatted_timestamp_does_not(
    spark, feed, places
):
    serious_line = line("2024-01-04")
    minor_line = line("2024-01-04", MINOR)
    reformatted_line = serious_line.replace("12:00:00.000Z", "13:00+01:00")
    for batch in (
        [serious_line, reformatted_line, minor_line],
        [minor_line, f",{serious_line}", serious_line],
    ):
        append_messages(feed.topic, *batch)
        job = CorrectionHistory(spark, feed, *places).run()
    history = rows(
        job.history(),
        "version_no",
        "from_offset",
        "to_offset",
        "messages",
        "downgraded",
    )
    assert history == [(1, 1, 3, 2, False), (2, 3, 6, 2, True), (3, 6, None, 1, False)]
    assert rows(job.problems(), "msg_offset", "problem") == [(5, "no_id")]
