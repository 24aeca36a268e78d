"""Tests that streaming results are independent of batch boundaries, crashes and caching."""

import itertools
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from blotter.sources.inputs import TopicSource
from blotter.storage import Location
from blotter.streaming.statistics import StatsStream
from tests.support import line, rows, append_messages, write_rows

SPLIT_OFFSETS = (0, 83, 171, None)


@contextmanager
def crashing(failing):
    """Fail writes to paths containing `failing` and expect the stream to crash. Other writes succeed."""
    original_write_rows = Location.write_rows

    def write_or_fail(location, df, **write_options):
        if failing in location.path:
            raise OSError("the disk is gone")
        original_write_rows(location, df, **write_options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the disk is gone"
    ):
        patch.setattr(Location, "write_rows", write_or_fail)
        yield


def test_partially_written_batch_recovers_with_original_code_file_version(
    spark, tmp_path, code_file
):
    source = TopicSource(
        append_messages(tmp_path / "lines", line("2024-01-04")), code_file
    )
    job = StatsStream(spark, source, f"{tmp_path}/published", f"{tmp_path}/state")
    with crashing("/published/"):
        job.run()
    Path(code_file).write_text("header\n110,MUGGING,ARMED,I")
    append_messages(source.topic, line("2024-01-05"))
    assert rows(job.run().current(), "category", "total") == [
        ("MUGGING", 1),
        ("ROBBERY", 1),
    ]


def test_backlog_resumes_from_interrupted_step_after_crash(
    spark, tmp_path, code_file, monkeypatch
):
    source = TopicSource(
        append_messages(tmp_path / "lines", *[line("2024-01-04")] * 12),
        code_file,
        step_messages=3,
    )
    job_paths = f"{tmp_path}/published", f"{tmp_path}/state"
    job = StatsStream(spark, source, *job_paths)
    with crashing("/published/000000000003"):
        job.run()
    assert job.output.read().count() == 2
    with pytest.raises(ValueError, match="interrupted run"):
        StatsStream(spark, replace(source, until=5), *job_paths).run()

    original_take = StatsStream.take
    processed_steps = []
    monkeypatch.setattr(
        StatsStream,
        "take",
        lambda job, step: (
            processed_steps.append(step.number),
            original_take(job, step),
        ),
    )
    job = StatsStream(spark, replace(source, step_messages=100), *job_paths).run()
    assert (
        processed_steps == [3, 4]
        and job.output.read().count() == 4
        and rows(job.current(), "total") == [(12,)]
    )
