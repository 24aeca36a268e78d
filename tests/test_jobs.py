import os
import re
import time
from collections import Counter

import pytest
from pyspark.sql.streaming import DataStreamWriter

from blotter.jobs.archive import IncidentRegistry
from blotter.jobs.backfill import backfill_stats
from blotter.jobs.export import export_archive
from blotter.jobs.repair import RepairableStats, repair_messages
from blotter.jobs.replay import FolderReplay, replay_folder, with_source_metadata
from blotter.plans.catalog import load_reference_sql
from blotter.plans.statistics.queries import (
    monthly_stats_stream_job,
    quarantine_repair_job,
)
from blotter.session import defaults
from blotter.sources.capture import Capture
from blotter.sources.codes import load_codes
from blotter.sources.files import TextFolder
from blotter.sources.inputs import FolderSource
from blotter.sources.tables import read_table
from blotter.sources.topics import FolderTopic, open_topic
from blotter.streaming.journal import JournalEntry
from tests.support import (
    measure_bytes_read,
    line,
    rows,
    run_sql,
    append_messages,
    collect_stage_metrics,
    utc,
    write_capture,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "export").mkdir()
    return tmp_path / "export"


def test_paced_replay_pauses_between_files_and_next_replay_continues_offsets(
    spark, tmp_path, folder, monkeypatch
):
    """The file that sorts first by name has the later modification time."""
    (folder / "part-2-a.csv").write_text("header\nc\n")
    (folder / "part-10-a.csv").write_text("header\na\nb\n")
    os.utime(folder / "part-2-a.csv", (1, 1))
    original_publish = FolderTopic.publish
    timestamps = []

    def timed_publish(*args):
        timestamps.append(time.monotonic())
        original_publish(*args)
        timestamps.append(time.monotonic())

    monkeypatch.setattr(FolderTopic, "publish", timed_publish)
    replay_folder(spark, TextFolder(str(folder)), f"{tmp_path}/lines", pause_seconds=4)
    replay_folder(spark, TextFolder(str(folder), header_lines=2), f"{tmp_path}/lines")

    assert len(timestamps) == 6 and timestamps[2] - timestamps[1] >= 4
    published = rows(
        open_topic(spark, f"{tmp_path}/lines").read(),
        "msg_offset",
        "msg_key",
        "msg_value",
    )
    assert published == [(1, "97", "a"), (2, "98", "b"), (3, "99", "c"), (4, "98", "b")]


def test_paced_replay_processes_one_file_per_batch_in_name_order(
    spark, tmp_path, folder, monkeypatch
):
    file_names = ["part-1-a.csv", "part-10-a.csv", "part-2-a.csv"]
    for name in reversed(file_names):
        (folder / name).write_text(f"header\n{name}\n")
    original_foreach_batch = DataStreamWriter.foreachBatch
    batches = []

    def foreach_batch_spy(writer, batch_handler):
        def record_batch(batch_df, batch_id):
            batches.append(rows(batch_df))
            batch_handler(batch_df, batch_id)

        return original_foreach_batch(writer, record_batch)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_spy)
    replay = FolderReplay(
        spark, TextFolder(str(folder)), f"{tmp_path}/lines", f"{tmp_path}/state"
    )
    assert [replay.run(pause_seconds=0.1).taken for _ in range(2)] == [3, 0]
    assert batches == [[(name,)] for name in file_names]
    assert rows(replay.topic.read(), "msg_offset", "msg_value") == list(
        enumerate(file_names, 1)
    )


def test_replay_resumes_after_crash_and_reports_file_counts(
    spark, tmp_path, folder, caplog
):
    for name in ("part-1-a.csv", "part-2-a.csv", "part-3-a.csv", "data.csv"):
        (folder / name).write_text(f"header\n{name}\n")
    replay = FolderReplay(
        spark, TextFolder(str(folder)), f"{tmp_path}/lines", f"{tmp_path}/state"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(JournalEntry, "mark_done")
        replay.run(max_files=1)

    assert replay.run() == (2, 2, 1, 1) and "nothing was sent" not in caplog.text
    assert replay.run() == (3, 0, 3, 1) and "nothing was sent" in caplog.text
    assert rows(replay.topic.read(), "msg_offset", "msg_value") == [
        (offset, f"part-{offset}-a.csv") for offset in (1, 2, 3)
    ]


def test_replay_logs_empty_folder_and_writes_no_output(spark, tmp_path, folder, caplog):
    replay_folder(spark, TextFolder(str(folder)), f"{tmp_path}/lines")
    assert not (tmp_path / "lines").exists() and "which is empty" in caplog.text


def test_replay_lists_and_aggregates_files_once(spark, tmp_path, folder):
    file_count = 37
    for i in range(file_count):
        (folder / f"part-{i}-a.csv").write_text("header\nfirst\nsecond\n")
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        stages = collect_stage_metrics(
            spark,
            lambda: replay_folder(spark, TextFolder(str(folder)), f"{tmp_path}/lines"),
        )
    (listing_stage,) = [stage for stage in stages if stage.scanned == file_count]
    assert listing_stage.tasks <= spark.sparkContext.defaultParallelism
    assert sum(stage.shuffled_out == file_count for stage in stages) <= 3


def test_replay_filters_unusual_files_and_numbers_lines_across_splits(
    spark, tmp_path, folder
):
    lines_by_file = {
        "part-1-a b+%41.csv": ["", "twice", "twice"],
        "part-10-é.csv": ["long"] * 50,
        "part-2-[a].csv": ["last"],
    }
    unmatched_names = ("PART-3-a.csv", "part-3-a.csv.2", "100%.txt")
    for name, lines in {
        **lines_by_file,
        **dict.fromkeys(unmatched_names, ["other"]),
        "part-11-bare.csv": [],
    }.items():
        (folder / name).write_text("\n".join(["header", *lines]))
    for name in ("part-0-empty.csv", "empty.txt"):
        (folder / name).touch()
    with defaults(
        spark,
        {"spark.sql.files.maxPartitionBytes": 60, "spark.sql.files.openCostInBytes": 1},
    ):
        assert replay_folder(spark, TextFolder(str(folder)), f"{tmp_path}/lines") == (
            1,
            4,
            0,
            3,
        )
    source_rows = [
        (name, line_no, text)
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 2)
    ]
    messages_df = with_source_metadata(open_topic(spark, f"{tmp_path}/lines").read())
    actual = rows(messages_df, "msg_offset", "file_name", "line_no", "msg_value")
    assert actual == [
        (offset, *source_row) for offset, source_row in enumerate(source_rows, 1)
    ]


def test_backfill_scans_files_once_and_reports_malformed_line_numbers(
    spark, tmp_path, folder, code_file
):
    lines = [
        "header",
        "of two lines",
        *[line("2024-01-04") + "," * 900] * 8000,
        "cut,short",
    ]
    (folder / "part-1-a.csv").write_text("\n".join(lines))
    source = FolderSource(TextFolder(str(folder), header_lines=2), code_file)
    output_path = f"{tmp_path}/results"
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": 2_000_000}):
        bytes_read = measure_bytes_read(
            spark, lambda: backfill_stats(spark, source, output_path)
        )
        single_scan_bytes = measure_bytes_read(
            spark, spark.read.text(str(folder)).count
        )
        with pytest.raises(ValueError, match="first split"):
            backfill_stats(
                spark,
                FolderSource(TextFolder(str(folder), header_lines=5000), code_file),
                output_path,
            )
    assert 1 <= bytes_read / single_scan_bytes < 1.2
    assert rows(read_table(spark, f"{output_path}/stats"), "total") == [(8000,)]
    assert rows(read_table(spark, f"{output_path}/quarantine"), "line_no") == [
        (len(lines),)
    ]


def test_backfill_quarantines_malformed_lines_and_overwrites_previous_output(
    spark, tmp_path, folder, code_file
):
    source = FolderSource(TextFolder(str(folder)), code_file)
    output_path = f"{tmp_path}/results"
    (folder / "part-1-a.csv").write_text(
        "\n".join(["header", line("2023-01-04"), "old,fault"])
    )
    backfill_stats(spark, source, output_path)
    (folder / "part-1-a.csv").write_text(
        "\n".join(["header", line("2024-01-04", arrest=True), "", line("never")])
    )
    backfill_stats(spark, source, output_path)

    stats = rows(read_table(spark, f"{output_path}/stats"))
    assert stats == [
        ("2024-01", "ROBBERY", "7", 1, 1, 0, 1),
        ("UNKNOWN", "ROBBERY", "7", 1, 0, 0, 1),
    ]
    quarantined = rows(read_table(spark, f"{output_path}/quarantine"))
    assert quarantined == [
        ("part-1-a.csv", 3, "too_few_fields", ""),
        ("part-1-a.csv", 4, "bad_date", line("never")),
    ]


def test_merge_is_idempotent_for_redelivered_and_out_of_order_messages(
    spark, tmp_path, dirty_capture
):
    capture = Capture(spark, dirty_capture)
    registry = IncidentRegistry(spark, str(tmp_path))
    registry.load(capture.archive())
    registry.merge(capture.messages())
    merged = rows(registry.current().drop("event_ts"))
    assert {("no_id",), ("null_value",), ("too_few_fields",)} == set(
        rows(registry.quarantined_messages(), "reason")
    )
    quarantined = rows(registry.quarantined_messages())

    registry.merge(capture.messages().filter("msg_offset < 100"))
    assert rows(registry.current().drop("event_ts")) == merged
    assert rows(registry.quarantined_messages()) == quarantined


def test_merge_writes_only_changed_incidents(spark, tmp_path, dirty_capture):
    registry = IncidentRegistry(spark, f"{tmp_path}/register")
    registry.load(Capture(spark, dirty_capture).archive())
    files_before = set((tmp_path / "register" / "incidents").rglob("*.parquet"))
    registry.merge(
        open_topic(
            spark,
            append_messages(tmp_path / "lines", line("2024-01-04", incident_id="hot")),
        ).read()
    )
    files_after = set((tmp_path / "register" / "incidents").rglob("*.parquet"))
    assert files_before < files_after and rows(
        spark.read.parquet(*map(str, files_after - files_before)), "incident_id"
    ) == [("hot",)]
    assert rows(
        registry.current().filter("action <> 'kept'"), "incident_id", "action"
    ) == [("hot", "updated")]


def test_repaired_lines_replace_originals_exactly_once(spark, tmp_path, code_file):
    """The input lines are intentionally malformed."""
    date_repairs = {
        " 2024-01-04T10:00Z ": "2024-01-04T10:00Z",
        "01/05/2024": "2024-01-05T00:00Z",
        "01/06/2024 10:00:30": "2024-01-06T10:00:30Z",
        "2024-01-07 10:00+01:00": "2024-01-07T10:00+01:00",
    }
    expected_repairs = {
        f"1,{raw_date},0110,True,False,7,,": f"1,{iso_date},0110,True,False,7,,"
        for raw_date, iso_date in date_repairs.items()
    }
    expected_repairs["2;2024-01-08;0110;x;x;7"] = "2,2024-01-08T00:00Z,0110,x,x,7"
    unrepairable = [
        None,
        "3;02/30/2024;0110;x;x;7",
        "4,2024-01-08;0110;x;x;7",
        "5,01/06/2024 10:00 PM,0220,x,x,7",
    ]
    job = RepairableStats(spark, f"{tmp_path}/results")
    codes = load_codes(spark, code_file)
    job.count(
        open_topic(
            spark,
            append_messages(
                tmp_path / "lines", line("2024-01-04"), *expected_repairs, *unrepairable
            ),
        ).read(),
        codes,
    )
    for _ in range(2):
        job.repair(codes)
        stats = rows(
            job.stats.read(), "month", "category", "total", "arrests", "repaired"
        )
        assert stats == [("2024-01", "ROBBERY", 6, 4, 5), ("UNKNOWN", "FRAUD", 1, 0, 0)]
    assert rows(job.repairs.read(), "original", "mended") == sorted(
        expected_repairs.items()
    )
    assert [
        value for _, value in rows(job.quarantine.read(), "msg_offset", "msg_value")
    ] == unrepairable


def test_repaired_stats_match_stats_from_corrected_input(spark, tmp_path, data_dir):
    capture = Capture(spark, str(data_dir / "sf0.01"))
    original_lines = dict(rows(capture.messages(), "msg_offset", "msg_value"))
    repaired_lines = {
        offset: new
        for offset, old, new in rows(repair_messages(capture.messages()))
        if new != old
    }
    messages = [
        (offset, None, value, utc("2024-01-01"))
        for offset, value in (original_lines | repaired_lines).items()
    ]
    corrected_capture_dir = write_capture(
        tmp_path, incident_topic=messages, code_lines=rows(capture.table("code_lines"))
    )
    expected = (
        run_sql(corrected_capture_dir, load_reference_sql(monthly_stats_stream_job))
        .drop_columns("stats_key")
        .to_pylist()
    )
    actual = rows(quarantine_repair_job(spark, capture.data_dir))
    assert Counter(row[:-1] for row in actual) == Counter(
        tuple(row.values()) for row in expected
    )
    assert sum(row[-1] for row in actual) == len(repaired_lines) > 0


def test_export_overwrites_only_previous_export(spark, tmp_path):
    records = [
        (2, "", utc("0001-01-01T05:06:07.0019"), None, True, False, "7", 25, 0.0, 1e-7)
    ]
    records += [(3, "a,b", utc("2021-01-01"))]
    archive_df = Capture(
        spark,
        write_capture(tmp_path / "capture", incident_archive=[*records * 2, (4, "x")]),
    ).archive()
    export_archive(archive_df.limit(0), f"{tmp_path}/export")
    export_archive(archive_df, f"{tmp_path}/export")
    [csv_path] = (tmp_path / "export" / "files").glob("part-*-*.csv")
    assert (
        re.sub("^.*\n", "", csv_path.read_text())
        == ',0001-01-01T05:06:07.001Z,"",True,False,7,25.0,0.0,1.0E-7\n'
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/export/quarantine")
    assert rows(quarantine_df, "record_no", "reason") == [
        (3, "separator_in_text"),
        (4, "no_time"),
    ]
    with pytest.raises(ValueError, match="other than an export"):
        export_archive(archive_df, f"{tmp_path}/capture")
