"""Test synthetic folders where small files share a task and large files are split across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.jobs.backfill import backfill_anomalies, backfill_stats
from blotter.operators import joins
from blotter.plans.catalog import all_queries
from blotter.session import defaults
from blotter.sources import restore
from blotter.sources.files import LINES_SCHEMA, TextFolder, escape_name
from blotter.sources.inputs import FolderSource
from blotter.sources.tables import read_table
from blotter.storage import Location
from tests.support import (
    CODE_LINES,
    assert_matches_definition,
    line,
    rows,
    write_capture,
)

TASK_BYTES = 10_000
PIECE_LINES = 20


def test_large_file_among_small_files_is_split_across_tasks_by_default(
    spark, tmp_path, code_file
):
    text = f"{line('2024-01-04')},{'x' * 1000}\n"
    line_counts = [60_000] + [2] * 32 * spark.sparkContext.defaultParallelism
    (tmp_path / "export").mkdir()
    for file_no, line_count in enumerate(line_counts):
        (tmp_path / "export" / f"part-{file_no}-a.csv").write_text(text * line_count)
    folder = TextFolder(f"{tmp_path}/export")
    with folder.scan(spark) as lines_df:
        rows_per_partition = [
            count for _, count in rows(lines_df.groupBy(F.spark_partition_id()).count())
        ]
    assert (
        sum(rows_per_partition) == sum(line_counts)
        and (max(rows_per_partition) - 1) * len(text) <= 32 * 1024 * 1024
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    anomalies_df = backfill_anomalies(
        spark, FolderSource(folder, code_file), f"{tmp_path}/results"
    )
    assert rows(anomalies_df, "total") == [(sum(line_counts) - len(line_counts),)]


@pytest.mark.parametrize("name", ["folder_to_stats_job"])
def test_restore_distributes_few_long_lines_across_tasks(
    spark, tmp_path, monkeypatch, name
):
    texts = [[f"{line('2024-01-04')},{'é' * 500}"] * 300] + [
        [line("2024-01-05")] * 4
    ] * 10
    files = [
        (f"part-{file}-a.csv", i, text)
        for file, lines in enumerate(texts)
        for i, text in enumerate(lines, 1)
    ]
    capture = write_capture(
        tmp_path, incident_files=files, code_lines=enumerate(CODE_LINES, 1)
    )
    original_assemble = Location.assemble
    bytes_per_task = Counter()

    def assemble_spy(file, pieces):
        if file.name.startswith("part-"):
            assert (
                len(pieces) == 1
            ), "joining pieces takes the whole file through one process"
            bytes_per_task[pieces[0].name.split("-")[1]] += pieces[0].size()
        original_assemble(file, pieces)

    monkeypatch.setattr(Location, "assemble", assemble_spy)
    monkeypatch.setattr(restore, "PIECE_BYTES", TASK_BYTES)
    query = all_queries()[name]
    result = query(spark, capture)
    assert bytes_per_task.total() == sum(len(text.encode()) + 1 for *_, text in files)
    assert max(bytes_per_task.values()) <= 4 * TASK_BYTES
    assert_matches_definition(result, query, capture)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**7])
def test_restores_files_split_by_size_despite_gaps_and_missing_headers(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    for limit, value in {
        "PIECE_LINES": 50,
        "PIECE_BYTES": 300,
        "STRETCH_LINES": 16,
    }.items():
        monkeypatch.setattr(restore, limit, value)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    files = {
        "whole": range(1, 120),
        "gaps,0": [*range(3, 90, 2), 2**63 - 1],
        "late": [70, 71],
        "twice": [1, 7, 7, 8],
    }
    texts = {
        i: f"{i}{'x' * (700 if i % 40 == 7 else i % 9)}"
        for line_nos in files.values()
        for i in line_nos
    }
    lines = [
        (name, i, texts[i])
        for name, line_nos in files.items()
        for i in reversed(line_nos)
    ]
    restore.restore_files(
        Location(spark, tmp_path),
        spark.createDataFrame(lines, LINES_SCHEMA),
        pattern="*",
    )
    for name, line_nos in files.items():
        header = [] if 1 in line_nos else [""]
        assert (tmp_path / escape_name(name)).read_text().splitlines() == header + [
            texts[i] for i in line_nos
        ]


@pytest.mark.parametrize("header_lines", [0, 1, 3])
def test_skips_headers_regardless_of_content_when_files_share_a_task(
    spark, tmp_path, code_file, header_lines
):
    plain = line("2024-01-04")
    arrest = line("2024-01-04", arrest=True)
    february = line("2024-02-04")
    files = [
        [arrest, "cut", february, plain, arrest],
        ["cut", plain, plain, "cut"],
        [february],
        [plain] * 7,
    ]
    (tmp_path / "export").mkdir()
    for file_no, lines in enumerate(files):
        (tmp_path / "export" / f"part-{file_no}-a.csv").write_text("\n".join(lines))
    source = FolderSource(
        TextFolder(f"{tmp_path}/export", header_lines=header_lines), code_file
    )
    with defaults(spark, {"spark.sql.files.minPartitionNum": 1}):
        stats_df = backfill_stats(spark, source, f"{tmp_path}/results")

    numbered_lines = [
        (file, i, text)
        for file, lines in enumerate(files)
        for i, text in enumerate(lines, 1)
    ]
    data_lines = [text for _, i, text in numbered_lines if i > header_lines]
    expected_stats = [
        (
            "2024-01",
            data_lines.count(plain) + data_lines.count(arrest),
            data_lines.count(arrest),
        )
    ]
    expected_stats += (
        [("2024-02", data_lines.count(february), 0)] if february in data_lines else []
    )
    assert rows(stats_df, "month", "total", "arrests") == expected_stats
    malformed = [
        (f"part-{file}-a.csv", i)
        for file, i, text in numbered_lines
        if text == "cut" and i > header_lines
    ]
    assert (
        rows(
            read_table(spark, f"{tmp_path}/results/quarantine"), "file_name", "line_no"
        )
        == malformed
    )
