import os

import pytest
from pyspark.errors import PySparkException

from blotter.operators.files import with_send_no
from blotter.session import defaults
from blotter.sources import codes
from blotter.sources.codes import load_invalid_code_lines, load_codes
from blotter.sources.files import LINES_SCHEMA, TextFolder
from blotter.sources.restore import (
    restore_file,
    restore_files,
    with_captured_line_numbers,
)
from blotter.storage import Location
from tests.support import rows


def read(spark, folder, **options):
    with (
        folder if isinstance(folder, TextFolder) else TextFolder(str(folder), **options)
    ).numbered(spark) as scan:
        return rows(scan.lines)


def test_preserves_line_numbers_across_splits(spark, tmp_path):
    files = {
        f"part-{file_no}-a.csv": [f"{file_no}:{i}" for i in range(1, 400)]
        for file_no in range(3)
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with defaults(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        result = read(spark, tmp_path, header_lines=200)
    assert result == [
        (name, i, text)
        for name, lines in files.items()
        for i, text in enumerate(lines, 1)
        if i > 200
    ]


def test_reads_blank_lines_quotes_and_mixed_line_endings(spark, tmp_path):
    name = "part-a b+%41-é.csv"
    (tmp_path / name).write_bytes(b'\n"a\r\n\r\n b\rlast')
    assert read(spark, tmp_path) == [
        (name, 2, '"a'),
        (name, 3, ""),
        (name, 4, " b"),
        (name, 5, "last"),
    ]


def test_reads_only_matching_top_level_files(spark, tmp_path):
    (tmp_path / "older").mkdir()
    for name in (
        "part-1-a.csv",
        "part-1-a.csv.2",
        "PART-1-a.csv",
        "notes.txt",
        "older/part-2-a.csv",
    ):
        (tmp_path / name).write_text("line\n")
    (tmp_path / "part-3-empty.csv").touch()
    assert read(spark, tmp_path, header_lines=0) == [("part-1-a.csv", 1, "line")]


def test_rejects_missing_folder_and_negative_header_lines(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read(spark, tmp_path / "missing")
    with pytest.raises(ValueError):
        read(spark, tmp_path, header_lines=-1)


@pytest.mark.parametrize("scheme", ["file://", "viewfs://cluster/mounted"])
def test_large_file_is_written_in_chunks_and_concatenated(
    spark, tmp_path, tiny_limits, scheme
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./mounted", "file:///"
    )
    lines = [("part-1-a.csv", i, "" if i % 2 else f"\ufeff{i}") for i in range(1, 371)]
    folder = restore_files(
        Location(spark, f"{scheme}{tmp_path}"),
        spark.createDataFrame(lines[::-1], LINES_SCHEMA),
    )
    assert [name for name in os.listdir(tmp_path) if not name.endswith(".crc")] == [
        "part-1-a.csv"
    ]
    assert (tmp_path / "part-1-a.csv").read_text(encoding="utf-8") == "".join(
        f"{text}\n" for *_, text in lines
    )
    assert read(spark, folder) == lines[1:]


@pytest.mark.parametrize("scheme", ["file://", "viewfs://cluster/mounted"])
def test_unconcatenated_chunks_are_read_as_one_file(
    spark, tmp_path, tiny_limits, scheme
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./mounted", "file:///"
    )
    files = {"a": range(1, 100), "a@30": range(1, 40), "_b c": range(31, 70)}
    lines = [
        (name, i, ("", "\ufeff", f"\ufeff{i}", "x")[i // 7 % 4])
        for name, line_nos in files.items()
        for i in line_nos
    ]
    captured_df = spark.createDataFrame(lines[::-1], LINES_SCHEMA)
    folder = restore_files(
        Location(spark, f"{scheme}{tmp_path}"), captured_df, pattern="*", joined=False
    )
    assert rows(folder.files(spark), "file_name") == [("_b c",), ("a",), ("a@30",)]
    expected = sorted(
        (name, i - 29 * (name == "_b c"), text) for name, i, text in lines if i > 1
    )
    with defaults(
        spark,
        {"spark.sql.files.maxPartitionBytes": 40, "spark.sql.files.openCostInBytes": 1},
    ):
        assert read(spark, folder) == expected
    with folder.numbered(spark, ["a"]) as scan:
        assert rows(scan.lines) == lines[1:99]


def test_restores_files_with_special_names_as_text(spark, tmp_path):
    names = [
        "notes 1.txt",
        "zażółć.csv",
        "_SUCCESS",
        ".hidden",
        "..",
        "",
        "a/../b",
        "12:00,+%41*[1]",
        "%_",
    ]
    lines = [(name, i, f"{name} {i}") for name in names for i in (1, 2)]
    folder = restore_files(
        Location(spark, tmp_path),
        spark.createDataFrame(lines, LINES_SCHEMA),
        pattern="*",
    )
    assert read(spark, folder) == sorted(lines[1::2])
    assert (tmp_path / "notes%201.txt").read_text() == "notes 1.txt 1\nnotes 1.txt 2\n"


@pytest.mark.parametrize("small_file_bytes", [0, 10**7])
def test_large_code_file_is_restored_and_read_as_text(
    spark, tmp_path, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(codes, "SMALL_FILE_BYTES", small_file_bytes)
    lines_df = spark.range(1, 50_002).selectExpr(
        "id AS line_no", "concat(id + 1000, ',THEFT,x,I') AS line_text"
    )
    codes_df = load_codes(
        spark, restore_file(Location(spark, tmp_path), lines_df, "codes.csv")
    )
    assert len((tmp_path / "codes.csv").read_text().splitlines()) == 50_001
    assert codes_df.filter("offense_code = line_no + 1000").count() == 50_000


def test_raises_when_file_changes_between_scans(spark, tmp_path):
    (tmp_path / "part-1-a.csv").write_text("abc\ndef\n")
    with TextFolder(str(tmp_path)).numbered(spark) as scan, pytest.raises(
        PySparkException, match="changed"
    ):
        (tmp_path / "part-1-a.csv").write_text("a\nb\nc\nd\n")
        scan.lines.collect()


@pytest.mark.parametrize(
    "name, numbers", [("part-1-a.csv", [2, 5, 2**62]), ("part-/../-.csv", [1, 2, 3, 4])]
)
def test_restores_captured_line_numbers_despite_gaps_and_missing_headers(
    spark, tmp_path, name, numbers
):
    lines_df = spark.createDataFrame(
        [(name, i, "text") for i in numbers] + [("part-9-z.csv", 2, "")], LINES_SCHEMA
    )
    with restore_files(Location(spark, tmp_path), lines_df).numbered(spark) as scan:
        result = rows(
            with_captured_line_numbers(with_send_no(*scan), lines_df),
            "send_no",
            "line_no",
        )
    assert result == list(enumerate([*numbers[-3:], 2], 1))


def test_deduplicates_codes_keeping_last_occurrence(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text(
        '0001,HEADER,x,I\n0915,OLD,x,I\r915,NEW,x,N\n7,SHORT,x,I\r\n0330,THEFT,"CAR, PARKED",I\n'
    )
    unquoted_rows = [("07", "SHORT", True, 4), ("0915", "NEW", False, 3)]
    columns = ("offense_code", "category", "is_index", "line_no")
    assert rows(load_codes(spark, str(path)), *columns) == unquoted_rows
    assert rows(load_codes(spark, str(path), quoted=True), *columns) == [
        ("0330", "THEFT", True, 5),
        *unquoted_rows,
    ]
    assert [
        rows(load_invalid_code_lines(spark, str(path), quoted), "line_no")
        for quoted in (False, True)
    ] == [[(5,)], []]
