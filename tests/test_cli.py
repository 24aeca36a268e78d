import pytest

from blotter.cli import main
from blotter.jobs.archive import IncidentRegistry
from blotter.sources.tables import read_table
from tests.support import MINOR, line, rows, write_rows


@pytest.fixture
def blotter(spark, tmp_path, code_file):
    """Return a CLI runner that expands ``@`` to a temporary directory containing an export and a code file."""
    (tmp_path / "export").mkdir()
    lines = [
        "header",
        line("2024-01-04"),
        line("2024-01-04"),
        line("2024-01-05", MINOR, incident_id="2"),
        "cut,short",
    ]
    (tmp_path / "export" / "part-1-a.csv").write_text("\n".join(lines))
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_replay_run_and_read_back_end_to_end(spark, tmp_path, blotter, capsys, caplog):
    blotter("replay --folder @export --output @lines")
    blotter(
        "run --input @lines --stats-output @stats --alert-output @alerts --codes @codes.csv --state @state"
        " --clock event --days 2 --threshold 70"
    )
    blotter("read-back --input @alerts --kind alerts --results @read")
    blotter("mirror --input @stats --kind stats --table @latest --state @mirror-state")
    blotter("show --table @latest")
    blotter("problems --state @state")
    blotter("reset --state @state")

    alerts = rows(read_table(spark, f"{tmp_path}/read/messages"), "window_end", "total")
    assert alerts == [("2024-01-06T00:00:00Z", 1), ("2024-01-06T00:00:00Z", 2)]
    stdout = capsys.readouterr().out
    assert (
        "ROBBERY" in stdout and "cut,short" in stdout and stdout.count("set aside") == 3
    )
    assert "{'too_few_fields': 1}" in caplog.text


def test_aggregation_commands_produce_expected_totals(spark, tmp_path, blotter):
    blotter("backfill-stats --folder @export --codes @codes.csv --results @backfill")
    blotter("backfill-alerts --folder @export --codes @codes.csv --results @backfill")
    blotter("ingest --folder @export --codes @codes.csv --table @ingested --state @s1")
    blotter("replay --folder @export --output @lines")
    blotter(
        "corrected-stats --input @lines --codes @codes.csv --table @corrected --state @s2"
    )
    blotter("drop-repeats --input @lines --output @distinct --state @s3")
    blotter(
        "stats --input @distinct --codes @codes.csv --output @stats --table @unrepeated --state @s4"
    )

    def read_totals(table):
        return dict(rows(read_table(spark, f"{tmp_path}/{table}"), "category", "total"))

    assert (
        read_totals("backfill/stats")
        == read_totals("ingested")
        == {"ROBBERY": 2, "FRAUD": 1}
    )
    assert (
        read_totals("corrected")
        == read_totals("unrepeated")
        == {"ROBBERY": 1, "FRAUD": 1}
    )
    assert rows(
        read_table(spark, f"{tmp_path}/backfill/alerts"), "msg_key", "total"
    ) == [("7", 3)]


def test_merge_upserts_topic_into_archive(spark, tmp_path, blotter):
    write_rows(tmp_path / "archive.parquet", "incident_archive", [(1, "2"), (2, "3")])
    blotter("replay --folder @export --output @lines")
    blotter("merge --archive @archive.parquet --input @lines --results @register")
    actions = rows(
        IncidentRegistry(spark, f"{tmp_path}/register").current(),
        "incident_id",
        "action",
    )
    assert actions == [("1", "inserted"), ("2", "updated"), ("3", "kept")]


def test_check_codes_reports_only_invalid_lines(blotter, dirty_capture, capsys):
    blotter(f"check-codes --codes {dirty_capture}/code_lines.parquet --quoted-codes")
    stdout = capsys.readouterr().out
    assert "OPEN QUOTE" in stdout and "CAR, PARKED" not in stdout


def test_query_saves_result_table(spark, tmp_path, blotter, dirty_capture):
    blotter(f"query threshold_sweep --capture {dirty_capture} --save @sweep")
    assert read_table(spark, f"{tmp_path}/sweep").count() == 16


@pytest.mark.parametrize(
    "options, complaint",
    [
        ("", "required: --codes"),
        ("--codes @missing.csv", "nothing at"),
        ("--codes @codes.csv --days 0", "at least 1"),
        ("--codes @codes.csv --days week", "invalid int"),
        ("--codes @codes.csv --threshold nan", "percentage"),
        ("--codes @codes.csv --follow -1", "0 or more"),
    ],
)
def test_rejects_invalid_arguments(blotter, capsys, options, complaint):
    with pytest.raises(SystemExit) as exc_info:
        blotter(f"alerts --input @export --output @alerts --state @state {options}")
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
