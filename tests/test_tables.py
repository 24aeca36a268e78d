import os
import subprocess
import sys
from contextlib import ExitStack

import pytest
from pyspark.errors import PySparkException

from blotter import storage
from blotter.functions.counters import sum_columns
from blotter.session import defaults
from blotter.sources import tables
from blotter.sources.tables import AppendLog, VersionedTable, read_table, write_table
from blotter.storage import Location, cut_lineage, new_work_folder
from tests.support import create_dataframe, rows

SCHEMA = "key string, total bigint"


@pytest.fixture
def totals(spark):
    return lambda **by_key: create_dataframe(
        spark, key=list(by_key), total=list(by_key.values())
    )


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda owner="job": VersionedTable(
        Location(spark, tmp_path), SCHEMA, ["key"], owner, alive="total > 0"
    )


def test_append_is_idempotent_per_segment(spark, tmp_path, totals):
    log = AppendLog(Location(spark, tmp_path), SCHEMA)
    assert [log.append(totals(a=1), segment) for segment in ("1", "1", "2")] == [
        True,
        False,
        True,
    ]
    assert rows(log.read()) == [("a", 1), ("a", 1)]


def test_merge_is_idempotent_and_can_delete_keys(spark, tmp_path, open_table, totals):
    table = open_table()
    table.merge(totals(a=1, b=2, c=3), sum_columns(["total"]), 0)
    for _ in range(2):
        table.merge(totals(a=5, b=-2, d=1), sum_columns(["total"]), 1)
    assert rows(read_table(spark, str(tmp_path))) == [("a", 6), ("c", 3), ("d", 1)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 2), ("c", 3)]


def test_retention_deletes_only_old_versions_from_current_run(
    tmp_path, open_table, totals, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 1)
    monkeypatch.setattr(tables, "KEPT_REWRITES", 2)
    open_table().upsert(totals(first=1), 0)
    reopened_table = open_table()
    for version in range(1, 7):
        reopened_table.upsert(totals(last=version), version)
    assert [int(name[:12]) for name in reopened_table.location.names()] == [0, 4, 5, 6]
    assert rows(reopened_table.read()) == [("first", 1), ("last", 6)]


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, open_table, totals, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(tables, "KEPT_REWRITES", 2)
    table = open_table()
    table.upsert(
        spark.range(1, 50_001).selectExpr("string(id) AS key", "id AS total"), 0
    )
    for version in range(1, 8):
        table.upsert(totals(**{str(version): 0, "last": version}), version)
    expected_versions = ["0-full", "5-folded", "6-changes", "7-folded"]
    assert [
        name[11:] for name in table.location.names()
    ] == expected_versions and table.read().count() == 50_000 - 7 + 1
    assert rows(table.lookup(totals(**{"1": 0, "8": 0, "last": 0}), before=8)) == [
        ("8", 8),
        ("last", 7),
    ]


def test_bulk_lookup_scans_only_matching_key_ranges(
    spark, open_table, totals, monkeypatch
):
    monkeypatch.setattr(tables, "SKIPPING_BYTES", 0)
    table = open_table()
    table.upsert(
        spark.range(1_000_000, 1_500_000, numPartitions=1).selectExpr(
            "string(id) AS key", "1L AS total"
        ),
        0,
    )
    table.upsert(totals(**{"1000001": 7, "1000002": 0, "": 3, "é" * 40: 4}), 1)
    ids = [
        str(number)
        for number in (*range(1_000_000, 1_000_500), *range(1_499_500, 1_500_000))
    ]
    with defaults(spark, {"spark.sql.adaptive.enabled": "false"}, insist=True):
        matched_df = table.lookup(
            create_dataframe(spark, key=[*ids, "", "é" * 40, "absent", None]), before=2
        )
        result = dict(matched_df.collect())
    assert result == dict.fromkeys(set(ids) - {"1000002"}, 1) | {
        "1000001": 7,
        "": 3,
        "é" * 40: 4,
    }
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "parquet" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() < 50_000
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, totals):
    write_table(totals(a=1), str(tmp_path))
    files_before = sorted(os.listdir(tmp_path))
    with pytest.raises(PySparkException):
        write_table(
            spark.range(3).selectExpr("string(id) AS key", "1 DIV (id - 2) AS total"),
            str(tmp_path),
        )
    assert sorted(os.listdir(tmp_path)) == files_before


def test_table_rejects_writes_from_another_job(open_table, totals):
    open_table().replace(totals(a=1))
    with pytest.raises(ValueError, match="another job"):
        open_table("intruder").replace(totals(a=2))


def test_write_rejects_directory_with_unrelated_files(tmp_path, totals):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(ValueError, match="other files"):
        write_table(totals(a=1), str(tmp_path))
    assert os.listdir(tmp_path) == ["precious.txt"]


def test_config_stays_set_until_last_overlapping_context_exits(spark):
    with ExitStack() as outer_stack:
        with defaults(spark, {"spark.some.setting": 1}):
            outer_stack.enter_context(defaults(spark, {"spark.some.setting": 1}))
        with defaults(spark, {"spark.some.setting": 2}):
            assert spark.conf.get("spark.some.setting") == "1"
    assert spark.conf.get("spark.some.setting", None) is None


def test_work_folders_and_checkpoints_use_configured_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert rows(cut_lineage(spark.range(2))) == [(0,), (1,)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_work_folder(spark).startswith(checkpoint_dir)


def test_local_session_temp_directory_is_removed_on_exit(pytestconfig):
    script = "from blotter import storage; folder = storage._folder_until_exit(); print(open(folder + '/x', 'w').name)"
    written_path = subprocess.check_output(
        [sys.executable, "-c", script], cwd=pytestconfig.rootpath, text=True
    )
    assert not os.path.exists(os.path.dirname(written_path))


def test_work_folder_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARED_FOLDER_SETTING", "spark.some.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        new_work_folder(spark)
