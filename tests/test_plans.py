"""Tests for the physical plan properties that determine how the core queries scale."""

import random

import pytest

from blotter.plans.catalog import all_queries
from blotter.session import defaults
from tests.support import measure_bytes_read, line, utc, write_capture


@pytest.fixture
def plan(spark, dirty_capture, capsys):
    def explain_query(name):
        all_queries()[name](spark, dirty_capture).explain()
        return capsys.readouterr().out

    return explain_query


def test_aggregation_parses_each_line_once_and_shuffles_only_partial_sums(plan):
    physical_plan = plan("district_window_stats")
    assert (
        physical_plan.count("Exchange hashpartitioning") == 1
        and "partial_sum" in physical_plan
    )
    assert "BroadcastHashJoin" in physical_plan and "Python" not in physical_plan
    assert physical_plan.count("split(if (EndsWith(msg_value") == 1
    assert "ReadSchema: struct<msg_value:string>" in physical_plan


def test_header_filter_is_pushed_down_to_scan(plan):
    assert "GreaterThan(line_no,1)" in plan("threshold_sweep")


@pytest.mark.parametrize(
    "name, table",
    [
        ("threshold_sweep", "incident_files"),
        ("time_basis_comparison", "incident_topic"),
        ("quoted_code_restatement", "incident_topic"),
        ("stats_rollup", "incident_archive"),
        ("anomaly_category_drilldown", "incident_archive"),
    ],
)
def test_multiple_aggregations_share_one_table_scan(spark, plan, name, table):
    with defaults(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        physical_plan = plan(name)
    assert physical_plan.count(f"{table}.parquet") == 1
    assert "CartesianProduct" not in physical_plan and "NestedLoop" not in physical_plan


@pytest.mark.parametrize("name", ["feed_quality_daily", "late_incidents"])
def test_multi_step_reports_read_message_values_once(spark, tmp_path, name):
    padding_values = (
        random.Random(offset).randbytes(5000).hex() for offset in range(500)
    )
    messages = [
        (offset, None, f"{line('2024-01-04')},{padding}", utc("2024-01-04"))
        for offset, padding in enumerate(padding_values)
    ]
    capture_dir = write_capture(tmp_path, incident_topic=messages)
    bytes_read = measure_bytes_read(
        spark, lambda: all_queries()[name](spark, capture_dir).collect()
    )
    assert 0.9 < bytes_read / (tmp_path / "incident_topic.parquet").stat().st_size < 1.3
