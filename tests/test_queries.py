"""Tests comparing every query that has an exact result with its reference SQL."""

import pytest

from blotter.plans.catalog import all_queries, load_reference_sql
from tests.support import assert_matches_definition, write_capture

EXACT_QUERIES = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if load_reference_sql(query)
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_matches_reference_sql_on_generated_data(spark, data_dir, query):
    capture_dir = str(data_dir / "sf0.01")
    assert_matches_definition(query(spark, capture_dir), query, capture_dir)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_large_input_code_paths_match_reference_sql_on_dirty_data(
    spark, dirty_capture, tiny_limits, query
):
    assert_matches_definition(query(spark, dirty_capture), query, dirty_capture)


@pytest.mark.parametrize(
    "name, count",
    [
        ("incremental_folder_ingest", 0),
        ("paced_replay_job", 0),
        ("archive_export_job", 0),
        ("code_list_load", 0),
        ("late_incidents", 0),
        ("hotspot_regions", 0),
        ("incident_centres", 0),
        ("weekly_volume_forecast", 0),
        ("late_report_nowcast", 0),
        ("threshold_sweep", 16),
        ("grace_period_sweep", 7),
    ],
)
def test_row_count_on_empty_tables(spark, tmp_path, name, count):
    assert len(all_queries()[name](spark, write_capture(tmp_path)).collect()) == count


def test_every_query_has_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []
