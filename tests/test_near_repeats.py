"""Tests comparing near-repeat detection with the all-pairs reference SQL on spatially clustered synthetic records."""

import random
from datetime import timedelta

import pytest

from blotter.plans.archive.queries import near_repeat_incidents
from blotter.reports import repeats
from tests.support import (
    CODE_LINES,
    SERIOUS,
    assert_matches_definition,
    measure_bytes_read,
    rows,
    utc,
    write_capture,
)


def write_incident_capture(capture_dir, records):
    """Write a capture from (incident ID, event time, coordinates) records, duplicating the first five."""
    archive_rows = [
        (record_no, incident_id, event_ts, SERIOUS, None, None, "7", None, *coords)
        for record_no, (incident_id, event_ts, coords) in enumerate(records)
    ]
    return write_capture(
        capture_dir,
        code_lines=enumerate(CODE_LINES, 1),
        incident_archive=archive_rows + archive_rows[:5],
    )


def test_bytes_read_scale_with_record_count_not_pair_count(spark, tmp_path):
    def measure_query_bytes(record_count):
        rng = random.Random(record_count)
        timestamps = (
            utc("2024-01-04") + timedelta(days=14 * rng.random())
            for _ in range(record_count)
        )
        records = [
            (None, event_ts, (10 + rng.random() / 500, 20 + rng.random() / 500))
            for event_ts in timestamps
        ]
        capture_dir = write_incident_capture(tmp_path / str(record_count), records)
        query = near_repeat_incidents
        return measure_bytes_read(
            spark,
            lambda: assert_matches_definition(
                query(spark, capture_dir), query, capture_dir
            ),
        )

    assert 0 < measure_query_bytes(400) < 5 * measure_query_bytes(100)


@pytest.mark.parametrize("busy_reports", [0, repeats.BUSY_REPORTS, 10**6])
def test_ties_versions_and_boundaries_match_reference_at_any_skew_threshold(
    spark, tmp_path, monkeypatch, busy_reports
):
    monkeypatch.setattr(repeats, "BUSY_REPORTS", busy_reports)
    capture_dir = write_incident_capture(tmp_path, generate_boundary_records())
    assert_matches_definition(
        near_repeat_incidents(spark, capture_dir), near_repeat_incidents, capture_dir
    )


def test_skewed_addresses_match_reference_on_large_input_code_paths(
    spark, tmp_path, tiny_limits
):
    capture_dir = write_incident_capture(tmp_path, generate_boundary_records())
    assert_matches_definition(
        near_repeat_incidents(spark, capture_dir), near_repeat_incidents, capture_dir
    )


def test_counts_all_incidents_in_burst_at_single_address(spark, tmp_path):
    record_count = 20_000
    records = [
        (None, utc("2024-01-04") + timedelta(microseconds=i), (10.0, 20.0))
        for i in range(record_count)
    ]
    result_df = near_repeat_incidents(
        spark, write_incident_capture(tmp_path, records)
    ).drop("category")
    assert rows(result_df) == [
        (i, i, i, i - 1 if i else None) for i in range(record_count)
    ]


def generate_boundary_records():
    """Yield records near the Unix epoch, antimeridian and North Pole, often 14 days apart exactly or off by a microsecond."""
    rng = random.Random(1)
    locations = [
        (10.0, 179.9995),
        (10.0, -179.9987),
        (10.0019, 179.9995),
        (10.001, 180.0),
        (89.9995, 0.0),
        (90.0, 77.0),
    ]
    for coords in rng.choices(locations, weights=[12, 6, 1, 1, 1, 1], k=400):
        epoch_offset = timedelta(
            days=rng.choice([-21, -14, -7, 0, 3, 14, 17, 28, 60]),
            microseconds=rng.randint(-1, 1),
        )
        yield rng.choice([None, "", "a", "a", "a", "b", "7"]), utc(
            "1970-01-01"
        ) + epoch_offset, coords
