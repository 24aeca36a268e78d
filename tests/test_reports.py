"""Tests for report and model edge cases that the capture datasets do not cover."""

import pytest
from pyspark.sql import functions as F

from blotter.jobs.training import train_district_model
from blotter.models.centres import fit_centres
from blotter.models.nowcast import nowcast
from blotter.reports import duplicates
from blotter.reports.feed import feed_gaps, key_audit
from blotter.sources.files import LINES_SCHEMA
from tests.support import create_dataframe, rows, utc


def test_fingerprint_collisions_are_not_reported_as_duplicate_files(spark, monkeypatch):
    original_alike_files = duplicates._alike_files

    def force_collision_on_first_seed(ranked_df, seed):
        return original_alike_files(
            ranked_df if seed else ranked_df.withColumn("line_text", F.lit("")), seed
        )

    monkeypatch.setattr(duplicates, "_alike_files", force_collision_on_first_seed)
    lines_df = spark.createDataFrame(
        [("a", 2, "x"), ("b", 2, "y"), ("c", 7, "y")], LINES_SCHEMA
    )
    assert rows(duplicates.find_duplicate_files(lines_df)) == [("c", "b", 1)]


def test_feed_gaps_excludes_interval_of_exactly_one_day(spark):
    arrival_times = [
        utc("2024-01-01T10:00"),
        utc("2024-01-02T10:00"),
        utc("2024-01-03T10:00:00.000001"),
    ]
    assert rows(
        feed_gaps(create_dataframe(spark, district=["7"] * 3, broker_ts=arrival_times))
    ) == [("7", *arrival_times[1:])]


def test_key_is_intact_only_if_it_matches_value_hash(spark):
    keys = ["97", "97", None, "0", "0"]
    values = ["a", "b", "a", None, ""]
    messages_df = create_dataframe(
        spark, msg_key=keys, msg_value=values, broker_ts=[utc("2024-01-01")] * 5
    )
    assert rows(key_audit(messages_df), "intact", "keyless", "mismatched") == [
        (2, 1, 2)
    ]


def test_distant_outlier_does_not_reduce_cluster_count(spark):
    """All points except the outlier fall in one initial grid cell, so later iterations must add centres."""
    latitudes = [
        41 + cluster * 1e-5 + i * 1e-8 for cluster in range(3) for i in range(5)
    ] + [-80.0]
    incidents_df = create_dataframe(spark, latitude=latitudes).selectExpr(
        "*", "1D AS longitude", "'7' AS district"
    )
    assert rows(fit_centres(incidents_df), "centre_no", "incidents") == [
        (1, 1),
        (2, 5),
        (3, 5),
        (4, 5),
    ]


def test_district_prediction_is_null_without_training_data(spark, tmp_path):
    archive_df = create_dataframe(
        spark,
        record_no=[1],
        event_ts=[utc("2022-01-01")],
        district=["7"],
        latitude=[1.0],
    )
    predictions_df = train_district_model(
        archive_df.withColumn("longitude", F.lit(1.0)), utc("2021-01-01"), str(tmp_path)
    )
    assert rows(predictions_df) == [(1, "7", None)]


def test_nowcast_uses_separate_rate_for_district_with_longer_reporting_delay(spark):
    last_week = utc("2024-01-01")
    this_week = utc("2024-01-08")
    on_time_reports = [
        (district, day, day)
        for district in ("quick", "slow")
        for day in (last_week, this_week)
    ] * 200
    reports = on_time_reports + [("slow", last_week, this_week)] * 200
    incidents_df = spark.createDataFrame(
        reports, "district string, event_ts timestamp, broker_ts timestamp"
    )
    estimates = dict(
        rows(nowcast(incidents_df, utc("2024-01-11")), "district", "estimate")
    )
    assert estimates == pytest.approx({"quick": 200, "slow": 400}, rel=0.02)


def test_nowcast_has_no_lookback_limit(spark):
    old_ts = utc("2019-01-01")
    current_ts = utc("2024-01-08")
    incidents_df = create_dataframe(
        spark,
        district=["7"] * 3,
        event_ts=[old_ts, old_ts, current_ts],
        broker_ts=[old_ts, current_ts, current_ts],
    )
    assert rows(nowcast(incidents_df, utc("2024-01-11")), "so_far", "estimate") == [
        (1, pytest.approx(2))
    ]
