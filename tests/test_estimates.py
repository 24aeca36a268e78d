"""Test approximate and model-based queries against exact results or simple baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.jobs.training import (
    load_arrest_model,
    train_arrest_model,
    train_district_model,
)
from blotter.models import arrests
from blotter.models.nowcast import nowcast
from blotter.models.volume import forecast_volume
from blotter.plans.catalog import with_shared_ctes
from blotter.plans.models import queries as models
from blotter.plans.quality import queries as quality
from blotter.sources.capture import Capture
from blotter.sources.tables import read_table
from tests.support import create_dataframe, rows, run_sql


@pytest.fixture(params=["generated", "dirty"])
def capture(request, data_dir, dirty_capture):
    return dirty_capture if request.param == "dirty" else str(data_dir / "sf0.1")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request, data_dir):
    return str(data_dir / request.param)


def query_exact_rows(capture, sql):
    return [
        tuple(row.values())
        for row in run_sql(capture, with_shared_ctes(sql)).to_pylist()
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, capture):
    exact_rows = query_exact_rows(
        capture,
        """SELECT ['month_district', 'month', 'district', 'all'][grouping(month, district) + 1] AS level,
            coalesce(month, 'ALL') AS m, coalesce(district, 'ALL') AS d, count(*), count(DISTINCT incident_id)
        FROM (FROM file_incidents UNION ALL FROM topic_incidents)
        WHERE incident_id <> '' GROUP BY CUBE (month, district)""",
    )
    for approx, exact in zip(
        rows(quality.distinct_incidents_approx(spark, capture)),
        sorted(exact_rows),
        strict=True,
    ):
        assert approx[:-1] == exact[:-1] and abs(approx[-1] - exact[-1]) <= max(
            2, 0.05 * exact[-1]
        )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, capture):
    sql = "SELECT district, list_sort(list(broker_ms - ms)) FROM topic_incidents WHERE ms IS NOT NULL GROUP BY 1"
    result = rows(quality.reporting_delay_quantiles(spark, capture))
    for (district, count, *quantiles, max_delay), (name, delays) in zip(
        result, sorted(query_exact_rows(capture, sql)), strict=True
    ):
        assert (district, count, max_delay) == (name, len(delays), delays[-1])
        for probability, delay in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            tol = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= probability * count <= max_rank + tol
            )


def test_cluster_centroids_converge(spark, capture):
    centroids = defaultdict(list)
    for district, *centroid in rows(models.incident_centres(spark, capture)):
        centroids[district].append(centroid)
    sql = "SELECT district, list([latitude, longitude]) FROM located_incidents WHERE district IS NOT NULL GROUP BY 1"
    positions = {
        district: np.array(points)
        for district, points in query_exact_rows(capture, sql)
    }
    assert centroids.keys() == positions.keys()

    for district, points in positions.items():
        cluster_ids, latitudes, longitudes, counts, totals = zip(*centroids[district])
        coords = list(zip(latitudes, longitudes))
        assert cluster_ids == (1, 2, 3, 4)[
            : len(set(map(tuple, points)))
        ] and coords == sorted(coords)
        squared_distances = ((points[:, None] - np.array(coords)) ** 2).sum(axis=2)
        clusters = [
            points[squared_distances.argmin(axis=1) == i] for i in range(len(coords))
        ]
        assert (
            counts == tuple(map(len, clusters))
            and min(counts) > 0
            and set(totals) == {len(points)}
        )
        updated_cost = sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )
        assert updated_cost >= 0.99 * squared_distances.min(axis=1).sum() - 1e-12


def test_arrest_model_beats_category_rate_baseline(spark, history):
    [(record_count, baseline_loss)] = query_exact_rows(
        history,
        """SELECT count(*), avg(-ln(CASE arrest WHEN true THEN rate WHEN false THEN 1 - rate END))
        FROM (
            SELECT *, (count(*) FILTER (arrest AND early) OVER kind + 1)
                / (count(arrest) FILTER (early) OVER kind + 2) AS rate
            FROM (SELECT DISTINCT *, utc < '2021-07-01' AS early FROM archive_incidents)
            WINDOW kind AS (PARTITION BY category)
        ) WHERE NOT early""",
    )
    scored = rows(
        models.arrest_likelihood_model(spark, history), "arrest", "probability"
    )
    assert len(scored) == record_count and all(0 < prob < 1 for _, prob in scored)
    losses = [
        -np.log(prob if arrest else 1 - prob)
        for arrest, prob in scored
        if arrest is not None
    ]
    assert np.mean(losses) < baseline_loss


def test_saved_arrest_model_reproduces_scores_without_label_leakage(
    spark, dirty_capture, tmp_path
):
    capture = Capture(spark, dirty_capture)
    is_holdout = F.col("event_ts") >= models.TRAINING_CUTOFF
    flipped_df = capture.archive().withColumn("arrest", F.col("arrest") != is_holdout)
    train_arrest_model(
        flipped_df, capture.codes(), models.TRAINING_CUTOFF, str(tmp_path)
    )

    holdout_df = capture.categorized(capture.archive().filter(is_holdout).distinct())
    scored = rows(
        arrests.score(load_arrest_model(spark, str(tmp_path)), holdout_df),
        "record_no",
        "probability",
    )
    assert scored == rows(
        models.arrest_likelihood_model(spark, dirty_capture), "record_no", "probability"
    )
    assert read_table(spark, f"{tmp_path}/quality").first().log_loss > 0


def test_district_model_accuracy_is_comparable_to_coarse_grid_baseline(spark, history):
    [(record_count, baseline_accuracy)] = query_exact_rows(
        history,
        """WITH records AS (
            SELECT DISTINCT record_no, district, [floor(latitude * 50), floor(longitude * 50)] AS cell,
                coalesce(utc < '2021-07-01', false) AND district IS NOT NULL AS early
            FROM located_incidents
        ),
        grid AS (SELECT cell, mode(district ORDER BY district) AS guess FROM records WHERE early GROUP BY cell)
        SELECT count(*), count(*) FILTER (district = guess) / count(district)
        FROM records LEFT JOIN grid USING (cell) WHERE NOT early""",
    )
    predictions = rows(
        models.district_from_position_model(spark, history),
        "district",
        "predicted_district",
    )
    assert len(predictions) == record_count
    assert (
        np.mean([label == pred for label, pred in predictions if label is not None])
        >= baseline_accuracy - 0.02
    )


def test_predicted_district_depends_only_on_position(
    spark, dirty_capture, tmp_path, tiny_limits
):
    archive_df = Capture(spark, dirty_capture).archive()
    masked_df = archive_df.withColumn(
        "district",
        F.when(F.col("event_ts") < models.TRAINING_CUTOFF, F.col("district")),
    )
    columns = ("record_no", "predicted_district")
    predictions = dict(
        rows(models.district_from_position_model(spark, dirty_capture), *columns)
    )
    assert predictions == dict(
        rows(
            train_district_model(masked_df, models.TRAINING_CUTOFF, str(tmp_path)),
            *columns,
        )
    )

    positions = {
        record_no: tuple(pos)
        for record_no, *pos in rows(archive_df, "record_no", "latitude", "longitude")
    }
    position_predictions = {
        (positions[record_no], district) for record_no, district in predictions.items()
    }
    assert (
        len(position_predictions) == len(dict(position_predictions))
        and None not in predictions.values()
    )


def test_forecast_beats_two_week_mean_baseline(spark, history):
    weeks = query_exact_rows(
        history, "SELECT district, week // 604800000, total FROM archive_weeks"
    )
    totals = Counter({(district, week): total for district, week, total in weeks})
    first_week = int(models.FIRST_FORECAST_WEEK.timestamp()) // 604_800
    forecasts = rows(models.weekly_volume_forecast(spark, history))
    assert len(forecasts) == 8 * len(
        {district for district, week in totals if week < first_week}
    )

    error = naive_error = 0
    for district, start, forecast, actual in forecasts:
        assert (
            forecast >= 0 and actual == totals[district, start.timestamp() // 604_800]
        )
        error += (forecast - actual) ** 2
        naive_error += (
            (totals[district, first_week - 1] + totals[district, first_week - 2]) / 2
            - actual
        ) ** 2
    assert error <= naive_error


@pytest.mark.parametrize(
    "history, level",
    [
        pytest.param(200, lambda age: 60 if age < 30 else 20, id="lasting rise"),
        pytest.param(200, lambda age: 60 if age < 4 else 20, id="recent rise"),
        pytest.param(200, lambda age: 15 if age < 20 else 60, id="lasting fall"),
        pytest.param(30, lambda age: 40, id="thirty weeks"),
        pytest.param(100, lambda age: 900 if age == 5 else 30, id="bulk load"),
        pytest.param(
            520,
            lambda age: 40 + 15 * np.sin(2 * np.pi * age / 52.18),
            id="ten seasonal years",
        ),
    ],
)
def test_forecast_beats_baseline_on_synthetic_time_series(spark, history, level):
    ages = np.arange(-8, history)
    counts = np.random.default_rng(0).poisson(
        [level(age) for age in ages], (20, len(ages))
    )
    weekly_df = create_dataframe(
        spark,
        district=np.repeat(range(20), len(ages)),
        age=np.tile(ages, 20),
        count=counts.ravel(),
    )
    event_ts_expr = f"timestamp_seconds({models.FIRST_FORECAST_WEEK.timestamp()} - age * 604800 - 43200) AS event_ts"
    incidents_df = weekly_df.selectExpr(
        "district", event_ts_expr, "explode(array_repeat(0, int(count)))"
    )
    forecasts = rows(
        forecast_volume(incidents_df, models.FIRST_FORECAST_WEEK), "forecast", "actual"
    )
    naive_error = (
        (counts[:, 8:10].mean(axis=1, keepdims=True) - counts[:, :8]) ** 2
    ).sum()
    assert (
        sum((forecast - actual) ** 2 for forecast, actual in forecasts) <= naive_error
    )


def test_arrest_training_raises_when_not_converged(spark, dirty_capture, monkeypatch):
    monkeypatch.setattr(arrests, "STEP_LIMIT", 2)
    capture = Capture(spark, dirty_capture)
    with pytest.raises(RuntimeError, match="not settled"):
        arrests.train(capture.categorized(capture.archive()))


def test_forecast_does_not_leak_future_data(spark, dirty_capture):
    archive_df = Capture(spark, dirty_capture).archive().filter("district IS NOT NULL")
    first_week = models.FIRST_FORECAST_WEEK
    past_df = archive_df.filter(F.col("event_ts") < first_week)
    full_result, past_result = (
        rows(forecast_volume(df, first_week).drop("actual"))
        for df in (archive_df, past_df)
    )
    assert full_result == past_result and all(
        np.isfinite(forecast) for *_, forecast in full_result
    )


def test_nowcast_error_is_comparable_to_citywide_rate_baseline(spark, data_dir):
    capture = str(data_dir / "sf0.1")
    end = int(models.NOWCAST_WEEK_END.timestamp()) * 1000
    [(factor,)] = query_exact_rows(
        capture,
        f"""SELECT count(*) / count(*) FILTER (broker_ms < week + 604800000) FROM topic_incidents
        WHERE broker_ms < {end} AND ({end} - week) // 604800000 BETWEEN 2 AND 27""",
    )
    exact_rows = query_exact_rows(
        capture,
        f"""SELECT district, count(*) FILTER (broker_ms < {end}) AS so_far, count(*) FROM topic_incidents
        WHERE week + 604800000 = {end} GROUP BY district HAVING so_far > 0""",
    )
    result = rows(models.late_report_nowcast(spark, capture))
    assert [row[:3] for row in result] == sorted(exact_rows)
    observed, actual, estimate = np.array([row[1:] for row in result]).T
    assert (estimate >= observed).all()
    assert ((estimate - actual) ** 2).sum() <= 1.25 * (
        (observed * factor - actual) ** 2
    ).sum()


def test_nowcast_ignores_arrivals_after_cutoff(spark, dirty_capture):
    full_df = Capture(spark, dirty_capture).topic_incidents()
    past_df = full_df.filter(F.col("broker_ts") < models.NOWCAST_WEEK_END)
    full_result, past_result = (
        rows(nowcast(df, models.NOWCAST_WEEK_END).drop("actual"))
        for df in (full_df, past_df)
    )
    assert full_result and full_result == past_result
