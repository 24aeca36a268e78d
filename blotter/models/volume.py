"""Forecast weekly incident counts per district as the district's level times a citywide seasonal factor.

A single district's counts are too noisy to show seasonality, so it is fitted to the weekly totals of all
districts. A district's level is a weighted mean of its deseasonalized weekly counts. The decay rate,
and whether to use seasonality at all, are chosen by backtesting on the most recent weeks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.times import WEEKLY_WINDOWS
from blotter.operators.statistics import assign_windows
from blotter.storage import cut_lineage

# Seasonality is modelled with the first two annual harmonics, in radians per week.
HARMONIC_FREQUENCIES = 2 * math.pi * 7 / 365.2425 * np.array([1, 2])

# Prior standard deviation of a harmonic's effect on the log total. Keeps seasonality flat when data is sparse.
SEASONAL_PRIOR_STD = 0.1
IRLS_ITERATIONS = 10

# None selects the unweighted mean of the last two weeks.
HALF_LIVES_IN_WEEKS = (32, 16, 8, 4, 2, 1, None)

# A weekly count is capped at this many standard deviations above the higher of the two adjacent weeks.
SPIKE_DEVIATIONS = 4

# Forecasts are rounded because further digits would depend on floating-point summation order.
ROUND_DIGITS = 6


@dataclass(frozen=True)
class ForecastMethod:
    """A forecast model configuration. A week's ``age`` is 0 for the last observed week and negative for future weeks."""

    half_life: float | None
    waves: tuple[float, ...] = ()

    def season(self, ages: np.ndarray) -> np.ndarray:
        return (
            np.exp(_fourier_features(ages) @ self.waves)
            if self.waves
            else np.ones(len(ages))
        )

    def weighted_sum(self, age_sql: str) -> str:
        """Return SQL that sums a district's weekly counts, weighted by the given age expression."""
        if self.half_life is None:
            return f"double(sum(if({age_sql} BETWEEN 0 AND 1, incidents, 0)))"
        return f"sum(if({age_sql} >= 0, damped * pow(0.5, ({age_sql}) / {self.half_life}), 0))"

    def factors(self, origin: int, max_age: int, ages: np.ndarray) -> np.ndarray:
        """Return factors that scale the weighted sum at age ``origin`` to forecasts for ``ages``. Empty weeks count as 0."""
        lags = np.arange(2 if self.half_life is None else max(max_age - origin + 1, 1))
        weights = 1 if self.half_life is None else 0.5 ** (lags / self.half_life)
        return self.season(ages) / (weights * self.season(origin + lags)).sum()


def forecast_volume(
    incidents: DataFrame, first_week: datetime, weeks: int = 8
) -> DataFrame:
    """Return the ``forecast`` and the ``actual`` count so far per district and week, starting at ``first_week``.

    The model is fitted on exactly the incidents before ``first_week``, which must be the start of a week.
    """
    last_known_week = WEEKLY_WINDOWS.number_of(first_week) - 1
    windowed = assign_windows(incidents).withColumn(
        "age", last_known_week - WEEKLY_WINDOWS.number("window_start")
    )
    counts = cut_lineage(
        _with_damped_counts(
            windowed.groupBy("district", "age").agg(*named(incidents="count(*)"))
        )
    )

    # Safe to collect: one row per calendar week, regardless of the number of incidents and districts.
    weekly_totals = dict(
        counts.filter("age >= 0").groupBy("age").sum("incidents").collect()
    )
    max_age = max(weekly_totals, default=0)
    seasonal_coefs = _fit_seasonality(weekly_totals)
    methods = [
        ForecastMethod(half_life, coefs)
        for coefs in ((), seasonal_coefs)
        for half_life in HALF_LIVES_IN_WEEKS
    ]
    best_method = methods[np.argmin(_backtest(counts, methods, max_age, weeks))]

    ages = -1 - np.arange(weeks)
    horizon_sql = ", ".join(
        f"struct(timestamp_millis({(last_known_week - age) * WEEKLY_WINDOWS.length_ms}L) AS window_start, "
        f"{factor}D AS factor, sum(if(age = {age}, incidents, 0)) AS actual)"
        for age, factor in zip(ages, best_method.factors(0, max_age, ages))
    )
    agg_exprs = named(
        level=best_method.weighted_sum("age"),
        oldest="max(age)",
        coming=f"array({horizon_sql})",
    )
    district_weeks = (
        counts.groupBy("district")
        .agg(*agg_exprs)
        .filter("oldest >= 0")
        .selectExpr("*", "inline(coming)")
    )
    return district_weeks.selectExpr(
        "district",
        "window_start",
        f"round(level * factor, {ROUND_DIGITS}) AS forecast",
        "actual",
    )


def _fourier_features(ages: np.ndarray) -> np.ndarray:
    angles = np.outer(ages, HARMONIC_FREQUENCIES)
    return np.hstack([np.sin(angles), np.cos(angles)])


def _with_damped_counts(counts: DataFrame) -> DataFrame:
    """Add the ``damped`` count, which caps isolated spikes such as bulk loads but keeps increases of two weeks or more."""
    newer, older = (
        f"max(incidents) OVER (PARTITION BY district ORDER BY age RANGE BETWEEN 1 {direction} AND 1 {direction})"
        for direction in ("PRECEDING", "FOLLOWING")
    )
    damped_sql = f"if(age > 0, least(incidents, neighbour + {SPIKE_DEVIATIONS} * sqrt(neighbour + 1)), incidents)"
    return counts.withColumn(
        "neighbour", F.expr(f"greatest({newer}, {older}, 0)")
    ).withColumn("damped", F.expr(damped_sql))


def _fit_seasonality(weekly_totals: dict[int, int]) -> tuple[float, ...]:
    """Fit a robust ridge regression to weekly log differences, where a level shift is a single downweighted outlier."""
    ages = np.array(sorted(age for age in weekly_totals if age + 1 in weekly_totals))
    newer, older = (
        np.array([weekly_totals[age + lag] for age in ages]) for lag in (0, 1)
    )
    features = _fourier_features(ages) - _fourier_features(ages + 1)
    log_diffs = np.log(newer / older)
    sampling_var = 1 / newer + 1 / older
    coefs = np.zeros(features.shape[1])
    for _ in range(IRLS_ITERATIONS if len(ages) else 0):
        squared_z_scores = (log_diffs - features @ coefs) ** 2 / sampling_var
        dispersion = max(2 * np.median(squared_z_scores), 1)
        weights = 1 / (
            sampling_var
            * np.maximum(dispersion, squared_z_scores**2 / (81 * dispersion))
        )
        # Differencing attenuates a harmonic and the noise at its frequency equally, so scale the penalty to match.
        ridge_penalty = np.diag(
            np.tile(HARMONIC_FREQUENCIES / SEASONAL_PRIOR_STD, 2) ** 2
        )
        coefs = np.linalg.solve(
            features.T * weights @ features + ridge_penalty,
            features.T @ (weights * log_diffs),
        )
    return tuple(coefs)


def _backtest(
    counts: DataFrame, methods: list[ForecastMethod], max_age: int, weeks: int
) -> np.ndarray:
    """Return each method's squared error, up to a shared constant, in a rolling-origin backtest over the last weeks."""
    levels = {
        f"level_{half_life}": ForecastMethod(half_life).weighted_sum("age - origin")
        for half_life in HALF_LIVES_IN_WEEKS
    }
    actuals = {
        f"week_{age}": f"sum(if(age = {age}, damped, 0))" for age in range(weeks)
    }
    folds = counts.filter("age >= 0").withColumn(
        "origin", F.explode(F.sequence(F.lit(1), F.lit(weeks)))
    )
    district_stats = (
        folds.filter(f"origin <= {max_age}")
        .groupBy("origin", "district")
        .agg(*named(**levels, **actuals))
    )
    products = {
        level: f"array({', '.join(f'sum({level} * {x})' for x in (level, *actuals))})"
        for level in levels
    }

    errors = np.zeros(len(methods))
    for fold in sorted(
        district_stats.groupBy("origin").agg(*named(**products)).collect()
    ):
        for i, method in enumerate(methods):
            level_squares, *cross_products = fold[f"level_{method.half_life}"]
            factors = method.factors(fold.origin, max_age, np.arange(fold.origin))
            errors[i] += (
                level_squares * factors @ factors
                - 2 * factors @ cross_products[: fold.origin]
            )
    return errors
