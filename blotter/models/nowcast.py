"""Estimate a week's final count as soon as it ends, using the reporting delays of earlier weeks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.times import WEEKLY_WINDOWS
from blotter.operators.statistics import assign_windows
from blotter.storage import cut_lineage


def nowcast(
    incidents: DataFrame, week_end: datetime, half_life_weeks: float = 26
) -> DataFrame:
    """Return each district's count ``so_far`` at the end of the week, its final ``estimate`` and the ``actual`` count.

    The estimate adds late reports at the exponentially weighted rate observed in all earlier weeks.
    It uses only incidents that had reached the broker by ``week_end``.
    """
    next_week = WEEKLY_WINDOWS.number_of(week_end)
    windowed = assign_windows(incidents).withColumns(
        {
            "age": next_week - 1 - WEEKLY_WINDOWS.number("window_start"),
            "prompt": F.col("broker_ts") < WEEKLY_WINDOWS.end("window_start"),
            "known": F.unix_millis("broker_ts") < next_week * WEEKLY_WINDOWS.length_ms,
        }
    )
    agg_exprs = named(
        so_far="count_if(age = 0 AND known)",
        actual="count_if(age = 0)",
        on_time="sum(if(age > 0 AND prompt, weight, 0))",
        late="sum(if(age > 0 AND known AND NOT prompt, weight, 0))",
        exposure="sum(if(age > 0 AND prompt, weight * weight, 0))",
    )
    weighted = windowed.filter("age >= 0").withColumn(
        "weight", F.pow(0.5, F.col("age") / half_life_weeks)
    )
    district_counts = cut_lineage(weighted.groupBy("district").agg(*agg_exprs))
    estimate_sql = f"so_far * (1 + {_late_rate(district_counts)}) AS estimate"
    return district_counts.filter("so_far > 0").selectExpr(
        "district", "so_far", "actual", estimate_sql
    )


def _late_rate(district_counts: DataFrame) -> str:
    """Return SQL for a district's credibility-weighted ratio of late to on-time reports.

    A district's own rate gets weight only to the extent that the variance between districts exceeds
    sampling variance. Otherwise, and for small districts, it shrinks to the pooled citywide rate.
    """
    moments = (
        "on_time",
        "late",
        "exposure",
        "late * late",
        "late * on_time",
        "on_time * on_time",
    )
    on_time, late, exposure, late_squares, cross_products, on_time_squares = (
        district_counts.selectExpr(*(f"sum({moment})" for moment in moments)).first()
    )
    if not on_time_squares or not late:
        return "0D"
    pooled_rate = late / on_time
    sampling_var = pooled_rate * (1 + pooled_rate)
    residual_squares = (
        late_squares
        - 2 * pooled_rate * cross_products
        + pooled_rate**2 * on_time_squares
    )
    between_var = max(
        0.0, (residual_squares - sampling_var * exposure) / on_time_squares
    )
    return f"(late * {between_var}D + {pooled_rate * sampling_var}D) / (on_time * {between_var}D + {sampling_var}D)"
