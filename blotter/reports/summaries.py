"""Summary aggregations for dashboards. All functions take categorized incidents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, index_crime_percentage, sum_columns
from blotter.functions.evaluation import named
from blotter.functions.times import UNKNOWN, month_number, format_month, utc_date
from blotter.operators.incidents import filter_dated
from blotter.operators.statistics import STATS_KEYS, count_by, subtotal_labels

# Matches a district number, optionally zero-padded or exported as a decimal.
DISTRICT_NUMBER_PATTERN = r"^0*+([0-9]*+)(?<=[0-9])(?:\.0++)?\z"


def _count_by_utc_month(incidents: DataFrame) -> DataFrame:
    """Aggregate counters by UTC month, category and district, formatting months only after aggregation."""
    counts = count_by(
        incidents, month_number("event_ts").alias("month_no"), "category", "district"
    )
    return counts.withColumn("month", format_month("month_no"))


def rollup(incidents: DataFrame) -> DataFrame:
    """Compute counters with all subtotals. ``level`` is a bitmask of rolled-up keys: month 4, category 2, district 1.

    The cube runs on pre-aggregated counts, so each incident is processed once rather than eight times.
    """
    base_counts = _count_by_utc_month(incidents.fillna({"district": UNKNOWN}))
    subtotals = base_counts.cube(*STATS_KEYS).agg(
        *named(level="int(grouping_id())"), *sum_columns()
    )
    labelled = subtotals.withColumns(subtotal_labels(STATS_KEYS))
    return labelled.select(
        "level", *STATS_KEYS, *COUNTERS, *named(arrest_rate="arrests / total")
    )


def top_categories(incidents: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the most frequent categories per month and district, with their ``fraction`` of its incidents."""
    window_spec = Window.partitionBy("month", "district")
    ranking_cols = {
        "place": F.row_number().over(window_spec.orderBy(F.desc("total"), "category")),
        "fraction": F.col("total") / F.sum("total").over(window_spec),
    }
    top_ranked = (
        _count_by_utc_month(filter_dated(incidents))
        .withColumns(ranking_cols)
        .filter(F.col("place") <= top_n)
    )
    return top_ranked.select(
        "month", "district", "place", "category", "total", "arrests", "fraction"
    )


def monthly_trends(incidents: DataFrame) -> DataFrame:
    """Compare monthly totals with prior periods per category and district. Months without incidents count as 0."""
    monthly_spec = Window.partitionBy("category", "district").orderBy("month_no")
    year_to_date_spec = Window.partitionBy(
        "category", "district", F.expr("floor(month_no / 12)")
    ).orderBy("month_no")

    def sum_trailing_months(max_lag: int, min_lag: int) -> Column:
        return F.coalesce(
            F.sum("total").over(monthly_spec.rangeBetween(-max_lag, -min_lag)), F.lit(0)
        )

    trends = _count_by_utc_month(filter_dated(incidents)).select(
        *STATS_KEYS,
        "total",
        sum_trailing_months(1, 1).alias("previous_month"),
        sum_trailing_months(12, 12).alias("previous_year"),
        F.sum("total").over(year_to_date_spec).alias("year_to_date"),
        sum_trailing_months(11, 0).alias("last_twelve"),
    )
    return trends.withColumn(
        "yearly_change", F.expr("try_divide(total - previous_year, previous_year)")
    )


def area_stats(incidents: DataFrame) -> DataFrame:
    """Aggregate counters by UTC year and community area, and find the district with the most incidents in each."""
    district_counts = count_by(
        filter_dated(incidents),
        F.year(utc_date("event_ts")).alias("year"),
        "com_area",
        "district",
    )
    main_district = (
        "min_by(district, struct(-total, district)) FILTER (WHERE district IS NOT NULL)"
    )
    area_counts = district_counts.groupBy("year", "com_area").agg(
        *sum_columns(), *named(districts="count(district)", main_district=main_district)
    )
    return area_counts.select(
        "year",
        "com_area",
        *COUNTERS,
        index_crime_percentage().alias("percentage"),
        "districts",
        "main_district",
    )


def normalize_district(district_col: str) -> Column:
    """Normalize values such as ``7``, ``07`` and ``7.0`` to the plain number, and any other text to ``UNKNOWN``."""
    digits = f"regexp_extract(trim({district_col}), r'{DISTRICT_NUMBER_PATTERN}', 1)"
    return F.expr(
        f"if(trim({district_col}) RLIKE r'{DISTRICT_NUMBER_PATTERN}', coalesce(nullif({digits}, ''), '0'), '{UNKNOWN}')"
    )


def stats_by_normalized_district(incidents: DataFrame) -> DataFrame:
    """Aggregate counters by month and normalized district. ``spellings`` counts the raw values that were merged."""
    raw_counts = count_by(incidents, "month", "district")
    grouped = raw_counts.groupBy(
        "month", normalize_district("district").alias("district")
    )
    return grouped.agg(*sum_columns(), *named(spellings="count(*)"))
