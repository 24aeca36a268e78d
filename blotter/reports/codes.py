"""Reports on codes missing from the code list and the impact of revising or reinterpreting it."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import sum_columns
from blotter.functions.evaluation import named
from blotter.functions.times import month_number
from blotter.operators.codes import CODE_LENGTH
from blotter.operators.incidents import with_category
from blotter.operators.statistics import STATS_KEYS


def unlisted_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the codes categorized as ``UNKNOWN``, with usage statistics and their likely match in the code list.

    Matches are looked up after trimming, uppercasing and left-padding the code with zeros.
    """
    unmatched_by_code = incidents.join(codes, "offense_code", "left_anti").groupBy(
        "offense_code"
    )
    code_stats = unmatched_by_code.agg(
        *named(
            incidents="count(*)",
            districts="count(DISTINCT district)",
            first_instant="min(event_ts)",
            last_instant="max(event_ts)",
        )
    )
    normalized_code = f"translate(trim(offense_code), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    join_condition = F.expr(
        f"likely_code = lpad({normalized_code}, greatest(length({normalized_code}), {CODE_LENGTH}), '0')"
    )
    return code_stats.join(
        codes.select(named(likely_code="offense_code", likely_category="category")),
        join_condition,
        "left",
    )


def revision_impact(
    old_codes: DataFrame, new_codes: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return the codes added, removed or changed by a new code list, with counts of affected incidents and months."""
    before = old_codes.select(
        "offense_code", *named(old_category="category", old_is_index="is_index")
    )
    after = new_codes.select(
        "offense_code", *named(new_category="category", new_is_index="is_index")
    )
    compare_cols = ("old_category", "new_category", "old_is_index", "new_is_index")
    versions_by_code = before.unionByName(after, allowMissingColumns=True).groupBy(
        "offense_code"
    )
    changed = versions_by_code.agg(
        *named(**{name: f"max({name})" for name in compare_cols})
    ).filter("NOT (old_category <=> new_category AND old_is_index <=> new_is_index)")
    archive_by_code = archive.withColumn("month", month_number("event_ts")).groupBy(
        "offense_code"
    )
    usage_counts = archive_by_code.agg(
        *named(incidents="count(*)", months="count(DISTINCT month)")
    )
    change_type = "CASE WHEN old_category IS NULL THEN 'added' WHEN new_category IS NULL THEN 'removed' ELSE 'changed' END"
    return changed.join(usage_counts, "offense_code", "left").select(
        "offense_code",
        *named(change=change_type),
        *compare_cols,
        *named(incidents="coalesce(incidents, 0)", months="coalesce(months, 0)"),
    )


def restated_stats(
    incidents: DataFrame, old_codes: DataFrame, new_codes: DataFrame
) -> DataFrame:
    """Return the monthly statistics groups whose total or index crime count differs between two code lists.

    Incidents are aggregated once by old and new category, then unpivoted into one row per code list.
    """
    with_old_category = with_category(incidents, old_codes).withColumnsRenamed(
        {"category": "old_category", "is_index": "was_index"}
    )
    by_category_pair = with_category(with_old_category, new_codes).groupBy(
        "month", "district", "old_category", "category"
    )
    pair_counts = by_category_pair.agg(
        *named(
            total="count(*)",
            old_index="count_if(was_index)",
            new_index="count_if(is_index)",
        )
    )
    metric_cols = ("old_total", "new_total", "old_index_crimes", "new_index_crimes")
    unpivot_sql = "stack(2, old_category, total, 0L, old_index, 0L, category, 0L, total, 0L, new_index)"
    return (
        pair_counts.selectExpr(
            "month",
            "district",
            f"{unpivot_sql} AS (category, {', '.join(metric_cols)})",
        )
        .groupBy(*STATS_KEYS)
        .agg(*sum_columns(metric_cols))
        .filter("old_total <> new_total OR old_index_crimes <> new_index_crimes")
    )
