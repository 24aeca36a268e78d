"""Audits of published output. All functions take the successfully parsed messages of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import sum_columns
from blotter.functions.evaluation import latest, named
from blotter.functions.times import month_number
from blotter.operators.running import RangeBlocks, running, running_sums
from blotter.operators.statistics import STATS_KEYS
from blotter.storage import cut_lineage

CALENDAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

DISTRICT_MONTH = ["district", "month"]
CONTEXT_COLUMNS = ("categories", "month_total", "month_index_crimes")


def find_sequence_errors(stats: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Find messages that do not increment their group's total by 1, classified as ``repeat``, ``fall`` or ``gap``."""
    totals = blocks.prepare(
        stats.select("msg_offset", *STATS_KEYS, "total")
    ).withColumn("before", F.col("total"))
    with_previous = running(
        totals, STATS_KEYS, {"before": "last"}, blocks, include_own=False
    ).fillna({"before": 0})
    error_kind = "CASE WHEN total = before THEN 'repeat' WHEN total < before THEN 'fall' ELSE 'gap' END"
    return with_previous.filter("NOT total <=> try_add(before, 1)").select(
        "msg_offset",
        *STATS_KEYS,
        *named(previous_total="before", total="total", kind=error_kind),
    )


def month_end_revisions(stats: DataFrame) -> DataFrame:
    """Compare the total published as of month end with the final total, per month and district."""
    stats_month = F.expr("int(left(month, 4)) * 12 + int(right(month, 2)) - 1")
    dated = stats.filter(f"month RLIKE r'{CALENDAR_MONTH}'").withColumn(
        "early", month_number("broker_ts") <= stats_month
    )
    category_totals = dated.groupBy(*STATS_KEYS).agg(
        *named(
            at_end="coalesce(max_by(total, msg_offset) FILTER (WHERE early), 0)",
            final="max_by(total, msg_offset)",
        )
    )
    return category_totals.groupBy("month", "district").agg(
        *named(
            month_end_total="sum(at_end)",
            final_total="sum(final)",
            revised_categories="count_if(at_end <> final)",
        )
    )


def first_alerts_in_context(alerts: DataFrame, stats: DataFrame) -> DataFrame:
    """Return each window's first alert with its district's monthly statistics as of the alert time.

    This as-of join avoids pairing every alert with every earlier message. Each statistics message is assigned
    only to the next alert, and a running sum of the deltas gives the totals at each alert.
    """
    first_alerts = cut_lineage(
        alerts.groupBy("district", "window_start", "window_end")
        .agg(
            *named(
                first_offset="min(msg_offset)", alert_ts="min_by(broker_ts, msg_offset)"
            )
        )
        .withColumns(
            {
                "month": F.expr("left(window_start, 7)"),
                "moment": F.unix_micros("alert_ts"),
            }
        )
    )
    alert_times = first_alerts.select(*DISTRICT_MONTH, "moment").distinct()
    updates = cut_lineage(
        _latest_per_group(_with_next_alert_time(stats, alert_times), "moment")
    )

    blocks = RangeBlocks.of(first_alerts, "moment")
    deltas = _category_deltas(updates, blocks).unionByName(
        alert_times, allowMissingColumns=True
    )
    running_totals = running_sums(
        deltas.groupBy(alert_times.columns).agg(*sum_columns(CONTEXT_COLUMNS)),
        DISTRICT_MONTH,
        CONTEXT_COLUMNS,
        blocks,
    )
    return first_alerts.join(running_totals, alert_times.columns).selectExpr(
        "first_offset AS msg_offset",
        "district",
        "window_start",
        "alert_ts",
        "month",
        *(
            f"try_cast(coalesce({name}, 0) AS bigint) AS {name}"
            for name in CONTEXT_COLUMNS
        ),
    )


def _latest_per_group(stats: DataFrame, time_col: str) -> DataFrame:
    """Return the latest message for each group and value of ``time_col``."""
    return stats.groupBy(*STATS_KEYS, time_col).agg(
        *latest("total", "index_crimes", "msg_offset")
    )


def _with_next_alert_time(stats: DataFrame, alert_times: DataFrame) -> DataFrame:
    """Add the next alert time for each message's district and month as ``moment``, dropping messages with none."""
    # Negate timestamps to scan in reverse. An alert sorts before a message of the same microsecond, so it includes it.
    messages = _latest_per_group(stats, "broker_ts").withColumn(
        "position", F.expr("-2 * unix_micros(broker_ts)")
    )
    alert_markers = alert_times.select(
        *DISTRICT_MONTH, *named(position="-2 * moment - 1", nearest="-moment")
    )
    timeline = cut_lineage(
        messages.drop("broker_ts").unionByName(alert_markers, allowMissingColumns=True)
    )
    with_next_alert = running(
        timeline,
        DISTRICT_MONTH,
        {"nearest": "max"},
        RangeBlocks.of(timeline, "position"),
    )
    return with_next_alert.filter(
        "msg_offset IS NOT NULL AND nearest IS NOT NULL"
    ).withColumn("moment", -F.col("nearest"))


def _category_deltas(updates: DataFrame, blocks: RangeBlocks) -> DataFrame:
    """Compute each category's deltas at each alert time, skipping an update if a higher offset was seen earlier."""
    snapshot = F.expr(
        "struct(msg_offset, CAST(total AS decimal(20)) AS total, CAST(index_crimes AS decimal(20)) AS ix)"
    )
    with_previous = running(
        updates.withColumn("before", snapshot),
        STATS_KEYS,
        {"before": "max"},
        blocks,
        include_own=False,
    )
    return with_previous.filter(
        "before IS NULL OR msg_offset > before.msg_offset"
    ).select(
        *DISTRICT_MONTH,
        "moment",
        *named(
            categories="if(before IS NULL, 1L, 0L)",
            month_total="total - coalesce(before.total, 0)",
            month_index_crimes="index_crimes - coalesce(before.ix, 0)",
        ),
    )
