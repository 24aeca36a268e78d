"""Feed health reports: file contents, data quality, latency and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.evaluation import named
from blotter.functions.lines import line_key, matches_pattern
from blotter.functions.times import HOUR_MS, WEEKLY_WINDOWS, WindowConfig, utc_date
from blotter.operators.files import EXPORT_PATTERN
from blotter.operators.incidents import filter_accepted, validate_lines, filter_dated
from blotter.operators.lateness import is_late, window_close_offsets, with_close_offset
from blotter.storage import cut_lineage

# Delay quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def file_manifest(lines: DataFrame, pattern: str = EXPORT_PATTERN) -> DataFrame:
    """Summarize what a replay sends from each file. ``lost_first_row`` flags an incident skipped as a header."""
    is_selected = matches_pattern("file_name", pattern)
    by_file = validate_lines(lines, "line_text").groupBy("file_name")
    file_stats = by_file.agg(
        *named(
            line_count="count(*)",
            sent="count_if(line_no > 1)",
            incidents="count_if(line_no > 1 AND rejection IS NULL)",
            first_instant="min(event_ts) FILTER (WHERE line_no > 1)",
            last_instant="max(event_ts) FILTER (WHERE line_no > 1)",
            lost_first_row="bool_or(line_no = 1 AND event_ts IS NOT NULL)",
        )
    )
    return file_stats.withColumn("selected", is_selected).select(
        "file_name",
        "selected",
        "line_count",
        *named(
            sent="if(selected, sent, 0)",
            incidents="if(selected, incidents, 0)",
            first_instant="if(selected, first_instant, NULL)",
            last_instant="if(selected, last_instant, NULL)",
            lost_first_row="selected AND lost_first_row",
        ),
    )


def daily_quality(
    messages: DataFrame, codes: DataFrame, windows: WindowConfig = WEEKLY_WINDOWS
) -> DataFrame:
    """Count rejected, undated, unlisted, late and duplicate messages per UTC arrival date.

    The topic is read and parsed once, keeping only a few columns and each line's SHA-256. Duplicates are a day's
    incident count minus the lines first seen that day, which avoids a line-level self-join.
    """
    line_hash = F.unhex(F.sha2("msg_value", 256))
    validated = validate_lines(messages).withColumns(
        {"day": utc_date("broker_ts"), "line": line_hash}
    )
    required_cols = ("msg_offset", "day", "line", "rejection", "event_ts", "category")
    validated = cut_lineage(
        validated.join(codes, "offense_code", "left").select(*required_cols)
    )
    close_offsets = cut_lineage(window_close_offsets(validated, windows))
    windowed = with_close_offset(
        validated.withColumn("window_start", windows.start("event_ts")), close_offsets
    )
    daily_counts = windowed.groupBy("day").agg(
        *named(
            messages="count(*)",
            rejected="count(rejection)",
            incidents="count_if(rejection IS NULL)",
            undated="count_if(rejection IS NULL AND event_ts IS NULL)",
            unlisted="count_if(rejection IS NULL AND category IS NULL)",
        ),
        F.count_if(is_late()).alias("late"),
    )
    first_seen = (
        filter_accepted(validated)
        .groupBy("line")
        .agg(*named(day="min_by(day, msg_offset)"))
    )
    new_line_counts = first_seen.groupBy("day").agg(*named(new_lines="count(*)"))
    duplicate_count = named(repeated="incidents - coalesce(new_lines, 0)")
    return daily_counts.join(new_line_counts, "day", "left").select(
        *daily_counts.columns, *duplicate_count
    )


def key_audit(messages: DataFrame) -> DataFrame:
    """Count messages per UTC arrival date by whether their key matches the hash of their line.

    A replay keys every line by its hash, so a ``keyless`` message came from another producer, and a
    ``mismatched`` one either came from another producer or was modified in transit.
    """
    is_intact = F.isnotnull("msg_value") & F.col("msg_key").eqNullSafe(
        line_key("msg_value")
    )
    by_day = messages.withColumns(
        {"day": utc_date("broker_ts"), "is_intact": is_intact}
    ).groupBy("day")
    return by_day.agg(
        *named(
            messages="count(*)",
            intact="count_if(is_intact)",
            keyless="count_if(msg_key IS NULL)",
            mismatched="count_if(msg_key IS NOT NULL AND NOT is_intact)",
        )
    )


def feed_gaps(incidents: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` in each district's feed. The last gap may be ongoing.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are sorted.
    """
    threshold_micros = f"{threshold_hours * HOUR_MS * 1000}L"
    bucket_start = F.expr(
        f"unix_micros(broker_ts) - pmod(unix_micros(broker_ts), {threshold_micros}) AS period"
    )
    arrival_bounds = named(first_ts="min(broker_ts)", silent_from="max(broker_ts)")
    buckets = cut_lineage(
        incidents.groupBy("district", bucket_start).agg(*arrival_bounds)
    )
    feed_end_micros = buckets.selectExpr(
        "coalesce(unix_micros(max(silent_from)), 0)"
    ).first()[0]
    next_arrival = F.lead("first_ts").over(
        Window.partitionBy("district").orderBy("period")
    )
    return (
        buckets.withColumn("silent_until", next_arrival)
        .filter(
            f"coalesce(unix_micros(silent_until), {feed_end_micros}L) - unix_micros(silent_from) > {threshold_micros}"
        )
        .select("district", "silent_from", "silent_until")
    )


def delay_quantiles(incidents: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of the event-to-arrival delay per district."""
    delays = filter_dated(incidents).withColumn(
        "delay", F.expr("unix_millis(broker_ts) - unix_millis(event_ts)")
    )
    quantiles = f"percentile_approx(delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    district_stats = delays.groupBy("district").agg(
        *named(incidents="count(*)", quantiles=quantiles, max_ms="max(delay)")
    )
    return district_stats.select(
        "district",
        "incidents",
        *named(p50_ms="quantiles[0]", p90_ms="quantiles[1]", p99_ms="quantiles[2]"),
        "max_ms",
    )
