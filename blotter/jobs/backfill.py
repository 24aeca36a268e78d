"""Backfill statistics and anomalies from a folder of exported files in one batch run."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.counters import DEFAULT_THRESHOLD, validate_threshold
from blotter.functions.messages import ALERT
from blotter.functions.times import WEEKLY_WINDOWS, WindowConfig
from blotter.operators.incidents import validate_lines, with_category
from blotter.operators.statistics import (
    STATS_KEYS,
    WINDOW_KEYS,
    anomalies,
    format_window_bounds,
)
from blotter.operators.tally import summarize_scan
from blotter.session import run_concurrently
from blotter.sources.codes import load_codes
from blotter.sources.inputs import FolderSource
from blotter.sources.tables import write_table


def backfill_stats(
    spark: SparkSession, source: FolderSource, output_path: str
) -> DataFrame:
    """Write and return the table ``<output_path>/stats``: the four counters per month, category and district.

    Rejected lines and invalid dates go to ``<output_path>/quarantine``. Rerunning overwrites both tables.
    """
    return _aggregate_and_quarantine(
        spark,
        source,
        STATS_KEYS,
        output_path,
        lambda counts: write_table(counts, f"{output_path}/stats"),
    )


def backfill_anomalies(
    spark: SparkSession,
    source: FolderSource,
    output_path: str,
    window_days: int = 7,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Write and return the table ``<output_path>/alerts``: each anomalous window with its alert key and JSON payload.

    A backfill never drops incidents as late. Rejected lines and invalid dates go to ``<output_path>/quarantine``.
    """
    validate_threshold(threshold)
    window_config = WindowConfig(window_days)

    def write_alerts(counts: DataFrame) -> DataFrame:
        anomalous_windows = format_window_bounds(
            anomalies(
                counts.filter("window_start IS NOT NULL"), threshold, window_config
            )
        )
        alerts = anomalous_windows.select(
            ALERT.key().alias("msg_key"),
            ALERT.encode().alias("msg_value"),
            *ALERT.columns,
        )
        return write_table(alerts, f"{output_path}/alerts")

    return _aggregate_and_quarantine(
        spark, source, WINDOW_KEYS, output_path, write_alerts, window_config
    )


def _aggregate_and_quarantine(
    spark: SparkSession,
    source: FolderSource,
    group_keys: Sequence[str],
    output_path: str,
    write_result: Callable[[DataFrame], DataFrame],
    window_config: WindowConfig = WEEKLY_WINDOWS,
) -> DataFrame:
    """Pass the per-group counters to ``write_result`` and quarantine invalid lines, scanning the files once."""
    codes = load_codes(spark, source.code_file, source.quoted)
    with source.folder.scan(spark) as lines:
        validated = with_category(validate_lines(lines, "line_text"), codes)
        windowed = validated.withColumn("window_start", window_config.start("event_ts"))
        summary = summarize_scan(windowed, group_keys, source.folder.header_lines)
    invalid_lines = summary.problems.select(
        source.folder.file_name().alias("file_name"), "*"
    ).drop("file")
    result, _ = run_concurrently(
        spark,
        lambda: write_result(summary.counts),
        lambda: write_table(invalid_lines, f"{output_path}/quarantine"),
    )
    return result
