"""Select the lines to send from a directory of files and assign their send order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.lines import matches_pattern
from blotter.operators.joins import (
    PER_FILE_BROADCAST_FACTOR,
    broadcast_if_small,
    join_lookup,
)
from blotter.operators.running import RangeBlocks, running_sums
from blotter.storage import cut_lineage

# File name pattern of the incident export.
EXPORT_PATTERN = "part-*-*.csv"

# Columns that identify an input split, the part of a text file that one task reads.
SPLIT_KEYS = ["file", "split_start"]


def validate_header_lines(header_lines: int) -> None:
    """Raise ``ValueError`` unless the header length is a non-negative integer."""
    if not isinstance(header_lines, int) or header_lines < 0:
        raise ValueError(
            f"the header length must be a whole number of lines, not {header_lines!r}"
        )


def drop_headers(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """Drop the first ``header_lines`` lines of every file, regardless of their content."""
    validate_header_lines(header_lines)
    return lines.filter(f"line_no > {header_lines}")


def sent_lines(
    lines: DataFrame, pattern: str = EXPORT_PATTERN, header_lines: int = 1
) -> DataFrame:
    """Return the non-header lines of the files whose names match ``pattern``."""
    return drop_headers(lines, header_lines).filter(
        matches_pattern("file_name", pattern)
    )


def with_lines_before(splits: DataFrame) -> DataFrame:
    """Add ``lines_before``, the sum of ``lines`` over the preceding splits of the same file."""
    lines_before = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split_start")
    ) - F.col("lines")
    return splits.withColumn("lines_before", lines_before)


def with_line_no(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join lines to their splits and derive ``line_no`` from each line's ``place`` relative to the split's ``first_place``."""
    file_changed_error = (
        "raise_error(concat('a file changed while it was being read: ', file))"
    )
    joined = lines.join(
        broadcast_if_small(splits, PER_FILE_BROADCAST_FACTOR), SPLIT_KEYS, "left"
    )
    split_line_no = "place - first_place + 1"
    line_no = f"if({split_line_no} BETWEEN 1 AND lines, lines_before + {split_line_no}, {file_changed_error})"
    return joined.withColumn("line_no", F.expr(line_no))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Return the ``line_count`` and the minimum and maximum line number of each file."""
    agg_exprs = (
        "count(*) AS line_count",
        "min(line_no) AS first_line_no",
        "max(line_no) AS last_line_no",
    )
    return lines.groupBy("file_name").agg(*map(F.expr, agg_exprs))


def with_rank_in_file(lines: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Inner join lines to ``file_stats`` and add a consecutive, 1-based ``rank`` within each file.

    ``file_stats`` is a materialized subset of ``file_line_stats``. Contiguous line numbers give the rank
    by subtraction; the lines are shuffled and counted only if some file has gaps.
    """
    joined = join_lookup(
        lines, file_stats, ["file_name"], allowance=PER_FILE_BROADCAST_FACTOR
    )
    if file_stats.filter("last_line_no - line_count >= first_line_no").isEmpty():
        return joined.withColumn("rank", F.expr("line_no - first_line_no + 1"))
    return running_sums(
        joined.withColumn("rank", F.expr("1L")),
        ["file_name"],
        ["rank"],
        RangeBlocks.of(lines, "line_no"),
    )


def with_send_no(
    lines: DataFrame, file_stats: DataFrame, file_count: int | None = None
) -> DataFrame:
    """Add a 1-based ``send_no``, ordered by file name and line number, and ``sent_before``, the line count of earlier files.

    Only ``file_stats``, the ``file_line_stats`` of the lines, is sorted. Each file's lines are then offset
    by the cumulative count before it. ``file_count`` is the row count of ``file_stats``, if already known.
    """
    sorted_files = cut_lineage(
        file_stats.orderBy("file_name").withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    line_counts = sorted_files.withColumn("sent_so_far", F.col("line_count"))
    running_totals = running_sums(
        line_counts,
        [],
        ["sent_so_far"],
        RangeBlocks.of(sorted_files, "position", count=file_count),
    )
    ranked = with_rank_in_file(lines, running_totals).withColumn(
        "sent_before", F.expr("sent_so_far - line_count")
    )
    return ranked.selectExpr(
        *lines.columns, "sent_before", "sent_before + rank AS send_no"
    )
