"""Single-pass line counting and invalid line detection for text files."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.counters import COUNTERS, sum_columns
from blotter.functions.evaluation import named
from blotter.operators.files import SPLIT_KEYS, with_line_no, with_lines_before
from blotter.operators.incidents import filter_accepted
from blotter.operators.statistics import with_counters
from blotter.storage import cut_lineage

FILE_PROBLEMS_SCHEMA = (
    "file_name string, line_no bigint, problem string, line_text string"
)

PROBLEM_COLUMNS = (*SPLIT_KEYS, "place", "problem", "line_text")


class ScanSummary(NamedTuple):
    counts: DataFrame
    problems: DataFrame


def summarize_scan(
    validated: DataFrame, keys: Sequence[str], header_lines: int
) -> ScanSummary:
    """Return the per-group counters and the invalid lines from a validated and categorized folder scan.

    Each invalid line and each file split forms its own group, so a single aggregation yields the counters, the
    invalid lines and the split sizes needed to compute their line numbers. The input is neither cached nor reread.

    File starts are only known after aggregating, so headers are counted and then subtracted. Lines in a file's
    first split are assigned round-robin to one bucket (``lane``) per header line, so each bucket starts with a header.
    """
    problem_cols = {
        f"faulty_{column}": F.expr(f"if(problem IS NULL, NULL, {column})")
        for column in PROBLEM_COLUMNS
    }
    group_cols = [*keys, "rejection", *problem_cols]
    split_cols = ["split_file", "split_start", "lane"]
    key_hash = f"xxhash64({', '.join(f'{key}, isnull({key})' for key in keys)})"
    bucket_expr = f"if(split_start = 0, try_mod(place, {header_lines}), NULL)"
    helper_cols = named(
        split_file="file",
        lane=bucket_expr,
        digest=f"if(rejection IS NULL, {key_hash}, NULL)",
    )
    lines = with_counters(validated).withColumns(problem_cols).select("*", *helper_cols)
    grouped = lines.groupingSets([group_cols, split_cols], *group_cols, *split_cols)
    first_line_aggs = {
        f"first_{column}": f"min_by({column}, place)"
        for column in ("digest", *COUNTERS)
    }
    aggregated = cut_lineage(
        grouped.agg(*sum_columns(), *named(first_place="min(place)", **first_line_aggs))
    )

    buckets = aggregated.filter("split_file IS NOT NULL").withColumn(
        "file", F.col("split_file")
    )
    splits = with_lines_before(
        buckets.groupBy(SPLIT_KEYS).agg(
            *named(lines="sum(total)", first_place="min(first_place)")
        )
    )
    if (
        header_lines > 1
        and not splits.filter(
            f"lines_before BETWEEN 1 AND {header_lines - 1}"
        ).isEmpty()
    ):
        raise ValueError(
            "a header reaches beyond its file's first split; raise spark.sql.files.maxPartitionBytes"
        )
    groups = aggregated.filter("split_file IS NULL")
    counts = (
        filter_accepted(groups)
        .groupBy(*keys)
        .agg(*sum_columns())
        .withColumn("digest", F.expr(key_hash))
    )
    invalid = groups.filter("faulty_problem IS NOT NULL").selectExpr(
        *(f"faulty_{name} AS {name}" for name in PROBLEM_COLUMNS)
    )
    problems = with_line_no(invalid, splits).filter(f"line_no > {header_lines}")
    return ScanSummary(
        counts=_subtract_headers(counts, buckets.filter("lane IS NOT NULL")).select(
            *keys, *COUNTERS
        ),
        problems=problems.select("file", "line_no", "problem", "line_text"),
    )


def _subtract_headers(counts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Subtract each bucket's first line from its group's counters and drop any groups left empty."""
    header_sums = named(
        **{f"header_{counter}": f"sum(first_{counter})" for counter in COUNTERS}
    )
    header_counts = buckets.groupBy(F.col("first_digest").alias("digest")).agg(
        *header_sums
    )
    adjusted_cols = {
        counter: F.expr(f"{counter} - coalesce(header_{counter}, 0)")
        for counter in COUNTERS
    }
    return (
        counts.join(header_counts, "digest", "left")
        .withColumns(adjusted_cols)
        .filter("total > 0")
    )
