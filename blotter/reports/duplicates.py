"""Duplicate detection for lines, whole files, incident ids and reports of the same event."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from blotter.functions.counters import sum_columns
from blotter.functions.evaluation import named
from blotter.operators.components import connected_components
from blotter.operators.files import file_line_stats, with_rank_in_file
from blotter.operators.incidents import (
    HAS_POSITION,
    validate_lines,
    parse_timed_incidents,
    with_category,
)
from blotter.operators.joins import PER_FILE_BROADCAST_FACTOR, join_lookup
from blotter.operators.statistics import STATS_KEYS, subtotal_labels, with_counters
from blotter.storage import cut_lineage

# Placeholder month for reconciling lines that fail validation.
REJECTED = "REJECTED"

# Log2 of the number of HyperLogLog buckets, giving a standard error of about 1.1%.
SKETCH_LG_K = 13

# Records that match on all of these columns describe the same event.
EVENT_COLUMNS = ("event_ts", "offense_code", "latitude", "longitude")


def line_occurrences(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct ``line`` in the files (``in_files``) and the topic (``in_topic``)."""
    file_lines = sent.select(named(line="line_text", in_files="1L", in_topic="0L"))
    topic_lines = messages.filter("msg_value IS NOT NULL").select(
        named(line="msg_value", in_files="0L", in_topic="1L")
    )
    return (
        file_lines.union(topic_lines)
        .groupBy("line")
        .agg(*sum_columns(["in_files", "in_topic"]))
    )


def reconcile(sent: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the files with the topic, counting matched lines and each side's surplus per month."""
    lines = validate_lines(line_occurrences(sent, messages), "line")
    return lines.groupBy(
        named(month=f"if(rejection IS NULL, month, '{REJECTED}')")
    ).agg(
        *named(
            matched="sum(least(in_files, in_topic))",
            only_in_files="sum(greatest(in_files - in_topic, 0))",
            only_in_topic="sum(greatest(in_topic - in_files, 0))",
        )
    )


def deduplicated_stats(
    sent: DataFrame, messages: DataFrame, codes: DataFrame
) -> DataFrame:
    """Compute monthly statistics across the files and the topic, counting each distinct line once."""
    incidents = with_category(
        parse_timed_incidents(line_occurrences(sent, messages), "line"), codes
    )
    source_aggs = named(
        live_only="count_if(in_files = 0)",
        in_both="count_if(in_files > 0 AND in_topic > 0)",
    )
    return (
        with_counters(incidents).groupBy(*STATS_KEYS).agg(*sum_columns(), *source_aggs)
    )


def find_duplicate_files(sent: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as an ``original`` whose name sorts first.

    Files are grouped by a fingerprint aggregated from line hashes, so no file has to fit into one
    task. Each group is then verified against its text; a hash collision triggers a retry with a new seed.
    """
    ranked = with_rank_in_file(sent, cut_lineage(file_line_stats(sent)))
    for seed in itertools.count():
        candidates = cut_lineage(_alike_files(ranked, seed))
        candidate_lines = join_lookup(
            ranked,
            candidates.drop("line_count"),
            ["file_name"],
            allowance=PER_FILE_BROADCAST_FACTOR,
        )
        distinct_lines = candidate_lines.select(
            "original", "rank", "line_text"
        ).distinct()
        if (
            distinct_lines.groupBy("original", "rank")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            return candidates.filter("file_name <> original")


def _alike_files(ranked: DataFrame, seed: int) -> DataFrame:
    """Return files that share a line count and fingerprint, with each group's minimum file name as ``original``."""
    join_keys = ["line_count", "fingerprint"]
    fingerprint = named(fingerprint=f"bit_xor(xxhash64({seed}, rank, line_text))")
    files = cut_lineage(ranked.groupBy("file_name", "line_count").agg(*fingerprint))
    groups = (
        files.groupBy(join_keys)
        .agg(*named(original="min(file_name)", files="count(*)"))
        .filter("files > 1")
    )
    return join_lookup(files, cut_lineage(groups), join_keys).select(
        "file_name", "original", "line_count"
    )


def id_sketches(incidents: DataFrame) -> DataFrame:
    """Count incidents with an id and build a mergeable HyperLogLog ``sketch`` of the ids per month and district."""
    aggs = named(
        incidents="count(*)", sketch=f"hll_sketch_agg(incident_id, {SKETCH_LG_K})"
    )
    return incidents.filter("incident_id <> ''").groupBy("month", "district").agg(*aggs)


def distinct_ids(sketches: DataFrame) -> DataFrame:
    """Merge ``id_sketches`` to estimate distinct ids per month and district, per month, per district and overall."""
    merged = sketches.cube("month", "district").agg(
        *named(
            level="elt(int(grouping_id()) + 1, 'month_district', 'month', 'district', 'all')",
            incidents="sum(incidents)",
            distinct_ids="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )
    labelled = merged.withColumns(subtotal_labels(["month", "district"]))
    return labelled.select("level", "month", "district", "incidents", "distinct_ids")


def link_records(archive: DataFrame) -> DataFrame:
    """Assign each archive record to a case: a connected component of records that share an id or an event.

    ``case_no`` is the case's lowest record number, and ``is_current`` flags its highest.
    """
    complete_events = archive.filter(
        f"{HAS_POSITION} AND event_ts IS NOT NULL AND offense_code IS NOT NULL"
    )
    edges = _build_edges(archive.filter("incident_id <> ''"), "incident_id").union(
        _build_edges(complete_events, *EVENT_COLUMNS)
    )
    components = connected_components(edges)
    cases = components.groupBy("component").agg(
        *named(case_no="min(node)", case_size="count(*)", last="max(node)")
    )
    linked = join_lookup(
        components, cut_lineage(cases), ["component"]
    ).withColumnRenamed("node", "record_no")
    return (
        archive.select("record_no")
        .distinct()
        .join(linked, "record_no", "left")
        .select(
            "record_no",
            *named(
                case_no="coalesce(case_no, record_no)",
                case_size="coalesce(case_size, 1)",
                is_current="record_no = coalesce(last, record_no)",
            ),
        )
    )


def _build_edges(records: DataFrame, *join_keys: str) -> DataFrame:
    """Link records with matching join keys to the first in their group, using one edge per record, not per pair."""
    groups = (
        records.groupBy(*join_keys)
        .agg(*named(a="min(record_no)", last="max(record_no)"))
        .filter("a < last")
    )
    return join_lookup(records, cut_lineage(groups), join_keys).selectExpr(
        "a", "record_no AS b"
    )
