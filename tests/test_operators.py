"""Tests comparing the skew-handling operators with Python reference implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from blotter.functions.times import DAY_MS, HOUR_MS, WindowConfig
from blotter.operators import joins
from blotter.operators.components import connected_components
from blotter.operators.joins import is_small, join_lookup
from blotter.operators.lateness import on_time
from blotter.operators.running import RangeBlocks, running, running_sums
from tests.support import create_dataframe, rows


@pytest.fixture
def steps():
    """Return (offset, key, value) rows with a large offset gap, about half of them sharing a hot key."""
    rng = random.Random(1)
    return [
        (i + (i > 100) * 10**12, rng.choice("hhhabc"), rng.randrange(-9, 10))
        for i in range(-20, 280)
    ]


def create_steps_dataframe(spark, steps):
    return spark.createDataFrame(steps, "msg_offset bigint, key string, value bigint")


def test_range_blocks_are_balanced_for_skewed_offsets(spark, tiny_limits, steps):
    df = create_steps_dataframe(spark, steps)
    block_sizes = Counter(rows(RangeBlocks.of(df).assign(df, "block"), "block"))
    assert len(block_sizes) == 8 and max(block_sizes.values()) <= 60


@pytest.mark.parametrize("cuts", [(), (0.0, 1.0, 50.0, 500.0, 600.0)])
def test_running_sums_continue_from_initial_totals_for_any_block_boundaries(
    spark, steps, cuts
):
    totals, expected = Counter(h=1000), []
    for offset, key, value in steps:
        totals[key] += value
        expected.append((offset, key, totals[key]))
    initial_df = create_dataframe(spark, key=["h", "unused"], value=[1000, 5])
    assert (
        rows(
            running_sums(
                create_steps_dataframe(spark, steps),
                ["key"],
                ["value"],
                RangeBlocks("msg_offset", cuts),
                initial_df,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "fold, combine", [("max", max), ("last", lambda acc, value: value)]
)
def test_running_aggregate_can_exclude_current_row(
    spark, tiny_limits, steps, fold, combine
):
    acc_by_key, expected = {}, []
    for offset, key, value in steps:
        expected.append((offset, key, acc_by_key.get(key)))
        acc_by_key[key] = combine(acc_by_key.get(key, value), value)
    df = create_steps_dataframe(spark, steps)
    assert (
        rows(
            running(df, ["key"], {"value": fold}, RangeBlocks.of(df), include_own=False)
        )
        == expected
    )


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(1),
        WindowConfig(7, grace_hours=30),
        WindowConfig(6, 2, grace_hours=6),
    ],
)
def test_lateness_is_evaluated_per_incident(spark, windows):
    rng = random.Random(2)
    event_times_ms = [
        (i - 100 - rng.choice([0, 0, 1, 4, 20, 40, -30])) * 6 * HOUR_MS
        for i in range(200)
    ]
    expected = [
        (offset, start_ms)
        for offset, event_ms in enumerate(event_times_ms)
        for start_ms in range(-42 * DAY_MS, event_ms + 1, windows.slide_ms)
        if event_ms < start_ms + windows.length_ms
        and all(
            prior_ms < start_ms + windows.length_ms + windows.grace_hours * HOUR_MS
            for prior_ms in event_times_ms[:offset]
        )
    ]
    incidents_df = create_dataframe(
        spark, msg_offset=range(200), ms=event_times_ms
    ).withColumn("event_ts", F.timestamp_millis("ms"))
    assert (
        rows(
            on_time(incidents_df, windows).select(
                "msg_offset", F.unix_millis("window_start")
            )
        )
        == expected
    )


def test_few_rows_with_long_strings_exceed_broadcast_threshold(spark):
    assert is_small(
        spark.range(1000).selectExpr("id", "string(id) AS text", "array(id) AS ids")
    )
    assert not is_small(
        spark.range(64).selectExpr(
            f"repeat(string(id), {joins.MAX_BROADCAST_BYTES // 64}) AS text"
        )
    )


def test_large_lookup_join_keeps_hot_key_distributed_across_partitions(
    spark, tiny_limits
):
    facts_df = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = spark.range(2000).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(facts_df, lookup_df, ["key"], "left")
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", "left"))
    assert (
        len(set(rows(joined_df.filter("key = 0").select(F.spark_partition_id())))) == 6
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark, tiny_limits):
    chain = random.Random(3).sample(range(-150, 150), 300)
    star = range(1000, 1100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 1099) for node in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert list(nodes_by_component.values()) == [
        sorted(chain),
        list(star),
        [2000, 2001],
    ]


@pytest.mark.parametrize(
    "shape",
    [
        "text",
        "binary(text)",
        "struct(1, struct(text))",
        "array(array(NULL, text), NULL)",
        "map(1, struct(text))",
    ],
)
def test_broadcast_size_estimate_includes_nested_strings(spark, monkeypatch, shape):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    lookup_dfs = (
        create_dataframe(spark, text=["x" * size, None]).selectExpr(
            f"{shape} AS `odd.``name`"
        )
        for size in (100, 1000)
    )
    assert list(map(is_small, lookup_dfs)) == [True, False]
