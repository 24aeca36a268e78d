"""Test the correction history on synthetic feeds large enough to be split into blocks."""

import random

import pytest

from blotter.operators import joins, running
from blotter.plans.lines.queries import correction_history_job
from blotter.session import defaults
from blotter.sources.capture import Capture
from blotter.streaming import history, steps
from tests.support import (
    CODE_LINES,
    MINOR,
    SERIOUS,
    assert_matches_definition,
    line,
    collect_stage_metrics,
    utc,
    write_capture,
)

MESSAGE_COUNT = 1200


@pytest.fixture(autouse=True)
def short_blocks(monkeypatch):
    monkeypatch.setattr(running, "MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(joins, "HOT_ROWS", 50)


def write_incident_capture(folder, values):
    messages = [
        (offset, None, value, utc("2024-01-04"))
        for offset, value in enumerate(values, 1)
    ]
    return write_capture(
        folder, incident_topic=messages, code_lines=enumerate(CODE_LINES, 1)
    )


def collect_history_stage_metrics(spark, folder, ids):
    values = [
        line("2024-01-04", SERIOUS if i % 3 else MINOR, incident_id=key)
        for i, key in enumerate(ids)
    ]
    feed = Capture(spark, write_incident_capture(folder, values)).feed()
    return collect_stage_metrics(
        spark,
        history.CorrectionHistory(
            spark, feed, f"{folder}/history", f"{folder}/state"
        ).run,
    )


def test_reports_with_unskewed_keys_are_shuffled_once(spark, tmp_path):
    stages = collect_history_stage_metrics(
        spark, tmp_path, [i // 20 for i in range(MESSAGE_COUNT)]
    )
    assert (
        MESSAGE_COUNT
        <= sum(stage.shuffled_out for stage in stages)
        < 1.2 * MESSAGE_COUNT
    )


def test_reports_with_hot_key_are_distributed_across_tasks(spark, tmp_path):
    with defaults(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        stages = collect_history_stage_metrics(
            spark, tmp_path, ["hot" if i % 2 else i // 40 for i in range(MESSAGE_COUNT)]
        )
    assert max(stage.most_shuffled_in for stage in stages) < MESSAGE_COUNT / 4


def test_preserves_versions_across_batches_for_hot_and_unskewed_keys(
    spark, tmp_path, monkeypatch
):
    """One key is hot in the first batch, another in the second and a third in all, amid invalid and duplicate lines."""
    rng, values = random.Random(0), []
    for hot_key in ("early", "late", "always"):
        for _ in range(MESSAGE_COUNT // 3):
            key = rng.choice(
                [
                    hot_key,
                    hot_key,
                    "always",
                    rng.choice(["early", "late", "", *range(40)]),
                ]
            )
            report = line(
                rng.choice(["2024-01-04", "undated"]),
                rng.choice([SERIOUS, MINOR]),
                incident_id=key,
            )
            values.append(
                rng.choice([*[report] * 12, None, "", "cut,short", *values[-1:]])
            )
    capture = write_incident_capture(tmp_path, values)
    monkeypatch.setattr(steps, "MAX_STEP_MESSAGES", MESSAGE_COUNT // 3)
    assert_matches_definition(
        correction_history_job(spark, capture), correction_history_job, capture
    )


@pytest.mark.parametrize(
    "values",
    [[], [None, "", line("2024-01-04", incident_id="")] * 100],
    ids=["empty", "faulty"],
)
def test_feed_without_incident_ids_produces_empty_history(spark, tmp_path, values):
    assert (
        correction_history_job(
            spark, write_incident_capture(tmp_path, values)
        ).collect()
        == []
    )
