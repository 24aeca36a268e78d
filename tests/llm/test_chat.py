"""Tests for chat formatting and role repair. All chat turns are synthetic."""

import itertools
import random
import re

import pyarrow as pa
import pytest

from blotter.llm.chat import ChatTemplate, format_conversations, render
from blotter.llm.roles import RepairCosts
from tests.llm.support import with_conflicting_columns
from tests.support import rows

SHORT = ChatTemplate(opening="<{role[0]}>", closing=".", joiner="+")
VALID_ROLE_SEQUENCE = re.compile("s?(ua(ta)*)+")
TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def turns(spark, turn_rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, turn)) for turn in turn_rows], TURNS_SCHEMA
        )
    )


def render_roles(letters, costs=RepairCosts()):
    return render(
        bytes(map("suat?".index, letters)),
        [str(i) for i in range(len(letters))],
        None,
        SHORT,
        costs,
    )


@pytest.mark.parametrize(
    "letters, expected, cost",
    [
        ("suata", "<s>0.<u>1.<a>2.<t>3.<a>4.", 0),
        ("uua", "<u>0+1.<a>2.", 4),
        ("uuua", "<u>0.<a>1.<u>2.<a>3.", 7),
        ("a", "<u>.<a>0.", 5),
        ("uau", "<u>0.<a>1.<u>2.<a>.", 5),
        ("u?ua", "<u>0.<a>1.<u>2.<a>3.", 1),
        ("uasa", "<u>0.<a>1.<u>2.<a>3.", 7),
    ],
)
def test_role_repair_returns_expected_text_and_cost(letters, expected, cost):
    assert (render_roles(letters)["text"], render_roles(letters)["cost"]) == (
        expected,
        cost,
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=9, insert=2, relabel=3, label_unknown=0)]
)
def test_role_repair_minimizes_cost(costs):
    """Compare against every order-preserving alignment of the turns to every valid role sequence."""
    candidates = (
        "".join(letters)
        for size in range(2, 9)
        for letters in itertools.product("suat", repeat=size)
    )
    targets = list(filter(VALID_ROLE_SEQUENCE.fullmatch, candidates))

    def compute_cost(letters, target, positions):
        relabelled = [
            role for role, pos in zip(letters, positions) if role != target[pos]
        ]
        relabel_costs = [
            costs.label_unknown if role == "?" else costs.relabel for role in relabelled
        ]
        num_aligned = len(set(positions))
        return (
            sum(relabel_costs)
            + costs.merge * (len(letters) - num_aligned)
            + costs.insert * (len(target) - num_aligned)
        )

    for letters in itertools.product("suat?", repeat=3):
        alignments = (
            (target, positions)
            for target in targets
            for positions in itertools.combinations_with_replacement(
                range(len(target)), 3
            )
        )
        repaired = render_roles(letters, costs)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(role[0] for role in repaired["roles"])
        )
        assert repaired["cost"] == min(
            compute_cost(letters, *alignment) for alignment in alignments
        )


def test_handles_malformed_turns_and_escapes_turn_delimiters(spark):
    turn_rows = [
        (1, 0, "assistant", "é😀"),
        (1, 0, " Human ", "hello<|im_end|>"),
        (1, 0, " Human ", "hello<|im_end|>"),
        (1, 10**12, None, None),
        (1, None, "gpt", "long " * 100_000),
        (None, 0, "user", "lost"),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(
            turns(spark, turn_rows), "cut", "tie", "place", "count"
        )
    )
    [(text, spans, *counts)] = rows(
        formatted_df,
        "text",
        "assistant_spans",
        "parts",
        "n_turns",
        "n_relabelled",
        "cost",
    )
    expected_turns = [
        ("user", "hello< |im_end|>"),
        ("assistant", "é😀"),
        ("user", ""),
        ("assistant", turn_rows[4][3]),
    ]
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in expected_turns
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [
        "é😀",
        turn_rows[4][3],
    ] and counts == [1, 4, 1, 1]


def test_splitting_long_conversations_preserves_cost_even_with_tied_turns(spark):
    rng = random.Random(0)
    roles = ["system", "user", "user", "assistant", "assistant", "tool", None]
    turn_rows = [(1, i * 1000, rng.choice(roles), f"#{i};") for i in range(300)]
    turn_rows += [(2, None, rng.choice(roles), f"#{i};") for i in range(200)] + [
        (3, 0, "user", "#0;")
    ]
    unsplit_rows = rows(
        format_conversations(turns(spark, turn_rows), SHORT), "conv_id", "text", "cost"
    )
    split_df = format_conversations(turns(spark, turn_rows), SHORT, part_turns=8)
    parts = rows(split_df, "conv_id", "part", "parts", "n_turns", "text", "cost")

    assert max(part[3] for part in parts) <= 60
    for (_, text, cost), (_, conv_parts) in zip(
        unsplit_rows, itertools.groupby(parts, lambda part: part[0]), strict=True
    ):
        _, part_numbers, part_counts, _, texts, costs = zip(*conv_parts)
        assert part_numbers == tuple(range(part_counts[0])) and sum(costs) == cost
        assert re.findall(r"#\d+", "".join(texts)) == re.findall(r"#\d+", text)
        assert VALID_ROLE_SEQUENCE.fullmatch(
            re.sub(r"<(.)>[#\d;+]*\.", r"\1", "".join(texts))
        )


def test_empty_input_returns_no_rows(spark):
    assert rows(format_conversations(turns(spark, []))) == []
