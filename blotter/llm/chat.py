"""Render conversations for training after a minimum-cost repair of their role sequences.

Conversations too long for one task are split into parts. Each part yields a small matrix of repair costs
between every pair of automaton states. These matrices determine the optimal boundary states, so the parts
can be repaired and rendered independently. The total cost equals that of repairing the whole conversation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm import roles
from blotter.llm.roles import RepairCosts
from blotter.llm.tasks import Batches, as_text, map_batches, map_groups, get_column_type
from blotter.operators.joins import broadcast_if_small, join_lookup
from blotter.operators.running import RangeBlocks, running_sums
from blotter.storage import cut_lineage

# Longer conversations are split into parts of about this many turns.
PART_TURNS = 1024

LAST_POSITION = (1 << 63) - 1

RENDERED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            [
                "part",
                "parts",
                "n_turns",
                "n_merged",
                "n_relabelled",
                "n_inserted",
                "cost",
            ],
            pa.int64(),
        ),
        "roles": pa.list_(pa.string()),
        "text": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML.

    ``marker`` is the control token prefix. It is escaped in turn content to prevent injection of fake turns.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|"
    disarmed: str = "< |"


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Repair and render conversations from a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    Returns one row per conversation, or one per ``part`` of ``parts`` if it has more than ``part_turns`` turns.
    Concatenating the parts in order gives the full text. Each row has the ``text``, the ``roles`` of the turns
    that start in it, the ``assistant_spans`` to train on (code point offsets, end exclusive), the number of input
    turns, the count of each repair type, and the total repair ``cost``.

    Turns are ordered by ``turn``, nulls last, with ties broken by role (system, user, assistant, tool) and then by
    text hash. Null or unknown roles get the best-fitting role, and null text is treated as empty. Duplicate rows
    and rows with a null ``conv_id`` are dropped. Extra columns are ignored, and empty input gives empty output.
    """
    df = turns_df.where(F.isnotnull("conv_id")).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(LAST_POSITION)).alias("turn"),
        _role_number(as_text("role")).alias("role"),
        F.coalesce(as_text("text"), F.lit("")).alias("text"),
    )
    df = df.withColumn(
        "tie",
        F.expr(
            f"(role + pmod(xxhash64(text), {1 << 40}) / {1 << 40}) / {len(roles.STATES)}"
        ),
    )
    long_ids_df = cut_lineage(
        df.groupBy("conv_id")
        .count()
        .where(F.col("count") > part_turns)
        .select("conv_id")
    )
    if long_ids_df.isEmpty():
        parts_df = _collect_turns(df.withColumn("cut", F.lit(0))).withColumn(
            "place", F.lit(None).cast("array<bigint>")
        )
    else:
        parts_df = _split_conversations(
            df, broadcast_if_small(long_ids_df), part_turns, costs
        )
    schema = f"conv_id {get_column_type(df, 'conv_id')}, {from_arrow_schema(RENDERED_SCHEMA).toDDL()}"
    return map_batches(
        parts_df, partial(_render_parts, template=template, costs=costs), schema
    )


def render(
    labels: bytes,
    texts: Sequence[str],
    part_info: Sequence[int] | None,
    template: ChatTemplate,
    costs: RepairCosts,
) -> dict[str, object]:
    """Repair and render a conversation or part as one output row.

    ``part_info`` is (part index, number of parts, start state, end state), or None for an unsplit conversation.
    """
    if part_info is None:
        min_costs = [cost for cost, _ in roles.repairs(labels, roles.START, costs)]
        part_info = 0, 1, *roles.find_boundary_states([{roles.START: min_costs}], costs)
    part_index, num_parts, state, end_state = part_info
    cost, repaired_roles = roles.repairs(labels, state, costs)[end_state]
    closing_roles = roles.closing(end_state) if part_index == num_parts - 1 else ()

    builder = _TextBuilder(template, is_open=state != roles.START)
    num_merged = 0
    for role, text in zip(repaired_roles, texts):
        transition = roles.step(state, role, costs)
        if transition.merged:
            builder.write(template.joiner)
        else:
            builder.begin(*transition.inserted, role)
        builder.say(text, trained=role == roles.ASSISTANT)
        state = role
        num_merged = num_merged + transition.merged
    if part_index == num_parts - 1:
        builder.begin(*closing_roles)
        builder.write(template.closing)
    return {
        "part": part_index,
        "parts": num_parts,
        "n_turns": len(labels),
        "n_merged": num_merged,
        "n_relabelled": sum(old != new for old, new in zip(labels, repaired_roles)),
        "n_inserted": len(builder.roles) + num_merged - len(labels),
        "cost": int(cost) + costs.insert * len(closing_roles),
        "roles": builder.roles,
        "text": "".join(builder.pieces),
        "assistant_spans": builder.spans,
    }


class _TextBuilder:
    """Accumulates the rendered text, roles and training spans of one part."""

    def __init__(self, template: ChatTemplate, is_open: bool):
        self.template, self.is_open = template, is_open
        self.pieces = []
        self.length = 0
        self.roles = []
        self.spans = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def begin(self, *turn_roles: int) -> None:
        for role in turn_roles:
            if self.is_open:
                self.write(self.template.closing)
            self.roles.append(roles.ROLE_NAMES[role])
            self.write(self.template.opening.format(role=self.roles[-1]))
            self.is_open = True

    def say(self, text: str, trained: bool) -> None:
        start = self.length
        self.write(text.replace(self.template.marker, self.template.disarmed))
        if trained and text:
            self.spans.append({"start": start, "end": self.length})


def _role_number(label: Column) -> Column:
    map_args = (
        F.lit(value)
        for role, aliases in roles.ROLE_ALIASES.items()
        for alias in aliases
        for value in (alias, role)
    )
    return F.coalesce(
        F.try_element_at(F.create_map(*map_args), F.lower(F.trim(label))),
        F.lit(roles.UNKNOWN),
    )


def _collect_turns(df: DataFrame) -> DataFrame:
    """Collect the ordered ``labels`` and ``texts`` of each conversation part (``cut``)."""
    sorted_turns = F.sort_array(
        F.collect_set(F.struct("turn", "tie", "role", "text"))
    ).alias("turns")
    grouped_df = df.groupBy("conv_id", "cut").agg(sorted_turns)
    return grouped_df.selectExpr(
        "conv_id", "cut", "turns.role AS labels", "turns.text AS texts"
    )


def _split_conversations(
    df: DataFrame, long_ids_df: DataFrame, part_turns: int, costs: RepairCosts
) -> DataFrame:
    """Return all conversations, splitting long ones by turn rank. Tied turns are spread across parts by ``tie``."""
    tie_counts_df = cut_lineage(
        df.join(long_ids_df, "conv_id")
        .groupBy("conv_id", "turn")
        .agg(F.count("*").alias("ties"))
    )
    ranks_df = running_sums(
        tie_counts_df.withColumn("through", F.col("ties")),
        ["conv_id"],
        ["through"],
        RangeBlocks.of(tie_counts_df, "turn"),
    )
    part_id = F.expr(
        f"coalesce((through - ties + floor(tie * ties)) DIV {part_turns}, -1)"
    )
    df = join_lookup(df, cut_lineage(ranks_df), ["conv_id", "turn"], "left").withColumn(
        "cut", part_id
    )

    key_schema = f"conv_id {get_column_type(df, 'conv_id')}, cut bigint"
    long_parts_df = _collect_turns(df.where("cut >= 0")).drop("texts")
    part_costs_df = map_batches(
        long_parts_df,
        partial(_compute_part_costs, costs=costs),
        f"{key_schema}, least array<double>",
    )
    part_info_df = map_groups(
        part_costs_df,
        "conv_id",
        partial(_assign_boundary_states, costs=costs),
        f"{key_schema}, place array<bigint>",
    )
    return _collect_turns(df).join(part_info_df, ["conv_id", "cut"], "left")


def _compute_part_costs(batches: Batches, costs: RepairCosts) -> Batches:
    for batch in batches:
        min_costs = [
            [
                cost
                for start_state in roles.STATES
                for cost, _ in roles.repairs(bytes(labels), start_state, costs)
            ]
            for labels in batch["labels"].to_pylist()
        ]
        yield batch.select(["conv_id", "cut"]).append_column(
            "least", pa.array(min_costs, pa.list_(pa.float64()))
        )


def _assign_boundary_states(parts: pa.Table, costs: RepairCosts) -> pa.Table:
    parts = parts.sort_by("cut")
    min_costs = (
        parts["least"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(parts), len(roles.STATES), -1)
    )
    states = roles.find_boundary_states(min_costs, costs)
    part_info = np.column_stack(
        [
            np.arange(len(parts)),
            np.full(len(parts), len(parts)),
            states[:-1],
            states[1:],
        ]
    )
    return parts.select(["conv_id", "cut"]).append_column(
        "place", pa.array(list(part_info))
    )


def _render_parts(
    batches: Batches, template: ChatTemplate, costs: RepairCosts
) -> Batches:
    for batch in batches:
        parts = zip(*(batch[name].to_pylist() for name in ("labels", "texts", "place")))
        rows = [
            render(bytes(labels), texts, part_info, template, costs)
            for labels, texts, part_info in parts
        ]
        yield pa.RecordBatch.from_pylist(rows, RENDERED_SCHEMA).add_column(
            0, "conv_id", batch["conv_id"]
        )
