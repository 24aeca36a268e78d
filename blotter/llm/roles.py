"""State machine for valid chat turn order, and minimum-cost repair of role sequences.

The state is the role of the last turn. Each turn keeps its role or is relabelled. It then follows the
previous turn directly, follows inserted empty turns, or is merged into the previous turn if their roles match.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

ROLE_NAMES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL = ROLES = range(4)

# START is the initial state. UNKNOWN is the role of a turn with a missing or unrecognised label.
START = UNKNOWN = 4
STATES = range(5)

# Valid next roles for each state. A conversation must end with an assistant turn.
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_ROLE = ASSISTANT

# Lowercase labels that datasets use for each role.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "ai", "bot", "gpt", "model"),
    TOOL: ("tool", "function", "observation"),
}


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair. By default a relabel costs less than two merges, and a merge less than an insertion."""

    merge: int = 4
    insert: int = 5
    relabel: int = 7
    label_unknown: int = 1


class RepairStep(NamedTuple):
    """A transition in which a turn is merged into the previous one or follows the ``inserted`` empty turns."""

    cost: float
    merged: bool = False
    inserted: tuple[int, ...] = ()


@cache
def step(state: int, role: int, costs: RepairCosts) -> RepairStep:
    """Return the minimum-cost transition from ``state`` to a turn with ``role``."""
    path = _shortest_path(state, role)
    insert_step = (
        RepairStep(math.inf)
        if path is None
        else RepairStep(costs.insert * len(path), inserted=path)
    )
    return (
        RepairStep(costs.merge, merged=True)
        if state == role and costs.merge <= insert_step.cost
        else insert_step
    )


def closing(state: int) -> tuple[int, ...]:
    """Return the roles of the empty turns needed to end the conversation in a valid state."""
    return (
        () if state == FINAL_ROLE else (*_shortest_path(state, FINAL_ROLE), FINAL_ROLE)
    )


@lru_cache(maxsize=4096)
def repairs(
    labels: bytes, entry: int, costs: RepairCosts
) -> tuple[tuple[float, bytes], ...]:
    """Run Viterbi from the ``entry`` state; return the minimum cost and repaired roles for each final role."""
    best = {entry: (0, b"")}
    for label in labels:
        relabel_cost = costs.label_unknown if label == UNKNOWN else costs.relabel
        next_best = {}
        for role in ROLES:
            cost, path = min(
                (cost + step(state, role, costs).cost, path)
                for state, (cost, path) in best.items()
            )
            next_best[role] = cost + relabel_cost * (role != label), path + bytes(
                [role]
            )
        best = next_best
    return tuple(best[role] for role in ROLES)


def find_boundary_states(
    segment_costs: Sequence[Sequence[Sequence[float]]], costs: RepairCosts
) -> list[int]:
    """Return the states before, between and after consecutive segments that minimise the total repair cost.

    ``segment_costs[i][entry][last]`` is the minimum cost of segment ``i`` between those two states.
    """
    totals, backpointers = {START: 0}, []
    for cost_matrix in segment_costs:
        backpointers.append(
            [
                min(totals, key=lambda state: totals[state] + cost_matrix[state][role])
                for role in ROLES
            ]
        )
        totals = {
            role: totals[state] + cost_matrix[state][role]
            for role, state in enumerate(backpointers[-1])
        }
    states = [
        min(
            totals, key=lambda state: totals[state] + costs.insert * len(closing(state))
        )
    ]
    for predecessors in reversed(backpointers):
        states.append(predecessors[states[-1]])
    return states[::-1]


def _shortest_path(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest sequence of intermediate roles from ``state`` to ``role``, or None if unreachable."""
    queue = [(state, ())]
    for current, path in queue:
        if role in ALLOWED_TRANSITIONS[current]:
            return path
        queue += [
            (next_role, (*path, next_role))
            for next_role in ALLOWED_TRANSITIONS[current]
            if next_role not in path
        ]
    return None
