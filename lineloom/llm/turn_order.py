"""Minimum-cost edits that make a conversation's roles match ``(s?(ua)+)?``, using Hirschberg's algorithm.

The pattern is a four-state automaton. A *step* is the transition table for one row: it maps each state to the
reachable states and their minimum costs. Steps compose, so a block of rows can be handled like a single row.

Forward and backward costs are computed up to the midpoint. The best midpoint state splits the problem in two, so
the full dynamic programming table is never stored.

Ties between equal-cost repairs go to the lexicographically smallest *audit* string, the sequence of edit codes.
Each row's edits end with one that consumes the row, so no audit string is a prefix of another for the same rows,
and the smallest prefix yields the smallest full string. All state mappings are kept in audit string order.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")

# Costs of Keep, Reassign role, Delete and Insert, and the penalty for retaining a truncated row.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# Candidate edit sequences for one row, in audit order. Inserting twice, or before a deletion, is never optimal.
_ROW_EDITS = ("D", "IK", "IR", "K", "R")
_CLOSING_EDITS = ("", "II", "I", "")

Step = Sequence[dict[int, int]]


class Repair(NamedTuple):
    """A repair plan. ``turns`` has each turn's source row (``None`` if inserted) and new role (``None`` if kept)."""

    audit: str
    cost: int
    turns: list[tuple[int | None, str | None]]


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _next_state(state: int, edit: str, initial: str | None) -> int | None:
    """Return the state after one edit, or ``None`` if the edit keeps a row whose role is invalid in this state."""
    if edit == "D":
        return state
    if edit != "K" or initial == _expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if (state, initial) == (OPENING, "s") else None


def _iter_row_transitions(
    state: int, initial: str | None, fault: str | None
) -> Iterator[tuple[int, int, str]]:
    """Yield ``target, cost, edits`` for each valid transition of one row, in audit order."""
    for edits in ("D",) if fault in (BLANK, DUPLICATE) else _ROW_EDITS:
        target = state
        for edit in edits:
            target = _next_state(target, edit, initial)
        if target is not None:
            penalty = TRUNCATION_COST if fault == TRUNCATED and edits != "D" else 0
            yield target, sum(map(EDIT_COSTS.get, edits)) + penalty, edits


def _min_cost_by_state(candidates: Iterator[tuple[int, int]]) -> dict[int, int]:
    """Return the minimum cost per state, preserving the candidates' audit order. Ties go to the earliest candidate."""
    min_costs = {}
    for state, cost in candidates:
        if cost < min_costs.get(state, math.inf):
            min_costs.pop(state, None)
            min_costs[state] = cost
    return min_costs


def build_row_steps(
    initials: Sequence[str | None], faults: Sequence[str | None]
) -> list[Step]:
    """Build each row's transition table from its role initial and fault."""
    rows = list(zip(initials, faults))
    steps_by_row = {
        row: [
            _min_cost_by_state(
                transition[:2] for transition in _iter_row_transitions(state, *row)
            )
            for state in STATES
        ]
        for row in set(rows)
    }
    return [steps_by_row[row] for row in rows]


def _compute_forward_costs(steps: Sequence[Step], start_state: int) -> dict[int, int]:
    costs = {start_state: 0}
    for step in steps:
        costs = _min_cost_by_state(
            (target, path_cost + cost)
            for source, path_cost in costs.items()
            for target, cost in step[source].items()
        )
    return costs


def _compute_backward_costs(steps: Sequence[Step], last: int | None) -> list[float]:
    if last is None:
        costs = [len(edits) * EDIT_COSTS["I"] for edits in _CLOSING_EDITS]
    else:
        costs = [0 if state == last else math.inf for state in STATES]
    for step in reversed(steps):
        costs = [
            min(cost + costs[target] for target, cost in transitions.items())
            for transitions in step
        ]
    return costs


def compose_steps(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into a single transition table."""
    return [_compute_forward_costs(steps, state) for state in STATES]


def find_best_state_path(
    steps: Sequence[Step], first: int = OPENING, last: int | None = None
) -> list[int]:
    """Return the state after each step on the minimum-cost path from ``first`` to ``last``.

    If ``last`` is ``None``, the path cost includes any insertions needed to complete the conversation.
    """
    if not steps:
        return []
    mid = (len(steps) + 1) // 2
    forward_costs = _compute_forward_costs(steps[:mid], first)
    backward_costs = _compute_backward_costs(steps[mid:], last)
    mid_state = min(
        forward_costs, key=lambda state: forward_costs[state] + backward_costs[state]
    )
    if len(steps) == 1:
        return [mid_state]
    return find_best_state_path(steps[:mid], first, mid_state) + find_best_state_path(
        steps[mid:], mid_state, last
    )


def plan_repair(
    initials: Sequence[str | None],
    faults: Sequence[str | None],
    first: int = OPENING,
    last: int | None = None,
) -> Repair:
    """Return the minimum-cost repair for a conversation, or for a block between states ``first`` and ``last``."""
    states = [
        first,
        *find_best_state_path(build_row_steps(initials, faults), first, last),
    ]
    best_edits = [
        min(
            (cost, edits)
            for next_state, cost, edits in _iter_row_transitions(state, initial, fault)
            if next_state == target
        )
        for state, target, initial, fault in zip(states, states[1:], initials, faults)
    ]
    closing_edits = _CLOSING_EDITS[states[-1]] if last is None else ""
    best_edits.append((len(closing_edits) * EDIT_COSTS["I"], closing_edits))

    turns = []
    for row_index, (state, (_, edits), initial) in enumerate(
        zip(states, best_edits, [*initials, None])
    ):
        for edit in edits.replace("D", ""):
            turns.append(
                (
                    None if edit == "I" else row_index,
                    None if edit == "K" else _expected_role(state),
                )
            )
            state = _next_state(state, edit, initial)
    return Repair(
        "".join(edits for _, edits in best_edits),
        sum(cost for cost, _ in best_edits),
        turns,
    )
