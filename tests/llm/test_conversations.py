"""Tests for conversation repair. All chat turns defined here are synthetic."""

import heapq
import random
import re
from hashlib import sha256
from itertools import pairwise, product

import pytest

from lineloom.llm.conversations import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from lineloom.llm.turn_order import (
    compose_steps,
    find_best_state_path,
    plan_repair,
    build_row_steps,
)
from tests.llm.corpus import get_physical_plan
from tests.support import assert_same_rows, get_data_dir, make_df, to_tuples

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def find_min_cost_repair(roles, faults):
    """Search edit scripts by cost, then audit string, and return ``(cost, audit, turns)`` for the first valid one."""
    queue, visited = [(0, "", "", 0, ())], set()
    while True:
        cost, audit, initials, row_index, turns = heapq.heappop(queue)
        if (row_index, initials[-1:]) in visited or not re.fullmatch(
            "s?(ua)*u?", initials
        ):
            continue
        visited.add((row_index, initials[-1:]))
        if row_index == len(roles) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        edits = [(2, "I", role, None) for role in ("user", "assistant")]
        if row_index < len(roles):
            heapq.heappush(
                queue, (cost + 3, audit + "D", initials, row_index + 1, turns)
            )
            if faults[row_index] in (None, "truncated"):
                penalty = faults[row_index] == "truncated"
                edits.append((penalty, "K", roles[row_index] or "?", row_index))
                edits += [
                    (2 + penalty, "R", role, row_index)
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, role, source_index in edits:
            next_turns = (*turns, (role, -1 if source_index is None else source_index))
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    initials + role[0],
                    row_index + (edit != "I"),
                    next_turns,
                ),
            )


def brute_force_reports(rows):
    """Yield the expected repair report for each conversation in ``(conv_id, turn, role, text)`` rows."""
    for conv_id in {row[0] for row in rows}:
        conv_rows = [
            (turn, role, text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        ]
        turns, roles, texts = zip(
            *sorted(
                conv_rows, key=lambda row: [(value is not None, value) for value in row]
            )
        )
        faults = []
        for i, text in enumerate(texts):
            stripped = text.strip(" \t\n\v\f\r")
            is_duplicate = (roles[i], text) in zip(roles[:i], texts[:i])
            checks = {
                "blank": not stripped,
                "duplicate": is_duplicate,
                "truncated": stripped[-1:] not in ".!?",
            }
            faults.append(next(filter(checks.get, checks), None))
        turn_numbers = set(turns) - {None}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            (a or "?")[0] + (b or "?")[0] not in ("su", "ua", "au")
            for a, b in pairwise(roles)
        )
        cost, audit, repaired = find_min_cost_repair(roles, faults)
        digest = sha256(
            "\n".join(f"{role}:{[*texts, ''][row]}" for role, row in repaired).encode()
        ).hexdigest()
        yield conv_id, gaps, *map(
            faults.count, ("blank", "duplicate", "truncated")
        ), invalid_transitions, cost, audit, digest


def generate_noisy_turns(seed, turn_counts):
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]
    texts = [
        None,
        "",
        " \t\r\n",
        "\xa0",
        "Done.\n",
        "é😀?",
        *(f"Line {i}{end}" for i in range(25) for end in ".! "),
    ]
    turns = [None, *range(-3, 60)]
    return [
        (conv_id, rng.choice(turns), rng.choice(roles), rng.choice(texts))
        for conv_id, num_turns in turn_counts.items()
        for _ in range(num_turns)
    ]


@pytest.mark.parametrize(
    "initials, faults, audit, cost",
    [
        ("", [], "", 0),
        ("sua", [None] * 3, "KKK", 0),
        ("s", [None], "D", 3),
        ("a", [None], "IK", 2),
        ("u", ["truncated"], "D", 3),
        ("uu", [None] * 2, "KR", 2),
        ("uua", [None] * 3, "KIKK", 2),
        ("uaua", [None, "blank", None, "truncated"], "KDIKK", 6),
    ],
)
def test_plan_repair_returns_expected_audit_and_cost(initials, faults, audit, cost):
    assert plan_repair(initials, faults)[:2] == (audit, cost)


def test_plan_repair_minimizes_cost_and_breaks_ties_lexicographically():
    turn_types = [
        (role, fault)
        for role in ("system", "user", "assistant", "tool")
        for fault in (None, "truncated")
    ]
    for length in range(1, 5):
        for rows in product([*turn_types, ("user", "blank")], repeat=length):
            roles, faults = zip(*rows)
            audit, cost, turns = plan_repair([role[0] for role in roles], faults)
            resolved_turns = tuple(
                (role or roles[row_index], -1 if row_index is None else row_index)
                for row_index, role in turns
            )
            assert (cost, audit, resolved_turns) == find_min_cost_repair(roles, faults)


def test_composed_steps_match_row_level_states_at_block_boundaries():
    rng = random.Random(1)
    for _ in range(200):
        steps = build_row_steps(
            rng.choices("suuaat", k=24),
            rng.choices([None, None, "blank", "truncated"], k=24),
        )
        assert (
            find_best_state_path(
                [compose_steps(steps[i : i + 4]) for i in range(0, 24, 4)]
            )
            == find_best_state_path(steps)[3::4]
        )


@pytest.mark.parametrize("part_rows", [256, 4])
def test_noisy_conversations_match_brute_force_regardless_of_part_size(
    spark, part_rows
):
    rows = generate_noisy_turns(
        1, {None: 9, 0: 70, **{i: i % 18 + 1 for i in range(1, 60)}}
    )
    rows += [(99, 1, "user", "Again.")] * 11 + [
        (98, 0, "user", "long " * 300_000),
        (98, 1, "assistant", "Yes."),
    ]
    parts_df = repair_conversations(
        make_df(spark, SCHEMA, rows).repartition(3), part_rows
    )
    assert_same_rows(repair_report(parts_df), brute_force_reports(rows))


def test_skewed_conversation_is_repaired_in_bounded_parts(spark):
    rows = [
        (i if i % 3 else -1, i, "user" if i % 5 else "assistant", f"Turn {i}.")
        for i in range(1500)
    ]
    parts = (
        repair_conversations(make_df(spark, SCHEMA, rows), part_rows=32)
        .where("conv_id = -1")
        .collect()
    )
    assert (
        len(parts) == 16
        and max(len(part.audit.replace("I", "")) for part in parts) == 32
    )
    assert re.fullmatch(
        "(ua)+", "".join(turn.role[0] for part in sorted(parts) for turn in part.turns)
    )


def test_repair_preserves_turn_numbers_and_texts(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hi."),
        (1, 3, "user", "Why?"),
        (1, 4, None, "So."),
    ]
    expected = [
        rows[0][1:],
        (None, "user", ""),
        rows[1][1:],
        rows[2][1:],
        (4, "assistant", "So."),
    ]
    turns_df = repaired_turns(repair_conversations(make_df(spark, SCHEMA, rows)))
    assert [row[3:] for row in sorted(to_tuples(turns_df))] == expected


def test_shared_dataset_repair_shuffles_once_and_matches_brute_force(spark):
    turns_df = spark.read.parquet(f"{get_data_dir('sf0.01')}/conversations.parquet")
    parts_df = repair_conversations(turns_df)
    assert (
        get_physical_plan(parts_df).count("Exchange")
        == get_physical_plan(repair_report(parts_df)).count("FileScan")
        == 1
    )
    assert_same_rows(repair_report(parts_df), brute_force_reports(to_tuples(turns_df)))
