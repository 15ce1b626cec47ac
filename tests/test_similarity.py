"""Check similarity searches against brute-force pairwise comparison."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from lineloom.operators import similar_names
from lineloom.operators.similar_names import (
    find_candidate_pairs,
    name_signatures,
    near_duplicate_report_names,
)
from lineloom.operators.similar_workspaces import similar_workspaces
from lineloom.plans.staging import stage_and_count
from lineloom.schemas import TABLE_SCHEMAS
from tests.brute_force import edit_distance
from tests.support import assert_same_rows, make_df


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", *alphabet]) + name[pos + rng.randrange(2) :]
    return name


def test_near_duplicate_names_are_exactly_those_within_two_edits(spark):
    rng = random.Random(0)
    base_names = {
        "dense": ["", "a", "abab", "aaaaaa"],
        "wide": ["Żółć😀 Q1", "  Sales\t\r\nEU ", "a\0b"],
        "long": ["x" + " and so on" * 8, "and so on " * 8 + "y"],
    }
    reports = [
        (
            f"r{rng.randrange(200)}",
            workspace_id,
            add_typos(rng, rng.choice(names), "abŻ😀😁 \0"),
            None,
        )
        for workspace_id, names in base_names.items()
        for _ in range(30 if workspace_id == "long" else 150)
    ]
    reports += [
        ("r0", f"pair{n}", add_typos(rng, "abaab", "ab"), None)
        for n in range(150)
        for _ in range(2)
    ]
    reports += [("r1", "dense", None, None), ("r1", "elsewhere", "abab", None)]

    report_ids_by_key = defaultdict(set)
    for report_id, workspace_id, name, _ in reports:
        if normalized := re.sub(r"[ \t\r\n]+", " ", (name or "").lower()).strip(" "):
            report_ids_by_key[workspace_id, normalized].add(report_id)
    expected = [
        (
            a[0],
            a[1],
            b[1],
            distance,
            len(report_ids_by_key[a]),
            len(report_ids_by_key[b]),
        )
        for a, b in combinations(sorted(report_ids_by_key), 2)
        if a[0] == b[0] and (distance := edit_distance(a[1], b[1])) <= 2
    ]
    assert len(expected) > 1000
    assert_same_rows(
        near_duplicate_report_names(make_df(spark, TABLE_SCHEMAS["reports"], reports)),
        expected,
    )
    signature_matches = near_duplicate_report_names(
        make_df(spark, TABLE_SCHEMAS["reports"], reports), few_names=0
    )
    assert_same_rows(signature_matches, expected)


def test_signature_and_candidate_counts_are_bounded_for_many_similar_long_names(spark):
    rng = random.Random(2)
    original = rng.choices("abcdefgh", k=1000)
    variants = []
    for key in range(1000):
        typos = dict(zip(rng.sample(range(1000), 2), rng.choices("uvwxyz", k=2)))
        variants.append(
            (
                "w",
                "".join(typos.get(pos, letter) for pos, letter in enumerate(original)),
                key,
            )
        )
    names_df = make_df(spark, "workspace_id string, name string, key int", variants)
    signatures, signature_count = stage_and_count(name_signatures(names_df))
    assert signature_count < 500 * len(variants) and find_candidate_pairs(
        signatures
    ).count() < 20 * len(variants)


@pytest.mark.parametrize("threshold", [0.7, 0.5])
def test_finds_all_similar_workspaces_despite_duplicates_and_common_accounts(
    spark, threshold
):
    rng, member_sets = random.Random(1), {}
    for group in range(12):
        base_members = {
            f"p{n}@example.com" for n in rng.sample(range(60), rng.randrange(3, 16))
        }
        for variant in range(8):
            toggled_members = {
                f"p{n}@example.com" for n in rng.sample(range(60), rng.randrange(3))
            }
            member_sets[f"w{group}-{variant}"] = (base_members ^ toggled_members) | {
                "service@example.com"
            }
    members = [
        (w, None, rng.choice([email.upper(), email]), None)
        for w, emails in member_sets.items()
        for email in sorted(emails)
    ]
    members += members[:40] + [
        (w, "Admin", identifier, None)
        for w in member_sets
        for identifier in ("app", None)
    ]

    eligible = sorted(item for item in member_sets.items() if len(item[1]) >= 5)
    scored_pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    ]
    actual = similar_workspaces(
        make_df(spark, TABLE_SCHEMAS["workspace_users"], members), threshold
    )
    assert_same_rows(actual, [pair for pair in scored_pairs if pair[3] >= threshold])


def test_signature_search_is_used_only_for_workspaces_with_many_names(
    spark, monkeypatch
):
    signature_inputs = []
    names_by_workspace = {"few": ["ab", "abc"], None: ["sales", "sale", "other"]}
    monkeypatch.setattr(
        similar_names,
        "name_signatures",
        lambda df: signature_inputs.append(df) or name_signatures(df),
    )
    reports = [
        ("r", workspace_id, name, None)
        for workspace_id, names in names_by_workspace.items()
        for name in names
    ]
    actual = near_duplicate_report_names(
        make_df(spark, TABLE_SCHEMAS["reports"], reports), few_names=2
    )
    assert_same_rows(
        actual, [("few", "ab", "abc", 1, 1, 1), (None, "sale", "sales", 1, 1, 1)]
    )
    assert_same_rows(signature_inputs[0].select("name"), zip(names_by_workspace[None]))
