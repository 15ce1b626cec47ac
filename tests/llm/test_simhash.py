import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lineloom.llm.hamming import (
    SearchPlan,
    allocate_thresholds,
    link_fingerprints,
    partition_count,
)
from lineloom.llm.queries import near_duplicates
from lineloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import ODD_TEXTS, documents, generate_text, read_shared_column
from tests.support import assert_same_rows, get_data_dir, make_df, to_tuples


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_connected_components(vertices, edges):
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_pairs_within_distance(values, max_distance):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_fingerprint_df(spark, values):
    return make_df(spark, "fingerprint bigint", zip(values)).repartition(2)


@pytest.mark.parametrize(
    "text",
    [*ODD_TEXTS, "A b", "a b c d E", "É a b c d", generate_text(1, 70_000)],
    ids=lambda _: "text",
)
def test_simhash_matches_reference_implementation(text):
    assert simhash((text or "").encode(), 4) == signed(reference_simhash(text))


def test_thresholds_minimize_cost_without_false_negatives():
    costs = list(np.random.default_rng(1).random((3, 40, 6)).cumsum(axis=2) ** 3)
    for row, thresholds in enumerate(allocate_thresholds(costs).T):
        feasible = (
            choice
            for choice in product(range(-1, 5), repeat=3)
            if sum(choice) == 4 - 3 + 1
        )
        assert tuple(thresholds) == min(
            feasible,
            key=lambda choice: sum(c[row, t + 1] for c, t in zip(costs, choice)),
        )


def test_correlated_bits_are_grouped_into_one_skipped_partition(spark):
    rng = random.Random(2)
    correlated_mask = sum(1 << bit for bit in range(1, 64, 4))
    values = [
        signed(
            rng.getrandbits(64) & ~correlated_mask | correlated_mask * rng.randint(0, 1)
        )
        for _ in range(20_000)
    ]
    plan = SearchPlan(
        make_fingerprint_df(spark, values), len(values), max_distance=4, count=4
    )
    assert sorted(plan.partitions[0]) == list(range(1, 64, 4))
    assert set(plan.thresholds(np.array(values[:100]))[0]) == {-1}


def test_partition_count_decreases_as_fingerprint_count_grows():
    assert [partition_count(10**power, 4) for power in (3, 8, 11)] == [5, 3, 2]


@pytest.mark.parametrize(
    "distance, partitions, tile_size",
    [(4, None, 1024), (4, 3, 16), (4, 2, 64), (7, 5, 32), (0, None, 8)],
)
def test_connected_components_match_all_pairs_search(
    spark, distance, partitions, tile_size
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, 2**63]
    for _ in range(700):
        base = rng.choice(
            [0, rng.choice(values), rng.choice(values), rng.getrandbits(64)]
        )
        values.append(
            base
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 2))
            )
        )
    values = list(set(map(signed, values)))
    edges = to_tuples(
        link_fingerprints(
            make_fingerprint_df(spark, values), distance, partitions, tile_size
        )
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = [signed(1 << a | 1 << b) for a, b in combinations(range(64), 2)]
    edges = to_tuples(
        link_fingerprints(make_fingerprint_df(spark, values), 4, tile_size=256)
    )
    assert len(find_connected_components(values, edges)[3]) == len(values) and len(
        edges
    ) < 30 * len(values)


ODD_IDS = [7, 7, None, 3, 3, None, 9, 8]
ODD_COPIES = ["a b", "a b", "A  b", "other", "third", "alone", None, " "]


def test_grouping_handles_duplicate_rows_and_null_ids(spark):
    groups_df = find_near_duplicate_groups(
        documents(spark, ODD_COPIES, ODD_IDS)
    ).select("doc_id", "component_id")
    assert_same_rows(groups_df, zip(ODD_IDS, [7, 7, 7, 3, 3, None, 8, 8]))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        documents(spark, ODD_COPIES, ODD_IDS)
    ).select("doc_id", "text")
    assert_same_rows(
        deduplicated_df,
        [(7, "a b"), (3, "other"), (3, "third"), (None, "alone"), (8, " ")],
    )


def test_keeps_unique_texts_despite_filter_false_positives(spark):
    texts = [f"text {number}" for number in range(2000)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts + texts[:800])
    ).select("doc_id", "text")
    assert_same_rows(deduplicated_df, enumerate(texts))


def test_near_duplicates_query_matches_brute_force(spark):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in read_shared_column("documents", "text").items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    components = find_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(near_duplicates(spark, get_data_dir("sf0.001")), expected)
