"""Tests comparing graph algorithms with pure-Python references on long chains, stars and random graphs."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest
from lineloom.graph.components import connected_components, canonicalize_labels
from lineloom.graph.cycles import strong_components
from lineloom.graph.paths import longest_paths, nearest_starts, find_reachable
from lineloom.plans.staging import short_lived_stages
from lineloom.queries import graphs
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_data_dir,
    make_df,
    run_sql,
    to_tuples,
    write_tables,
)


def chain(prefix, length):
    return list(pairwise(f"{prefix}{n:04}" for n in range(length)))


def make_random_edges(prefix, num_vertices, max_edges, seed=0):
    rng = random.Random(seed)
    pairs = {tuple(rng.sample(range(num_vertices), 2)) for _ in range(max_edges)}
    return [(f"{prefix}{a:04}", f"{prefix}{b:04}") for a, b in sorted(pairs)]


CYCLE_EDGES = [*chain("ring", 150), ("ring0149", "ring0000")]
LINKED_PAIR_EDGES = [*chain("pair", 60), *((b, a) for a, b in chain("pair", 60)[::2])]
STAR_EDGES = [(f"leaf{n}", "hub") for n in range(200)]
MIXED_EDGES = [
    *chain("line", 300),
    *CYCLE_EDGES,
    *LINKED_PAIR_EDGES,
    *STAR_EDGES,
    *make_random_edges("t", 80, 110),
    ("t0001", "line0000"),
]


def make_edge_df(spark, edges):
    return make_df(spark, "src string, dst string", edges)


def run_with_pass_limit(limit, algorithm, *dfs):
    """Return the algorithm's rows, asserting it stages fewer than `limit` tables (set well below the chain length)."""
    with short_lived_stages(dfs[0].sparkSession) as get_staged_count:
        result = to_tuples(algorithm(*dfs))
        assert get_staged_count() < limit
    return result


def test_connected_components(spark):
    actual = brute_force.groups(
        run_with_pass_limit(25, connected_components, make_edge_df(spark, MIXED_EDGES))
    )
    assert actual == brute_force.find_connected_components(
        {vertex for edge in MIXED_EDGES for vertex in edge}, MIXED_EDGES
    )


def test_strong_components(spark):
    adjacency = brute_force.build_adjacency(MIXED_EDGES)
    distances = {
        vertex: brute_force.compute_distances(adjacency, vertex)
        for edge in MIXED_EDGES
        for vertex in edge
    }
    expected = {
        frozenset(other for other in reachable if vertex in distances[other])
        for vertex, reachable in distances.items()
    }
    actual = brute_force.groups(
        run_with_pass_limit(100, strong_components, make_edge_df(spark, MIXED_EDGES))
    )
    assert {group for group in actual if len(group) > 1} == {
        group for group in expected if len(group) > 1
    }


def test_longest_paths(spark):
    edges = sorted(
        {
            *chain("line", 300),
            *map(tuple, map(sorted, make_random_edges("t", 60, 150))),
            ("line0002", "line0200"),
        }
    )
    adjacency = brute_force.build_adjacency(edges)
    get_depth = cache(
        lambda vertex: 1 + max(map(get_depth, adjacency.get(vertex, ())), default=-1)
    )
    vertices = sorted({vertex for edge in edges for vertex in edge}, reverse=True)
    actual = run_with_pass_limit(25, longest_paths, make_edge_df(spark, edges))
    assert_same_rows(actual, [(vertex, get_depth(vertex)) for vertex in vertices])


def test_nearest_starts(spark):
    starts = ["alone", "ring0007", "t0001", "t0002", "t0003"]
    adjacency = brute_force.build_adjacency(MIXED_EDGES)
    nearest = {}
    for start in starts:
        for vertex, hops in brute_force.compute_distances(adjacency, start).items():
            nearest[vertex] = min(nearest.get(vertex, (hops, start)), (hops, start))
    starts_df = make_df(spark, "vertex string", [(start,) for start in starts])
    actual = run_with_pass_limit(
        40, nearest_starts, make_edge_df(spark, MIXED_EDGES), starts_df
    )
    assert_same_rows(
        actual,
        [(vertex, *hops_and_start) for vertex, hops_and_start in nearest.items()],
    )


def test_find_reachable_handles_cycles_and_deep_paths(spark):
    edges = [*chain("line", 11), *make_random_edges("t", 12, 25), ("t0001", "t0001")]
    adjacency = brute_force.build_adjacency(edges)
    expected = [
        (a, b, hops)
        for a in adjacency
        for b, hops in brute_force.compute_distances(adjacency, a).items()
        if hops
    ]
    assert_same_rows(find_reachable(make_edge_df(spark, edges)), expected)


@pytest.fixture(scope="module")
def asset_graph(awkward_tables):
    tables = awkward_tables
    assets = {
        (kind, row[0])
        for kind in ("dataflows", "datasets", "reports", "dashboards")
        for row in tables[kind]
    }
    edges = {(("reports", row[0]), ("datasets", row[3])) for row in tables["reports"]}
    edges |= {(("dashboards", row[0]), ("reports", row[2])) for row in tables["tiles"]}
    edges |= {(("dashboards", row[0]), ("datasets", row[3])) for row in tables["tiles"]}
    edges |= {
        (("datasets", row[0]), ("dataflows", row[2]))
        for row in tables["datasets_upstreamdataflows"]
    }
    return assets, [edge for edge in edges if assets.issuperset(edge)]


def test_lineage_components(spark, awkward_dir, asset_graph):
    components = brute_force.find_connected_components(*asset_graph)
    expected = [
        (*asset, min(i for _, i in component), len(component))
        for component in components
        for asset in component
    ]
    assert_same_rows(graphs.lineage_components(spark, awkward_dir), expected)


def test_asset_importance_matches_reference_pagerank(spark, awkward_dir, asset_graph):
    scores = {
        (kind, i): score
        for kind, i, score in to_tuples(graphs.asset_importance(spark, awkward_dir))
    }
    assert scores == pytest.approx(brute_force.pagerank(*asset_graph), rel=1e-12)


def write_synthetic_domains(folder):
    domain_edges = [
        edge
        for domain in range(8)
        for edge in make_random_edges(f"d{domain}-", 20, 50, seed=domain)
    ]
    rng = random.Random(0)
    cross_edges = [
        (rng.choice(domain_edges)[0], rng.choice(domain_edges)[1]) for _ in range(80)
    ]
    hub_edges = [(src, "hub") for src, _ in domain_edges[::4]]
    rows = [
        ("d", src, "f", dst)
        for src, dst in [
            *domain_edges,
            *cross_edges,
            *hub_edges,
            *chain("line", 30),
            ("hub", None),
        ]
    ]
    return write_tables(folder, datasets_upstreamdataflows=rows)


@pytest.mark.parametrize("scale", ["sf0.1", "sf0.001", None])
def test_communities_are_connected_with_modularity_close_to_sequential_louvain(
    spark, tmp_path, scale
):
    data_dir = get_data_dir(scale) if scale else write_synthetic_domains(tmp_path)
    edge_columns = "least(workspace_id, workspace_object_id) AS a, greatest(workspace_id, workspace_object_id) AS b"
    edges = to_tuples(
        run_sql(
            data_dir,
            f"SELECT DISTINCT {edge_columns} FROM datasets_upstreamdataflows WHERE a <> b",
        )
    )
    rows = to_tuples(graphs.workspace_communities(spark, data_dir))
    labels = {row[0]: row[2] for row in rows}
    degrees = Counter(vertex for edge in edges for vertex in edge)

    components = brute_force.find_connected_components(
        degrees, [(a, b) for a, b in edges if labels[a] == labels[b]]
    )
    assert_same_rows(
        rows,
        [
            (v, degrees[v], min(group), len(group))
            for group in components
            for v in group
        ],
    )
    assert brute_force.modularity(edges, labels) >= 0.9 * brute_force.modularity(
        edges, brute_force.louvain(edges)
    )


def test_canonicalize_labels_distributes_skewed_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    labels_df = session.range(4000).selectExpr(
        "id AS vertex", "IF(id < 10, 7, 99) AS label"
    )
    relabeled_rows = (
        canonicalize_labels(labels_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert Counter((row.label, row.size) for row in relabeled_rows) == {
        (0, 10): 10,
        (10, 3990): 3990,
    }
    assert max(Counter(row.task for row in relabeled_rows).values()) < 1000
