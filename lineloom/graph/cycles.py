"""Strongly connected components by trimming and bidirectional label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, semi_join, union_all
from lineloom.plans.staging import stage_and_count, iterate_until_converged

# Trimming takes one iteration per layer, so continue only while each keeps less than this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.9


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges that cannot be on a cycle because ``src`` has no incoming edge or ``dst`` has no outgoing edge."""
    edges, edge_count = stage_and_count(edges)
    while edge_count:
        with_incoming_df = edges.select(F.col("dst").alias("src")).distinct()
        with_outgoing_df = edges.select(F.col("src").alias("dst")).distinct()
        previous_count = edge_count
        edges, edge_count = stage_and_count(
            semi_join(semi_join(edges, with_incoming_df), with_outgoing_df)
        )
        if edge_count >= previous_count * _TRIM_RATIO_THRESHOLD:
            break
    return edges, edge_count


def _find_min_reachable(edges: DataFrame, seed: int) -> DataFrame:
    """Find each vertex's lowest-hash ancestor (``above``) and descendant (``below``), including itself.

    Labels propagate to a vertex from its neighbours and from its current minimum. This pointer jumping lets
    labels cross a long chain in a logarithmic number of iterations.
    """
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (downwards, teller, vertex)"
    )

    def propagate_labels(state: DataFrame) -> DataFrame:
        shortcut_edges = state.selectExpr(
            "downwards", "found.vertex AS teller", "vertex", "found AS had"
        )
        messages = state.selectExpr("downwards", "vertex AS teller", "found")
        return (
            join_on(
                union_all([bidirectional_edges, shortcut_edges]),
                messages,
                ["downwards", "teller"],
            )
            .groupBy("downwards", "vertex")
            .agg(
                F.min("found").alias("found"),
                F.expr("min(found) < min(had) AS changed"),
            )
        )

    candidates = bidirectional_edges.selectExpr(
        "downwards",
        "stack(3, vertex, teller, vertex, vertex, teller, teller) AS (vertex, of)",
    )
    min_hash_candidate = F.expr(
        f"min(struct(xxhash64({seed}, of) AS turn, of AS vertex)) AS found"
    )
    return (
        iterate_until_converged(
            candidates.groupBy("downwards", "vertex").agg(min_hash_candidate),
            propagate_labels,
        )
        .groupBy("vertex")
        .agg(
            F.expr("max(IF(downwards, found.vertex, NULL)) AS above"),
            F.expr("max(IF(downwards, NULL, found.vertex)) AS below"),
        )
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, label`` rows in which mutually reachable vertices share a label.

    Every vertex on a cycle is included; others may be omitted. A vertex whose lowest-hash ancestor is also its
    lowest-hash descendant belongs to that ancestor's component. All members of a component share both values, so
    edges whose endpoints differ on either are dropped, and the search repeats on the small remaining subgraph.
    """
    component_dfs = [edges.selectExpr("src AS vertex", "src AS label").limit(0)]
    edges, edge_count = _trim_acyclic_edges(edges)
    while edge_count:
        min_reachable_df = _find_min_reachable(edges, seed=len(component_dfs))
        component_dfs.append(
            min_reachable_df.where("above = below").selectExpr(
                "vertex", "above AS label"
            )
        )
        unassigned_df = min_reachable_df.where("above != below")
        labelled_edges = join_on(
            edges, unassigned_df.withColumnRenamed("vertex", "src"), ["src"]
        )
        edges, edge_count = _trim_acyclic_edges(
            semi_join(
                labelled_edges, unassigned_df.withColumnRenamed("vertex", "dst")
            ).select("src", "dst")
        )
    return union_all(component_dfs)
