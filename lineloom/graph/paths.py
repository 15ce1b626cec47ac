"""Reachability, shortest paths and longest paths on directed graphs, with no depth limit."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.staging import stage, stage_and_count, iterate_until_converged

# Most searches converge within this many iterations. Only deeper ones incur the cost of extra optimizations.
_SHALLOW_DEPTH = 8


def find_reachable(
    edges: DataFrame, origins: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``origin, dst, hops`` for every other vertex reachable from each origin. Edges must be distinct.

    ``origins`` defaults to all vertices. The ``scope`` columns identify independent graphs, which are searched
    together. The search is breadth-first: each iteration expands only the pairs found by the previous one.
    """
    edges = stage(edges.where("src != dst"))
    key_columns = [*scope, "origin", "dst"]
    frontier = edges.withColumnRenamed("src", "origin")
    if origins is not None:
        frontier = stage(semi_join(frontier, origins))
    visited = frontier.select(*key_columns, F.lit(1).alias("hops"))
    for hops in count(2):
        neighbors = join_on(
            frontier.withColumnRenamed("dst", "src"), edges, [*scope, "src"]
        )
        unvisited = anti_join(
            neighbors.where("origin != dst").select(*key_columns).distinct(),
            visited.select(*key_columns),
        )
        frontier, frontier_size = stage_and_count(unvisited)
        if not frontier_size:
            return visited
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(hops)))
        if hops % _SHALLOW_DEPTH == 0:
            visited = stage(visited)


def _with_shortcuts(edges: DataFrame, max_length: int) -> DataFrame:
    """Add one shortcut edge per vertex for each length 2, 4, 8, ... to traverse chains in fewer iterations."""
    walks = [stage(edges.groupBy("src", "length").agg(F.min("dst").alias("dst")))]
    length, remaining = 1, True
    while remaining and length * 2 <= max_length:
        length *= 2
        joined = join_on(
            walks[-1].selectExpr("src AS start", "dst AS src"), walks[-1], ["src"]
        )
        shortcuts = joined.where("start != dst").selectExpr(
            "start AS src", "dst", f"{length}L AS length"
        )
        shortcuts, remaining = stage_and_count(shortcuts)
        walks.append(shortcuts)
    return stage(union_all([edges, *walks[1:]]))


def nearest_starts(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``vertex, hops, start`` with each reachable vertex's nearest start. Ties go to the smallest start."""
    weighted_edges, edge_count = stage_and_count(
        edges.selectExpr("src", "dst", "1L AS length")
    )
    iteration_counter = count(1)

    def relax_edges(state: DataFrame) -> DataFrame:
        nonlocal weighted_edges
        if next(iteration_counter) == _SHALLOW_DEPTH:
            weighted_edges = _with_shortcuts(weighted_edges, edge_count)
        frontier = state.where("changed").selectExpr("vertex AS src", "best")
        candidates = join_on(weighted_edges, frontier, ["src"]).selectExpr(
            "dst AS vertex", "struct(best.hops + length AS hops, best.start) AS best"
        )
        return (
            union_all([candidates, state.selectExpr("vertex", "best", "best AS had")])
            .groupBy("vertex")
            .agg(
                F.min("best").alias("best"),
                F.expr("NOT min(best) <=> min(had) AS changed"),
            )
        )

    initial_state = starts.selectExpr(
        "vertex", "struct(0L AS hops, vertex AS start) AS best", "true AS changed"
    )
    return iterate_until_converged(initial_state, relax_edges).select(
        "vertex", "best.*"
    )


def longest_paths(edges: DataFrame) -> DataFrame:
    """Return ``vertex, depth`` with the length of the longest path from each vertex. The graph must be acyclic.

    Uses pointer jumping: each iteration continues from the end of a vertex's longest known path, so known
    lengths double along a chain.
    """
    weighted_edges = stage(
        edges.selectExpr("src AS vertex", "dst AS via", "1 AS length")
    )

    def extend_paths(state: DataFrame) -> DataFrame:
        prefixes = state.selectExpr(
            "vertex", "last AS via", "depth AS length", "depth AS had"
        )
        suffixes = state.selectExpr("vertex AS via", "depth", "last")
        return (
            join_on(union_all([weighted_edges, prefixes]), suffixes, ["via"])
            .groupBy("vertex")
            .agg(
                F.expr("max(struct(length + depth AS depth, last)) AS best"),
                F.max("had").alias("had"),
            )
            .selectExpr("vertex", "best.*", "best.depth > had AS changed")
        )

    vertices = weighted_edges.selectExpr(
        "explode(array(vertex, via)) AS vertex"
    ).distinct()
    return iterate_until_converged(
        vertices.selectExpr("vertex", "0 AS depth", "vertex AS last"), extend_paths
    ).drop("last")
