"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineloom.graph.shapes import symmetrize_edges, relabel_column, relabel_edges
from lineloom.plans.joins import join_on
from lineloom.plans.staging import (
    release_staged,
    stage,
    stage_and_count,
    stage_and_clean_up,
)

_SALT_BUCKETS = 1024


def _assign_local_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign a shared label to each cluster of nearby vertices.

    Every vertex points to its neighbour with the lowest hash. Pointer chains quickly end in a two-vertex cycle,
    so taking the lower hash of two successive hops gives the same label to every vertex that reaches the cycle.
    All leaves of a hub reach it in one step, and a chain shrinks by a constant factor regardless of its ids.
    """
    min_hash_neighbour = F.min_by("dst", F.xxhash64(F.lit(seed), "dst")).alias("label")
    pointers = stage(
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("vertex"))
        .agg(min_hash_neighbour)
    )
    hops = relabel_column(
        relabel_column(pointers, "label", pointers).withColumn("next", F.col("label")),
        "next",
        pointers,
    )
    label_expr = f"IF(xxhash64({seed}, label) <= xxhash64({seed}, next), label, next)"
    return hops.selectExpr("vertex", f"{label_expr} AS label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, label`` for every vertex with an edge. Vertices in the same component share a label.

    Each iteration merges neighbouring vertices and keeps only the edges between clusters, so the iteration count
    is logarithmic and each iteration processes a fraction of the previous one's edges.
    """

    def contract_graph() -> DataFrame:
        label_mappings = []
        graph, edges_remaining = stage(edges), True
        while edges_remaining:
            label_mappings.append(_assign_local_labels(graph, seed=len(label_mappings)))
            previous_graph = graph
            inter_cluster_edges = relabel_edges(graph, label_mappings[-1]).where(
                "src != dst"
            )
            graph, edges_remaining = stage_and_count(
                inter_cluster_edges.selectExpr(
                    "least(src, dst) AS src", "greatest(src, dst) AS dst"
                ).distinct()
            )
            release_staged(previous_graph)
        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            labels = relabel_column(mapping, "label", labels)
        return labels

    return stage_and_clean_up(edges.sparkSession, contract_graph)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Set each component's ``label`` to its minimum vertex and add the component's ``size``.

    One component often holds most vertices, so labels are salted to avoid skew and the window combines only
    per-bucket aggregates.
    """
    salted_df = labels.withColumn("_share", F.pmod(F.xxhash64("vertex"), _SALT_BUCKETS))
    bucket_stats = salted_df.groupBy("label", "_share").agg(
        F.min("vertex").alias("least"), F.count("*").alias("size")
    )
    window = Window.partitionBy("label")
    bucket_stats = bucket_stats.withColumns(
        {"least": F.min("least").over(window), "size": F.sum("size").over(window)}
    )
    return (
        join_on(salted_df, bucket_stats, ["label", "_share"])
        .withColumn("label", F.col("least"))
        .drop("least", "_share")
    )
