"""PageRank on a layered graph, with one join per layer instead of one per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, union_all
from lineloom.plans.staging import stage, stage_and_measure


def _base_scores(
    mass_totals: list[float], iterations: int, damping: float
) -> list[float]:
    """Return the uniform base score of each iteration, last iteration first.

    Scores always sum to 1, so the base score evenly splits the mass not propagated from earlier iterations.
    """
    base_scores = []
    for _ in range(iterations + 1):
        propagated = sum(
            damping**k * mass_totals[k] * base
            for k, base in zip(range(1, len(mass_totals)), base_scores)
        )
        base_scores.insert(0, (1 - propagated) / mass_totals[0])
    return base_scores


def layered_pagerank(
    vertices: DataFrame, edges: DataFrame, layers: int, iterations: int, damping: float
) -> DataFrame:
    """Return ``vertex, score`` after exactly ``iterations`` PageRank steps. No path may exceed ``layers`` vertices.

    Each step gives all vertices a uniform base score (teleportation plus the scores of dangling vertices) and
    propagates the rest one hop. A score is therefore the sum over k of the base score from k steps earlier, times
    ``damping ** k``, times ``reach``: the mass received over k-hop paths when every vertex starts with 1. Paths
    are short, so a few joins compute the mass for every k, and the base scores are derived from its totals.
    """
    out_weights = edges.groupBy("src").agg((1 / F.count("*")).alias("share"))
    weighted_edges = stage(join_on(edges, out_weights, ["src"]))
    mass_by_hop = [vertices.withColumn("reach", F.lit(1.0))]
    mass_totals = [max(vertices.count(), 1)]
    for _ in range(1, layers):
        messages = join_on(
            weighted_edges, mass_by_hop[-1].withColumnRenamed("vertex", "src"), ["src"]
        )
        incoming_mass = messages.groupBy(F.col("dst").alias("vertex")).agg(
            F.expr("sum(reach * share) AS reach")
        )
        incoming_mass, total = stage_and_measure(incoming_mass, F.sum("reach"))
        mass_by_hop.append(incoming_mass)
        mass_totals.append(total or 0.0)
    contributions = (
        mass.select("vertex", (F.col("reach") * (base * damping**k)).alias("score"))
        for k, (mass, base) in enumerate(
            zip(mass_by_hop, _base_scores(mass_totals, iterations, damping))
        )
    )
    return union_all(contributions).groupBy("vertex").agg(F.sum("score").alias("score"))
