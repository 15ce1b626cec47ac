"""Exact set similarity join on workspace membership, using prefix filtering (Xiao et al., 2008).

Each workspace's members are sorted by ascending frequency. Two sets with enough overlap must share a member in
their prefixes, so only the prefixes are joined. An account in thousands of workspaces sorts last and generates no
candidates, but still counts when a candidate pair's overlap is computed.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.sets import set_fingerprint
from lineloom.operators.access import memberships
from lineloom.plans.joins import join_on, semi_join, union_all
from lineloom.plans.numbering import number_rows
from lineloom.plans.staging import stage


def _find_candidate_pairs(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``small, large`` team pairs that pass the prefix and positional filters for ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    member_frequencies = members.groupBy("person").agg(F.count("*").alias("teams"))
    ranked_df = number_rows(
        join_on(members, member_frequencies, ["person"]),
        "rank",
        ["teams", "person"],
        within=["team"],
    )
    ranked_df = ranked_df.where("teams > 1").selectExpr(
        "person", "struct(size, team) AS of", "size - rank + 1 AS room"
    )
    small_prefixes = ranked_df.where(
        f"room * {numerator + denominator} >= of.size * {2 * numerator}"
    ).toDF("person", "small", "small_room")
    large_prefixes = ranked_df.where(
        f"room * {denominator} >= of.size * {numerator}"
    ).toDF("person", "large", "large_room")
    positional_filter = f"least(small_room, large_room) * {numerator + denominator} >= (small.size + large.size) * {numerator}"
    return (
        join_on(small_prefixes, large_prefixes, ["person"])
        .where(f"small < large AND {positional_filter}")
        .select("small", "large")
        .distinct()
    )


def _find_similar_teams(members: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    candidates = _find_candidate_pairs(members, threshold).selectExpr(
        "small.team", "large.team AS other", "small.size + large.size AS sizes"
    )
    return (
        semi_join(
            join_on(candidates, members, ["team"]),
            members.selectExpr("team AS other", "person"),
        )
        .groupBy("team", "other", "sizes")
        .agg(F.count("*").alias("shared"))
        .where(f"shared * {denominator} >= (sizes - shared) * {numerator}")
        .selectExpr("team", "other", "shared", "shared / (sizes - shared) AS jaccard")
    )


def similar_workspaces(
    workspace_users: DataFrame, min_jaccard: float = 0.7, min_members: int = 5
) -> DataFrame:
    """Find workspace pairs with at least ``min_members`` each and a Jaccard similarity of at least ``min_jaccard``.

    Workspaces with identical members are deduplicated into one ``team`` for the search, then expanded in the result.
    """
    all_memberships = stage(memberships(workspace_users))
    workspaces = (
        all_memberships.groupBy("workspace_id")
        .agg(F.count("*").alias("size"), set_fingerprint("person").alias("same_people"))
        .where(F.col("size") >= min_members)
    )
    teams = workspaces.groupBy("same_people").agg(F.min("workspace_id").alias("team"))
    workspace_teams = stage(
        join_on(workspaces, teams, ["same_people"]).select(
            "team", "workspace_id", "size"
        )
    )
    representatives = workspace_teams.where("team = workspace_id")
    members = join_on(all_memberships, representatives, ["workspace_id"]).drop(
        "workspace_id"
    )

    self_pairs = representatives.selectExpr(
        "team", "team AS other", "size AS shared", "1D AS jaccard"
    )
    team_pairs = union_all(
        [
            _find_similar_teams(
                members, Fraction(min_jaccard).limit_denominator(10**6)
            ),
            self_pairs,
        ]
    )
    pairs = join_on(
        team_pairs, workspace_teams.selectExpr("team", "workspace_id AS a"), ["team"]
    )
    pairs = join_on(
        pairs,
        workspace_teams.selectExpr("team AS other", "workspace_id AS b"),
        ["other"],
    )
    return pairs.where("team != other OR a < b").selectExpr(
        "least(a, b) AS workspace_a",
        "greatest(a, b) AS workspace_b",
        "shared",
        "jaccard",
    )
