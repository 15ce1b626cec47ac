"""Resolve the workspaces of each archived node. An archive stores only links, not workspace assignments.

Each link or node is one row with a ``times`` array of the snapshots that contain it, so it is traversed once
however many snapshots it spans. The largest group held in memory has one entry per snapshot.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.links import split_links
from lineloom.plans.joins import join_on, union_all
from lineloom.plans.staging import release_staged, stage, stage_and_count
from lineloom.schemas import NODE_KEY_COLUMNS

_LEVELS_PER_TABLE = 16

# collect_set drops nulls, so this sentinel represents a null timestamp.
_NULL_TIME_SENTINEL = -(2**63)


def _collect_times(df: DataFrame) -> DataFrame:
    """Group by all columns except ``time`` and collect its distinct values into ``times``."""
    return df.groupBy(*df.drop("time").columns).agg(
        F.collect_set("time").alias("times")
    )


def _join_on_shared_times(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join two DataFrames, returning one row per ``time`` in the intersection of their ``times`` arrays."""
    joined_df = join_on(
        left_df, right_df.withColumnRenamed("times", "theirs"), join_keys
    )
    return joined_df.withColumn(
        "time", F.explode(F.array_intersect("times", "theirs"))
    ).drop("times", "theirs")


def _filter_unassigned(df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep only the ``times`` at which a node has no workspace in ``assignments``, dropping rows with none left."""
    assigned_df = _collect_times(
        assignments.select(*NODE_KEY_COLUMNS, F.explode("times").alias("time"))
    ).withColumnRenamed("times", "placed")
    unassigned_times = F.coalesce(F.array_except("times", "placed"), "times")
    joined_df = join_on(df, assigned_df, NODE_KEY_COLUMNS, "left")
    return (
        joined_df.withColumn("times", unassigned_times)
        .where("size(times) > 0")
        .drop("placed")
    )


def _find_nearest_workspaces(df: DataFrame) -> DataFrame:
    """Return ``workspace_id, hops, times`` for each node's nearest workspaces along ``parent`` links.

    Runs a multi-source breadth-first search from all workspaces in all snapshots, one hop per iteration. The links
    of visited nodes are removed, so each link is traversed at most once per snapshot and cycles cannot loop forever.
    """
    is_workspace = F.col("type") == "workspaces"
    parent_id = F.explode(split_links(F.col("parent"))).alias("entry")
    links, pending_count = stage_and_count(
        _collect_times(
            df.where(~is_workspace).select("time", *NODE_KEY_COLUMNS, parent_id)
        )
    )
    frontier = _collect_times(
        df.where(is_workspace).selectExpr(
            "time", *NODE_KEY_COLUMNS, "id AS workspace_id", "0 AS hops"
        )
    )
    levels = [frontier]
    while pending_count:
        next_hops = frontier.selectExpr(
            "id AS entry", "workspace_id", "hops + 1 AS hops", "times"
        )
        frontier, frontier_count = stage_and_count(
            _collect_times(
                _join_on_shared_times(links, next_hops, ["entry"]).drop("entry")
            )
        )
        if not frontier_count:
            break
        levels = (
            [stage(union_all(levels)), frontier]
            if len(levels) == _LEVELS_PER_TABLE
            else [*levels, frontier]
        )
        previous_links = links
        links, pending_count = stage_and_count(_filter_unassigned(links, frontier))
        release_staged(previous_links)
    release_staged(links)
    return union_all(levels)


def node_workspaces(archive_df: DataFrame) -> DataFrame:
    """Return ``snapshot_ts, type, id, workspace_id, hops, name`` for each node and workspace it belongs to.

    A workspace belongs to itself, and a user node to the workspaces that list it as a relative. Any other node
    belongs to its nearest workspaces along ``parent`` links, with no depth limit. An unassigned node has one row
    with nulls. Snapshots are resolved independently, and multiple rows for the same node are merged.
    """
    archive_df = archive_df.withColumn(
        "time", F.coalesce(F.unix_micros("snapshot_ts"), F.lit(_NULL_TIME_SENTINEL))
    )
    nodes = stage(
        _collect_times(
            archive_df.groupBy(*NODE_KEY_COLUMNS, "time").agg(
                F.min("name").alias("name")
            )
        )
    )
    members = archive_df.where("type = 'workspaces'").select(
        "time",
        F.lit("users").alias("type"),
        F.explode(split_links(F.col("relatives"))).alias("member"),
        F.col("id").alias("workspace_id"),
        F.lit(1).alias("hops"),
    )
    user_assignments = _collect_times(members.withColumnRenamed("member", "id"))
    assignments = (
        _find_nearest_workspaces(archive_df)
        .where("type != 'users'")
        .unionByName(user_assignments)
    )
    # One account can belong to a third of all workspaces, and an outer join could not split that skewed side.
    unassigned_nodes = (
        _filter_unassigned(nodes, assignments)
        .withColumn("time", F.explode("times"))
        .drop("times")
    )
    snapshot_ts = F.timestamp_micros(
        F.nullif("time", F.lit(_NULL_TIME_SENTINEL))
    ).alias("snapshot_ts")
    result_df = union_all(
        [
            _join_on_shared_times(assignments, nodes, list(NODE_KEY_COLUMNS)),
            unassigned_nodes,
        ]
    )
    return result_df.select(
        snapshot_ts, *NODE_KEY_COLUMNS, "workspace_id", "hops", "name"
    )
