"""Classify node changes per snapshot pair, and derive notification recipients, diagram nodes and corrections.

Nodes are merged as in :mod:`lineloom.operators.snapshots`, but links are compared individually, so that a
high-degree node is distributed across many tasks. A snapshot without rows is treated as empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.links import distinct_list, split_links, link_list
from lineloom.operators.diff import on_both_sides
from lineloom.operators.snapshots import SnapshotPair, filter_snapshots, get_pair_times
from lineloom.plans.joins import join_on, semi_join, union_all
from lineloom.plans.run_times import create_times_table
from lineloom.plans.staging import stage
from lineloom.schemas import LINK_COLUMNS, NODE_KEY_COLUMNS, NODE_VALUE_COLUMNS

# Diagram fill colors by node status: green, red, amber and grey.
STATUS_FILLS = {
    "added": "#8fd694",
    "removed": "#f28b82",
    "changed": "#fdd663",
    "context": "#e8eaed",
}

_ADMIN_PREFIX = "Admin:"


def _build_comparison_sides(df: DataFrame, pairs: Sequence[SnapshotPair]) -> DataFrame:
    pair_table = create_times_table(
        df.sparkSession, ["previous_ts", "snapshot_ts"], pairs
    )
    return on_both_sides(
        filter_snapshots(df, get_pair_times(pairs)), pair_table, "snapshot_ts"
    )


def _drop_unchanged_nodes(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop nodes whose rows are identical in both snapshots to avoid exploding their links."""
    is_new = F.col("is_new")
    # Repartition by key so that the aggregation and the window share one shuffle.
    rows = sides.repartition(*keys).groupBy(*keys, *NODE_VALUE_COLUMNS)
    rows = rows.agg(
        F.array_distinct(F.array(F.min(is_new), F.max(is_new))).alias("sides")
    )
    rows = rows.withColumn(
        "fewest", F.min(F.size("sides")).over(Window.partitionBy(*keys))
    )
    return rows.where("fewest = 1").select(
        *keys, *NODE_VALUE_COLUMNS, F.explode("sides").alias("is_new")
    )


def _compare_node_and_link_presence(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag whether each node and link exists ``now`` and ``before``. Node rows have a null ``kind``."""

    def build_link_structs(kind: str) -> Column:
        targets = split_links(F.col(kind))
        return F.transform(
            targets,
            lambda target: F.struct(F.lit(kind).alias("kind"), target.alias("target")),
        )

    node_entry = F.expr(
        "array(named_struct('kind', string(NULL), 'target', string(NULL)))"
    )
    is_new = F.col("is_new")
    name = F.when(F.isnull("kind"), F.col("name"))
    return (
        sides.select(
            *keys,
            "is_new",
            "name",
            F.inline_outer(F.concat(node_entry, *map(build_link_structs, LINK_COLUMNS)))
        )
        .groupBy(*keys, "kind", "target")
        .agg(
            F.bool_or(is_new).alias("now"),
            F.bool_or(~is_new).alias("before"),
            F.min(F.when(is_new, name)).alias("new_name"),
            F.min(F.when(~is_new, name)).alias("old_name"),
        )
    )


def _classify_node_changes(presence: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, change, name`` per node. Unchanged links have no effect and are dropped before the shuffle."""
    differs = (F.col("now") != F.col("before")) | ~F.col("new_name").eqNullSafe(
        F.col("old_name")
    )
    change = (
        F.when(~F.bool_or("before"), "added")
        .when(~F.bool_or("now"), "removed")
        .when(F.bool_or(differs), "changed")
        .otherwise("unchanged")
    )
    name = F.when(F.bool_or("now"), F.min("new_name")).otherwise(F.min("old_name"))
    return (
        presence.where(F.isnull("kind") | differs)
        .groupBy(*keys)
        .agg(change.alias("change"), name.alias("name"))
    )


def assign_change_recipients(
    nodes: DataFrame, pairs: Sequence[SnapshotPair]
) -> DataFrame:
    """Return one row per change and workspace administrator. ``nodes`` needs ``snapshot_ts`` and ``workspace_id``.

    ``recipient`` is a lowercase address, or null if the workspace has no administrator. Administrators from both
    snapshots are included, so people are also notified when they lose the role or their workspace is removed.
    """
    scope = ["snapshot_ts", "workspace_id"]
    keys = [*scope, *NODE_KEY_COLUMNS]
    sides = _build_comparison_sides(nodes, pairs)
    changes = _classify_node_changes(
        _compare_node_and_link_presence(_drop_unchanged_nodes(sides, keys), keys), keys
    ).where("change != 'unchanged'")
    admins = sides.where(
        (F.col("type") == "users") & F.col("id").startswith(_ADMIN_PREFIX)
    )
    address = F.lower(F.substr("id", F.lit(len(_ADMIN_PREFIX) + 1)))
    return join_on(
        changes,
        admins.select(*scope, address.alias("recipient")).distinct(),
        scope,
        "left",
    )


def changes_in_context(df: DataFrame, pair: SnapshotPair) -> DataFrame:
    """Return a pair's added, removed and changed nodes, plus their unchanged neighbors with status ``context``.

    Links from both snapshots are included so that removed links stay visible, but only between returned nodes.
    """
    presence = stage(
        _compare_node_and_link_presence(
            _build_comparison_sides(df, [pair]), NODE_KEY_COLUMNS
        )
    )
    nodes = stage(_classify_node_changes(presence, NODE_KEY_COLUMNS))
    links = presence.where("kind IS NOT NULL").select(
        *NODE_KEY_COLUMNS, "kind", "target"
    )
    changed = nodes.where("change != 'unchanged'")
    unchanged = nodes.where("change = 'unchanged'")

    def get_outgoing_links(candidate_links: DataFrame, sources: DataFrame) -> DataFrame:
        return semi_join(candidate_links, sources.select(*NODE_KEY_COLUMNS))

    def get_incoming_links(targets: DataFrame) -> DataFrame:
        return semi_join(links, targets.selectExpr("id AS target"))

    out_neighbors = semi_join(
        unchanged,
        get_outgoing_links(links, changed).selectExpr("target AS id").distinct(),
    )
    in_neighbors = semi_join(
        unchanged, get_incoming_links(changed).select(*NODE_KEY_COLUMNS).distinct()
    )
    context = (
        out_neighbors.unionByName(in_neighbors)
        .distinct()
        .withColumn("change", F.lit("context"))
    )
    diagram_nodes = stage(
        changed.unionByName(context).withColumnRenamed("change", "status")
    )

    link_aggs = (
        distinct_list(F.when(F.col("kind") == kind, F.col("target"))).alias(kind)
        for kind in LINK_COLUMNS
    )
    nodes_with_links = diagram_nodes.join(
        get_outgoing_links(get_incoming_links(diagram_nodes), diagram_nodes)
        .groupBy(*NODE_KEY_COLUMNS)
        .agg(*link_aggs),
        list(NODE_KEY_COLUMNS),
        "left",
    )
    fills = F.map_from_arrays(
        F.lit(list(STATUS_FILLS)), F.lit(list(STATUS_FILLS.values()))
    )
    link_lists = (link_list(kind).alias(kind) for kind in LINK_COLUMNS)
    return nodes_with_links.select(
        *NODE_KEY_COLUMNS,
        "status",
        "name",
        *link_lists,
        fills[F.col("status")].alias("fill")
    )


def corrections(reported: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the reported and actual change types for nodes where they differ; a missing change is ``none``."""
    keys = ["snapshot_ts", *NODE_KEY_COLUMNS]
    sides = {"reported": reported, "actual": actual}
    return (
        union_all(
            changes.select(*keys, F.col("change").alias(side))
            for side, changes in sides.items()
        )
        .groupBy(*keys)
        .agg(*(F.coalesce(F.min(side), F.lit("none")).alias(side) for side in sides))
        .where("reported != actual")
    )
