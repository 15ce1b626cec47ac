"""Trace downstream lineage in stored snapshots."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.links import split_links
from lineloom.functions.sets import set_fingerprint
from lineloom.graph.paths import find_reachable
from lineloom.graph.shapes import relabel_column, relabel_edges
from lineloom.operators.history import Timeline, node_transitions
from lineloom.operators.impact import (
    CONSUMER_TYPES,
    HOT_KEY_THRESHOLD,
    count_distinct_consumers,
)
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.staging import stage
from lineloom.schemas import NODE_KEY_COLUMNS, SOURCE_TYPE_SUFFIX


def _filter_data_nodes(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("type").isin("workspaces", "users"))


def build_data_flow_edges(rows: DataFrame, *scope: str) -> DataFrame:
    """Return distinct upstream-to-downstream edges between node ids, within each ``scope``.

    A source lists its consumers as parents. A dataset lists its inputs as relatives, while a report or
    dashboard lists its inputs as parents. Entries that do not match a data node id are ignored.
    """
    nodes = _filter_data_nodes(rows)
    is_source = F.col("type").endswith(SOURCE_TYPE_SUFFIX)
    links = F.when(
        is_source | F.col("type").isin(*CONSUMER_TYPES), F.col("parent")
    ).when(F.col("type") == "datasets", F.col("relatives"))
    entries = nodes.select(
        *scope, *NODE_KEY_COLUMNS, F.explode(split_links(links)).alias("entry")
    )
    matched_entries = semi_join(
        entries, nodes.select(*scope, F.col("id").alias("entry")).distinct()
    )
    return matched_entries.select(
        *scope,
        F.when(is_source, F.col("id")).otherwise(F.col("entry")).alias("src"),
        F.when(is_source, F.col("entry")).otherwise(F.col("id")).alias("dst"),
    ).distinct()


def downstream_closure(snapshot: DataFrame) -> DataFrame:
    """Pair each node in a snapshot with all of its downstream nodes and the minimum hop count to each."""
    return find_reachable(build_data_flow_edges(snapshot)).selectExpr(
        "origin AS upstream_id", "dst AS downstream_id", "hops"
    )


def compute_shared_reachability(
    edges: DataFrame, origins: DataFrame, stop_nodes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the equivalence class (``origin``) of each ``step, id`` in ``origins``, and each class's reachable ``dst``.

    Nodes with the same successors reach the same nodes, so all sources of one dataset share a single traversal. The
    traversal does not continue past any ``step, id`` in ``stop_nodes``.
    """
    edges = stage(edges.where("src != dst"))
    origin_edges = semi_join(edges.withColumnRenamed("src", "id"), origins)
    # Fingerprints contain commas, so a class id cannot collide with a link target.
    classes = stage(
        origin_edges.groupBy("step", "id").agg(
            set_fingerprint("dst").cast("string").alias("origin")
        )
    )
    class_edges = (
        join_on(origin_edges, classes, ["step", "id"])
        .selectExpr("step", "origin AS src", "dst")
        .distinct()
    )
    traversable_edges = (
        edges
        if stop_nodes is None
        else anti_join(edges, stop_nodes.withColumnRenamed("id", "src"))
    )
    return classes, find_reachable(
        traversable_edges.unionByName(class_edges),
        classes.select("step", "origin").distinct(),
        ["step"],
    )


def count_dependants(
    edges: DataFrame,
    origins: DataFrame,
    consumers: DataFrame,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Count, by type, the other ``consumers`` reachable from each ``step, id`` in ``origins`` that has a successor.

    Traversal stops at *hubs*, nodes with an out-degree of at least ``hot_key_threshold``, so a hub's downstream nodes
    are listed once, as its *region*. A node reaches its own region and those of its downstream hubs, and their consumers
    are counted without materializing node-consumer pairs. The threshold does not affect the result.
    """

    def prefix_with_step(column: str, alias: str) -> Column:
        return F.concat_ws(":", "step", column).alias(alias)

    edges = stage(edges)
    out_degrees = edges.groupBy("step", F.col("src").alias("id")).count()
    hubs = stage(out_degrees.where(F.col("count") >= hot_key_threshold).drop("count"))
    classes, reachable = compute_shared_reachability(
        edges, origins.unionByName(hubs), hubs
    )
    region_members = reachable.selectExpr("step", "origin AS region", "dst AS id")

    reached_hubs = join_on(region_members, semi_join(classes, hubs), ["step", "id"])
    region_edges = reached_hubs.selectExpr("step", "region AS src", "origin AS dst")
    own_regions = classes.selectExpr("step", "origin", "origin AS region").distinct()
    regions = own_regions.unionByName(
        find_reachable(region_edges, scope=["step"]).selectExpr(
            "step", "origin", "dst AS region"
        )
    )
    region_consumers = stage(join_on(region_members, consumers, ["step", "id"]))
    consumer_counts = count_distinct_consumers(
        regions.select(
            prefix_with_step("origin", "holder"),
            prefix_with_step("region", "dataset_id"),
        ),
        "holder",
        region_consumers.select(
            "type",
            prefix_with_step("id", "id"),
            prefix_with_step("region", "dataset_id"),
        ),
        hot_key_threshold,
    )

    origin_classes = semi_join(classes, origins)
    # A node in a cycle reaches a region containing itself, but must not count as its own dependant.
    self_matches = (
        semi_join(join_on(region_consumers, origin_classes, ["step", "id"]), regions)
        .select("step", "id", "type")
        .distinct()
    )
    partial_counts = [
        join_on(
            origin_classes.select("step", "id", prefix_with_step("origin", "holder")),
            consumer_counts,
            ["holder"],
        ),
        self_matches.withColumns(
            {
                consumer_type: -(F.col("type") == consumer_type).cast("long")
                for consumer_type in CONSUMER_TYPES
            }
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("step", "id")
        .agg(
            *(
                F.sum(consumer_type).alias(consumer_type)
                for consumer_type in CONSUMER_TYPES
            )
        )
    )


def _rename_across_steps(
    rows: DataFrame, relabel: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``relabel`` once per distinct row across all steps, then expand back to one row per step."""
    distinct_rows = rows.groupBy(*rows.drop("step").columns).agg(
        F.collect_set("step").alias("step")
    )
    return relabel(distinct_rows).withColumn("step", F.explode("step"))


def change_impact(snapshots: DataFrame) -> DataFrame:
    """Count the reports and dashboards that depended on each removed or relinked node in the previous snapshot."""
    timeline = Timeline(snapshots)
    nodes = _filter_data_nodes(snapshots)
    # The traversal shuffles every edge several times, so use short labels. Staging keeps the generated labels stable.
    label = F.conv(F.monotonically_increasing_id().cast("string"), 10, 36)
    labels = stage(
        nodes.selectExpr("id AS vertex").dropna().distinct().withColumn("label", label)
    )

    change_type = F.when(F.col("change") == "removed", "removed").when(
        F.col("relinked"), "relinked"
    )
    changes = node_transitions(nodes, timeline).select(
        "snapshot_ts", "step", *NODE_KEY_COLUMNS, change_type.alias("change")
    )
    changes = stage(
        relabel_column(
            changes.where(F.col("change").isNotNull()).withColumn("node", F.col("id")),
            "id",
            labels,
        )
    )

    previous_nodes = timeline.compared(
        timeline.to_steps(nodes).withColumn("step", F.col("step") + 1)
    )
    consumers = previous_nodes.where(F.col("type").isin(*CONSUMER_TYPES)).select(
        "step", *NODE_KEY_COLUMNS
    )
    dependant_counts = count_dependants(
        _rename_across_steps(
            build_data_flow_edges(previous_nodes, "step"),
            lambda edges: relabel_edges(edges, labels),
        ),
        changes.select("step", "id"),
        _rename_across_steps(consumers, lambda df: relabel_column(df, "id", labels)),
    )
    changes_with_counts = changes.join(dependant_counts, ["step", "id"], "left").fillna(
        0, CONSUMER_TYPES
    )
    return changes_with_counts.selectExpr(
        "snapshot_ts", "type", "node AS id", "change", *CONSUMER_TYPES
    )
