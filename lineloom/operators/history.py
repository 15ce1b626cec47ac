"""Change detection between consecutive snapshots of an archive.

These operators only need to know whether and which links changed, so they work on one row per link and never
build a node's merged link list. The largest group held in memory has one entry per snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.links import distinct_list, split_links, link_list
from lineloom.functions.sets import set_fingerprint
from lineloom.operators.edges import explode_links
from lineloom.plans.joins import join_on, union_all
from lineloom.plans.numbering import top_per_group
from lineloom.plans.staging import stage_and_count
from lineloom.schemas import ASSET_TYPES, NODE_KEY_COLUMNS


class Timeline:
    """Maps snapshot timestamps to 1-based sequence numbers, so the previous snapshot is ``step - 1``.

    The mapping has one row per run regardless of snapshot size, so an unpartitioned window is safe.
    """

    def __init__(self, df: DataFrame):
        snapshot_window = Window.orderBy("snapshot_ts")
        steps_df = (
            df.select("snapshot_ts")
            .distinct()
            .withColumn("step", F.row_number().over(snapshot_window))
        )
        self.steps, self.length = stage_and_count(steps_df)

    def to_steps(self, df: DataFrame) -> DataFrame:
        """Add the ``step`` of each row's ``snapshot_ts``."""
        return join_on(df, self.steps, ["snapshot_ts"])

    def to_times(self, df: DataFrame) -> DataFrame:
        """Add the ``snapshot_ts`` of each row's ``step``, dropping steps that do not exist."""
        return join_on(df, self.steps, ["step"])

    def compared(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``step`` is a snapshot with a predecessor."""
        return df.where(F.col("step").between(2, self.length))


def _collect_presence_steps(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the steps where each key is in the current snapshot (``now``) and in the previous one (``before``)."""
    presence_df = indexed_df.groupBy(*keys).agg(F.collect_set("step").alias("now"))
    return presence_df.withColumn("before", F.transform("now", lambda step: step + 1))


def _find_additions_and_removals(
    indexed_df: DataFrame, keys: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Return ``keys, step, change`` for each key added or removed since the previous snapshot."""
    added_steps = F.array_except("now", "before")
    removed_steps = F.array_except("before", "now")
    events = F.stack(
        F.lit(2), F.lit("added"), added_steps, F.lit("removed"), removed_steps
    ).alias("change", "steps")
    events_df = _collect_presence_steps(indexed_df, keys).select(*keys, events)
    return timeline.compared(
        events_df.select(*keys, F.explode("steps").alias("step"), "change")
    )


def _find_link_changes(indexed_df: DataFrame, timeline: Timeline) -> DataFrame:
    links = explode_links(indexed_df, "step", *NODE_KEY_COLUMNS)
    return _find_additions_and_removals(
        links, [*NODE_KEY_COLUMNS, "kind", "target"], timeline
    )


def _with_node_kept(events: DataFrame, indexed_df: DataFrame) -> DataFrame:
    is_retained = F.array_contains("now", F.col("step")) & F.array_contains(
        "before", F.col("step")
    )
    return join_on(
        events, _collect_presence_steps(indexed_df, NODE_KEY_COLUMNS), NODE_KEY_COLUMNS
    ).withColumn("node_kept", is_retained)


def _explode_comparison_sides(
    indexed_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Emit each row twice: as the new version at its own step and as the old version at the next step."""
    sides = F.stack(F.lit(2), "step", F.lit(True), F.col("step") + 1, F.lit(False))
    return indexed_df.select(*columns, sides.alias("step", "is_new"))


def node_transitions(archive_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the ``change`` type and ``relinked`` flag per step for each node in that snapshot or the previous one.

    ``change`` is added, removed, changed or unchanged. Every node of the first snapshot counts as added.
    """
    indexed_df = timeline.to_steps(archive_df)
    relinks = _find_link_changes(indexed_df, timeline).select(
        "step", *NODE_KEY_COLUMNS, F.lit(True).alias("relink")
    )
    is_new = F.col("is_new")
    old_name, new_name = (
        F.min(F.when(side, F.col("name"))) for side in (~is_new, is_new)
    )
    has_link_changes = F.count("relink") > 0
    change_type = (
        F.when(F.bool_and(is_new), "added")
        .when(~F.bool_or(is_new), "removed")
        .when(has_link_changes | ~old_name.eqNullSafe(new_name), "changed")
        .otherwise("unchanged")
    )
    transitions = (
        union_all(
            [_explode_comparison_sides(indexed_df, *NODE_KEY_COLUMNS, "name"), relinks]
        )
        .groupBy("step", *NODE_KEY_COLUMNS)
        .agg(
            change_type.alias("change"),
            (has_link_changes & (change_type == "changed")).alias("relinked"),
        )
    )
    return timeline.to_times(transitions)


def change_summary(archive_df: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged nodes per snapshot and type."""
    timeline = Timeline(archive_df)
    change_types = ("added", "removed", "changed", "unchanged")
    return (
        timeline.compared(node_transitions(archive_df, timeline))
        .groupBy("snapshot_ts", "type")
        .agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in change_types
            )
        )
    )


def volatile_nodes(archive_df: DataFrame, limit_per_type: int = 20) -> DataFrame:
    """Return the most frequently changed nodes of each type. Additions and removals do not count as changes."""
    change_counts = (
        node_transitions(archive_df, Timeline(archive_df))
        .where(F.col("change") == "changed")
        .groupBy(*NODE_KEY_COLUMNS)
        .agg(F.count("*").alias("changes"), F.max("snapshot_ts").alias("last_change"))
    )
    ranked_df = top_per_group(
        change_counts, ["type"], [F.desc("changes"), "id"], limit_per_type
    )
    return ranked_df.select("type", "rank", "id", "changes", "last_change")


def map_to_retained_snapshots(archive_df: DataFrame) -> DataFrame:
    """Flag snapshots with changes (``kept``) and map each to the latest retained one at that time (``stands_in``)."""
    snapshots = (
        node_transitions(archive_df, Timeline(archive_df))
        .groupBy("snapshot_ts")
        .agg(
            F.count_if(F.col("change") != "removed").alias("nodes"),
            F.bool_or(F.col("change") != "unchanged").alias("kept"),
        )
    )
    last_retained_ts = F.max(F.when(F.col("kept"), F.col("snapshot_ts"))).over(
        Window.orderBy("snapshot_ts")
    )
    return snapshots.withColumn("stands_in", last_retained_ts)


def link_changes(archive_df: DataFrame) -> DataFrame:
    """Return every added or removed link. ``node_kept`` is false if its node was also added or removed."""
    timeline = Timeline(archive_df)
    indexed_df = timeline.to_steps(archive_df)
    events = timeline.to_times(
        _with_node_kept(_find_link_changes(indexed_df, timeline), indexed_df)
    )
    return events.select(
        "snapshot_ts", *NODE_KEY_COLUMNS, "kind", "target", "change", "node_kept"
    )


def access_changes(archive_df: DataFrame) -> DataFrame:
    """Return access grants, revocations and role changes for workspaces present in both consecutive snapshots."""
    timeline = Timeline(archive_df)
    workspaces = timeline.to_steps(archive_df.where(F.col("type") == "workspaces"))
    entries = workspaces.select(
        "step",
        *NODE_KEY_COLUMNS,
        F.explode(split_links(F.col("relatives"))).alias("entry"),
    )
    parts = F.split("entry", ":", 2)
    roles = _explode_comparison_sides(
        entries.where(F.col("entry").contains(":")),
        *NODE_KEY_COLUMNS,
        F.get(parts, 0).alias("role"),
        F.lower(F.get(parts, 1)).alias("person"),
    )

    def collect_rights(side: Column) -> Column:
        return F.when(
            F.bool_or(side), link_list(distinct_list(F.when(side, F.col("role"))))
        )

    old_rights = F.col("old_rights")
    new_rights = F.col("new_rights")
    changed_df = (
        timeline.compared(roles)
        .groupBy("step", *NODE_KEY_COLUMNS, "person")
        .agg(
            collect_rights(~F.col("is_new")).alias("old_rights"),
            collect_rights(F.col("is_new")).alias("new_rights"),
        )
        .where(~old_rights.eqNullSafe(new_rights))
    )
    change_type = (
        F.when(old_rights.isNull(), "granted")
        .when(new_rights.isNull(), "revoked")
        .otherwise("role_changed")
    )
    return timeline.to_times(
        _with_node_kept(changed_df, workspaces).where("node_kept")
    ).select(
        "snapshot_ts",
        F.col("id").alias("workspace_id"),
        "person",
        change_type.alias("change"),
        old_rights,
        new_rights,
    )


def transient_removals(archive_df: DataFrame) -> DataFrame:
    """Find gaps where a node was removed and later reappeared. A high ``gap_peers`` suggests an incomplete run."""
    presence_df = (
        Timeline(archive_df)
        .to_steps(archive_df)
        .groupBy(*NODE_KEY_COLUMNS)
        .agg(distinct_list(F.struct("step", "snapshot_ts")).alias("seen"))
    )
    next_seen = F.slice("seen", F.lit(2), F.size("seen"))
    intervals = F.zip_with(
        "seen",
        next_seen,
        lambda start, end: F.struct(
            start["snapshot_ts"].alias("last_seen"),
            end["snapshot_ts"].alias("back_at"),
            (end["step"] - start["step"] - 1).alias("missed"),
        ),
    )
    gaps = presence_df.select(*NODE_KEY_COLUMNS, F.inline(intervals)).where(
        F.col("missed") > 0
    )
    gap_counts = gaps.groupBy("last_seen", "back_at").agg(
        F.count("*").alias("gap_peers")
    )
    return join_on(gaps, gap_counts, ["last_seen", "back_at"])


def republished_assets(archive_df: DataFrame) -> DataFrame:
    """Match removed assets to added assets with the same type, name and parents, keeping only one-to-one matches."""
    timeline = Timeline(archive_df)
    assets = timeline.to_steps(archive_df.where(F.col("type").isin(*ASSET_TYPES)))
    is_added = F.col("change") == "added"
    events = _find_additions_and_removals(assets, NODE_KEY_COLUMNS, timeline)
    events = events.withColumn(
        "seen_in", F.when(is_added, F.col("step")).otherwise(F.col("step") - 1)
    )
    event_keys = ["step", *NODE_KEY_COLUMNS, "change"]
    enriched_events = (
        join_on(
            assets.withColumnRenamed("step", "seen_in"),
            events,
            ["seen_in", *NODE_KEY_COLUMNS],
        )
        .select(
            *event_keys,
            "name",
            F.explode_outer(split_links(F.col("parent"))).alias("parent"),
        )
        .groupBy(*event_keys, "parent")
        .agg(F.min("name").alias("name"))
        .groupBy(*event_keys)
        .agg(F.min("name").alias("name"), set_fingerprint("parent").alias("parents"))
    )
    matches = (
        enriched_events.where(F.col("name").isNotNull())
        .groupBy("step", "type", "name", "parents")
        .agg(
            F.min(F.when(~is_added, F.col("id"))).alias("old_id"),
            F.min(F.when(is_added, F.col("id"))).alias("new_id"),
            ((F.count_if(is_added) == 1) & (F.count_if(~is_added) == 1)).alias(
                "unambiguous"
            ),
        )
        .where("unambiguous")
    )
    return timeline.to_times(matches).select(
        "snapshot_ts", "type", "old_id", "new_id", "name"
    )
