"""List, read and compare stored snapshots.

The input is snapshot rows with ``snapshot_ts`` and unqualified ids. A snapshot can contain several rows per
node, so rows are first merged by ``type, id``: scalar columns take the minimum non-null value, and link lists
are unioned. Row order, link order and duplicates are therefore never reported as changes.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.links import distinct_list, split_links, link_list
from lineloom.functions.stamps import (
    as_utc,
    comparison_label,
    minute_stamp,
    snapshot_id,
)
from lineloom.operators.diff import on_both_sides, row_changes
from lineloom.plans.joins import anti_join, union_all
from lineloom.plans.run_times import collect_distinct_times, create_times_table
from lineloom.plans.staging import stage
from lineloom.schemas import (
    LINK_COLUMNS,
    NODE_KEY_COLUMNS,
    NODE_VALUE_COLUMNS,
    STYLE_COLUMNS,
)

PAIR_COLUMNS = ("snapshot_ts", "previous_ts")
NODE_CHANGE_COLUMNS = (
    "change",
    *NODE_KEY_COLUMNS,
    "column_name",
    "old_value",
    "new_value",
)


class SnapshotPair(NamedTuple):
    """The run times of two snapshots to compare."""

    previous: datetime
    latest: datetime


def consecutive_pairs(times: Iterable[datetime]) -> list[SnapshotPair]:
    """Pair each run time with the previous one."""
    return [
        SnapshotPair(previous, latest) for previous, latest in pairwise(sorted(times))
    ]


def get_pair_times(pairs: Iterable[SnapshotPair]) -> list[datetime]:
    """Return the distinct run times in the pairs, oldest first."""
    return sorted({time for pair in pairs for time in pair})


def filter_snapshots(rows: DataFrame, times: Sequence[datetime]) -> DataFrame:
    """Filter to the given snapshots with a predicate that is pushed down to the scan."""
    return rows.where(F.col("snapshot_ts").isin([as_utc(time) for time in times]))


def get_latest_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot."""
    return filter_snapshots(rows, collect_distinct_times(rows, "snapshot_ts", newest=1))


def one_link_per_row(rows: DataFrame) -> DataFrame:
    """Explode link lists so that each row has at most one entry in ``parent`` and one in ``relatives``.

    This bounds the aggregation buffer by the size of the merged list, however many overlapping lists a node has.
    """
    zipped_links = F.arrays_zip(
        *(split_links(F.col(column)) for column in LINK_COLUMNS)
    )
    other_columns = [column for column in rows.columns if column not in LINK_COLUMNS]
    return rows.select(
        *other_columns, F.inline_outer(zipped_links).alias(*LINK_COLUMNS)
    )


def node_merge_aggregates(
    columns: Sequence[str] = NODE_VALUE_COLUMNS, condition: Column | None = None
) -> list[Column]:
    """Build aggregates that merge a node's :func:`one_link_per_row` rows, optionally filtered by ``condition``."""

    def merge_column(column: str) -> Column:
        value = F.col(column) if condition is None else F.when(condition, F.col(column))
        return (
            link_list(distinct_list(value)) if column in LINK_COLUMNS else F.min(value)
        ).alias(column)

    return [merge_column(column) for column in columns]


def merge_nodes(
    rows: DataFrame, columns: Sequence[str] = NODE_VALUE_COLUMNS
) -> DataFrame:
    """Merge the input into one row per snapshot and node."""
    return (
        one_link_per_row(rows)
        .groupBy("snapshot_ts", *NODE_KEY_COLUMNS)
        .agg(*node_merge_aggregates(columns))
    )


def snapshot_index(rows: DataFrame) -> DataFrame:
    """Return one row per snapshot, newest first; ``late`` flags snapshots completed after a newer one.

    Rows are aggregated first, so the unpartitioned windows process only one row per run.
    """
    snapshot_ts = F.col("snapshot_ts")
    recency_window = Window.orderBy(snapshot_ts.desc())
    newer_window = recency_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_ts = F.lead(snapshot_ts).over(recency_window)
    snapshots = rows.groupBy(snapshot_ts).agg(
        F.count("*").alias("row_count"), F.max("stored_at").alias("complete")
    )
    return snapshots.select(
        snapshot_ts,
        snapshot_id(F.date_trunc("second", snapshot_ts)).alias("snapshot_id"),
        F.concat(minute_stamp(snapshot_ts), F.lit(".csv")).alias("file_name"),
        "row_count",
        F.row_number().over(recency_window).alias("recency"),
        previous_ts.alias("previous_ts"),
        F.concat(comparison_label(snapshot_ts, previous_ts), F.lit(".json")).alias(
            "report_name"
        ),
        F.coalesce(
            F.min("complete").over(newer_window) < F.col("complete"), F.lit(False)
        ).alias("late"),
    ).orderBy(snapshot_ts.desc())


def nodes_as_of(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Return point-in-time lineage from the latest snapshot taken and fully stored by ``as_of``."""
    cutoff = F.lit(as_utc(as_of))
    candidates = rows.where(F.col("snapshot_ts") <= cutoff)
    completion_times = candidates.groupBy("snapshot_ts").agg(
        F.max("stored_at").alias("complete")
    )
    times = collect_distinct_times(
        completion_times.where(F.col("complete") <= cutoff), "snapshot_ts", newest=1
    )
    return merge_nodes(filter_snapshots(rows, times))


def _find_added_or_removed_columns(
    sides: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each pair, find the columns with non-null values in exactly one of the two snapshots."""

    def classify_column(column: str) -> Column:
        side = F.when(F.col(column).isNotNull(), F.col("is_new"))
        change = F.when(F.bool_and(side), "column_added").when(
            ~F.bool_or(side), "column_removed"
        )
        return F.struct(change.alias("change"), F.lit(column).alias("column_name"))

    column_changes = sides.groupBy(*PAIR_COLUMNS).agg(
        F.array(*map(classify_column, columns)).alias("verdicts")
    )
    return column_changes.select(*PAIR_COLUMNS, F.inline("verdicts")).where(
        F.col("change").isNotNull()
    )


def compare_snapshots(
    rows: DataFrame,
    pairs: Sequence[SnapshotPair],
    columns: Sequence[str] = (*NODE_VALUE_COLUMNS, *STYLE_COLUMNS),
    detect_columns: bool = True,
) -> DataFrame:
    """Return the changes within each snapshot pair, comparing all pairs in one shuffle.

    An added or removed node reports its name as the value and has all its values in ``node``. With
    ``detect_columns``, a column that is entirely null in only one snapshot is reported once as added or removed,
    rather than as a change to every node.
    """
    snapshot_rows = filter_snapshots(rows, get_pair_times(pairs))
    pair_table = create_times_table(
        rows.sparkSession, ["previous_ts", "snapshot_ts"], pairs
    )
    sides = on_both_sides(snapshot_rows, pair_table, "snapshot_ts")

    def merge_side(alias: str, side_filter: Column) -> Column:
        return F.when(
            F.bool_or(side_filter),
            F.struct(*node_merge_aggregates(columns, side_filter)),
        ).alias(alias)

    old, new = F.col("old"), F.col("new")
    changes = (
        one_link_per_row(sides)
        .groupBy(*PAIR_COLUMNS, *NODE_KEY_COLUMNS)
        .agg(merge_side("old", ~F.col("is_new")), merge_side("new", F.col("is_new")))
        .select(
            *PAIR_COLUMNS,
            *NODE_KEY_COLUMNS,
            F.when(old.isNull(), new).when(new.isNull(), old).alias("node"),
            row_changes(old, new, columns, old["name"], new["name"]),
        )
    )
    if detect_columns:
        column_changes = stage(_find_added_or_removed_columns(sides, columns))
        changes = union_all(
            [anti_join(changes, column_changes.drop("change")), column_changes]
        )
    return changes.select(*PAIR_COLUMNS, *NODE_CHANGE_COLUMNS, "node")
