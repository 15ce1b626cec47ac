"""Build the SCD Type 2 history table: one row per node version, with its validity interval.

A version spans consecutive snapshots in which a node has the same name and links. ``valid_to`` is the next
snapshot's time, or null for the current version. An absence closes a version even if the node reappears unchanged.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.stamps import as_utc
from lineloom.operators.snapshots import merge_nodes
from lineloom.plans.joins import join_on, union_all
from lineloom.plans.run_times import create_times_table
from lineloom.plans.staging import stage
from lineloom.schemas import NODE_KEY_COLUMNS, NODE_VALUE_COLUMNS

HISTORY_SCHEMA = (
    "type string, id string, version int, name string, parent string, relatives string, "
    "valid_from timestamp, valid_to timestamp"
)

_HISTORY_COLUMNS = (
    *NODE_KEY_COLUMNS,
    "version",
    *NODE_VALUE_COLUMNS,
    "valid_from",
    "valid_to",
)


def _build_snapshot_intervals(df: DataFrame, times: DataFrame) -> DataFrame:
    """Build one validity interval per node and snapshot, ending at the next timestamp in ``times``."""
    intervals = stage(
        times.withColumn(
            "valid_to", F.lead("snapshot_ts").over(Window.orderBy("snapshot_ts"))
        )
    )
    return join_on(merge_nodes(df), intervals, ["snapshot_ts"]).withColumnRenamed(
        "snapshot_ts", "valid_from"
    )


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge adjacent intervals with equal values. Assumes at most one interval per node and snapshot."""
    window = Window.partitionBy(*NODE_KEY_COLUMNS).orderBy("valid_from")
    values = F.struct(*NODE_VALUE_COLUMNS)
    is_same_version = (F.lag("valid_to").over(window) == F.col("valid_from")) & (
        F.lag(values).over(window) == values
    )
    versions = intervals.withColumn(
        "starts", F.when(is_same_version, 0).otherwise(1)
    ).withColumn("version", F.sum("starts").over(window).cast("int"))
    version_end = F.max_by("valid_to", "valid_from").over(
        Window.partitionBy(*NODE_KEY_COLUMNS, "version")
    )
    return (
        versions.withColumn("valid_to", version_end)
        .where(F.col("starts") == 1)
        .select(*_HISTORY_COLUMNS)
    )


def node_validity_intervals(df: DataFrame) -> DataFrame:
    """Build the history table from a full snapshot archive."""
    return _merge_adjacent_intervals(
        _build_snapshot_intervals(df, df.select("snapshot_ts").distinct())
    )


def extend_history(
    history: DataFrame,
    df: DataFrame,
    merged_times: set[datetime],
    batch_times: set[datetime],
) -> DataFrame:
    """Merge snapshot rows taken at ``batch_times`` into a history that already covers ``merged_times``.

    The batch may contain newer snapshots, older ones, or extra rows for one already merged. Snapshots from the
    earliest batch time onward are reconstructed from the history itself, so earlier input is not needed.
    """
    cutoff = F.lit(as_utc(min(batch_times)))
    retained = history.where(F.col("valid_from") < cutoff).withColumn(
        "valid_to", F.least("valid_to", cutoff)
    )
    rebuild_times = sorted(
        time for time in merged_times | batch_times if time >= min(batch_times)
    )
    if replay_times := [time for time in rebuild_times if time in merged_times]:
        is_expired = F.coalesce(F.col("valid_to") <= F.col("snapshot_ts"), F.lit(False))
        exploded = history.withColumn("snapshot_ts", F.explode(F.lit(replay_times)))
        reconstructed = exploded.where(
            (F.col("valid_from") <= F.col("snapshot_ts")) & ~is_expired
        )
        df = union_all(
            part.select("snapshot_ts", *NODE_KEY_COLUMNS, *NODE_VALUE_COLUMNS)
            for part in (df, reconstructed)
        )
    intervals = _build_snapshot_intervals(
        df,
        create_times_table(df.sparkSession, ["snapshot_ts"], list(zip(rebuild_times))),
    )
    return _merge_adjacent_intervals(union_all([retained.drop("version"), intervals]))
