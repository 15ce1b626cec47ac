"""Snapshot maintenance jobs: import, change detection, history updates and pruning."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.stamps import (
    format_comparison_folder,
    format_comparison_label,
    snapshot_id,
)
from lineloom.operators.downstream import downstream_closure
from lineloom.operators.history import map_to_retained_snapshots
from lineloom.operators.homes import node_workspaces
from lineloom.operators.snapshots import (
    compare_snapshots,
    consecutive_pairs,
    get_latest_snapshot_rows,
    filter_snapshots,
)
from lineloom.operators.verdicts import changes_in_context
from lineloom.operators.versions import HISTORY_SCHEMA, extend_history
from lineloom.plans.joins import semi_join
from lineloom.plans.run_times import (
    lookup_by_time,
    collect_distinct_times,
    create_times_table,
    aggregate_by_time,
)
from lineloom.plans.staging import short_lived_stages, stage
from lineloom.schemas import (
    NODE_COLUMNS,
    NODE_KEY_COLUMNS,
    NODE_VALUE_COLUMNS,
    build_string_schema,
)
from lineloom.sinks.batches import AppendTable, UpsertTable
from lineloom.sinks.change_reports import ChangeReportStore
from lineloom.sinks.documents import write_change_diagram
from lineloom.sinks.outputs import create_overwrite_writer, write_table
from lineloom.sinks.snapshots import SnapshotStore
from lineloom.sources.legacy_archive import (
    list_archive,
    read_archive,
    migrate_legacy_source_ids,
)
from lineloom.sources.tables import read_folders

log = logging.getLogger(__name__)


def import_archive(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    convert_source_ids: bool = False,
) -> list[datetime]:
    """Import the legacy CSV snapshots missing from the store and return their timestamps.

    Use ``convert_source_ids`` if new snapshots will be published into the same store.
    """
    store = SnapshotStore(spark, output_dir)
    archive = list_archive(spark, archive_dir)
    missing_times = sorted(set(archive) - set(store.times()))
    if missing_times:
        with short_lived_stages(spark):
            snapshots = read_archive(spark, [archive[time] for time in missing_times])
            store.write_many(
                (
                    migrate_legacy_source_ids(snapshots)
                    if convert_source_ids
                    else snapshots
                ),
                missing_times,
            )
    log.info(
        "Imported %d of the %d snapshots in %s.",
        len(missing_times),
        len(archive),
        archive_dir,
    )
    return missing_times


def check_changes(
    snapshots: DataFrame, output_dir: str, times: list[datetime] | None = None
) -> DataFrame:
    """Compare the two latest snapshots, write the change report and return the stored report.

    Pass the snapshot timestamps as ``times`` if an index provides them; otherwise they are collected from the data.
    With fewer than two snapshots, nothing is written and the result is empty.
    """
    reports = ChangeReportStore(snapshots.sparkSession, output_dir)
    if times is None:
        times = collect_distinct_times(snapshots, "snapshot_ts", newest=2)
    pairs = consecutive_pairs(times)[-1:]
    if pairs:
        reports.write(compare_snapshots(snapshots, pairs), pairs[0])
    else:
        log.warning(
            "Fewer than two snapshots are stored, so there is nothing to compare."
        )
    return reports.read(pairs)


def check_published_changes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Run :func:`check_changes` on the snapshots published or imported into ``output_dir``."""
    store = SnapshotStore(spark, output_dir)
    latest_times = store.times()[-2:]
    return check_changes(store.read(latest_times), output_dir, latest_times)


def update_history(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Merge snapshot rows into the history table and return the table.

    Rows may arrive out of order, in partial batches or more than once; the result always matches a full rebuild.
    A ledger of checksums is used to skip unchanged snapshots that were already merged, and only nodes whose
    versions differ are rewritten. The history is written after the ledger and commits both writes.
    """
    table = UpsertTable(
        snapshots.sparkSession,
        f"{output_dir}/node_history",
        HISTORY_SCHEMA,
        NODE_KEY_COLUMNS,
    )
    ledger = AppendTable(
        snapshots.sparkSession,
        f"{output_dir}/node_history_ledger",
        "snapshot_ts timestamp, digest string",
    )
    batch_id = table.next_batch()
    merged_digests = (
        aggregate_by_time(
            ledger.read(before=batch_id), "snapshot_ts", F.collect_set("digest")
        )
        if batch_id
        else {}
    )
    checksum = F.sum(
        F.xxhash64(F.to_json(F.struct(*NODE_COLUMNS))).cast("decimal(38, 0)")
    )
    digests = aggregate_by_time(
        snapshots, "snapshot_ts", F.concat_ws(" ", F.count("*"), checksum)
    )
    if pending_times := [
        time
        for time, digest in digests.items()
        if digest not in merged_digests.get(time, ())
    ]:
        existing = table.read()
        history = extend_history(
            existing,
            filter_snapshots(snapshots, pending_times),
            set(merged_digests),
            set(pending_times),
        )
        if batch_id:
            history = stage(history)
            changed_versions = (
                history.unionByName(existing)
                .groupBy(*existing.columns)
                .count()
                .where("count = 1")
            )
            history = semi_join(history, changed_versions.select(*NODE_KEY_COLUMNS))
        ledger_entries = create_times_table(
            snapshots.sparkSession, ["snapshot_ts"], list(zip(pending_times))
        )
        ledger.append(
            ledger_entries.withColumn("digest", lookup_by_time("snapshot_ts", digests)),
            batch_id,
        )
        table.upsert(history, batch_id)
    return table.read()


def write_downstream_closure(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write the downstream transitive closure of the latest snapshot, sorted for lookups by node."""
    closure = downstream_closure(get_latest_snapshot_rows(snapshots)).orderBy(
        "upstream_id", "downstream_id"
    )
    return write_table(closure, f"{output_dir}/downstream_closure")


def backfill_workspaces(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Write and return a table that maps every archived node to the workspaces it belongs to.

    The table is sorted by workspace and snapshot to enable data skipping when filtering on those columns.
    """
    with short_lived_stages(snapshots.sparkSession):
        assignments = stage(node_workspaces(snapshots)).orderBy(
            "workspace_id", "snapshot_ts", *NODE_KEY_COLUMNS
        )
        return write_table(assignments, f"{output_dir}/node_workspaces")


def prune_archive(snapshots: DataFrame, output_dir: str) -> DataFrame:
    """Copy snapshots that differ from their predecessor; write and return the original-to-retained snapshot index."""
    retention_index = stage(map_to_retained_snapshots(snapshots))
    retained = filter_snapshots(
        snapshots, collect_distinct_times(retention_index.where("kept"), "snapshot_ts")
    )
    path = f"{output_dir}/pruned_snapshots"
    retained = retained.withColumn("snapshot_id", snapshot_id(F.col("snapshot_ts")))
    create_overwrite_writer(retained, path).partitionBy("snapshot_id").parquet(path)
    return write_table(retention_index, f"{output_dir}/pruned_snapshot_index")


def draw_changes(
    snapshots: DataFrame, output_dir: str, times: list[datetime] | None = None
) -> DataFrame:
    """Write an importable diagram of the changes between the two latest snapshots and return its nodes.

    The diagram is written under ``change_drawings``, with ``<latest> VS <previous>`` in its folder name and first
    line. See :func:`check_changes` for ``times``. With fewer than two snapshots, nothing is written.
    """
    pairs = consecutive_pairs(
        collect_distinct_times(snapshots, "snapshot_ts", newest=2)
        if times is None
        else times
    )[-1:]
    if not pairs:
        log.warning("Fewer than two snapshots are stored, so there is nothing to draw.")
        return read_folders(
            snapshots.sparkSession,
            [],
            build_string_schema(
                [*NODE_KEY_COLUMNS, "status", *NODE_VALUE_COLUMNS, "fill"]
            ),
        )
    previous, latest = pair = pairs[0]
    diagram_nodes = stage(changes_in_context(snapshots, pair))
    path = f"{output_dir}/change_drawings/{format_comparison_folder(latest, previous)}"
    write_change_diagram(diagram_nodes, path, format_comparison_label(latest, previous))
    log.info("The drawing is in %s.", path)
    return diagram_nodes
