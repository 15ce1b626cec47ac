"""Index, change detection and history queries over the snapshot archive."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.jobs import archive, delivery, erasure
from lineloom.operators import history, snapshots
from lineloom.operators.diff import unique_by_key
from lineloom.operators.edges import node_edges
from lineloom.operators.verdicts import STATUS_FILLS
from lineloom.plans.run_times import collect_distinct_times
from lineloom.plans.staging import new_work_folder
from lineloom.queries.shared_sql import SNAPSHOTS_CTE
from lineloom.schemas import NODE_COLUMNS, NODE_VALUE_COLUMNS, SOURCE_TYPE_SUFFIX
from lineloom.sinks.snapshots import SnapshotStore
from lineloom.sources.legacy_archive import migrate_legacy_source_ids
from lineloom.sources.tables import read_snapshot_rows, read_table

EXAMPLE_MOMENT = datetime(2024, 3, 5, tzinfo=timezone.utc)


def snapshot_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots ranked by recency, with their ids, file names, row counts and predecessors."""
    return snapshots.snapshot_index(read_snapshot_rows(spark, data_dir))


SNAPSHOT_INDEX_SQL = f"""
WITH {SNAPSHOTS_CTE},
sized AS (SELECT snapshot_ts, count(*) AS row_count, max(stored_at) AS complete FROM snapshot_rows GROUP BY ALL),
named AS (SELECT *, strftime(utc, '%Y-%m-%d %H:%M') AS stamp FROM sized JOIN times USING (snapshot_ts))
SELECT snapshot_ts, strftime(utc, '%Y%m%dT%H%M%SZ') AS snapshot_id, stamp || '.csv' AS file_name, row_count,
       (row_number() OVER (ORDER BY snapshot_ts DESC))::INTEGER AS recency, previous_ts,
       stamp || ' VS ' || lag(stamp) OVER (ORDER BY snapshot_ts) || '.json' AS report_name,
       EXISTS (FROM sized s WHERE s.snapshot_ts > named.snapshot_ts AND s.complete < named.complete) AS late
FROM named
"""


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two latest snapshots, which are compared for change detection."""
    return (
        snapshot_index(spark, data_dir)
        .where("recency <= 2")
        .select("recency", "snapshot_id", "row_count")
    )


LATEST_SNAPSHOTS_SQL = f"SELECT recency, snapshot_id, row_count FROM ({SNAPSHOT_INDEX_SQL}) WHERE recency <= 2"


def snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of consecutive snapshots and the name of its change report."""
    return (
        snapshot_index(spark, data_dir)
        .select("snapshot_ts", "previous_ts", "report_name")
        .dropna()
    )


SNAPSHOT_PAIRS_SQL = f"""
SELECT snapshot_ts, previous_ts, report_name FROM ({SNAPSHOT_INDEX_SQL}) WHERE previous_ts IS NOT NULL
"""


def sink_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot to its own partition and return the stored index."""
    snapshots_df = read_snapshot_rows(spark, data_dir)
    store = SnapshotStore(spark, new_work_folder(spark, "snapshots"))
    store.write_many(snapshots_df, collect_distinct_times(snapshots_df, "snapshot_ts"))
    return store.index()


SINK_SNAPSHOT_SQL = (
    f"SELECT snapshot_ts, row_count, snapshot_id FROM ({SNAPSHOT_INDEX_SQL})"
)


def snapshot_last_row_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot by id, keeping the last row in file order and counting the dropped rows."""
    df = read_snapshot_rows(spark, data_dir).select(
        "snapshot_ts", "id", "row_id", "type", *NODE_VALUE_COLUMNS
    )
    return unique_by_key(df, ["snapshot_ts", "id"], "row_id")


SNAPSHOT_LAST_ROW_BY_ID_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT snapshot_ts, id, row_id, type, name, parent, relatives, count(*) OVER same - 1 AS rows_dropped
FROM bare_rows WINDOW same AS (PARTITION BY snapshot_ts, id) QUALIFY row_id = max(row_id) OVER same
"""


def nodes_as_of(
    spark: SparkSession, data_dir: str, as_of_ts: datetime = EXAMPLE_MOMENT
) -> DataFrame:
    """Return the lineage nodes of the latest snapshot that was fully available at ``as_of_ts``."""
    return snapshots.nodes_as_of(read_snapshot_rows(spark, data_dir), as_of_ts)


NODES_AS_OF_SQL = f"""
WITH {SNAPSHOTS_CTE},
known AS (
    SELECT snapshot_ts FROM snapshot_rows GROUP BY ALL
    HAVING max(greatest(snapshot_ts, stored_at)) <= TIMESTAMPTZ '{EXAMPLE_MOMENT}'
)
SELECT * EXCLUDE (fill, image) FROM merged WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM known)
"""


def snapshot_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the latest stored snapshot, each flagged as resolved or dangling."""
    return node_edges(
        snapshots.get_latest_snapshot_rows(read_snapshot_rows(spark, data_dir))
    )


SNAPSHOT_EDGES_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT DISTINCT if(kind = 'parent', target, id) AS src, if(kind = 'parent', id, target) AS dst, kind,
       EXISTS (FROM merged m WHERE m.snapshot_ts = l.snapshot_ts AND m.id = l.target) AS resolved
FROM links l WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM times)
"""


def legacy_source_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each legacy source id in the archive to the id that new snapshots use for the same connection."""
    archived_ids_df = read_snapshot_rows(spark, data_dir).selectExpr(
        "type", "id", "id AS legacy_id"
    )
    sources_df = archived_ids_df.where(
        F.col("type").endswith(SOURCE_TYPE_SUFFIX)
    ).distinct()
    return migrate_legacy_source_ids(sources_df).select("type", "legacy_id", "id")


SNAPSHOT_CHANGES_SQL = f"""
WITH {SNAPSHOTS_CTE},
filled AS (
    SELECT DISTINCT snapshot_ts, column_name
    FROM (UNPIVOT bare_rows ON name, parent, relatives, fill, image INTO NAME column_name VALUE cell)
),
column_changes AS (
    SELECT t.snapshot_ts, previous_ts, column_name,
           if(bool_or(f.snapshot_ts = previous_ts), 'column_removed', 'column_added') AS change
    FROM times t JOIN filled f ON f.snapshot_ts IN (t.snapshot_ts, previous_ts)
    WHERE step > 1 GROUP BY ALL HAVING count(*) = 1
),
cells AS (
    SELECT snapshot_ts, previous_ts, 'changed' AS change, type, id,
           unnest(['name', 'parent', 'relatives', 'fill', 'image']) AS column_name,
           unnest([older.name, older.parent, older.relatives, older.fill, older.image]) AS old_value,
           unnest([newer.name, newer.parent, newer.relatives, newer.fill, newer.image]) AS new_value
    FROM paired WHERE older IS NOT NULL AND newer IS NOT NULL
)
SELECT * FROM cells ANTI JOIN column_changes USING (snapshot_ts, column_name) WHERE old_value IS DISTINCT FROM new_value
UNION ALL BY NAME
SELECT snapshot_ts, previous_ts, change, type, id, older.name AS old_value, newer.name AS new_value
FROM paired WHERE change IN ('added', 'removed')
UNION ALL BY NAME SELECT * FROM column_changes
"""


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change report for the two latest snapshots and return its changes."""
    report_df = archive.check_changes(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "changes")
    )
    return report_df.select(*snapshots.NODE_CHANGE_COLUMNS)


SNAPSHOT_DIFF_SQL = f"""
SELECT * EXCLUDE (snapshot_ts, previous_ts) FROM ({SNAPSHOT_CHANGES_SQL})
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM snapshot_rows)
"""


def sink_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest change report and return its label, changes and full node records."""
    report_df = archive.check_changes(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "changes")
    )
    return report_df.select("label", *snapshots.NODE_CHANGE_COLUMNS, "node.*")


SINK_CHANGE_REPORT_SQL = f"""
SELECT (SELECT replace(report_name, '.json', '') FROM ({SNAPSHOT_INDEX_SQL}) WHERE recency = 1) AS label, changes.*,
       node.name, node.parent, node.relatives, node.fill, node.image
FROM ({SNAPSHOT_DIFF_SQL}) AS changes LEFT JOIN (
    WITH {SNAPSHOTS_CTE}
    SELECT change, type, id, coalesce(older, newer) AS node FROM paired
    WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM snapshot_rows) AND change IN ('added', 'removed')
) USING (change, type, id)
"""


def draw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a diagram of the latest changes and their direct neighbours, coloured by status, and return its nodes."""
    return archive.draw_changes(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "drawing")
    )


DRAW_CHANGES_SQL = f"""
WITH {SNAPSHOTS_CTE},
newest AS (FROM times WHERE next_ts IS NULL),
judged AS (
    SELECT type, id, change, if(change = 'removed', older.name, newer.name) AS name
    FROM paired SEMI JOIN newest USING (snapshot_ts)
),
entries AS (
    SELECT DISTINCT type, id, kind, target FROM links l JOIN newest n ON l.snapshot_ts IN (n.snapshot_ts, n.previous_ts)
),
altered AS (FROM judged WHERE change <> 'unchanged'),
drawn AS (
    FROM altered
    UNION FROM judged WHERE id IN (SELECT target FROM entries SEMI JOIN altered USING (type, id))
    UNION FROM judged SEMI JOIN (FROM entries WHERE target IN (SELECT id FROM altered)) USING (type, id)
),
lists AS (
    SELECT type, id, string_agg(target, ',' ORDER BY target) FILTER (kind = 'parent') AS parent,
           string_agg(target, ',' ORDER BY target) FILTER (kind = 'relative') AS relatives
    FROM entries WHERE target IN (SELECT id FROM drawn) GROUP BY ALL
)
SELECT type, id, status, name, coalesce(parent, '') AS parent, coalesce(relatives, '') AS relatives, fill
FROM drawn LEFT JOIN lists USING (type, id)
JOIN (VALUES {", ".join(map(str, STATUS_FILLS.items()))}) AS fills(status, fill)
  ON status = replace(change, 'unchanged', 'context')
"""


def change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed, changed and unchanged nodes per snapshot and type across the archive."""
    return history.change_summary(read_snapshot_rows(spark, data_dir))


CHANGE_SUMMARY_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT snapshot_ts, type, count(*) FILTER (change = 'added') AS added, count(*) FILTER (change = 'removed') AS removed,
       count(*) FILTER (change = 'changed') AS changed, count(*) FILTER (change = 'unchanged') AS unchanged
FROM paired GROUP BY ALL
"""


def node_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history table, with one row per node version."""
    return archive.update_history(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "history")
    )


NODE_VALIDITY_INTERVALS_SQL = f"""
WITH {SNAPSHOTS_CTE},
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY type, id, name, parent, relatives ORDER BY step) AS run
    FROM merged JOIN times USING (snapshot_ts)
)
SELECT type, id, (row_number() OVER (PARTITION BY type, id ORDER BY min(step)))::INTEGER AS version,
       name, parent, relatives, min(snapshot_ts) AS valid_from, arg_max_null(next_ts, step) AS valid_to
FROM runs GROUP BY type, id, name, parent, relatives, run
"""


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added or removed between consecutive snapshots."""
    return history.link_changes(read_snapshot_rows(spark, data_dir))


LINK_CHANGES_SQL = f"""
WITH {SNAPSHOTS_CTE},
old_links AS (SELECT t.snapshot_ts, type, id, kind, target FROM links l JOIN times t ON l.snapshot_ts = previous_ts),
differences AS (
    SELECT *, 'added' AS change FROM (FROM links EXCEPT FROM old_links)
    UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM links)
)
SELECT d.*, older IS NOT NULL AND newer IS NOT NULL AS node_kept
FROM differences d JOIN paired USING (snapshot_ts, type, id)
"""


def access_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of workspace access grants, revocations and role changes."""
    return history.access_changes(read_snapshot_rows(spark, data_dir))


ACCESS_CHANGES_SQL = f"""
WITH {SNAPSHOTS_CTE},
rights AS (
    SELECT snapshot_ts, id, person, string_agg(DISTINCT role, ',' ORDER BY role) AS roles
    FROM (SELECT *, split_part(target, ':', 1) AS role, lower(substr(target, strpos(target, ':') + 1)) AS person
          FROM links WHERE type = 'workspaces' AND kind = 'relative' AND contains(target, ':'))
    GROUP BY ALL
),
compared AS (
    SELECT p.snapshot_ts, id AS workspace_id, person, min(roles) FILTER (r.snapshot_ts = previous_ts) AS old_rights,
           min(roles) FILTER (r.snapshot_ts = p.snapshot_ts) AS new_rights
    FROM paired p JOIN rights r USING (id) WHERE type = 'workspaces' AND change = 'changed' GROUP BY ALL
)
SELECT snapshot_ts, workspace_id, person,
       CASE WHEN old_rights IS NULL THEN 'granted' WHEN new_rights IS NULL THEN 'revoked'
            ELSE 'role_changed' END AS change,
       old_rights, new_rights
FROM compared WHERE old_rights IS DISTINCT FROM new_rights
"""


def volatile_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently changed nodes of each type."""
    return history.volatile_nodes(read_snapshot_rows(spark, data_dir))


VOLATILE_NODES_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT type, (row_number() OVER (PARTITION BY type ORDER BY count(*) DESC, id))::INTEGER AS rank, id,
       count(*) AS changes, max(snapshot_ts) AS last_change
FROM paired WHERE change = 'changed' GROUP BY type, id QUALIFY rank <= 20
"""


def transient_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nodes that were removed and later reappeared, to distinguish incomplete runs from real deletions."""
    return history.transient_removals(read_snapshot_rows(spark, data_dir))


TRANSIENT_REMOVALS_SQL = f"""
WITH {SNAPSHOTS_CTE},
gaps AS (
    SELECT type, id, snapshot_ts AS last_seen, lead(snapshot_ts) OVER w AS back_at,
           (lead(step) OVER w - step - 1)::INTEGER AS missed
    FROM merged JOIN times USING (snapshot_ts) WINDOW w AS (PARTITION BY type, id ORDER BY step) QUALIFY missed > 0
)
SELECT *, count(*) OVER (PARTITION BY last_seen, back_at) AS gap_peers FROM gaps
"""


def republished_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match removed assets to the added assets that replace them under a new id."""
    return history.republished_assets(read_snapshot_rows(spark, data_dir))


REPUBLISHED_ASSETS_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT snapshot_ts, type, min(older.id) AS old_id, min(newer.id) AS new_id, node.name
FROM (SELECT *, coalesce(older, newer) AS node FROM paired WHERE change IN ('added', 'removed'))
WHERE type IN ('dataflows', 'datasets', 'reports', 'dashboards') AND node.name IS NOT NULL
GROUP BY snapshot_ts, type, node.name, node.parent HAVING count(older.id) = 1 AND count(newer.id) = 1
"""


def prune_unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the archive without unchanged snapshots and return an index of each snapshot's retained equivalent."""
    return archive.prune_archive(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "pruned")
    )


PRUNE_UNCHANGED_SNAPSHOTS_SQL = f"""
WITH {SNAPSHOTS_CTE},
judged AS (
    SELECT snapshot_ts, count(*) AS nodes,
           step = 1 OR snapshot_ts IN (SELECT snapshot_ts FROM paired WHERE change <> 'unchanged') AS kept
    FROM merged JOIN times USING (snapshot_ts) GROUP BY snapshot_ts, step
)
SELECT *, max(snapshot_ts) FILTER (kept) OVER (ORDER BY snapshot_ts) AS stands_in FROM judged
"""


def deliver_archive_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run as a CSV, an import text file and a change report, and return an inventory of their contents."""
    store_dir = new_work_folder(spark, "store")
    delivery.deliver_archive(read_table(spark, data_dir, "snapshot_rows"), store_dir)
    return delivery.store_inventory(spark, store_dir)


def backfill_snapshot_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the workspaces that each archived node belongs to, with the hop count to each."""
    return archive.backfill_workspaces(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "homes")
    ).drop("name")


BACKFILL_SNAPSHOT_WORKSPACES_SQL = f"""
WITH RECURSIVE {SNAPSHOTS_CTE},
reached (snapshot_ts, type, id, workspace_id, hops) USING KEY (snapshot_ts, type, id, workspace_id) AS (
    SELECT snapshot_ts, type, id, id, 0 FROM merged WHERE type = 'workspaces'
    UNION ALL
    SELECT DISTINCT l.snapshot_ts, l.type, l.id, r.workspace_id, r.hops + 1
    FROM links l JOIN reached r ON l.snapshot_ts = r.snapshot_ts AND l.target = r.id AND l.kind = 'parent'
    ANTI JOIN recurring.reached e ON l.snapshot_ts = e.snapshot_ts AND l.type = e.type AND l.id = e.id
),
homes AS (
    FROM reached WHERE type <> 'users'
    UNION ALL SELECT snapshot_ts, 'users', target, id, 1 FROM links WHERE type = 'workspaces' AND kind = 'relative'
)
SELECT snapshot_ts, type, id, workspace_id, hops FROM merged LEFT JOIN homes USING (snapshot_ts, type, id)
"""


def erase_departed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the archive with people absent from the two latest snapshots erased."""
    erasure_result = erasure.erase_departed_people(
        spark, data_dir, new_work_folder(spark, "erased")
    )
    return erasure_result.rows.select("row_id", "snapshot_ts", *NODE_COLUMNS, "erased")


ERASE_DEPARTED_PEOPLE_SQL = f"""
WITH {SNAPSHOTS_CTE},
entries AS (
    SELECT row_id, snapshot_ts, type, unnest(texts) AS entry, generate_subscripts(texts, 1) AS position
    FROM (SELECT *, if(type = 'users', [id], string_split(relatives, ',')) AS texts FROM bare_rows)
),
named AS (
    SELECT *, lower(CASE WHEN type = 'datasets' THEN entry
                         WHEN type IN ('users', 'workspaces') THEN regexp_extract(entry, '(?s):(.*)', 1) END) AS person
    FROM entries
),
departed AS (
    SELECT person, true AS gone FROM named JOIN times USING (snapshot_ts) WHERE contains(person, '@')
    GROUP BY person HAVING max(step) < (SELECT max(step) - 1 FROM times)
),
rewritten AS (
    SELECT row_id, count(gone) AS erased, string_agg(entry, ',' ORDER BY position) FILTER (gone IS NULL) AS remaining
    FROM named LEFT JOIN departed USING (person) GROUP BY row_id
)
SELECT row_id, snapshot_ts, id, name, type, parent, if(type = 'users', relatives, remaining) AS relatives,
       coalesce(r.erased, 0)::INTEGER AS erased
FROM snapshot_rows LEFT JOIN rewritten r USING (row_id) WHERE type <> 'users' OR r.erased = 0
"""
