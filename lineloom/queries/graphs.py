"""Graph queries over transitive asset and workspace dependencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lineloom.jobs.archive import write_downstream_closure
from lineloom.operators import asset_graph, dependencies, downstream
from lineloom.plans.staging import new_work_folder
from lineloom.queries.access import CROSS_WORKSPACE_DATASETS_CTE
from lineloom.queries.exports import EXAMPLE_WORKSPACES
from lineloom.queries.shared_sql import SNAPSHOTS_CTE
from lineloom.sources.catalog import read_catalog
from lineloom.sources.tables import read_snapshot_rows, read_table

_FLOWS_CTE = f"""{SNAPSHOTS_CTE},
data_nodes AS (FROM merged WHERE type NOT IN ('workspaces', 'users')),
known_links AS (FROM links l SEMI JOIN data_nodes n ON n.snapshot_ts = l.snapshot_ts AND n.id = target),
flows AS (
    SELECT snapshot_ts, id AS src, target AS dst FROM known_links
    WHERE ends_with(type, '_datasources') AND kind = 'parent'
    UNION SELECT snapshot_ts, target, id FROM known_links
          WHERE (type = 'datasets' AND kind = 'relative') OR (type IN ('reports', 'dashboards') AND kind = 'parent')
)"""

_DEPENDENCIES_CTE = """
depends AS (
    SELECT DISTINCT workspace_id AS src, workspace_object_id AS dst FROM datasets_upstreamdataflows WHERE src <> dst
)"""


def downstream_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the downstream transitive closure of the latest snapshot."""
    return write_downstream_closure(
        read_snapshot_rows(spark, data_dir), new_work_folder(spark, "closure")
    )


DOWNSTREAM_CLOSURE_SQL = f"""
WITH RECURSIVE {_FLOWS_CTE},
newest AS (FROM flows WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM times)),
paths AS (
    SELECT DISTINCT [src] AS path FROM newest
    UNION ALL SELECT list_append(path, dst) FROM paths JOIN newest ON src = path[-1] WHERE NOT list_contains(path, dst)
)
SELECT path[1] AS upstream_id, path[-1] AS downstream_id, min(len(path) - 1)::INTEGER AS hops
FROM paths WHERE len(path) > 1 GROUP BY ALL
"""


def change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports and dashboards that depended on each removed or relinked node."""
    return downstream.change_impact(read_snapshot_rows(spark, data_dir))


CHANGE_IMPACT_SQL = f"""
WITH RECURSIVE {_FLOWS_CTE},
reach AS (
    FROM flows UNION SELECT r.snapshot_ts, r.src, f.dst
                     FROM reach r JOIN flows f ON f.snapshot_ts = r.snapshot_ts AND f.src = r.dst
),
weights AS (
    SELECT r.snapshot_ts AS previous_ts, src AS id, count(*) FILTER (type = 'reports') AS reports,
           count(*) FILTER (type = 'dashboards') AS dashboards
    FROM reach r JOIN data_nodes n ON n.snapshot_ts = r.snapshot_ts AND n.id = dst WHERE src <> dst GROUP BY ALL
)
SELECT snapshot_ts, type, id, if(newer IS NULL, 'removed', 'relinked') AS change,
       coalesce(reports, 0) AS reports, coalesce(dashboards, 0) AS dashboards
FROM paired LEFT JOIN weights USING (previous_ts, id)
WHERE type NOT IN ('workspaces', 'users')
  AND (newer IS NULL OR older.parent <> newer.parent OR older.relatives <> newer.relatives)
"""


def cross_workspace_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dependencies between workspaces through shared dataflows and datasets."""
    return dependencies.cross_workspace_dependencies(read_catalog(spark, data_dir))


CROSS_WORKSPACE_DEPENDENCIES_SQL = f"""
WITH {CROSS_WORKSPACE_DATASETS_CTE},
pairs AS (
    SELECT consumer_id, provider_id, count(DISTINCT dataset_object_id) AS fed_datasets,
           count(DISTINCT report_id) AS fed_reports
    FROM (FROM borrowed UNION ALL BY NAME
          SELECT workspace_id AS consumer_id, workspace_object_id AS provider_id, dataset_object_id
          FROM datasets_upstreamdataflows WHERE consumer_id <> provider_id)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM pairs b WHERE b.consumer_id = a.provider_id AND b.provider_id = a.consumer_id) AS mutual
FROM pairs a
"""


def workspace_dependency_closure(
    spark: SparkSession,
    data_dir: str,
    workspace_names: Sequence[str] = EXAMPLE_WORKSPACES,
) -> DataFrame:
    """Return the named workspaces and their transitive dependencies, so their diagram can show upstream lineage."""
    return dependencies.workspace_dependency_closure(
        read_catalog(spark, data_dir), workspace_names
    )


WORKSPACE_DEPENDENCY_CLOSURE_SQL = f"""
WITH RECURSIVE {_DEPENDENCIES_CTE},
reached (id, hops, nearest_start) USING KEY (id) AS (
    SELECT id, 0, id FROM workspaces WHERE name IN ('Finance', 'Sales')
    UNION ALL
    SELECT dst, min(hops) + 1, min(nearest_start) FROM reached JOIN depends ON src = id
    WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst
)
SELECT id AS workspace_id, name, hops, nearest_start FROM reached LEFT JOIN workspaces USING (id)
"""

_CYCLES_CTE = """
reach AS (FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst),
cycles AS (
    SELECT src AS workspace_id, min(dst) AS cycle_id, count(*) AS cycle_size
    FROM (FROM reach INTERSECT SELECT dst, src FROM reach) GROUP BY ALL
)"""


def workspace_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of workspaces with circular dependencies, which have no safe refresh order."""
    return dependencies.workspace_cycles(
        read_table(spark, data_dir, "datasets_upstreamdataflows")
    )


WORKSPACE_CYCLES_SQL = f"""
WITH RECURSIVE {_DEPENDENCIES_CTE}, edges AS (FROM depends), {_CYCLES_CTE}
SELECT a.*, count(*) AS inner_providers
FROM cycles a JOIN depends ON src = a.workspace_id JOIN cycles b ON dst = b.workspace_id AND a.cycle_id = b.cycle_id
GROUP BY ALL
"""


def workspace_refresh_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all workspaces to refresh or migration waves in topological order, upstream first."""
    return dependencies.workspace_refresh_waves(read_catalog(spark, data_dir))


WORKSPACE_REFRESH_WAVES_SQL = f"""
WITH RECURSIVE {_DEPENDENCIES_CTE},
edges AS (FROM depends WHERE src IN (SELECT id FROM workspaces) AND dst IN (SELECT id FROM workspaces)), {_CYCLES_CTE},
units AS (SELECT id, coalesce(cycle_id, id) AS unit_id FROM workspaces LEFT JOIN cycles ON workspace_id = id),
between_units AS (
    SELECT a.unit_id AS consumer, b.unit_id AS provider
    FROM edges JOIN units a ON a.id = src JOIN units b ON b.id = dst WHERE consumer <> provider
),
waves AS (
    SELECT unit_id, 0 AS wave FROM units
    UNION SELECT consumer, wave + 1 FROM waves JOIN between_units ON provider = unit_id
)
SELECT id AS workspace_id, unit_id, max(wave) AS wave FROM units JOIN waves USING (unit_id) GROUP BY ALL
"""


def workspace_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer business domains by running community detection on the workspace dependency graph."""
    return dependencies.workspace_communities(
        read_table(spark, data_dir, "datasets_upstreamdataflows")
    )


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the asset graph's connected components, which can be drawn, migrated or retired independently."""
    return asset_graph.lineage_components(read_catalog(spark, data_dir))


def asset_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each asset by how much of the catalog depends on it, to decide what to document and protect first."""
    return asset_graph.asset_importance(read_catalog(spark, data_dir))
