"""Queries for the lineage table, its nodes by type, its edges and its coverage gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lineloom.operators import diagram, edges, nodes, workspaces
from lineloom.queries.shared_sql import (
    ASSETS_CTE,
    LINEAGE_CTE,
    PEOPLE_CTE,
    SOURCE_ROWS_CTE,
)
from lineloom.sources.catalog import read_catalog


def lineage_nodes(
    spark: SparkSession, data_dir: str, workspace_names: Sequence[str] = ()
) -> DataFrame:
    """Return one typed node, with its links, for every workspace, user, asset and data source.

    An empty ``workspace_names`` selects all workspaces.
    """
    return nodes.lineage_nodes(read_catalog(spark, data_dir), workspace_names)


LINEAGE_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM nodes"


def workspace_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node for each active workspace, with its user nodes as relatives."""
    return nodes.nodes_by_workspace(
        read_catalog(spark, data_dir), [nodes.workspace_rule]
    )


WORKSPACE_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'workspaces'"
)


def user_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node per user and role in each workspace, excluding apps and groups."""
    return nodes.nodes_by_workspace(read_catalog(spark, data_dir), [nodes.user_rule])


USER_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'users'"


def dataflow_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node for each dataflow, with its workspace as the parent."""
    return nodes.nodes_by_workspace(
        read_catalog(spark, data_dir), [nodes.dataflow_rule]
    )


DATAFLOW_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'dataflows'"
)


def source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's data source nodes, with the dataflows or datasets that read them as parents."""
    return nodes.nodes_by_workspace(read_catalog(spark, data_dir), [nodes.source_rule])


SOURCE_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE ends_with(type, '_datasources')"


def dataflow_source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data source nodes read by dataflows."""
    return source_nodes(spark, data_dir).where("type = 'dataflows_datasources'")


DATAFLOW_SOURCE_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'dataflows_datasources'"


def dataset_source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data source nodes read by datasets."""
    return source_nodes(spark, data_dir).where("type = 'datasets_datasources'")


DATASET_SOURCE_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'datasets_datasources'"
)


def dataset_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node for each dataset, linked to its owner, its upstream dataflows and their workspaces."""
    return nodes.nodes_by_workspace(read_catalog(spark, data_dir), [nodes.dataset_rule])


DATASET_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'datasets'"
)


def report_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node for each report, with its workspace and dataset as parents."""
    return nodes.nodes_by_workspace(read_catalog(spark, data_dir), [nodes.report_rule])


REPORT_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'reports'"
)


def dashboard_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a node for each dashboard, with the assets that its tiles reference as parents."""
    return nodes.nodes_by_workspace(
        read_catalog(spark, data_dir), [nodes.dashboard_rule]
    )


DASHBOARD_NODES_SQL = (
    f"WITH {LINEAGE_CTE} SELECT * FROM scoped_nodes WHERE type = 'dashboards'"
)


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagram's parent and relative edges, each flagged as resolved or dangling."""
    return edges.lineage_edges(read_catalog(spark, data_dir))


LINEAGE_EDGES_SQL = f"""
WITH {LINEAGE_CTE},
entries AS (
    SELECT id, 'parent' AS kind, unnest(string_split(parent, ',')) AS entry FROM nodes
    UNION SELECT id, 'relative', unnest(string_split(relatives, ',')) FROM nodes
)
SELECT if(kind = 'parent', entry, id) AS src, if(kind = 'parent', id, entry) AS dst, kind,
       entry IN (SELECT id FROM nodes) AS resolved
FROM entries WHERE entry <> ''
"""


def parent_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent-to-child edges, drawn as solid lines."""
    return edges.lineage_edges(read_catalog(spark, data_dir), ["parent"])


PARENT_EDGES_SQL = f"{LINEAGE_EDGES_SQL} AND kind = 'parent'"


def relative_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges from each node to its relatives, drawn as dashed lines."""
    return edges.lineage_edges(read_catalog(spark, data_dir), ["relative"])


RELATIVE_EDGES_SQL = f"{LINEAGE_EDGES_SQL} AND kind = 'relative'"


def diagram_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the lineage into pages of at most 200 nodes, with stubs for cross-page links."""
    return diagram.diagram_pages(read_catalog(spark, data_dir))


def diagram_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute left-to-right node positions for diagrams that the drawing tool cannot lay out automatically."""
    return diagram.diagram_layout(read_catalog(spark, data_dir))


_ASSET_COUNTS = ", ".join(
    f"(SELECT count(DISTINCT a.id) FROM assets a WHERE a.workspace_id = w.id AND a.type = '{asset_type}') AS {asset_type}"
    for asset_type in ("dataflows", "datasets", "reports", "dashboards")
)


def skipped_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workspaces excluded from the lineage for having no member identifiers, with their asset counts."""
    return workspaces.skipped_workspaces(read_catalog(spark, data_dir))


SKIPPED_WORKSPACES_SQL = f"""
WITH {ASSETS_CTE}
SELECT id AS workspace_id, name,
       if(id IN (SELECT workspace_id FROM workspace_users), 'no_identifier', 'no_members') AS reason, {_ASSET_COUNTS}
FROM workspaces w WHERE id NOT IN (SELECT workspace_id FROM workspace_users WHERE identifier IS NOT NULL)
"""


def missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workspace's empty categories among users, dataflows, datasets, reports and dashboards."""
    return workspaces.missing_categories(read_catalog(spark, data_dir))


MISSING_CATEGORIES_SQL = f"""
WITH {ASSETS_CTE}
SELECT id AS workspace_id, unnest(['users', 'dataflows', 'datasets', 'reports', 'dashboards']) AS category
FROM workspaces
EXCEPT SELECT workspace_id, type FROM assets
EXCEPT SELECT workspace_id, 'users' FROM workspace_users
"""


def workspace_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users, assets, data sources and tiles in each workspace."""
    return workspaces.workspace_inventory(read_catalog(spark, data_dir))


WORKSPACE_INVENTORY_SQL = f"""
WITH {ASSETS_CTE}, {PEOPLE_CTE}, {SOURCE_ROWS_CTE}
SELECT id AS workspace_id, name,
       (SELECT count(DISTINCT person) FROM people p WHERE p.workspace_id = w.id) AS people, {_ASSET_COUNTS},
       (SELECT count(DISTINCT source) FROM source_rows s WHERE s.workspace_id = w.id) AS sources,
       (SELECT count(*) FROM tiles t WHERE t.workspace_id = w.id) AS tiles
FROM workspaces w
"""
