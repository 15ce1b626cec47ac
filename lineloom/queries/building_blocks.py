"""Queries that run individual steps of the lineage build and snapshot diff on their full input tables.

Use them to debug an unexpected node or change. Link arrays are returned as comma-separated strings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions import links, people, rendering, stamps
from lineloom.operators import connections, diff, nodes, snapshots, styling, workspaces
from lineloom.plans.numbering import number_rows
from lineloom.plans.run_times import collect_distinct_times
from lineloom.queries.exports import EXAMPLE_WORKSPACES
from lineloom.queries.shared_sql import (
    DIAGRAM_LINE,
    LINEAGE_CTE,
    NODE_ORDER,
    RESPONSES_CTE,
    SNAPSHOTS_CTE,
    SOURCE_ROWS_CTE,
    STYLED_NODES_CTE,
)
from lineloom.queries.snapshots import SNAPSHOT_DIFF_SQL
from lineloom.schemas import (
    ASSET_TYPES,
    NODE_KEY_COLUMNS,
    NODE_VALUE_COLUMNS,
    STYLE_COLUMNS,
)
from lineloom.sources.catalog import read_catalog
from lineloom.sources.responses import parse_responses, explode_records
from lineloom.sources.tables import read_snapshot_rows, read_table


def _stringify_arrays(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: links.link_list(name)
            for name, dtype in df.dtypes
            if dtype == "array<string>"
        }
    )


def normalize_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of each asset record in the responses, taken from ``id`` or ``objectId``."""
    listings = read_table(spark, data_dir, "api_responses").where(
        F.col("endpoint").isin(*ASSET_TYPES)
    )
    return explode_records(parse_responses(listings, unique=True)).select(
        "response_id", "position", "id"
    )


NORMALIZE_ID_SQL = f"WITH {RESPONSES_CTE} SELECT response_id, position, id FROM elements WHERE endpoint IN {ASSET_TYPES}"


def select_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter workspaces to the names in ``EXAMPLE_WORKSPACES``."""
    return workspaces.select_workspaces(
        read_table(spark, data_dir, "workspaces"), EXAMPLE_WORKSPACES
    )


SELECT_WORKSPACES_SQL = (
    f"SELECT id, name FROM workspaces WHERE name IN {EXAMPLE_WORKSPACES}"
)


def active_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workspaces included in the lineage."""
    return workspaces.active_workspaces(read_catalog(spark, data_dir))


ACTIVE_WORKSPACES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM active"


def principal_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a node ID to each member row, derived from its role and identifier."""
    node_id = people.principal_id(F.col("group_user_access_right"), F.col("identifier"))
    return read_table(spark, data_dir, "workspace_users").withColumn("id", node_id)


PRINCIPAL_ID_SQL = (
    "SELECT *, group_user_access_right || ':' || identifier AS id FROM workspace_users"
)


def filter_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member rows used to build user nodes."""
    return nodes.filter_people(read_table(spark, data_dir, "workspace_users"))


FILTER_PEOPLE_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM user_rows"


def workspace_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate user node IDs by workspace."""
    return _stringify_arrays(
        nodes.workspace_members(read_table(spark, data_dir, "workspace_users"))
    )


WORKSPACE_MEMBERS_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM member_lists"


def connection_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a node ID to each data source row, derived from its connection details."""
    return connections.with_connection_key(read_table(spark, data_dir, "datasources"))


CONNECTION_KEY_SQL = f"WITH {SOURCE_ROWS_CTE} SELECT * FROM source_rows"


def source_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataflows or datasets that read each connection, per workspace."""
    return _stringify_arrays(
        nodes.source_consumers(read_table(spark, data_dir, "datasources"))
    )


SOURCE_CONSUMERS_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM consumer_lists"


def upstream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate upstream dataflows and their workspaces by dataset."""
    return _stringify_arrays(
        nodes.upstream_rollup(read_table(spark, data_dir, "datasets_upstreamdataflows"))
    )


_UPSTREAM_TEXT = (
    "coalesce(u.dataflows, '') AS dataflows, coalesce(providers, '') AS providers"
)
UPSTREAM_ROLLUP_SQL = f"WITH {LINEAGE_CTE} SELECT workspace_id, id, {_UPSTREAM_TEXT} FROM upstream_lists u"


def join_dataset_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join datasets to their aggregated upstream dataflows."""
    catalog = read_catalog(spark, data_dir)
    return _stringify_arrays(
        nodes.join_dataset_upstream(
            catalog.datasets, catalog.datasets_upstreamdataflows
        )
    )


JOIN_DATASET_UPSTREAM_SQL = f"""
WITH {LINEAGE_CTE} SELECT d.*, {_UPSTREAM_TEXT} FROM datasets d LEFT JOIN upstream_lists u USING (workspace_id, id)
"""


def default_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset row's parent: its upstream workspaces, defaulting to its own workspace."""
    return nodes.dataset_rule(read_catalog(spark, data_dir)).select(
        "workspace_id", "id", "parent"
    )


DEFAULT_PARENT_SQL = f"""
WITH {LINEAGE_CTE}
SELECT workspace_id, id, coalesce(providers, workspace_id) AS parent
FROM datasets LEFT JOIN upstream_lists USING (workspace_id, id)
"""


def tile_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reports and datasets referenced by each dashboard's tiles."""
    return _stringify_arrays(nodes.tile_rollup(read_table(spark, data_dir, "tiles")))


_TILE_TEXT = "coalesce(t.reports, '') AS reports, coalesce(t.datasets, '') AS datasets"
TILE_ROLLUP_SQL = (
    f"WITH {LINEAGE_CTE} SELECT workspace_id, id, {_TILE_TEXT} FROM tile_lists t"
)


def join_dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join dashboards to the aggregated reports and datasets that their tiles reference."""
    catalog = read_catalog(spark, data_dir)
    return _stringify_arrays(
        nodes.join_dashboard_tiles(catalog.dashboards, catalog.tiles)
    )


JOIN_DASHBOARD_TILES_SQL = f"""
WITH {LINEAGE_CTE} SELECT d.*, {_TILE_TEXT} FROM dashboards d LEFT JOIN tile_lists t USING (workspace_id, id)
"""


def distinct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of the distinct roles in each workspace."""
    roles = links.distinct_list("group_user_access_right").alias("roles")
    return _stringify_arrays(
        read_table(spark, data_dir, "workspace_users")
        .groupBy("workspace_id")
        .agg(roles)
    )


DISTINCT_LIST_SQL = """
SELECT workspace_id,
       coalesce(string_agg(DISTINCT group_user_access_right, ',' ORDER BY group_user_access_right), '') AS roles
FROM workspace_users GROUP BY ALL
"""


def link_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each snapshot row's parents and relatives, dropping empty and duplicate entries from each."""
    link_arrays = [
        F.sort_array(links.split_links(F.col(column)))
        for column in ("parent", "relatives")
    ]
    return read_snapshot_rows(spark, data_dir).select(
        "row_id", links.link_list(*link_arrays).alias("links")
    )


LINK_LIST_SQL = """
SELECT row_id, coalesce(array_to_string(flatten([
           list_sort(list_distinct([entry FOR entry IN string_split(coalesce(cell, ''), ',') IF entry <> '']))
           FOR cell IN [parent, relatives]
       ]), ','), '') AS links
FROM snapshot_rows
"""


def drop_null_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tile's non-null report and dataset links."""
    non_null_links = links.drop_null_links("report_id", "dataset_id").alias("links")
    return _stringify_arrays(
        read_table(spark, data_dir, "tiles").select(
            "workspace_id", "dashboard_id", non_null_links
        )
    )


DROP_NULL_LINKS_SQL = "SELECT workspace_id, dashboard_id, concat_ws(',', report_id, dataset_id) AS links FROM tiles"


def project_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each asset row onto the node schema, leaving the link columns empty."""
    return nodes.project_node(read_catalog(spark, data_dir).assets(), F.col("type"))


PROJECT_NODE_SQL = """
SELECT workspace_id, id, name, type, '' AS parent, '' AS relatives FROM (
    SELECT workspace_id, object_id AS id, name, 'dataflows' AS type FROM dataflows
    UNION ALL SELECT workspace_id, id, name, 'datasets' FROM datasets
    UNION ALL SELECT workspace_id, id, name, 'reports' FROM reports
    UNION ALL SELECT workspace_id, id, display_name, 'dashboards' FROM dashboards
)
"""


def union_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the nodes of all types across active workspaces, keeping duplicates."""
    return nodes.union_nodes(read_catalog(spark, data_dir))


UNION_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM node_rows"


def distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate user nodes, so a user with the same role in several workspaces appears once."""
    return nodes.distinct_nodes(
        nodes.union_nodes(read_catalog(spark, data_dir), [nodes.user_rule])
    )


DISTINCT_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT * FROM nodes WHERE type = 'users'"


def sort_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a ``position`` row number to the lineage nodes, ordered by key and value columns."""
    return number_rows(
        nodes.lineage_nodes(read_catalog(spark, data_dir)),
        "position",
        [*NODE_KEY_COLUMNS, *NODE_VALUE_COLUMNS],
    )


SORT_NODES_SQL = f"WITH {LINEAGE_CTE} SELECT *, row_number() OVER (ORDER BY {NODE_ORDER}) AS position FROM nodes"


def style_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a fill colour and icon to each lineage node based on its type."""
    lineage = nodes.lineage_nodes(read_catalog(spark, data_dir))
    return styling.style_nodes(lineage, read_table(spark, data_dir, "node_styles"))


STYLE_NODES_SQL = f"WITH {STYLED_NODES_CTE} SELECT * FROM styled"


def node_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the diagram label and style for each node in the current lineage."""
    return styling.label_nodes(style_nodes(spark, data_dir)).select(
        *NODE_KEY_COLUMNS, "label", "style"
    )


NODE_LABEL_SQL = f"""
WITH {STYLED_NODES_CTE}
SELECT type, id, concat(name, '<br><i>', type, '</i>') AS label,
       concat('label;image=', image, ';whiteSpace=wrap;html=1;rounded=1;fillColor=', fill, ';horizontal=1;') AS style
FROM styled
"""


def diagram_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each snapshot row as one line of diagram import text."""
    return read_snapshot_rows(spark, data_dir).select(
        "row_id", rendering.diagram_line().alias("line")
    )


DIAGRAM_LINE_SQL = (
    f"WITH {SNAPSHOTS_CTE} SELECT row_id, {DIAGRAM_LINE} AS line FROM bare_rows"
)


def quote_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's ID both unquoted (table format) and quoted (legacy file format)."""
    return read_snapshot_rows(spark, data_dir).select(
        "row_id", "id", links.quote_id(F.col("id")).alias("quoted")
    )


QUOTE_ID_SQL = f"""WITH {SNAPSHOTS_CTE} SELECT row_id, id, '"' || id || '"' AS quoted FROM bare_rows"""


def snapshot_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot row's minute-precision filename timestamp, both formatted and parsed back."""
    formatted_ts = stamps.minute_stamp(F.col("snapshot_ts"))
    return read_snapshot_rows(spark, data_dir).select(
        "row_id",
        formatted_ts.alias("stamp"),
        stamps.parse_minute_stamp(formatted_ts).alias("stamp_ts"),
    )


SNAPSHOT_STAMP_SQL = """
SELECT row_id, strftime(make_timestamp(epoch_us(snapshot_ts)), '%Y-%m-%d %H:%M') AS stamp,
       to_timestamp(epoch_us(snapshot_ts) // 60_000_000 * 60) AS stamp_ts
FROM snapshot_rows
"""


def unique_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each snapshot to one row per node key, as used in snapshot diffs."""
    return snapshots.merge_nodes(read_snapshot_rows(spark, data_dir))


UNIQUE_BY_KEY_SQL = f"WITH {SNAPSHOTS_CTE} SELECT * EXCLUDE (fill, image) FROM merged"


def _load_latest_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the two latest snapshots. If only one exists, it is used for both sides and the diff is empty."""
    snapshots_df = read_snapshot_rows(spark, data_dir)
    timestamps = collect_distinct_times(snapshots_df, "snapshot_ts", newest=2)
    return {
        "old": snapshots.filter_snapshots(snapshots_df, timestamps[:1]),
        "new": snapshots.filter_snapshots(snapshots_df, timestamps[-1:]),
    }


def _load_latest_keys(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        side: df.select(*NODE_KEY_COLUMNS)
        for side, df in _load_latest_rows(spark, data_dir).items()
    }


def _load_latest_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the two latest snapshots, each with one row per node key and only its populated columns."""

    def build_keyed_table(df: DataFrame) -> DataFrame:
        columns = (
            diff.filled_columns(df, [*NODE_VALUE_COLUMNS, *STYLE_COLUMNS])
            or NODE_VALUE_COLUMNS
        )
        return snapshots.merge_nodes(df, columns).drop("snapshot_ts")

    return {
        side: build_keyed_table(df)
        for side, df in _load_latest_rows(spark, data_dir).items()
    }


def diff_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of nodes added in the latest snapshot."""
    return diff.added_rows(
        **_load_latest_keys(spark, data_dir), keys=NODE_KEY_COLUMNS
    ).distinct()


DIFF_ADDED_SQL = f"SELECT type, id FROM ({SNAPSHOT_DIFF_SQL}) WHERE change = 'added'"


def diff_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of nodes removed in the latest snapshot."""
    return diff.removed_rows(
        **_load_latest_keys(spark, data_dir), keys=NODE_KEY_COLUMNS
    ).distinct()


DIFF_REMOVED_SQL = (
    f"SELECT type, id FROM ({SNAPSHOT_DIFF_SQL}) WHERE change = 'removed'"
)


def diff_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of each field that changed between the two latest snapshots."""
    changes = diff.diff_tables(
        **_load_latest_tables(spark, data_dir), keys=NODE_KEY_COLUMNS
    )
    return changes.where("change = 'changed'").drop("change")


DIFF_CHANGED_SQL = (
    f"SELECT * EXCLUDE (change) FROM ({SNAPSHOT_DIFF_SQL}) WHERE change = 'changed'"
)


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns populated in only one of the two latest snapshots."""
    return diff.diff_columns(**_load_latest_tables(spark, data_dir))


DIFF_COLUMNS_SQL = (
    f"SELECT change, column_name FROM ({SNAPSHOT_DIFF_SQL}) WHERE id IS NULL"
)
