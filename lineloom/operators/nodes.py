"""Build the lineage table: one typed node, with its links, for each entity in the catalog.

A node has ``id, name, type, parent, relatives``. Each ``parent`` entry is drawn as a solid edge into the node
and each ``relatives`` entry as a dashed edge out of it. IDs are not unique: a source used by two workspaces
has a row for each, as does an asset listed under two names.

Every node type has a rule that builds its rows for all workspaces at once, each row tagged with its
``workspace_id``. Links are deduplicated before they are shuffled or joined, so a task's memory use per node
is bounded by that node's own link list.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.functions.links import default_parent, distinct_list, link_list
from lineloom.functions.people import is_email_address, principal_id
from lineloom.operators.connections import stage_connection_keys
from lineloom.operators.workspaces import (
    filter_to_active_workspaces,
    listed_workspaces,
    select_workspaces,
)
from lineloom.plans.joins import union_all
from lineloom.plans.staging import stage
from lineloom.schemas import NODE_SORT_COLUMNS, SOURCE_TYPE_SUFFIX
from lineloom.sources.catalog import Catalog, get_workspace_key_columns

NodeRule = Callable[[Catalog], DataFrame]

_OWNER_KEY_COLUMN = "_owner"


def project_node(
    df: DataFrame,
    node_type: Column | str,
    parent: Column | str = "",
    relatives: Column | str = "",
) -> DataFrame:
    """Project rows with ``workspace_id``, ``id`` and ``name`` to the node schema. String arguments are literals."""
    return df.select(
        *get_workspace_key_columns(df),
        "id",
        "name",
        F.lit(node_type).alias("type"),
        F.lit(parent).alias("parent"),
        F.lit(relatives).alias("relatives"),
    )


def filter_people(workspace_users: DataFrame) -> DataFrame:
    """Return ``workspace_id, id, name`` for members that have a role and an email address."""
    node_id = principal_id(F.col("group_user_access_right"), F.col("identifier"))
    return workspace_users.where(is_email_address(node_id)).select(
        *get_workspace_key_columns(workspace_users),
        node_id.alias("id"),
        F.col("display_name").alias("name"),
    )


def workspace_members(workspace_users: DataFrame) -> DataFrame:
    """Collect the distinct user node IDs of each workspace."""
    users = filter_people(workspace_users)
    return users.groupBy(*get_workspace_key_columns(users)).agg(
        distinct_list("id").alias("members")
    )


def stage_typed_sources(datasources: DataFrame) -> DataFrame:
    """Stage the source rows that have a non-null source type, adding their node ID, name and type."""
    typed_df = datasources.where(F.col("datasource_type").isNotNull()).select(
        *get_workspace_key_columns(datasources),
        F.col("datasource_type").alias("name"),
        F.concat("category", F.lit(SOURCE_TYPE_SUFFIX)).alias("type"),
        "resource_id",
        "connection_details",
    )
    return stage_connection_keys(typed_df, "id")


def source_consumers(datasources: DataFrame) -> DataFrame:
    """Collect the dataflows or datasets that read each connection, per workspace."""
    return (
        stage_typed_sources(datasources)
        .groupBy(*get_workspace_key_columns(datasources), "id", "name", "type")
        .agg(distinct_list("resource_id").alias("consumers"))
    )


def _with_owner_key(df: DataFrame) -> DataFrame:
    """Add a struct key of workspace and ID. Its fields compare null-safely, so groupBy and join share partitioning."""
    return df.withColumn(
        _OWNER_KEY_COLUMN, F.struct(*get_workspace_key_columns(df), "id")
    )


def _collect_distinct_links(
    df: DataFrame, owner_column: str, onto: DataFrame | None, **link_columns: str
) -> DataFrame:
    """Collect each link column into a sorted, distinct array per workspace and ``owner_column`` (renamed to ``id``).

    The links contain many duplicates, so they are first deduplicated in a shuffle on both owner and link. This
    distributes a skewed owner with a third of all rows across all tasks, and only its distinct links go to one task.

    If ``onto``, a table of owners, is given, the arrays are left-joined to it in the task that aggregated them.
    """
    links = (
        df.withColumnRenamed(owner_column, "id")
        .select(*get_workspace_key_columns(df), "id", *link_columns.values())
        .distinct()
    )
    # With collect_set, the optimizer would treat the first shuffle as redundant and remove it.
    agg_exprs = (
        F.sort_array(F.array_distinct(F.collect_list(column))).alias(name)
        for name, column in link_columns.items()
    )
    rollup = _with_owner_key(links).groupBy(_OWNER_KEY_COLUMN).agg(*agg_exprs)
    if onto is None:
        return rollup.select(f"{_OWNER_KEY_COLUMN}.*", *link_columns)
    return (
        _with_owner_key(onto)
        .join(rollup, _OWNER_KEY_COLUMN, "left")
        .drop(_OWNER_KEY_COLUMN)
    )


def upstream_rollup(upstream: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Collect the upstream dataflows and their workspaces for each dataset, or for each row of ``onto``."""
    return _collect_distinct_links(
        upstream,
        "dataset_object_id",
        onto,
        dataflows="dataflow_object_id",
        providers="workspace_object_id",
    )


def tile_rollup(tiles: DataFrame, onto: DataFrame | None = None) -> DataFrame:
    """Collect the reports and datasets referenced by tiles for each dashboard, or for each row of ``onto``."""
    return _collect_distinct_links(
        tiles, "dashboard_id", onto, reports="report_id", datasets="dataset_id"
    )


def join_dataset_upstream(datasets: DataFrame, upstream: DataFrame) -> DataFrame:
    """Left-join each dataset row to its :func:`upstream_rollup`, which is null if it reads no dataflow."""
    return upstream_rollup(upstream, onto=datasets)


def join_dashboard_tiles(dashboards: DataFrame, tiles: DataFrame) -> DataFrame:
    """Left-join each dashboard row to its :func:`tile_rollup`, which is null if it has no tiles."""
    return tile_rollup(tiles, onto=dashboards)


def workspace_rule(catalog: Catalog) -> DataFrame:
    """Build workspace nodes with their users as relatives. Those with only apps and groups get no relatives."""
    members = workspace_members(catalog.workspace_users)
    workspaces = listed_workspaces(catalog).join(
        members, get_workspace_key_columns(members), "left"
    )
    return project_node(
        workspaces.withColumn("id", F.col("workspace_id")),
        "workspaces",
        relatives=link_list("members"),
    )


def user_rule(catalog: Catalog) -> DataFrame:
    """Build one node per user and role, with no parent or relatives."""
    return project_node(filter_people(catalog.workspace_users), "users")


def dataflow_rule(catalog: Catalog) -> DataFrame:
    """Build dataflow nodes with their workspace as parent."""
    return project_node(
        catalog.assets("dataflows"), "dataflows", parent=F.col("workspace_id")
    )


def source_rule(catalog: Catalog) -> DataFrame:
    """Build source nodes with their consumers as parents, so ``parent`` refers to downstream nodes here."""
    return project_node(
        source_consumers(catalog.datasources),
        F.col("type"),
        parent=link_list("consumers"),
    )


def dataset_rule(catalog: Catalog) -> DataFrame:
    """Build dataset nodes with their owner and dataflows as relatives.

    The parents are the upstream workspaces, falling back to the dataset's own workspace.
    """
    return project_node(
        join_dataset_upstream(catalog.datasets, catalog.datasets_upstreamdataflows),
        "datasets",
        parent=default_parent(F.col("providers"), F.col("workspace_id")),
        relatives=link_list("configured_by", "dataflows"),
    )


def report_rule(catalog: Catalog) -> DataFrame:
    """Build report nodes with their workspace and dataset as parents."""
    return project_node(
        catalog.reports, "reports", parent=link_list("workspace_id", "dataset_id")
    )


def dashboard_rule(catalog: Catalog) -> DataFrame:
    """Build dashboard nodes with their tiles' reports and datasets as parents, falling back to their workspace."""
    return project_node(
        join_dashboard_tiles(catalog.assets("dashboards"), catalog.tiles),
        "dashboards",
        parent=default_parent(F.concat("reports", "datasets"), F.col("workspace_id")),
    )


NODE_RULES = (
    workspace_rule,
    user_rule,
    dataflow_rule,
    source_rule,
    dataset_rule,
    report_rule,
    dashboard_rule,
)


def union_nodes(catalog: Catalog, rules: Sequence[NodeRule] = NODE_RULES) -> DataFrame:
    """Union the output of all rules for the active workspaces, without deduplicating."""
    return filter_to_active_workspaces(
        union_all(rule(catalog) for rule in rules), catalog
    )


def build_nodes_without_links(catalog: Catalog, sources: DataFrame) -> DataFrame:
    """``workspace_id, type, id, name`` of :func:`union_nodes`, repeats apart, without reading any table of links.

    ``sources`` are the catalog's :func:`typed_sources`.
    """
    tables = [
        listed_workspaces(catalog).withColumns(
            {"id": F.col("workspace_id"), "type": F.lit("workspaces")}
        ),
        user_rule(catalog),
        sources,
        catalog.assets(),
    ]
    return filter_to_active_workspaces(
        union_all(
            df.select(*get_workspace_key_columns(df), "type", "id", "name")
            for df in tables
        ),
        catalog,
    )


def nodes_by_workspace(
    catalog: Catalog, rules: Sequence[NodeRule] = NODE_RULES
) -> DataFrame:
    """Return the distinct nodes of each active workspace. A user in two workspaces appears in both."""
    return union_nodes(catalog, rules).distinct()


def distinct_nodes(nodes: DataFrame, in_ranges: bool = False) -> DataFrame:
    """Drop ``workspace_id`` and deduplicate nodes across workspaces on all remaining columns.

    With ``in_ranges``, rows are range-partitioned by the document sort order, so sorting needs no further shuffle.
    """
    nodes = nodes.drop("workspace_id")
    return (
        nodes.repartitionByRange(*NODE_SORT_COLUMNS) if in_ranges else nodes
    ).distinct()


def select_catalog(catalog: Catalog, workspace_names: Sequence[str] | None) -> Catalog:
    """Filter the catalog to the named workspaces, or return it unchanged if no names are given.

    The selection is staged: once Spark knows that it is small, it filters each scan without a shuffle.
    """
    if not workspace_names:
        return catalog
    return catalog.within(stage(select_workspaces(catalog.workspaces, workspace_names)))


def lineage_nodes(
    catalog: Catalog,
    workspace_names: Sequence[str] | None = None,
    in_ranges: bool = False,
) -> DataFrame:
    """Build the lineage table for the named workspaces (all by default). It is empty if none of them is active.

    Set ``in_ranges`` when writing the result directly to a document; see :func:`distinct_nodes`.
    """
    return distinct_nodes(
        union_nodes(select_catalog(catalog, workspace_names)), in_ranges
    )
