"""Select the workspaces included in the lineage and summarize their contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.people import person
from lineloom.operators.connections import stage_connection_keys
from lineloom.plans.joins import join_on, union_all
from lineloom.schemas import ASSET_TYPES, CONTENT_CATEGORIES
from lineloom.sources.catalog import (
    CATALOG_TABLES,
    Catalog,
    get_run_key_columns,
    get_workspace_key_columns,
)

INVENTORY = ("people", *ASSET_TYPES, "sources")


def select_workspaces(workspaces: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter workspaces by exact name. Return all workspaces if no names are given."""
    if isinstance(names, str):
        raise TypeError("Pass workspace names as a list, not as one string.")
    return workspaces.where(F.col("name").isin(list(names))) if names else workspaces


def listed_workspaces(catalog: Catalog) -> DataFrame:
    """Return ``workspace_id, name`` and any run key columns for every workspace in the catalog."""
    return catalog.workspaces.selectExpr(
        *get_run_key_columns(catalog.workspaces), "id AS workspace_id", "name"
    )


def active_workspaces(catalog: Catalog) -> DataFrame:
    """Return workspaces that have a member with an identifier; the rest contain only service-generated content."""
    identified_users = catalog.workspace_users.where(F.col("identifier").isNotNull())
    keys = get_workspace_key_columns(identified_users)
    return listed_workspaces(catalog).join(
        identified_users.select(*keys).distinct(), keys, "left_semi"
    )


def filter_to_active_workspaces(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter rows to :func:`active_workspaces`. Avoids a semi join, which Spark pushes into every union branch."""
    active_keys = active_workspaces(catalog).drop("name").distinct()
    return join_on(df, active_keys, active_keys.columns)


def with_content_counts(
    workspaces: DataFrame, catalog: Catalog, kinds: Sequence[str]
) -> DataFrame:
    """Add one column per requested :data:`INVENTORY` kind, counting the workspace's distinct items of that kind."""

    def select_items(kind: str) -> DataFrame:
        if kind == "people":
            table = catalog.workspace_users
            item = person(F.col("identifier"))
        elif kind == "sources":
            connections = catalog.datasources.select(
                "workspace_id", "connection_details"
            )
            table = stage_connection_keys(connections)
            item = F.col("source")
        else:
            table, item = catalog.assets(kind), F.col("id")
        return table.select(
            "workspace_id", F.lit(kind).alias("kind"), item.alias("item")
        )

    counts = (
        union_all(map(select_items, kinds))
        .distinct()
        .groupBy("workspace_id")
        .agg(
            *(
                F.count(F.when(F.col("kind") == kind, F.col("item"))).alias(kind)
                for kind in kinds
            )
        )
    )
    return workspaces.join(counts, "workspace_id", "left").fillna(0, list(kinds))


def workspace_inventory(catalog: Catalog) -> DataFrame:
    """Return one row per workspace with distinct counts of people, assets and sources, plus a tile count."""
    tile_counts = catalog.tiles.groupBy("workspace_id").agg(F.count("*").alias("tiles"))
    content_counts = with_content_counts(listed_workspaces(catalog), catalog, INVENTORY)
    return content_counts.join(tile_counts, "workspace_id", "left").fillna(0, ["tiles"])


def count_rows_per_table(catalog: Catalog) -> DataFrame:
    """Return ``workspace_id, table_name, row_count`` for every table in which a workspace has rows."""
    df = union_all(
        getattr(catalog, table).select("workspace_id", F.lit(table).alias("table_name"))
        for table in CATALOG_TABLES
        if table != "workspaces"
    )
    return (
        df.dropna()
        .groupBy("workspace_id", "table_name")
        .agg(F.count("*").alias("row_count"))
    )


def skipped_workspaces(catalog: Catalog) -> DataFrame:
    """Return the workspaces excluded from the lineage, with the reason and their asset counts."""
    member_counts = catalog.workspace_users.groupBy("workspace_id").agg(
        F.count("identifier").alias("identified")
    )
    reason = F.when(F.col("identified").isNull(), "no_members").when(
        F.col("identified") == 0, "no_identifier"
    )
    skipped = (
        listed_workspaces(catalog)
        .join(member_counts, "workspace_id", "left")
        .select("workspace_id", "name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
    return with_content_counts(skipped, catalog, ASSET_TYPES)


def missing_categories(catalog: Catalog) -> DataFrame:
    """Return one row per workspace and empty content category."""
    content = union_all(
        [catalog.assets(), catalog.workspace_users.withColumn("type", F.lit("users"))]
    )
    present = content.select("workspace_id", F.col("type").alias("category")).distinct()
    expected = listed_workspaces(catalog).select(
        "workspace_id", F.explode(F.lit(list(CONTENT_CATEGORIES))).alias("category")
    )
    return expected.join(present, ["workspace_id", "category"], "left_anti")
