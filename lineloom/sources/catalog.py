"""The catalog: nine tables that describe all workspaces of a business-intelligence service."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.plans.joins import semi_join, union_all
from lineloom.schemas import ASSET_TYPES
from lineloom.sources.tables import read_table

# Select expressions for each asset table's id, name and single outgoing link.
_ASSET_COLUMNS = {
    "dataflows": ("object_id AS id", "name", "CAST(NULL AS string) AS link"),
    "datasets": ("id", "name", "configured_by AS link"),
    "reports": ("id", "name", "dataset_id AS link"),
    "dashboards": ("id", "display_name AS name", "CAST(NULL AS string) AS link"),
}


def get_run_key_columns(table: DataFrame) -> list[str]:
    """Return ``["snapshot_ts"]`` for a multi-run table, otherwise an empty list."""
    return ["snapshot_ts"] if "snapshot_ts" in table.columns else []


def get_workspace_key_columns(table: DataFrame) -> list[str]:
    """Return the key columns that identify a row's run and workspace."""
    return [*get_run_key_columns(table), "workspace_id"]


@dataclass(frozen=True, eq=False, repr=False)
class Catalog:
    """The tables of one crawl, with the columns in :data:`lineloom.schemas.TABLE_SCHEMAS`.

    Tables may contain duplicate rows and dangling links; every operator handles both. To build the nodes of
    several runs in one plan, add a ``snapshot_ts`` column to every table; it is propagated to the nodes.
    """

    workspaces: DataFrame
    workspace_users: DataFrame
    dataflows: DataFrame
    datasets: DataFrame
    datasources: DataFrame
    datasets_upstreamdataflows: DataFrame
    reports: DataFrame
    dashboards: DataFrame
    tiles: DataFrame

    def assets(self, *asset_types: str) -> DataFrame:
        """Union the asset tables (all four by default) as ``type, workspace_id, id, name, link``."""
        tables = {name: getattr(self, name) for name in asset_types or ASSET_TYPES}
        return union_all(
            table.selectExpr(
                f"'{name}' AS type",
                *get_workspace_key_columns(table),
                *_ASSET_COLUMNS[name],
            )
            for name, table in tables.items()
        )

    def within(self, workspaces: DataFrame) -> Catalog:
        """Filter the catalog to the given rows of its ``workspaces`` table."""
        workspace_ids = workspaces.select(F.col("id").alias("workspace_id"))
        tables = {
            name: semi_join(getattr(self, name), workspace_ids)
            for name in CATALOG_TABLES
            if name != "workspaces"
        }
        return Catalog(workspaces=workspaces, **tables)


CATALOG_TABLES = tuple(field.name for field in fields(Catalog))


class _LazyCatalog(Catalog):
    """Opens each table on first access, because opening a table triggers a full file listing."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._open = cache(partial(read_table, spark, data_dir))

    def __getattr__(self, table: str) -> DataFrame:
        if table not in CATALOG_TABLES:
            raise AttributeError(table)
        return self._open(table)


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Lazily read the catalog under ``data_dir``. Unused tables do not need to exist."""
    return _LazyCatalog(spark, data_dir)
