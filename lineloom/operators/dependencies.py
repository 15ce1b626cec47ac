"""Build and analyze the graph of data dependencies between workspaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.graph.communities import communities
from lineloom.graph.components import canonicalize_labels
from lineloom.graph.cycles import strong_components
from lineloom.graph.paths import longest_paths, nearest_starts
from lineloom.graph.shapes import relabel_edges
from lineloom.operators.workspaces import listed_workspaces, select_workspaces
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.staging import stage
from lineloom.sources.catalog import Catalog


def dataflow_dependencies(upstream_dataflows: DataFrame) -> DataFrame:
    """Return distinct edges from a workspace (``src``) to another workspace whose dataflows it reads (``dst``)."""
    return (
        upstream_dataflows.selectExpr(
            "workspace_id AS src", "workspace_object_id AS dst"
        )
        .where("src != dst")
        .distinct()
    )


def find_cross_workspace_datasets(catalog: Catalog) -> DataFrame:
    """Return ``consumer_id, report_id, dataset_id, provider_id`` for reports whose dataset is only in other workspaces."""
    datasets = catalog.datasets.selectExpr(
        "id AS dataset_id", "workspace_id AS provider_id"
    ).distinct()
    reports = catalog.reports.selectExpr(
        "workspace_id AS consumer_id", "id AS report_id", "dataset_id"
    ).dropna()
    unmatched_reports = anti_join(
        reports, datasets.withColumnRenamed("provider_id", "consumer_id")
    )
    return join_on(unmatched_reports.distinct(), datasets, ["dataset_id"])


def cross_workspace_dependencies(catalog: Catalog) -> DataFrame:
    """Count dependent datasets and reports per consumer and provider workspace, and flag mutual dependencies."""
    dataflow_links = catalog.datasets_upstreamdataflows.where(
        "workspace_id != workspace_object_id"
    ).selectExpr(
        "workspace_id AS consumer_id",
        "workspace_object_id AS provider_id",
        "dataset_object_id",
    )
    pair_columns = ["consumer_id", "provider_id"]
    dependency_counts = (
        union_all(
            [dataflow_links, find_cross_workspace_datasets(catalog).drop("dataset_id")]
        )
        .distinct()
        .groupBy(*pair_columns)
        .agg(
            F.count("dataset_object_id").alias("fed_datasets"),
            F.count("report_id").alias("fed_reports"),
        )
    )
    unordered_pair_window = "PARTITION BY least(consumer_id, provider_id), greatest(consumer_id, provider_id)"
    return dependency_counts.withColumn(
        "mutual", F.expr(f"count(*) OVER ({unordered_pair_window}) = 2")
    )


def workspace_dependency_closure(
    catalog: Catalog, workspace_names: Sequence[str] | None
) -> DataFrame:
    """Return the selected workspaces and their transitive providers, each with its nearest selected workspace."""
    start_vertices = select_workspaces(catalog.workspaces, workspace_names).select(
        F.col("id").alias("vertex")
    )
    reachable = nearest_starts(
        dataflow_dependencies(catalog.datasets_upstreamdataflows), start_vertices
    )
    return (
        reachable.withColumnRenamed("vertex", "workspace_id")
        .join(listed_workspaces(catalog), "workspace_id", "left")
        .select(
            "workspace_id",
            "name",
            F.col("hops").cast("int"),
            F.col("start").alias("nearest_start"),
        )
    )


def workspace_cycles(upstream_dataflows: DataFrame) -> DataFrame:
    """Return the workspaces in dependency cycles, each with its number of providers in the same cycle."""
    edges = stage(dataflow_dependencies(upstream_dataflows))
    cycles = stage(
        canonicalize_labels(strong_components(edges)).where(F.col("size") > 1)
    )
    outgoing_edges = join_on(edges, cycles.withColumnRenamed("vertex", "src"), ["src"])
    return (
        semi_join(outgoing_edges, cycles.select(F.col("vertex").alias("dst"), "label"))
        .groupBy("src", "label", "size")
        .count()
        .toDF("workspace_id", "cycle_id", "cycle_size", "inner_providers")
    )


def workspace_refresh_waves(catalog: Catalog) -> DataFrame:
    """Assign each workspace a refresh ``wave`` after those of its providers. Workspaces in a cycle share a wave."""
    workspace_ids = catalog.workspaces.select("id")
    edges = dataflow_dependencies(catalog.datasets_upstreamdataflows)
    edges = stage(
        semi_join(
            semi_join(edges, workspace_ids.toDF("src")), workspace_ids.toDF("dst")
        )
    )
    components = stage(canonicalize_labels(strong_components(edges)).drop("size"))
    waves = longest_paths(
        relabel_edges(edges, components).where("src != dst").distinct()
    )
    members = join_on(
        workspace_ids.toDF("vertex"), components, ["vertex"], "left"
    ).select(
        F.col("vertex").alias("workspace_id"),
        F.coalesce("label", "vertex").alias("unit_id"),
    )
    return join_on(members, waves.toDF("unit_id", "wave"), ["unit_id"], "left").fillna(
        0, ["wave"]
    )


def workspace_communities(upstream_dataflows: DataFrame) -> DataFrame:
    """Detect business domains: connected communities of workspaces that exchange data mostly with each other."""
    directed_edges = dataflow_dependencies(upstream_dataflows)
    undirected_edges = directed_edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()
    return canonicalize_labels(communities(undirected_edges)).selectExpr(
        "vertex AS workspace_id",
        "degree",
        "label AS community_id",
        "size AS community_size",
    )
