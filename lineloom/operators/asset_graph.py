"""Dependency graph of catalog assets, where each edge points from an asset to an upstream asset that it reads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.graph.components import connected_components, canonicalize_labels
from lineloom.graph.ranking import layered_pagerank
from lineloom.graph.shapes import relabel_column
from lineloom.plans.joins import join_on, union_all
from lineloom.plans.staging import stage
from lineloom.schemas import ASSET_TYPES
from lineloom.sources.catalog import Catalog

# Edge definitions: (catalog table, reader type, reader id column, upstream type, upstream id column).
_EDGE_KINDS = (
    ("tiles", "dashboards", "dashboard_id", "reports", "report_id"),
    ("tiles", "dashboards", "dashboard_id", "datasets", "dataset_id"),
    ("reports", "reports", "id", "datasets", "dataset_id"),
    (
        "datasets_upstreamdataflows",
        "datasets",
        "dataset_object_id",
        "dataflows",
        "dataflow_object_id",
    ),
)


def asset_graph(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Return the assets as ``type, id, vertex`` and the distinct edges with both endpoints in the catalog.

    Vertices are numeric, which makes them far cheaper to shuffle than asset ids. Staging keeps the generated
    vertex ids stable across evaluations.
    """
    assets = catalog.assets().select("type", "id").distinct()
    assets = stage(assets.withColumn("vertex", F.monotonically_increasing_id()))
    edges = union_all(
        getattr(catalog, table)
        .selectExpr(
            f"'{reader_type}'", reader_column, f"'{upstream_type}'", upstream_column
        )
        .toDF("reader_type", "reader", "type", "id")
        for table, reader_type, reader_column, upstream_type, upstream_column in _EDGE_KINDS
    )
    edges = join_on(
        edges.dropna().distinct(), assets.toDF("type", "id", "dst"), ["type", "id"]
    )
    edges = join_on(
        edges, assets.toDF("reader_type", "reader", "src"), ["reader_type", "reader"]
    )
    return assets, edges.select("src", "dst")


def lineage_components(catalog: Catalog) -> DataFrame:
    """Return each asset's connected component, identified by the smallest asset id in that component."""
    assets, edges = asset_graph(catalog)
    labelled = relabel_column(assets, "vertex", connected_components(edges))
    components = canonicalize_labels(
        labelled.selectExpr("type", "id AS vertex", "vertex AS label")
    )
    return components.selectExpr(
        "type", "vertex AS id", "label AS component_id", "size AS component_size"
    )


def asset_importance(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each asset's PageRank, a measure of how much of the catalog depends on it directly or transitively.

    Scores sum to 1.
    """
    assets, edges = asset_graph(catalog)
    scores = layered_pagerank(
        assets.select("vertex"), edges, len(ASSET_TYPES), iterations, damping
    )
    return assets.join(scores, "vertex").drop("vertex")
