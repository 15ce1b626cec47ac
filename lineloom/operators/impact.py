"""Impact analysis along the dependency chain: source, dataflow, dataset, report, dashboard.

IDs are matched across workspaces and need not exist in any asset table. Each link table is deduplicated before
it is joined, so duplicate rows never cause join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineloom.functions.sets import set_fingerprint
from lineloom.operators.connections import stage_connection_keys
from lineloom.plans.joins import join_on, anti_join, semi_join, union_all
from lineloom.plans.numbering import top_per_group
from lineloom.plans.staging import stage
from lineloom.sources.catalog import Catalog

CONSUMER_TYPES = ("reports", "dashboards")
HOT_KEY_THRESHOLD = 32

_IS_HOLDER = "type = 'holder'"


def _select_distinct_links(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*columns).dropna().distinct()


def source_readers(catalog: Catalog) -> DataFrame:
    """Return ``source, category, resource_id`` for the dataflows and datasets that read each source directly."""
    readers = stage_connection_keys(
        catalog.datasources.select("connection_details", "category", "resource_id")
    )
    return readers.select("source", "category", "resource_id").distinct()


def source_datasets(readers: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``source, dataset_id, source_hops``, with 1 hop for a direct read and 2 for a read via a dataflow."""
    dataflow_links = _select_distinct_links(
        catalog.datasets_upstreamdataflows,
        "dataflow_object_id AS resource_id",
        "dataset_object_id AS dataset_id",
    )
    direct_df = readers.where("category = 'datasets'").selectExpr(
        "source", "resource_id AS dataset_id", "1 AS hops"
    )
    indirect_df = join_on(
        readers.where("category = 'dataflows'"), dataflow_links, ["resource_id"]
    )
    paths = union_all(
        [direct_df, indirect_df.selectExpr("source", "dataset_id", "2 AS hops")]
    )
    return paths.groupBy("source", "dataset_id").agg(F.min("hops").alias("source_hops"))


def report_datasets(catalog: Catalog) -> DataFrame:
    """Return the distinct ``report_id, dataset_id`` pairs."""
    return _select_distinct_links(catalog.reports, "id AS report_id", "dataset_id")


def dashboard_datasets(catalog: Catalog) -> DataFrame:
    """Return ``dashboard_id, dataset_id, dashboard_hops``, with 1 hop for a direct tile link and 2 via a report."""
    direct_df = catalog.tiles.where("dataset_id IS NOT NULL").selectExpr(
        "dashboard_id", "dataset_id", "1 AS hops"
    )
    indirect_df = join_on(
        _select_distinct_links(catalog.tiles, "dashboard_id", "report_id"),
        report_datasets(catalog),
        ["report_id"],
    )
    paths = union_all(
        [direct_df, indirect_df.selectExpr("dashboard_id", "dataset_id", "2 AS hops")]
    )
    return paths.groupBy("dashboard_id", "dataset_id").agg(
        F.min("hops").alias("dashboard_hops")
    )


def dataset_consumers(catalog: Catalog) -> DataFrame:
    """Return ``type, id, dataset_id`` for the distinct reports and dashboards that depend on each dataset."""
    return union_all(
        [
            report_datasets(catalog).selectExpr(
                "'reports' AS type", "report_id AS id", "dataset_id"
            ),
            dashboard_datasets(catalog).selectExpr(
                "'dashboards' AS type", "dashboard_id AS id", "dataset_id"
            ),
        ]
    )


def _join_consumers_to_holders(links: DataFrame) -> DataFrame:
    """Return the distinct pairs of consumer and ``holder`` that share a dataset, including ``holder_core``."""
    holders = links.where(_IS_HOLDER).selectExpr(
        "id AS holder", "core AS holder_core", "dataset_id"
    )
    return (
        join_on(links.where(f"NOT {_IS_HOLDER}"), holders, ["dataset_id"])
        .drop("dataset_id")
        .distinct()
    )


def count_consumers(
    holder_datasets: DataFrame,
    holder_column: str,
    catalog: Catalog,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Count ``datasets`` and their distinct downstream ``reports`` and ``dashboards``, grouped by ``holder_column``."""
    return count_distinct_consumers(
        holder_datasets, holder_column, dataset_consumers(catalog), hot_key_threshold
    )


def count_distinct_consumers(
    holder_datasets: DataFrame,
    holder_column: str,
    consumers: DataFrame,
    hot_key_threshold: int,
) -> DataFrame:
    """Compute :func:`count_consumers` for any ``consumers`` table with the schema of :func:`dataset_consumers`.

    ``holder_datasets`` must contain distinct pairs of ``holder_column`` and ``dataset_id``. A direct join to the
    consumers would fan out on hot keys: datasets with at least ``hot_key_threshold`` rows on each side. Instead,
    holders and consumers are grouped by type and set of hot datasets (fingerprinted as ``core``), regardless of
    their other datasets, and only one representative per group is joined. The remaining datasets use a regular
    join and add the consumers not already counted. The threshold does not affect the result.
    """
    holder_links = holder_datasets.select(
        F.lit("holder").alias("type"), F.col(holder_column).alias("id"), "dataset_id"
    )
    links = stage(union_all([holder_links, consumers]))
    min_side_count = F.least(
        F.count_if(F.expr(_IS_HOLDER)), F.count_if(~F.expr(_IS_HOLDER))
    ).alias("fewer")
    hot_keys = stage(
        links.groupBy("dataset_id")
        .agg(min_side_count)
        .where(F.col("fewer") >= hot_key_threshold)
        .drop("fewer")
    )

    hot_links = semi_join(links, hot_keys)
    fingerprints = stage(
        hot_links.groupBy("type", "id").agg(set_fingerprint("dataset_id").alias("core"))
    )
    representatives = fingerprints.groupBy("type", "core").agg(
        F.min("id").alias("id"), F.count("*").alias("alike")
    )
    hot_matches = _join_consumers_to_holders(
        join_on(hot_links, representatives, ["type", "id"])
    )
    hot_counts = hot_matches.groupBy("holder_core", "type").agg(
        F.sum("alike").alias("alike")
    )
    holder_fingerprints = fingerprints.where(_IS_HOLDER).selectExpr(
        "id AS holder", "core AS holder_core"
    )

    cold_matches = _join_consumers_to_holders(
        join_on(anti_join(links, hot_keys), fingerprints, ["type", "id"], "left")
    )
    partial_counts = [
        links.where(_IS_HOLDER).selectExpr(
            "id AS holder", "'datasets' AS type", "1 AS alike"
        ),
        join_on(holder_fingerprints, hot_counts, ["holder_core"]).drop("holder_core"),
        anti_join(
            cold_matches, hot_matches.select("holder_core", "type", "core")
        ).selectExpr("holder", "type", "1 AS alike"),
    ]
    agg_exprs = (
        F.sum(F.expr(f"IF(type = '{kind}', alike, 0)")).alias(kind)
        for kind in ("datasets", *CONSUMER_TYPES)
    )
    return (
        union_all(partial_counts)
        .groupBy(F.col("holder").alias(holder_column))
        .agg(*agg_exprs)
    )


def source_impact(catalog: Catalog) -> DataFrame:
    """Count the dataflows, datasets, reports and dashboards downstream of each source."""
    readers = stage(source_readers(catalog))
    dataflow_counts = readers.groupBy("source").agg(
        F.count_if(F.col("category") == "dataflows").alias("dataflows")
    )
    downstream_counts = count_consumers(
        source_datasets(readers, catalog).drop("source_hops"), "source", catalog
    )
    return dataflow_counts.join(downstream_counts, "source", "left").fillna(0)


def dashboard_provenance(catalog: Catalog) -> DataFrame:
    """Return the minimum ``hops`` and the number of connecting ``datasets`` per dashboard and upstream source."""
    paths = join_on(
        dashboard_datasets(catalog),
        source_datasets(source_readers(catalog), catalog),
        ["dataset_id"],
    )
    return paths.groupBy("dashboard_id", "source").agg(
        F.min(F.col("dashboard_hops") + F.col("source_hops")).alias("hops"),
        F.count("*").alias("datasets"),
    )


def top_datasets_per_workspace(catalog: Catalog, limit: int = 3) -> DataFrame:
    """Return each workspace's top datasets by number of dependent reports and dashboards across all workspaces."""
    usage_counts = (
        dataset_consumers(catalog)
        .groupBy("dataset_id")
        .agg(
            *(F.count_if(F.col("type") == kind).alias(kind) for kind in CONSUMER_TYPES)
        )
    )
    used_datasets = join_on(
        _select_distinct_links(catalog.datasets, "workspace_id", "id AS dataset_id"),
        usage_counts,
        ["dataset_id"],
    )
    sort_order = [(F.col("reports") + F.col("dashboards")).desc(), "dataset_id"]
    ranked_df = top_per_group(used_datasets, ["workspace_id"], sort_order, limit)
    return ranked_df.select("workspace_id", "rank", "dataset_id", *CONSUMER_TYPES)
