"""Estimate cardinalities and find hot keys using fixed-size summaries that are merged before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.links import split_links
from lineloom.operators.access import person_roles
from lineloom.operators.connections import stage_connection_keys
from lineloom.plans.joins import join_on
from lineloom.sources.catalog import Catalog

# 2^14 buckets give a standard error of 0.8% in at most 8 KB; the sketch of a small set is far smaller.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _distinct_sketch(column: str) -> Column:
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS).alias("sketch")


def approx_source_audience(catalog: Catalog) -> DataFrame:
    """Count the workspaces that use each source and estimate their number of distinct members.

    Each workspace's members are aggregated into one HLL sketch, which avoids joining sources to individual people.
    """
    member_sketches = (
        person_roles(catalog.workspace_users)
        .groupBy("workspace_id")
        .agg(_distinct_sketch("person"))
    )
    source_workspaces = stage_connection_keys(
        catalog.datasources.select("connection_details", "workspace_id")
    )
    return (
        join_on(source_workspaces.distinct(), member_sketches, ["workspace_id"], "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("workspaces"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("people"),
        )
    )


def approx_link_quantiles(snapshots: DataFrame) -> DataFrame:
    """Compute the quantiles (within 0.01% rank error) and maximum of links per row, by snapshot and type."""
    link_count = F.size(split_links(F.col("parent"))) + F.size(
        split_links(F.col("relatives"))
    )
    quantiles = F.percentile_approx("links", list(QUANTILES.values()), accuracy=10_000)
    return (
        snapshots.withColumn("links", link_count)
        .groupBy("snapshot_ts", "type")
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
            F.max("links").alias("max_links"),
        )
    )


def approx_nodes_seen(snapshots: DataFrame) -> DataFrame:
    """Estimate the current and cumulative distinct node counts per snapshot and type."""
    cumulative_window = Window.partitionBy("type").orderBy("snapshot_ts")
    return (
        snapshots.groupBy("snapshot_ts", "type")
        .agg(_distinct_sketch("id"))
        .select(
            "snapshot_ts",
            "type",
            F.hll_sketch_estimate("sketch").alias("nodes_now"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("nodes_ever"),
        )
    )


def frequent_tile_datasets(tiles: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the datasets referenced by at least ``min_share`` of the tiles that have a dataset.

    Counts are exact: partial aggregation reduces a hot dataset to one row per task, so no sketch is needed.
    """
    linked_tiles = tiles.where(F.col("dataset_id").isNotNull())
    return (
        linked_tiles.groupBy("dataset_id")
        .agg(F.count("*").alias("tiles"))
        .withColumn("total_tiles", linked_tiles.select(F.count("*")).scalar())
        .where(F.col("tiles") / F.col("total_tiles") >= min_share)
    )
