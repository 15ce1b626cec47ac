"""Merge newer crawls into the stored dataflows, datasets, reports and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, semi_join, union_all
from lineloom.plans.staging import stage_and_measure
from lineloom.schemas import ASSET_TYPES, build_string_schema
from lineloom.sinks.batches import UpsertTable
from lineloom.sources.catalog import Catalog
from lineloom.sources.responses import parse_responses, explode_records

_LISTING_KEY = ("category", "workspace_id")
_ASSET_KEY = (*_LISTING_KEY, "id")
_VALUE_COLUMNS = ("name", "link")
_CRAWLS_SCHEMA = f"{build_string_schema(_LISTING_KEY)}, crawl_ts timestamp"


def asset_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the target table. It is keyed by listing, so each listing is replaced atomically."""
    return UpsertTable(
        spark,
        f"{output_dir}/assets",
        build_string_schema([*_ASSET_KEY, *_VALUE_COLUMNS]),
        _LISTING_KEY,
    )


def _get_latest_listings(
    responses: DataFrame, applied_crawls: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the listings with a valid crawl newer than the one in ``applied_crawls``, and their assets.

    Assets are also included when the latest crawl is the one already applied, since more pages can arrive late.
    """
    listings = responses.where(
        F.col("endpoint").isin(*ASSET_TYPES) & F.col("workspace_id").isNotNull()
    )
    category = F.col("endpoint").alias("category")
    parsed = parse_responses(
        listings.select(category, "workspace_id", "crawl_ts", "payload")
    )
    valid_responses = parsed.where(F.col("elements").isNotNull())
    latest_crawls = valid_responses.groupBy(*_LISTING_KEY).agg(
        F.max("crawl_ts").alias("crawl_ts")
    )
    latest_crawls = latest_crawls.join(
        applied_crawls.withColumnRenamed("crawl_ts", "applied"),
        list(_LISTING_KEY),
        "left",
    )
    current_crawls = latest_crawls.where("applied IS NULL OR crawl_ts >= applied")
    assets = explode_records(
        semi_join(valid_responses, current_crawls.drop("applied"))
    ).selectExpr(
        *_ASSET_KEY,
        "CASE category WHEN 'dashboards' THEN display_name ELSE name END AS name",
        "CASE category WHEN 'datasets' THEN configured_by WHEN 'reports' THEN dataset_id END AS link",
    )
    return current_crawls.where("NOT crawl_ts <=> applied").drop(
        "applied"
    ), assets.where(F.col("id").isNotNull())


def _plan_merge(
    target: DataFrame, replaced_listings: DataFrame, source: DataFrame
) -> DataFrame:
    """Assign a merge ``action`` to every target or source asset. Deletes apply only to ``replaced_listings``."""

    def aggregate_side(side: str):
        is_side = F.col("side") == side
        values = (
            F.min(F.when(is_side, F.col(column))).alias(column)
            for column in _VALUE_COLUMNS
        )
        return F.when(F.bool_or(is_side), F.struct(*values)).alias(side)

    combined = union_all(
        [
            target.withColumn("side", F.lit("old")),
            source.withColumn("side", F.lit("new")),
        ]
    )
    paired = combined.groupBy(*_ASSET_KEY).agg(
        aggregate_side("old"), aggregate_side("new")
    )
    old, new = F.col("old"), F.col("new")
    is_replaced = F.col("crawl_ts").isNotNull()
    merged_values = F.struct(
        *(F.least(old[column], new[column]).alias(column) for column in _VALUE_COLUMNS)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull() & is_replaced, "deleted")
        .when(old != F.col("values"), "updated")
        .otherwise("unchanged")
    )
    return (
        join_on(paired, replaced_listings, _LISTING_KEY, "left")
        .withColumn(
            "values", F.when(is_replaced, F.coalesce(new, old)).otherwise(merged_values)
        )
        .select(*_ASSET_KEY, "values.*", action.alias("action"))
    )


def refresh_catalog(
    catalog: Catalog, responses: DataFrame, output_dir: str
) -> DataFrame:
    """Merge crawls into :func:`asset_table` and return every asset marked inserted, updated, deleted or unchanged.

    The first run initializes the table from ``catalog``, which is never modified. A valid listing from a newer crawl
    replaces the stored one, even if it is empty, and a late page from the same crawl is merged into it. Failed,
    missing or older listings are ignored, so responses may arrive out of order or more than once. Only changed
    listings are rewritten. The assets are written last and commit the run.
    """
    spark = responses.sparkSession
    table = asset_table(spark, output_dir)
    crawls_table = UpsertTable(
        spark, f"{output_dir}/asset_crawls", _CRAWLS_SCHEMA, _LISTING_KEY
    )
    batch_id = table.next_batch()
    target = (
        table.read()
        if batch_id
        else catalog.assets().withColumnRenamed("type", "category")
    )
    replaced_listings, source = _get_latest_listings(
        responses, crawls_table.read(before=batch_id)
    )
    is_changed = F.col("action") != "unchanged"
    merge_plan, change_count = stage_and_measure(
        _plan_merge(target, replaced_listings, source), F.count_if(is_changed)
    )
    if change_count or not batch_id or not replaced_listings.isEmpty():
        changed_listings = merge_plan.where(is_changed).select(*_LISTING_KEY).distinct()
        retained = merge_plan.where(F.col("action") != "deleted").drop("action")
        crawls_table.upsert(replaced_listings, batch_id)
        table.upsert(
            semi_join(retained, changed_listings) if batch_id else retained,
            batch_id,
            replaced=changed_listings,
        )
    return merge_plan
