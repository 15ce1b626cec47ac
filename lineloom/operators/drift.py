"""Detect schema drift and raw record changes across crawls, including fields outside the declared schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.json_text import json_type
from lineloom.operators.diff import on_both_sides
from lineloom.plans.joins import join_on, anti_join, union_all
from lineloom.plans.staging import stage
from lineloom.schemas import ASSET_TYPES
from lineloom.sources.responses import parse_responses

_LISTING_KEY = ("crawl_ts", "endpoint", "workspace_id")
_ID_FIELDS = ("id", "objectId")


def response_schema_profile(responses: DataFrame) -> DataFrame:
    """Return the record count and the first and last crawl for each endpoint, field and JSON type."""

    def infer_schemas(records: Column) -> Column:
        return F.transform(
            records,
            lambda record: F.map_entries(
                F.transform_values(record, lambda _, v: json_type(v))
            ),
        )

    payloads = responses.select("response_id", "crawl_ts", "endpoint", "payload")
    # Records have few distinct schemas, so aggregate by schema before exploding into fields.
    schema_counts = stage(
        parse_responses(payloads, "map<string, variant>", infer_schemas, unique=True)
        .select("crawl_ts", "endpoint", F.explode("elements").alias("shape"))
        .where(F.col("shape").isNotNull())
        .groupBy("crawl_ts", "endpoint", "shape")
        .agg(F.count("*").alias("records"))
    )
    totals = schema_counts.groupBy("endpoint").agg(F.sum("records").alias("total"))
    field_stats = (
        schema_counts.select(
            "crawl_ts",
            "endpoint",
            "records",
            F.inline("shape").alias("field", "json_type"),
        )
        .groupBy("endpoint", "field", "json_type")
        .agg(
            F.sum("records").alias("elements"),
            F.min("crawl_ts").alias("first_crawl"),
            F.max("crawl_ts").alias("last_crawl"),
        )
    )
    share = (F.col("elements") / F.col("total")).alias("share")
    return join_on(field_stats, totals, ["endpoint"]).select(
        "endpoint", "field", "json_type", "elements", share, "first_crawl", "last_crawl"
    )


def _pair_field_values(responses: DataFrame) -> DataFrame:
    """Return the old and new value per compared listing, id and field. A null field marks the record's presence."""
    listings = responses.where(
        F.col("endpoint").isin(*ASSET_TYPES) & F.col("workspace_id").isNotNull()
    )
    parsed = parse_responses(
        listings.select(*_LISTING_KEY, "payload"), "map<string, string>"
    )
    parsed = parsed.where(F.col("elements").isNotNull())

    listing_window = Window.partitionBy("endpoint", "workspace_id").orderBy("crawl_ts")
    crawl_pairs = (
        parsed.select(*_LISTING_KEY)
        .distinct()
        .withColumn("previous_ts", F.lag("crawl_ts").over(listing_window))
    )
    paired_listings = on_both_sides(
        parsed, crawl_pairs.where(F.col("previous_ts").isNotNull()), "crawl_ts"
    )

    record = F.col("record")
    fields = F.map_filter(
        record, lambda name, value: ~name.isin(*_ID_FIELDS) & value.isNotNull()
    )
    record_marker = F.struct(
        F.lit(None).cast("string").alias("key"), F.lit("").alias("value")
    )
    return (
        paired_listings.select(
            *_LISTING_KEY, "is_new", F.explode("elements").alias("record")
        )
        .withColumn("id", F.coalesce(*(record[id_field] for id_field in _ID_FIELDS)))
        .where(F.col("id").isNotNull())
        .select(
            *_LISTING_KEY,
            "is_new",
            "id",
            F.inline(F.array_append(F.map_entries(fields), record_marker)),
        )
        .groupBy(*_LISTING_KEY, "id", F.col("key").alias("field"))
        .agg(
            F.min(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"),
            F.min(F.when(F.col("is_new"), F.col("value"))).alias("new_value"),
        )
    )


def crawl_record_diff(responses: DataFrame) -> DataFrame:
    """Diff the records of each asset listing against the previous valid listing for its endpoint and workspace.

    A field present in only one of the two listings is reported once, not as a change to every record. Non-string
    values are compared as compact JSON with sorted keys, so differences in key order are ignored.
    """
    is_unchanged = F.col("old_value").eqNullSafe(F.col("new_value"))
    # Unchanged values only show that a field exists in both listings, so collapse them to one row per field.
    field_values = stage(
        _pair_field_values(responses)
        .select(
            *_LISTING_KEY,
            "field",
            F.col("old_value").isNotNull().alias("in_old"),
            F.col("new_value").isNotNull().alias("in_new"),
            *(
                F.when(~is_unchanged, F.col(column)).alias(column)
                for column in ("id", "old_value", "new_value")
            ),
        )
        .distinct()
    )
    diffs = field_values.where(F.col("id").isNotNull())
    change_type = F.when(F.col("in_new"), "added").otherwise("removed")
    record_changes = diffs.where(F.col("field").isNull()).select(
        *_LISTING_KEY, "id", change_type.alias("change")
    )
    schema_changes = (
        field_values.where(F.col("field").isNotNull())
        .groupBy(*_LISTING_KEY, "field")
        .agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_new").alias("in_new"))
        .where(F.col("in_old") != F.col("in_new"))
        .select(
            *_LISTING_KEY,
            "field",
            F.concat(F.lit("column_"), change_type).alias("change"),
        )
    )
    value_changes = anti_join(
        anti_join(diffs, record_changes.drop("change")), schema_changes.drop("change")
    )
    return union_all(
        [
            value_changes.withColumn("change", F.lit("changed")),
            record_changes,
            schema_changes,
        ]
    ).select(*_LISTING_KEY, "change", "id", "field", "old_value", "new_value")
