"""Payload validation and record extraction for landed API responses.

A response is valid if its payload is one complete JSON object whose ``value`` field is an array. The HTTP
status is unreliable, since error pages and truncated bodies also arrive with 200. An invalid response has null
``elements``, never an empty array, so a failure cannot be mistaken for an empty listing.

Each payload is parsed once, by Spark's variant parser. The rare valid payload that it rejects, such as a page with
duplicate keys, goes through a fallback parser. Ordinary and malformed payloads never reach the fallback.
"""

from collections.abc import Callable
from datetime import datetime

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.canonical_json import canonical_json
from lineloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_json_object,
    member_text,
    try_parse_variant,
)
from lineloom.functions.stamps import as_utc
from lineloom.plans.staging import stage, stage_and_measure
from lineloom.schemas import TABLE_SCHEMAS, build_string_schema
from lineloom.sources.file_tree import read_small_files

REQUEST_KEY_COLUMNS = ("endpoint", "workspace_id", "resource_id")
CRAWL_REQUEST_KEY_COLUMNS = ("crawl_ts", *REQUEST_KEY_COLUMNS)
QUARANTINE_SCHEMA = (
    f"{TABLE_SCHEMAS['api_responses']}, reason string, error_code string"
)

# The JSON fields read from each element, mapped to their column names. All other fields are ignored.
JSON_FIELD_TO_COLUMN = {
    "id": "id",
    "objectId": "object_id",
    "name": "name",
    "displayName": "display_name",
    "groupUserAccessRight": "group_user_access_right",
    "identifier": "identifier",
    "configuredBy": "configured_by",
    "datasourceType": "datasource_type",
    "connectionDetails": "connection_details",
    "datasetObjectId": "dataset_object_id",
    "dataflowObjectId": "dataflow_object_id",
    "workspaceObjectId": "workspace_object_id",
    "reportId": "report_id",
    "datasetId": "dataset_id",
}
RECORD_TYPE = f"struct<{build_string_schema(JSON_FIELD_TO_COLUMN)}>"

# The declared columns of each endpoint's records.
ENDPOINT_COLUMNS = {
    "workspaces": ("id", "name"),
    "users": ("group_user_access_right", "identifier", "display_name"),
    "dataflows": ("id", "name"),
    "dataflows_datasources": ("datasource_type", "connection_details"),
    "datasets": ("id", "name", "configured_by"),
    "datasets_datasources": ("datasource_type", "connection_details"),
    "datasets_upstreamdataflows": (
        "dataset_object_id",
        "dataflow_object_id",
        "workspace_object_id",
    ),
    "reports": ("id", "name", "dataset_id"),
    "dashboards": ("id", "display_name"),
    "tiles": ("report_id", "dataset_id"),
}

# The child endpoint that is called once for each element of a listing.
CHILD_ENDPOINTS = {
    "dataflows": "dataflows_datasources",
    "datasets": "datasets_datasources",
    "dashboards": "tiles",
}


def get_child_endpoint(endpoint: Column) -> Column:
    """Look up ``endpoint`` in :data:`CHILD_ENDPOINTS`, returning null if it has no child endpoint."""
    lookup = F.map_from_arrays(
        F.lit(list(CHILD_ENDPOINTS)), F.lit(list(CHILD_ENDPOINTS.values()))
    )
    return F.try_element_at(lookup, endpoint)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, which stays the same when a response is redelivered."""
    return responses.dropDuplicates(["response_id"])


def _has_value_array(payload: Column) -> Column:
    return (
        is_json_object(payload)
        & member_text(payload, "value", only="array").isNotNull()
    )


def _with_elements(responses: DataFrame, elements: Column) -> DataFrame:
    parsed = responses.withColumn("elements", elements)
    return parsed.withColumn("payload", F.when(F.isnull("elements"), F.col("payload")))


def parse_with_variant(
    responses: DataFrame,
    element_type: str = RECORD_TYPE,
    transform: Callable[[Column], Column] = lambda x: x,
) -> DataFrame:
    """Add ``elements`` using the variant parser, and a ``refused`` flag for valid payloads that it rejects."""
    elements = F.try_variant_get(
        try_parse_variant(F.col("payload")), "$.value", f"array<{element_type}>"
    )
    return _with_elements(responses, transform(elements)).withColumn(
        "refused", _has_value_array(F.col("payload"))
    )


def _reparse_rejected_payloads(
    parsed: DataFrame, element_type: str, transform: Callable[[Column], Column]
) -> DataFrame:
    """Reparse the ``refused`` rows. Each element is a separate variant, so a page may exceed the variant size limit."""
    canonical = canonical_json(F.when(F.col("refused"), F.col("payload")))
    variants = F.from_json(canonical, "value array<variant>", STRICT_JSON_OPTIONS)[
        "value"
    ]
    elements = F.transform(
        variants, lambda element: F.try_variant_get(element, "$", element_type)
    )
    return _with_elements(parsed, F.coalesce("elements", transform(elements))).drop(
        "refused"
    )


def parse_responses(
    responses: DataFrame,
    element_type: str = RECORD_TYPE,
    transform: Callable[[Column], Column] = lambda x: x,
    unique: bool = False,
    partition_by: str | None = None,
) -> DataFrame:
    """Add ``elements``: the ``value`` array of ``payload`` passed through ``transform``, or null if it is invalid.

    An element that does not match ``element_type`` becomes null and keeps its position. An object in a string field
    is returned as compact JSON with sorted keys. Only invalid responses keep their ``payload``, so valid payloads
    are never shuffled. With ``unique``, redelivered responses are deduplicated.

    Batch results are staged, partitioned by ``partition_by`` if given, and the fallback parser runs only if a valid
    payload was rejected. A stream cannot be inspected in advance, so its plan always includes the fallback, which
    is mostly idle.
    """
    parsed = parse_with_variant(responses, element_type, transform)
    parsed = deduplicate_responses(parsed) if unique else parsed
    if responses.isStreaming:
        return _reparse_rejected_payloads(parsed, element_type, transform)
    parsed, n_rejected = stage_and_measure(
        parsed, F.count_if("refused"), partition_by, compactly=True
    )
    if not n_rejected:
        return parsed.drop("refused")
    reparsed = stage(
        _reparse_rejected_payloads(parsed.where("refused"), element_type, transform),
        partition_by,
    )
    return parsed.where("NOT refused").drop("refused").unionByName(reparsed)


def with_validity_flag(responses: DataFrame) -> DataFrame:
    """Replace ``payload`` with a boolean ``valid`` column."""
    element_counts = parse_responses(responses, "variant", F.array_size)
    return element_counts.withColumn("valid", F.col("elements").isNotNull()).drop(
        "payload", "elements"
    )


def normalize_id(records: DataFrame) -> DataFrame:
    """Coalesce ``id`` and ``object_id`` into ``id``, since some records, such as dataflows, use ``objectId``."""
    return records.withColumn("id", F.coalesce("id", "object_id")).drop("object_id")


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode valid responses to one row per element, with the response columns, ``position`` and element fields."""
    envelope_columns = [
        column for column in parsed.columns if column not in ("elements", "payload")
    ]
    field_exprs = [
        f"element.{field} AS {column}" for field, column in JSON_FIELD_TO_COLUMN.items()
    ]
    # A non-outer explode makes Spark infer a filter on its input, which would parse every payload again.
    exploded = parsed.select(
        *envelope_columns, F.posexplode_outer("elements").alias("position", "element")
    )
    return normalize_id(
        exploded.where("position IS NOT NULL").selectExpr(
            *envelope_columns, "position", *field_exprs
        )
    )


def with_rejection_reason(invalid_responses: DataFrame) -> DataFrame:
    """Add ``reason`` and the service's ``error_code``, if any, to rejected responses."""
    payload = F.col("payload")
    reason = (
        F.when(~F.coalesce(payload, F.lit("")).rlike(r"[^ \t\r\n]"), "no_body")
        .when(~is_json_object(payload), "not_json")
        .when(member_text(payload, "error").isNotNull(), "service_error")
        .when(member_text(payload, "value", only="array").isNull(), "no_value")
        .when(F.col("endpoint").isin(*ENDPOINT_COLUMNS), "too_large")
        .otherwise("unknown_endpoint")
    )
    error_code = member_text(member_text(payload, "error", only="object"), "code")
    classified = invalid_responses.drop("elements").withColumn("reason", reason)
    return classified.withColumn(
        "error_code", F.when(F.col("reason") == "service_error", error_code)
    )


def read_response_folder(
    spark: SparkSession,
    folder: str,
    crawl_time: datetime,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Read a crawl stored as one JSON file per response into the ``api_responses`` schema.

    Files are stored under ``<folder>/<endpoint>/workspace_id=<id>/resource_id=<id>/``, omitting levels that do not
    apply to the request. A zero-byte file is a response with an empty body, timestamped at the start of the crawl.
    A rewritten file counts as a new response.

    Tasks list and read the files on a mounted file system, or on the Arrow ``filesystem`` if one is given.
    """
    path = F.col("path")
    crawl_ts = F.lit(as_utc(crawl_time))
    path_pattern = r"/([^/=]+)(?:/workspace_id=([^/]+))?(?:/\w+=([^/]+))?/[^/]+$"
    request_keys = [
        F.nullif(F.regexp_extract(path, path_pattern, group), F.lit("")).alias(column)
        for group, column in enumerate(REQUEST_KEY_COLUMNS, start=1)
    ]
    landed_at = F.coalesce("modified_at", crawl_ts)
    return read_small_files(spark, folder, ".json", filesystem).select(
        F.xxhash64(path, crawl_ts, landed_at).alias("response_id"),
        crawl_ts.alias("crawl_ts"),
        *request_keys,
        landed_at.alias("fetched_at"),
        landed_at.alias("landed_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.col("content").cast("string").alias("payload"),
    )
