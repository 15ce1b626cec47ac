"""Extract crawl results, find failed or missing requests, and plan the requests for a full crawl."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lineloom.operators.connections import stage_connection_keys
from lineloom.operators.workspaces import listed_workspaces
from lineloom.plans.joins import join_on, semi_join, union_all
from lineloom.schemas import CONTENT_CATEGORIES, SOURCE_TYPES
from lineloom.sources.catalog import Catalog
from lineloom.sources.responses import (
    CHILD_ENDPOINTS,
    CRAWL_REQUEST_KEY_COLUMNS,
    get_child_endpoint,
    with_rejection_reason,
    parse_responses,
    deduplicate_responses,
    explode_records,
)


def extract_entity_records(parsed: DataFrame) -> DataFrame:
    """Flatten parsed listings into records with a common schema across entity types."""
    return explode_records(parsed).select(
        "response_id",
        "position",
        "endpoint",
        "workspace_id",
        F.coalesce("id", "identifier").alias("id"),
        F.coalesce("name", "display_name").alias("name"),
        F.col("group_user_access_right").alias("access_right"),
        "configured_by",
        "dataset_id",
    )


def child_requests(records: DataFrame) -> DataFrame:
    """Return the source or tile request expected for each dataflow, dataset and dashboard listed in a crawl."""
    return records.where(
        F.col("endpoint").isin(*CHILD_ENDPOINTS) & F.col("id").isNotNull()
    ).select(
        "crawl_ts",
        get_child_endpoint(F.col("endpoint")).alias("endpoint"),
        "workspace_id",
        F.col("id").alias("resource_id"),
    )


def scan_children(responses: DataFrame) -> DataFrame:
    """Return one row per source or tile whose owner is listed in the same crawl and workspace."""
    relevant_responses = responses.where(
        F.col("endpoint").isin(*CHILD_ENDPOINTS, *CHILD_ENDPOINTS.values())
    )
    parsed = parse_responses(
        relevant_responses.select("response_id", *CRAWL_REQUEST_KEY_COLUMNS, "payload"),
        unique=True,
    )
    owners = child_requests(explode_records(parsed)).distinct()
    tiles = explode_records(
        semi_join(parsed.where(F.col("endpoint") == "tiles"), owners)
    )
    source_records = explode_records(
        parsed.where(F.col("endpoint").isin(*SOURCE_TYPES))
    )
    value_columns = "datasource_type", "connection_details", "report_id", "dataset_id"
    sources = stage_connection_keys(
        source_records.select(
            "response_id", "position", *CRAWL_REQUEST_KEY_COLUMNS, *value_columns
        )
    )
    return union_all([tiles, semi_join(sources, owners)]).select(
        "response_id",
        "position",
        "endpoint",
        "workspace_id",
        F.col("resource_id").alias("owner_id"),
        "datasource_type",
        "source",
        "report_id",
        "dataset_id",
    )


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Return the invalid parsed responses with their rejection reasons.

    ``recovered`` indicates whether the same request got a valid response in the same crawl.
    """
    is_valid = F.col("elements").isNotNull()
    successful_requests = (
        parsed.where(is_valid)
        .select(*CRAWL_REQUEST_KEY_COLUMNS, F.lit(True).alias("recovered"))
        .distinct()
    )
    invalid_responses = with_rejection_reason(
        deduplicate_responses(parsed.where(~is_valid))
    )
    return join_on(
        invalid_responses, successful_requests, CRAWL_REQUEST_KEY_COLUMNS, "left"
    ).fillna(False, ["recovered"])


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Apply :func:`get_rejected_responses` to raw responses. Each payload is parsed once, keeping only its element count."""
    return get_rejected_responses(parse_responses(responses, "variant", F.array_size))


def crawl_gaps(responses: DataFrame) -> DataFrame:
    """Return the requests expected from each crawl's own listings that have no valid response."""

    def extract_ids(elements: Column) -> Column:
        return F.array_compact(
            F.transform(
                elements, lambda element: F.coalesce(element["id"], element["objectId"])
            )
        )

    payloads = responses.select("response_id", *CRAWL_REQUEST_KEY_COLUMNS, "payload")
    parsed = parse_responses(
        payloads, "struct<id string, objectId string>", extract_ids
    )
    listed_entities = parsed.select(
        "crawl_ts", "endpoint", "workspace_id", F.explode("elements").alias("id")
    )
    expected_requests = union_all(
        [
            parsed.select("crawl_ts", F.lit("workspaces").alias("endpoint")),
            listed_entities.where(F.col("endpoint") == "workspaces").select(
                "crawl_ts",
                F.explode(F.lit(list(CONTENT_CATEGORIES))).alias("endpoint"),
                F.col("id").alias("workspace_id"),
            ),
            listed_entities.where(F.col("endpoint") == "datasets").select(
                "crawl_ts",
                F.lit("datasets_upstreamdataflows").alias("endpoint"),
                "workspace_id",
            ),
            child_requests(listed_entities),
        ]
    )
    attempts = parsed.select(
        *CRAWL_REQUEST_KEY_COLUMNS,
        "response_id",
        F.col("elements").isNotNull().alias("valid")
    )
    requests = (
        union_all([attempts, expected_requests.withColumn("expected", F.lit(True))])
        .distinct()
        .groupBy(*CRAWL_REQUEST_KEY_COLUMNS)
        .agg(
            F.count("response_id").alias("attempts"),
            ((F.count("expected") > 0) & (F.count_if("valid") == 0)).alias("open"),
        )
    )
    state = F.when(F.col("attempts") == 0, "never_made").otherwise("failed")
    return requests.where("open").select(
        *CRAWL_REQUEST_KEY_COLUMNS, "attempts", state.alias("state")
    )


def crawl_request_plan(catalog: Catalog) -> DataFrame:
    """Return every request path for a full crawl of the known catalog. Each stage needs ids from the previous one."""

    def build_request_columns(
        stage_number: int, *path_segments: Column | str
    ) -> list[Column | str]:
        path = F.concat_ws("/", F.lit("groups"), "workspace_id", *path_segments)
        return ["workspace_id", path.alias("path"), F.lit(stage_number).alias("stage")]

    workspaces = listed_workspaces(catalog).select("workspace_id")
    owners = semi_join(catalog.assets(*CHILD_ENDPOINTS), workspaces)
    child_segment = F.when(F.col("type") == "dashboards", "tiles").otherwise(
        "datasources"
    )
    root = workspaces.sparkSession.sql("SELECT CAST(NULL AS string) AS workspace_id")
    listings = workspaces.withColumn(
        "category", F.explode(F.lit(list(CONTENT_CATEGORIES)))
    )
    return union_all(
        [
            root.select(build_request_columns(0)),
            listings.select(build_request_columns(1, "category")),
            owners.select(build_request_columns(2, "type", "id", child_segment)),
            owners.where(F.col("type") == "datasets").select(
                build_request_columns(2, "type", F.lit("upstreamdataflows"))
            ),
        ]
    ).distinct()
