"""Jobs that ingest landed responses into tables and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.operators.crawls import (
    extract_entity_records,
    rejected_responses,
    get_rejected_responses,
)
from lineloom.plans.concurrency import run_together
from lineloom.plans.joins import union_all
from lineloom.plans.staging import short_lived_stages
from lineloom.schemas import CONTENT_CATEGORIES, build_string_schema
from lineloom.sinks.batches import AppendTable
from lineloom.sinks.outputs import write_table
from lineloom.sources.responses import (
    CRAWL_REQUEST_KEY_COLUMNS,
    ENDPOINT_COLUMNS,
    QUARANTINE_SCHEMA,
    with_rejection_reason,
    parse_responses,
    deduplicate_responses,
    explode_records,
)

_RECORD_METADATA_COLUMNS = (
    "response_id",
    "position",
    "crawl_ts",
    "workspace_id",
    "resource_id",
)
_RECORD_METADATA_SCHEMA = "response_id bigint, position int, crawl_ts timestamp, workspace_id string, resource_id string"
_LEDGER_SCHEMA = (
    "response_id bigint, crawl_ts timestamp, endpoint string, workspace_id string, resource_id string, "
    "valid boolean"
)


class UnrecoveredResponsesError(ValueError):
    """Raised when failed requests have no successful retry in the same crawl."""


def quarantine(rejected: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected responses with their payloads and return the stored table."""
    return write_table(rejected, f"{output_dir}/rejected_responses")


def require_recovered(rejected: DataFrame) -> None:
    """Raise :class:`UnrecoveredResponsesError` if any rejected response has no successful retry."""
    if unrecovered_count := rejected.where("NOT recovered").count():
        raise UnrecoveredResponsesError(
            f"{unrecovered_count} failed responses were not recovered; see the quarantine."
        )


def validate_responses(
    responses: DataFrame, output_dir: str, strict: bool = False
) -> DataFrame:
    """Validate responses and quarantine invalid ones. If ``strict`` is set, also call :func:`require_recovered`."""
    rejected = quarantine(rejected_responses(responses), output_dir)
    if strict:
        require_recovered(rejected)
    return rejected


def extract_entities(responses: DataFrame, output_dir: str) -> DataFrame:
    """Return one row per workspace, member or asset in the listings, and quarantine invalid listings.

    ``responses`` is the payload table, or a folder of JSON files loaded with ``read_response_folder``.
    """
    listings = responses.where(
        F.col("endpoint").isin("workspaces", *CONTENT_CATEGORIES)
    )
    parsed = parse_responses(listings, unique=True)
    quarantine(get_rejected_responses(parsed), output_dir)
    return extract_entity_records(parsed)


class IngestedCatalog:
    """One typed table per endpoint under ``root``, with a quarantine table and a ledger of ingested responses.

    The ledger is written last and acts as the commit log. A partially written batch is invisible to readers and is
    overwritten by the next one. Responses recorded in the ledger are never ingested again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._ledger = AppendTable(spark, f"{root}/ledger", _LEDGER_SCHEMA)
        self._quarantine = AppendTable(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
        self._tables = {
            endpoint: AppendTable(
                spark,
                f"{root}/{endpoint}",
                f"{_RECORD_METADATA_SCHEMA}, {build_string_schema(columns)}",
            )
            for endpoint, columns in ENDPOINT_COLUMNS.items()
        }

    def ingest(self, responses: DataFrame) -> None:
        """Ingest new responses, quarantining those that are invalid or come from an unknown endpoint."""
        batch_id = self._ledger.next_batch()
        new_responses = responses.join(self._ledger.read(), "response_id", "left_anti")
        is_known_endpoint = F.col("endpoint").isin(*ENDPOINT_COLUMNS)
        is_valid = F.col("elements").isNotNull()
        with short_lived_stages(self._spark):
            parsed = parse_responses(
                new_responses.where(is_known_endpoint),
                unique=True,
                partition_by="endpoint",
            )
            ingested = union_all(
                [parsed, deduplicate_responses(new_responses.where(~is_known_endpoint))]
            )
            if parsed.isEmpty() and ingested.isEmpty():
                return
            records = explode_records(parsed)
            rows_by_table = {
                self._tables[endpoint]: records.where(
                    F.col("endpoint") == endpoint
                ).select(*_RECORD_METADATA_COLUMNS, *columns)
                for endpoint, columns in ENDPOINT_COLUMNS.items()
            }
            rows_by_table[self._quarantine] = with_rejection_reason(
                ingested.where(~is_valid)
            )
            run_together(
                self._spark,
                (
                    partial(table.append, df, batch_id)
                    for table, df in rows_by_table.items()
                ),
            )
            self._ledger.append(
                ingested.select(
                    "response_id", *CRAWL_REQUEST_KEY_COLUMNS, is_valid.alias("valid")
                ),
                batch_id,
            )

    def table(self, endpoint: str) -> DataFrame:
        """Return an endpoint's records, each tagged with its response, crawl, workspace and owning resource."""
        return self._tables[endpoint].read(before=self._ledger.next_batch())

    def quarantined(self) -> DataFrame:
        """Return the quarantined responses with their payloads and rejection reasons."""
        return self._quarantine.read(before=self._ledger.next_batch())

    def summary(self) -> DataFrame:
        """Count ingested responses, rejected responses and stored records per crawl, workspace and endpoint."""
        group_columns = ["crawl_ts", "workspace_id", "endpoint"]
        endpoint_dfs = [
            self.table(endpoint).withColumn("endpoint", F.lit(endpoint))
            for endpoint in self._tables
        ]
        return (
            union_all(
                [
                    self._ledger.read().select(*group_columns, "valid"),
                    *(df.select(*group_columns) for df in endpoint_dfs),
                ]
            )
            .groupBy(*group_columns)
            .agg(
                F.count("valid").alias("responses"),
                F.count_if(~F.col("valid")).alias("rejected"),
                F.count_if(F.col("valid").isNull()).alias("records"),
            )
        )
