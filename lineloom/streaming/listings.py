"""Streaming table of the latest valid responses for each catalog request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on
from lineloom.sources.responses import (
    CRAWL_REQUEST_KEY_COLUMNS,
    QUARANTINE_SCHEMA,
    RECORD_TYPE,
    REQUEST_KEY_COLUMNS,
    with_rejection_reason,
    parse_responses,
    deduplicate_responses,
    explode_records,
)
from lineloom.streaming.job import StreamJob

_SCHEMA = (
    "response_id bigint, crawl_ts timestamp, endpoint string, workspace_id string, resource_id string, "
    f"elements array<{RECORD_TYPE}>"
)


class LatestListingsJob(StreamJob):
    """Stores each request's valid responses from its latest successful crawl, plus any later failures.

    Older responses are dropped on arrival, so ignoring late or redelivered ones requires no extra state.
    """

    name = "latest-listings"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._listings = self.table("listings", _SCHEMA, REQUEST_KEY_COLUMNS)
        self._quarantine = self.table(
            "listing_quarantine", QUARANTINE_SCHEMA, ["response_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_responses(stream)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("elements").isNotNull()
        self._quarantine.upsert(
            with_rejection_reason(deduplicate_responses(batch_df.where(~is_valid))),
            batch_id,
        )

        stored = self._listings.lookup(batch_df, before=batch_id)
        combined = stored.unionByName(
            batch_df.select("response_id", *CRAWL_REQUEST_KEY_COLUMNS, "elements")
        )
        latest_valid_crawls = (
            combined.where(is_valid)
            .groupBy(*REQUEST_KEY_COLUMNS)
            .agg(F.max("crawl_ts").alias("answered"))
        )
        is_current = F.when(is_valid, F.col("crawl_ts") == F.col("answered")).otherwise(
            F.col("answered").isNull() | (F.col("crawl_ts") > F.col("answered"))
        )
        current_responses = (
            join_on(combined, latest_valid_crawls, REQUEST_KEY_COLUMNS, "left")
            .where(is_current)
            .drop("answered")
        )
        self._listings.upsert(deduplicate_responses(current_responses), batch_id)

    def read(self) -> DataFrame:
        """Return response and record counts per successful request, flagged ``stale`` if a later crawl of it failed."""
        is_valid = F.col("elements").isNotNull()
        return (
            self._listings.read()
            .groupBy(*REQUEST_KEY_COLUMNS)
            .agg(
                F.min("crawl_ts").alias("crawl_ts"),
                F.count_if(is_valid).alias("responses"),
                F.sum(F.array_size("elements")).alias("records"),
                F.bool_or(~is_valid).alias("stale"),
            )
            .where(F.col("responses") > 0)
        )

    def records(self) -> DataFrame:
        """Return the current records, one per row, for building a live catalog with ``catalog_from_records``."""
        return explode_records(self._listings.read())

    def quarantined(self) -> DataFrame:
        """Return all invalid responses received so far, with their payloads and rejection reasons."""
        return self._quarantine.read()
