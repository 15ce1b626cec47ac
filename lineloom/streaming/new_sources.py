"""Detection of data sources that appear in incoming responses but not in the stored catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.functions.connections import EMPTY_DETAILS
from lineloom.operators.connections import stage_connection_keys
from lineloom.plans.joins import anti_join, semi_join
from lineloom.plans.staging import stage
from lineloom.schemas import SOURCE_TYPES
from lineloom.sources.responses import parse_responses
from lineloom.streaming.job import StreamJob

_SOURCE_USAGE_KEY_COLUMNS = ("source", "workspace_id", "resource_id")
_SOURCE_USAGE_SCHEMA = (
    "source string, workspace_id string, resource_id string, first_seen timestamp"
)
_SOURCE_SCHEMA = (
    "source string, first_seen timestamp, workspaces bigint, resources bigint"
)


class NewSourcesJob(StreamJob):
    """Tracks when each uncataloged source was first seen and how many workspaces and resources use it.

    The catalog's ``datasources`` are read once, when the job is created, and are not refreshed per batch.
    """

    name = "new-sources"

    def __init__(self, spark: SparkSession, output_dir: str, datasources: DataFrame):
        super().__init__(spark, output_dir)
        self._known = stage(
            stage_connection_keys(datasources.select("connection_details")).distinct()
        )
        self._sightings = self.table(
            "sightings",
            _SOURCE_USAGE_SCHEMA,
            _SOURCE_USAGE_KEY_COLUMNS,
            lookup_by=["source"],
        )
        self._sources = self.table("new_sources", _SOURCE_SCHEMA, ["source"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        listings = stream.where(F.col("endpoint").isin(*SOURCE_TYPES))
        return (
            parse_responses(listings, "struct<connectionDetails string>")
            .withColumn(
                "connection_details", F.explode_outer("elements.connectionDetails")
            )
            .where(~F.col("connection_details").isin("", EMPTY_DETAILS))
            .select(
                "connection_details",
                "workspace_id",
                "resource_id",
                F.col("fetched_at").alias("first_seen"),
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        first_seen = F.min("first_seen").alias("first_seen")
        uncataloged_usage = stage(
            anti_join(
                stage_connection_keys(batch_df)
                .groupBy(*_SOURCE_USAGE_KEY_COLUMNS)
                .agg(first_seen),
                self._known,
            )
        )
        stored_usage = semi_join(
            self._sightings.lookup(uncataloged_usage, before=batch_id),
            uncataloged_usage.select(*_SOURCE_USAGE_KEY_COLUMNS),
        )
        self._sightings.upsert(
            stored_usage.unionByName(uncataloged_usage)
            .groupBy(*_SOURCE_USAGE_KEY_COLUMNS)
            .agg(first_seen),
            batch_id,
        )

        sources = (
            self._sightings.lookup(uncataloged_usage)
            .groupBy("source")
            .agg(
                first_seen,
                F.count_distinct("workspace_id").alias("workspaces"),
                F.count_distinct("resource_id").alias("resources"),
            )
        )
        self._sources.upsert(sources, batch_id)

    def read(self) -> DataFrame:
        return self._sources.read()
