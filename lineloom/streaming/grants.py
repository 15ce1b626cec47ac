"""Alerts on workspace roles that appear after a workspace's first crawl."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on
from lineloom.sources.responses import parse_responses
from lineloom.streaming.job import StreamJob

_GRANT_KEY_COLUMNS = ("workspace_id", "principal", "access_right")
_GRANT_SCHEMA = (
    "workspace_id string, principal string, access_right string, first_crawl timestamp"
)


class AccessGrantsJob(StreamJob):
    """Tracks when each grant was first crawled and alerts on grants added after the workspace's first crawl.

    If an earlier crawl arrives late, it becomes the workspace's baseline and all its alerts are recomputed.
    """

    name = "access-grants"
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._grants = self.table(
            "grants", _GRANT_SCHEMA, _GRANT_KEY_COLUMNS, lookup_by=["workspace_id"]
        )
        self._alerts = self.table(
            "alerts", f"{_GRANT_SCHEMA}, had_access boolean", ["workspace_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        member_type = "struct<identifier string, groupUserAccessRight string>"
        # Append a null member so that every valid listing, even an empty one, counts towards the baseline.
        members = F.array_append("elements", F.lit(None).cast(member_type))
        return (
            parse_responses(
                stream.where("endpoint = 'users' AND workspace_id IS NOT NULL"),
                member_type,
            )
            .select("workspace_id", "crawl_ts", F.explode(members).alias("member"))
            .groupBy(
                "workspace_id",
                F.lower("member.identifier").alias("principal"),
                F.col("member.groupUserAccessRight").alias("access_right"),
            )
            .agg(F.min("crawl_ts").alias("first_crawl"))
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._grants.upsert(batch_df, batch_id)
        affected_workspaces = batch_df.select("workspace_id").distinct()
        stored_grants = self._grants.lookup(affected_workspaces)
        baselines = stored_grants.groupBy("workspace_id").agg(
            F.min("first_crawl").alias("baseline")
        )
        first_access = F.min("first_crawl").over(
            Window.partitionBy("workspace_id", "principal")
        )
        grants = stored_grants.dropna().withColumn(
            "had_access", first_access < F.col("first_crawl")
        )
        alerts = (
            join_on(grants, baselines, ["workspace_id"])
            .where("first_crawl > baseline")
            .drop("baseline")
        )
        self._alerts.upsert(alerts, batch_id, replaced=affected_workspaces)

    def read(self) -> DataFrame:
        return self._alerts.read()
