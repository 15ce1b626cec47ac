"""Sessionization of requests per workspace, to show when a workspace's crawl has become inactive."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on
from lineloom.sources.responses import deduplicate_responses
from lineloom.streaming.job import StreamJob

_SESSION_KEY_COLUMNS = ("workspace_id", "session_start")
_SCHEMA = (
    "workspace_id string, session_start timestamp, session_end timestamp, responses bigint, "
    "endpoints array<string>, http_errors bigint"
)


def _aggregate_session_spans(spans: GroupedData) -> DataFrame:
    return spans.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("responses").alias("responses"),
        F.array_distinct(F.flatten(F.collect_set("endpoints"))).alias("endpoints"),
        F.sum("http_errors").alias("http_errors"),
    )


class CrawlSessionsJob(StreamJob):
    """Groups each workspace's responses into sessions in which consecutive fetches are at most ``gap`` apart.

    Responses in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated per bucket.
    This leaves even the busiest workspace with a few hundred spans a day to merge with its stored sessions.
    """

    name = "crawl-sessions"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, output_dir)
        self._gap_micros = gap // timedelta(microseconds=1)
        self._sessions = self.table(
            "sessions", _SCHEMA, _SESSION_KEY_COLUMNS, lookup_by=["workspace_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        spans = stream.where("workspace_id IS NOT NULL").selectExpr(
            "response_id",
            "workspace_id",
            "fetched_at AS session_start",
            "fetched_at AS session_end",
            "1L AS responses",
            "array(endpoint) AS endpoints",
            "IF(http_status <=> 200, 0L, 1L) AS http_errors",
        )
        return deduplicate_responses(spans)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        start_micros = F.unix_micros("session_start")
        time_bucket = (start_micros - F.pmod(start_micros, self._gap_micros)).alias(
            "slot"
        )
        incoming_spans = _aggregate_session_spans(
            batch_df.groupBy("workspace_id", time_bucket)
        ).drop("slot")

        # Sessions that ended more than one gap before the earliest incoming response are unaffected.
        cutoffs = batch_df.groupBy("workspace_id").agg(
            (F.min(start_micros) - self._gap_micros).alias("reach")
        )
        stored = join_on(
            self._sessions.lookup(batch_df, before=batch_id), cutoffs, ["workspace_id"]
        )
        reopened = stored.where("unix_micros(session_end) >= reach").drop("reach")

        workspace_window = Window.partitionBy("workspace_id").orderBy(
            "session_start", "session_end"
        )
        max_previous_end = F.max("session_end").over(
            workspace_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            start_micros - F.unix_micros(max_previous_end) <= self._gap_micros
        )
        spans = reopened.unionByName(incoming_spans).withColumn(
            "opens", F.when(is_within_gap, 0).otherwise(1)
        )
        sessionized = spans.withColumn("session", F.sum("opens").over(workspace_window))
        sessions = _aggregate_session_spans(
            sessionized.groupBy("workspace_id", "session")
        ).drop("session")
        self._sessions.upsert(
            sessions, batch_id, replaced=reopened.select(*_SESSION_KEY_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._sessions.read().withColumn("endpoints", F.size("endpoints"))
