"""Crawl health metrics over tumbling windows of fetch time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.sources.responses import deduplicate_responses, with_validity_flag
from lineloom.streaming.job import StreamJob

HTTP_TOO_MANY_REQUESTS = 429

_SCHEMA = "window_start timestamp, endpoint string, responses bigint, failed bigint, throttled bigint, late bigint"


class CrawlHealthJob(StreamJob):
    """Counts total, failed, throttled and late responses per endpoint and window."""

    name = "crawl-health"
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        window: str = "10 minutes",
        late_after: str = "1 hour",
    ):
        super().__init__(spark, output_dir)
        self._window = window
        self._late_after = late_after
        self._counts = self.table(
            "window_counts", _SCHEMA, ["window_start", "endpoint"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        flags = {
            "failed": ~F.col("valid"),
            "throttled": F.col("http_status") == HTTP_TOO_MANY_REQUESTS,
            "late": F.expr(f"landed_at > fetched_at + INTERVAL {self._late_after}"),
        }
        flagged = (
            with_validity_flag(stream)
            .withColumns(flags)
            .select("response_id", "fetched_at", "endpoint", *flags)
        )
        return (
            deduplicate_responses(flagged)
            .groupBy(F.window("fetched_at", self._window), "endpoint")
            .agg(
                F.count("*").alias("responses"),
                *(F.count_if(flag).alias(flag) for flag in flags),
            )
            .select(
                F.col("window.start").alias("window_start"),
                "endpoint",
                "responses",
                *flags,
            )
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()
