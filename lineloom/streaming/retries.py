"""Matching of failed requests to their successful retries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineloom.plans.joins import join_on, semi_join
from lineloom.sources.responses import (
    CRAWL_REQUEST_KEY_COLUMNS,
    deduplicate_responses,
    with_validity_flag,
)
from lineloom.streaming.job import StreamJob

_ATTEMPT_SCHEMA = (
    "response_id bigint, crawl_ts timestamp, endpoint string, workspace_id string, resource_id string, "
    "fetched_at timestamp, valid boolean"
)
_FAILURE_SCHEMA = "response_id bigint, endpoint string, failed_at timestamp, retry_id bigint, recovered_at timestamp"


def _first_success_after(order_column: str, *partition_columns: str) -> Column:
    descending_window = Window.partitionBy(
        *CRAWL_REQUEST_KEY_COLUMNS, *partition_columns
    ).orderBy(F.desc(order_column))
    return F.min("success").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def match_retries(attempts: DataFrame, max_retry_delay: timedelta) -> DataFrame:
    """Return each failed attempt with the request's next successful attempt within ``max_retry_delay``, if any.

    To avoid joining every failure to all later successes, the next success is looked up first within the same
    minute and then among the first successes of later minutes. This keeps heavily retried requests cheap.
    """
    minute_keys = [*CRAWL_REQUEST_KEY_COLUMNS, "minute"]
    failures = attempts.where(~F.col("valid"))
    success_by_timestamp = (
        semi_join(attempts, failures.select(*CRAWL_REQUEST_KEY_COLUMNS).distinct())
        .groupBy(*CRAWL_REQUEST_KEY_COLUMNS, "fetched_at")
        .agg(
            F.min(F.when(F.col("valid"), F.struct("fetched_at", "response_id"))).alias(
                "success"
            )
        )
        .withColumn("minute", F.floor(F.unix_seconds("fetched_at") / 60))
    )
    success_by_minute = success_by_timestamp.groupBy(*minute_keys).agg(
        F.min("success").alias("success")
    )
    next_successes = join_on(
        success_by_timestamp.withColumn(
            "this_minute", _first_success_after("fetched_at", "minute")
        ),
        success_by_minute.select(
            *minute_keys, _first_success_after("minute").alias("later_minute")
        ),
        minute_keys,
    )
    retry = F.coalesce("this_minute", "later_minute")
    delay_micros = F.unix_micros(retry["fetched_at"]) - F.unix_micros("fetched_at")
    matched_retry = F.when(
        delay_micros <= max_retry_delay // timedelta(microseconds=1), retry
    )
    return join_on(
        failures, next_successes, [*CRAWL_REQUEST_KEY_COLUMNS, "fetched_at"]
    ).select(
        "response_id",
        "endpoint",
        F.col("fetched_at").alias("failed_at"),
        matched_retry["response_id"].alias("retry_id"),
        matched_retry["fetched_at"].alias("recovered_at"),
    )


class RetryRecoveryJob(StreamJob):
    """Tracks each failure and its successful retry. The retry columns are null until a match arrives."""

    name = "retry-recovery"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_retry_delay: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, output_dir)
        self._patience = max_retry_delay
        self._attempts = self.table(
            "attempts",
            _ATTEMPT_SCHEMA,
            [*CRAWL_REQUEST_KEY_COLUMNS, "response_id"],
            CRAWL_REQUEST_KEY_COLUMNS,
        )
        self._failures = self.table("failures", _FAILURE_SCHEMA, ["response_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_validity_flag(stream).select(
            "response_id", *CRAWL_REQUEST_KEY_COLUMNS, "fetched_at", "valid"
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._attempts.upsert(deduplicate_responses(batch_df), batch_id)
        self._failures.upsert(
            match_retries(self._attempts.lookup(batch_df), self._patience), batch_id
        )

    def read(self) -> DataFrame:
        return self._failures.read()
