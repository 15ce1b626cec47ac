"""Reconstruct point-in-time catalogs from the crawl history.

Each request resolves to the latest crawl with a valid response. A failed or skipped request therefore
falls back to its last valid response, so an outage is never mistaken for a deletion.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lineloom.functions.stamps import as_utc
from lineloom.plans.joins import join_on, semi_join
from lineloom.plans.staging import stage_compactly
from lineloom.sources.catalog import Catalog, get_workspace_key_columns
from lineloom.sources.responses import (
    CHILD_ENDPOINTS,
    CRAWL_REQUEST_KEY_COLUMNS,
    ENDPOINT_COLUMNS,
    REQUEST_KEY_COLUMNS,
    parse_responses,
    explode_records,
)


def parse_distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse responses, adding ``elements`` and a ``valid`` flag."""
    return parse_responses(responses, unique=True).withColumn(
        "valid", F.col("elements").isNotNull()
    )


def runs_within_allowed_lateness(
    runs: Sequence[datetime], allowed_lateness: timedelta
) -> Column:
    """Return the runs at or after a response's crawl that started at most ``allowed_lateness`` before it landed."""

    def is_on_time(run: Column) -> Column:
        lateness_micros = F.unix_micros("landed_at") - F.unix_micros(run)
        return (F.col("crawl_ts") <= run) & (
            lateness_micros <= allowed_lateness // timedelta(microseconds=1)
        )

    return F.filter(
        F.lit([as_utc(run) for run in runs]).cast("array<timestamp>"), is_on_time
    )


class CrawlHistory:
    """Builds the catalog for any crawl from stored :func:`parse_distinct_responses` output, without reparsing."""

    def __init__(self, parsed: DataFrame):
        self._parsed = parsed
        self._valid = parsed.where("valid").select(
            *CRAWL_REQUEST_KEY_COLUMNS, "elements"
        )

    def answers(self) -> DataFrame:
        """Return each request and crawl with a valid response, with the next such crawl, if any, as ``superseded_at``."""
        next_crawl = F.lead("crawl_ts").over(
            Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy("crawl_ts")
        )
        return (
            self._valid.select(*CRAWL_REQUEST_KEY_COLUMNS)
            .distinct()
            .withColumn("superseded_at", next_crawl)
        )

    def stale_requests(self) -> DataFrame:
        """Return requests with no valid response in the latest crawl: ``fell_back`` to an older one, or ``unanswered``."""
        latest_crawl = self._parsed.select(F.max("crawl_ts")).scalar()
        requests = self._parsed.groupBy(*REQUEST_KEY_COLUMNS).agg(
            F.max("crawl_ts").alias("last_attempt"),
            F.max(F.when(F.col("valid"), F.col("crawl_ts"))).alias("answered_by"),
        )
        state = F.when(F.col("answered_by").isNull(), "unanswered").otherwise(
            "fell_back"
        )
        return requests.where(
            ~F.col("answered_by").eqNullSafe(latest_crawl)
        ).withColumn("state", state)

    def _records(self, validity_filter: Column) -> DataFrame:
        versioned_responses = join_on(
            self._valid,
            self.answers().where(validity_filter),
            CRAWL_REQUEST_KEY_COLUMNS,
        )
        return stage_compactly(
            explode_records(versioned_responses), partition_by="endpoint"
        )

    def catalog(self) -> Catalog:
        """Return the catalog as of the latest crawl."""
        return catalog_from_records(self._records(F.isnull("superseded_at")))

    def catalogs(self, runs: Sequence[datetime]) -> Catalog:
        """Return the catalog as of each given crawl, keyed by ``snapshot_ts``."""
        run_times = sorted(map(as_utc, runs))
        records_in_range = self._records(
            _is_valid_during(F.lit(run_times[0]), F.lit(run_times[-1]))
        )
        records_per_run = records_in_range.withColumn(
            "snapshot_ts", F.explode(F.lit(run_times))
        )
        return catalog_from_records(
            records_per_run.where(
                _is_valid_during(F.col("snapshot_ts"), F.col("snapshot_ts"))
            )
        )

    def punctual_catalogs(
        self, runs: Sequence[datetime], allowed_lateness: timedelta
    ) -> Catalog:
        """Like :meth:`catalogs`, but exclude responses that landed more than ``allowed_lateness`` after each run started.

        Responses are assigned to runs using metadata only, and their elements are then exploded once. A response
        applies to the runs it is on time for, up to the first run with an on-time response from a newer crawl.
        """
        valid_responses = self._parsed.where("valid")
        eligible_runs = valid_responses.select(
            "response_id",
            *CRAWL_REQUEST_KEY_COLUMNS,
            runs_within_allowed_lateness(runs, allowed_lateness).alias("runs"),
        )
        newest_first = Window.partitionBy(*REQUEST_KEY_COLUMNS).orderBy(
            -F.unix_micros("crawl_ts")
        )
        superseding_run = F.min(F.array_min("runs")).over(
            newest_first.rangeBetween(Window.unboundedPreceding, -1)
        )
        assigned_runs = (
            eligible_runs.withColumn("replaced_in", superseding_run)
            .selectExpr(
                "response_id",
                "filter(runs, run -> replaced_in IS NULL OR run < replaced_in) AS runs",
            )
            .where("size(runs) > 0")
        )
        assigned_responses = valid_responses.select(
            "response_id", *CRAWL_REQUEST_KEY_COLUMNS, "elements"
        ).join(assigned_runs, "response_id")
        records = stage_compactly(
            explode_records(assigned_responses.drop("response_id")),
            partition_by="endpoint",
        )
        return catalog_from_records(
            records.withColumn("snapshot_ts", F.explode("runs"))
        )


def _is_valid_during(start: Column, end: Column) -> Column:
    """Check whether a record's validity interval overlaps the range from ``start`` to ``end``."""
    return (F.col("crawl_ts") <= end) & (
        F.col("superseded_at").isNull() | (F.col("superseded_at") > start)
    )


def catalog_from_records(records: DataFrame) -> Catalog:
    """Build the nine catalog tables from exploded records.

    Entities without an id are dropped, as are sources whose dataflow or dataset is not listed.
    """
    key_columns = get_workspace_key_columns(records)

    def build_table(endpoint: str, *extra_exprs: str) -> DataFrame:
        columns = ENDPOINT_COLUMNS[endpoint]
        rows = records.where(F.col("endpoint") == endpoint).selectExpr(
            *key_columns, *extra_exprs, *columns
        )
        return rows.where(F.col("id").isNotNull()) if "id" in columns else rows

    def build_sources(category: str) -> DataFrame:
        owners = (
            build_table(category)
            .selectExpr(*key_columns, "id AS resource_id")
            .distinct()
        )
        return semi_join(
            build_table(
                CHILD_ENDPOINTS[category], "resource_id", f"'{category}' AS category"
            ),
            owners,
        )

    return Catalog(
        workspaces=build_table("workspaces").drop("workspace_id").distinct(),
        workspace_users=build_table("users"),
        dataflows=build_table("dataflows").withColumnRenamed("id", "object_id"),
        datasets=build_table("datasets"),
        datasources=build_sources("dataflows").unionByName(build_sources("datasets")),
        datasets_upstreamdataflows=build_table("datasets_upstreamdataflows"),
        reports=build_table("reports"),
        dashboards=build_table("dashboards"),
        tiles=build_table("tiles", "resource_id AS dashboard_id"),
    )
