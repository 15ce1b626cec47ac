"""Queries that run a streaming job over all available data in a table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from lineloom.plans.staging import new_work_folder
from lineloom.queries.shared_sql import (
    RESPONSES_CTE,
    SAME_REQUEST_CONDITION,
    SNAPSHOTS_CTE,
    SOURCE_ROWS_CTE,
)
from lineloom.queries.snapshots import SNAPSHOT_CHANGES_SQL
from lineloom.sources.tables import read_table, stream_table, unquote_ids
from lineloom.streaming.change_feed import ChangeFeed
from lineloom.streaming.grants import AccessGrantsJob
from lineloom.streaming.health import CrawlHealthJob
from lineloom.streaming.listings import LatestListingsJob
from lineloom.streaming.new_sources import NewSourcesJob
from lineloom.streaming.registry import NodeRegistry
from lineloom.streaming.retries import RetryRecoveryJob
from lineloom.streaming.sessions import CrawlSessionsJob


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "api_responses")


def _stream_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return unquote_ids(stream_table(spark, data_dir, "snapshot_rows"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between consecutive snapshots, regardless of arrival order."""
    return ChangeFeed(spark, new_work_folder(spark, "feed")).catch_up(
        _stream_snapshot_rows(spark, data_dir)
    )


CHANGE_FEED_SQL = SNAPSHOT_CHANGES_SQL


def stream_node_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every node seen in any snapshot, with its latest values and a deletion flag."""
    return NodeRegistry(spark, new_work_folder(spark, "registry")).catch_up(
        _stream_snapshot_rows(spark, data_dir)
    )


STREAM_NODE_REGISTRY_SQL = f"""
WITH {SNAPSHOTS_CTE}
SELECT type, id, name, parent, relatives, min(snapshot_ts) OVER node AS first_seen, snapshot_ts AS last_seen,
       count(*) OVER node AS snapshots, snapshot_ts < max(snapshot_ts) OVER () AS deleted
FROM merged WINDOW node AS (PARTITION BY type, id) QUALIFY snapshot_ts = max(snapshot_ts) OVER node
"""


def stream_latest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid listing for each request, flagged as stale if the request failed in a later crawl."""
    return LatestListingsJob(spark, new_work_folder(spark, "listings")).catch_up(
        _responses(spark, data_dir)
    )


STREAM_LATEST_LISTINGS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, workspace_id, resource_id, crawl_ts, count(*) AS responses, sum(len(items))::BIGINT AS records, stale
FROM (SELECT *, crawl_ts < max(crawl_ts) OVER request AS stale
      FROM responses WINDOW request AS (PARTITION BY endpoint, workspace_id, resource_id)
      QUALIFY valid AND crawl_ts = max(crawl_ts) FILTER (valid) OVER request)
GROUP BY ALL
"""


def stream_crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, failed, throttled and late responses per endpoint in 10-minute tumbling windows."""
    return CrawlHealthJob(spark, new_work_folder(spark, "health")).catch_up(
        _responses(spark, data_dir)
    )


STREAM_CRAWL_HEALTH_SQL = f"""
WITH {RESPONSES_CTE}
SELECT to_timestamp(epoch_us(fetched_at) // 600_000_000 * 600) AS window_start, endpoint, count(*) AS responses,
       count(*) FILTER (NOT valid) AS failed, count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (epoch_us(landed_at) - epoch_us(fetched_at) > 3_600_000_000) AS late
FROM responses GROUP BY ALL
"""


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests per workspace using a 5-minute inactivity gap."""
    return CrawlSessionsJob(spark, new_work_folder(spark, "sessions")).catch_up(
        _responses(spark, data_dir)
    )


STREAM_CRAWL_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER w > 300_000_000 AS opens
    FROM (SELECT DISTINCT * FROM api_responses WHERE workspace_id IS NOT NULL)
    WINDOW w AS (PARTITION BY workspace_id ORDER BY fetched_at)
)
SELECT workspace_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS responses,
       count(DISTINCT endpoint)::INTEGER AS endpoints, count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY workspace_id ORDER BY fetched_at) AS burst FROM marked)
GROUP BY workspace_id, burst
"""


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed request to its first successful retry within 30 minutes, if any."""
    return RetryRecoveryJob(spark, new_work_folder(spark, "retries")).catch_up(
        _responses(spark, data_dir)
    )


STREAM_RETRY_RECOVERY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT a.response_id, a.endpoint, a.fetched_at AS failed_at, b.response_id AS retry_id, b.fetched_at AS recovered_at
FROM responses a LEFT JOIN responses b
  ON b.valid AND a.crawl_ts = b.crawl_ts AND {SAME_REQUEST_CONDITION}
 AND epoch_us(b.fetched_at) - epoch_us(a.fetched_at) BETWEEN 1 AND 1_800_000_000
WHERE NOT a.valid QUALIFY row_number() OVER (PARTITION BY a.response_id ORDER BY b.fetched_at, b.response_id) = 1
"""


def stream_access_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roles granted in each workspace after its first crawl."""
    return AccessGrantsJob(spark, new_work_folder(spark, "grants")).catch_up(
        _responses(spark, data_dir)
    )


STREAM_ACCESS_GRANTS_SQL = f"""
WITH {RESPONSES_CTE},
grants AS (
    SELECT workspace_id, lower(element ->> 'identifier') AS principal,
           element ->> 'groupUserAccessRight' AS access_right, min(crawl_ts) AS first_crawl
    FROM elements WHERE endpoint = 'users' AND principal IS NOT NULL AND access_right IS NOT NULL GROUP BY ALL
)
SELECT grants.*, first_crawl > min(first_crawl) OVER (PARTITION BY workspace_id, principal) AS had_access
FROM grants
JOIN (SELECT workspace_id, min(crawl_ts) AS baseline FROM responses WHERE valid AND endpoint = 'users' GROUP BY ALL)
USING (workspace_id) QUALIFY first_crawl > baseline
"""


def stream_new_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections that appear in API responses but not in the stored catalog."""
    job = NewSourcesJob(
        spark,
        new_work_folder(spark, "sources"),
        read_table(spark, data_dir, "datasources"),
    )
    return job.catch_up(_responses(spark, data_dir))


STREAM_NEW_SOURCES_SQL = f"""
WITH {RESPONSES_CTE}, {SOURCE_ROWS_CTE}
SELECT details AS source, min(fetched_at) AS first_seen, count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT resource_id) AS resources
FROM elements
WHERE endpoint IN ('dataflows_datasources', 'datasets_datasources') AND details <> '{{}}'
  AND details NOT IN (SELECT source FROM source_rows)
GROUP BY ALL
"""
