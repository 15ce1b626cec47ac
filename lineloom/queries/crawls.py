"""Queries that parse and validate raw API responses and build the catalog and lineage from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineloom.jobs import follow_up, ingest, refresh, runs
from lineloom.operators import crawls, drift
from lineloom.operators.crawl_history import CrawlHistory, parse_distinct_responses
from lineloom.operators.snapshots import NODE_CHANGE_COLUMNS
from lineloom.operators.workspaces import count_rows_per_table
from lineloom.plans.staging import new_work_folder
from lineloom.queries.shared_sql import (
    ASSETS_CTE,
    CRAWLED_CATALOG_CTE,
    LINEAGE_CTE,
    RESPONSES_CTE,
    SAME_REQUEST_CONDITION,
)
from lineloom.sources.catalog import CATALOG_TABLES, read_catalog
from lineloom.sources.responses import ENDPOINT_COLUMNS
from lineloom.sources.tables import read_table


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def scan_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per workspace, member or asset from the listing responses, quarantining invalid listings."""
    return ingest.extract_entities(
        _responses(spark, data_dir), new_work_folder(spark, "entities")
    )


SCAN_ENTITIES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, endpoint, workspace_id, coalesce(id, element ->> 'identifier') AS id,
       coalesce(element ->> 'name', element ->> 'displayName') AS name,
       element ->> 'groupUserAccessRight' AS access_right, element ->> 'configuredBy' AS configured_by,
       element ->> 'datasetId' AS dataset_id
FROM elements WHERE endpoint IN ('workspaces', 'users', 'dataflows', 'datasets', 'reports', 'dashboards')
"""

_CHILD_REQUESTS_CTE = """
child_requests AS (
    SELECT DISTINCT crawl_ts, if(endpoint = 'dashboards', 'tiles', endpoint || '_datasources') AS endpoint,
           workspace_id, id AS resource_id
    FROM elements WHERE elements.endpoint IN ('dataflows', 'datasets', 'dashboards') AND id IS NOT NULL
)"""


def scan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per data source or tile of a listed dataflow, dataset or dashboard, with its parent's ID."""
    return crawls.scan_children(_responses(spark, data_dir))


SCAN_CHILDREN_SQL = f"""
WITH {RESPONSES_CTE}, {_CHILD_REQUESTS_CTE}
SELECT response_id, position, endpoint, workspace_id, resource_id AS owner_id,
       element ->> 'datasourceType' AS datasource_type,
       if(endpoint = 'tiles', NULL, coalesce(details, '{{}}')) AS source,
       element ->> 'reportId' AS report_id, element ->> 'datasetId' AS dataset_id
FROM elements a SEMI JOIN child_requests b ON a.crawl_ts = b.crawl_ts AND {SAME_REQUEST_CONDITION}
"""


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per workspace and table in the catalog built from the crawls."""
    return count_rows_per_table(
        CrawlHistory(parse_distinct_responses(_responses(spark, data_dir))).catalog()
    )


_CONTENT_ROWS_SUBQUERY = " UNION ALL ".join(
    f"SELECT workspace_id, '{table}' AS table_name FROM {table}"
    for table in CATALOG_TABLES
    if table != "workspaces"
)
SCAN_CATALOG_SQL = f"""
WITH {CRAWLED_CATALOG_CTE}
SELECT *, count(*) AS row_count FROM ({_CONTENT_ROWS_SUBQUERY}) WHERE workspace_id IS NOT NULL GROUP BY ALL
"""


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses, and return each failure reason and whether a retry succeeded."""
    rejected = ingest.validate_responses(
        _responses(spark, data_dir), new_work_folder(spark, "validation")
    )
    return rejected.select(
        "response_id", "endpoint", "http_status", "reason", "error_code", "recovered"
    )


REJECTED_RESPONSES_SQL = rf"""
WITH {RESPONSES_CTE}
SELECT response_id, endpoint, http_status,
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'no_body'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN json_type(body, '$.error') <> 'NULL' THEN 'service_error' ELSE 'no_value' END AS reason,
       body ->> '$.error.code' AS error_code,
       EXISTS (FROM responses b WHERE b.valid AND a.crawl_ts = b.crawl_ts AND {SAME_REQUEST_CONDITION}) AS recovered
FROM responses a WHERE NOT valid
"""


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into one typed table per endpoint, and return the counts per crawl and workspace."""
    catalog = ingest.IngestedCatalog(spark, new_work_folder(spark, "catalog"))
    catalog.ingest(_responses(spark, data_dir))
    return catalog.summary()


INGEST_CATALOG_SQL = f"""
WITH {RESPONSES_CTE}
SELECT crawl_ts, workspace_id, endpoint, count(*) AS responses, count(*) FILTER (NOT accepted) AS rejected,
       sum(if(accepted, len(items), 0))::BIGINT AS records
FROM (SELECT *, valid AND endpoint IN {tuple(ENDPOINT_COLUMNS)} AS accepted FROM responses) GROUP BY ALL
"""


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's missing or failed requests, to be retried before its snapshot is published."""
    return crawls.crawl_gaps(_responses(spark, data_dir))


CRAWL_GAPS_SQL = f"""
WITH {RESPONSES_CTE}, {_CHILD_REQUESTS_CTE},
expected AS (
    SELECT * FROM child_requests
    UNION SELECT crawl_ts, 'workspaces', NULL, NULL FROM responses
    UNION SELECT crawl_ts, unnest(['users', 'dataflows', 'datasets', 'reports', 'dashboards']), id, NULL
          FROM elements WHERE endpoint = 'workspaces' AND id IS NOT NULL
    UNION SELECT crawl_ts, 'datasets_upstreamdataflows', workspace_id, NULL
          FROM elements WHERE endpoint = 'datasets' AND id IS NOT NULL
)
SELECT a.*, count(b.response_id) AS attempts, if(attempts = 0, 'never_made', 'failed') AS state
FROM expected a LEFT JOIN responses b ON a.crawl_ts = b.crawl_ts AND {SAME_REQUEST_CONDITION}
GROUP BY a.crawl_ts, a.endpoint, a.workspace_id, a.resource_id HAVING count(*) FILTER (b.valid) = 0
"""


def crawl_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests needed for a full crawl of the known catalog, for API budgeting and scheduling."""
    return crawls.crawl_request_plan(read_catalog(spark, data_dir))


CRAWL_REQUEST_PLAN_SQL = f"""
WITH {ASSETS_CTE}, listed AS (SELECT * FROM assets WHERE workspace_id IN (SELECT id FROM workspaces))
SELECT NULL::VARCHAR AS workspace_id, 'groups' AS path, 0 AS stage
UNION SELECT id, 'groups/' || id || '/' || unnest(['users', 'dataflows', 'datasets', 'reports', 'dashboards']), 1
      FROM workspaces
UNION SELECT workspace_id,
             concat_ws('/', 'groups', workspace_id, type, id, if(type = 'dashboards', 'tiles', 'datasources')), 2
      FROM listed WHERE type <> 'reports'
UNION SELECT workspace_id, 'groups/' || workspace_id || '/datasets/upstreamdataflows', 2
      FROM listed WHERE type = 'datasets'
"""


def response_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each endpoint's observed fields: their type, frequency, and first and last crawl."""
    return drift.response_schema_profile(_responses(spark, data_dir))


RESPONSE_SCHEMA_PROFILE_SQL = f"""
WITH {RESPONSES_CTE},
objects AS (SELECT *, count(*) OVER (PARTITION BY endpoint) AS total FROM elements WHERE json_type(element) = 'OBJECT'),
members AS (
    SELECT endpoint, crawl_ts, total, unnest(json_keys(element)) AS field, unnest(json_type(element, '$.*')) AS kind
    FROM objects
)
SELECT endpoint, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS elements, count(*) / max(total) AS share, min(crawl_ts) AS first_crawl, max(crawl_ts) AS last_crawl
FROM members GROUP BY ALL
"""


def crawl_record_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff all fields of the raw asset records between consecutive crawls."""
    return drift.crawl_record_diff(_responses(spark, data_dir))


CRAWL_RECORD_DIFF_SQL = f"""
WITH {RESPONSES_CTE},
listings AS (
    SELECT *, lag(crawl_ts) OVER (PARTITION BY endpoint, workspace_id ORDER BY crawl_ts) AS previous_ts
    FROM (SELECT DISTINCT crawl_ts, endpoint, workspace_id FROM responses
          WHERE valid AND endpoint IN ('dataflows', 'datasets', 'reports', 'dashboards'))
    QUALIFY previous_ts IS NOT NULL
),
sides AS (
    SELECT l.crawl_ts, endpoint, workspace_id, id, element, e.crawl_ts = l.crawl_ts AS is_new
    FROM listings l JOIN elements e USING (endpoint, workspace_id)
    WHERE e.crawl_ts IN (l.crawl_ts, previous_ts) AND id IS NOT NULL
),
cells AS (
    SELECT crawl_ts, endpoint, workspace_id, id, field,
           min(cell) FILTER (NOT is_new) AS old_value, min(cell) FILTER (is_new) AS new_value
    FROM (SELECT *, unnest(json_keys(element)) AS field, unnest(element ->> '$.*') AS cell
          FROM (SELECT * REPLACE (json_normalize(element) AS element) FROM sides))
    WHERE field NOT IN ('id', 'objectId') AND cell IS NOT NULL GROUP BY ALL
),
records AS (
    SELECT crawl_ts, endpoint, workspace_id,
           CASE WHEN bool_and(is_new) THEN 'added' WHEN NOT bool_or(is_new) THEN 'removed' END AS change, id
    FROM sides GROUP BY ALL
),
fields AS (
    SELECT crawl_ts, endpoint, workspace_id, field,
           CASE WHEN count(old_value) = 0 THEN 'column_added'
                WHEN count(new_value) = 0 THEN 'column_removed' END AS change
    FROM cells GROUP BY ALL
)
SELECT * FROM records WHERE change IS NOT NULL
UNION ALL BY NAME SELECT * FROM fields WHERE change IS NOT NULL
UNION ALL BY NAME
SELECT cells.*, 'changed' AS change
FROM cells JOIN records r USING (crawl_ts, endpoint, workspace_id, id)
           JOIN fields f USING (crawl_ts, endpoint, workspace_id, field)
WHERE r.change IS NULL AND f.change IS NULL AND old_value IS DISTINCT FROM new_value
"""


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crawls into a copy of the stored assets, and return the merge action for each asset."""
    output_dir = new_work_folder(spark, "refresh")
    return refresh.refresh_catalog(
        read_catalog(spark, data_dir), _responses(spark, data_dir), output_dir
    )


REFRESH_CATALOG_SQL = f"""
WITH {ASSETS_CTE}, {RESPONSES_CTE},
refreshed AS (
    SELECT endpoint, workspace_id, max(crawl_ts) AS crawl_ts FROM responses
    WHERE valid AND endpoint IN ('dataflows', 'datasets', 'reports', 'dashboards') GROUP BY ALL
),
fetched AS (
    SELECT endpoint, workspace_id, id, true AS is_fetched,
           min(element ->> if(endpoint = 'dashboards', 'displayName', 'name')) AS name,
           min(element ->> CASE endpoint WHEN 'datasets' THEN 'configuredBy'
                                         WHEN 'reports' THEN 'datasetId' END) AS link
    FROM elements JOIN refreshed USING (endpoint, workspace_id, crawl_ts) WHERE id IS NOT NULL GROUP BY ALL
),
kept AS (
    SELECT type AS endpoint, workspace_id, id, true AS is_kept, min(name) AS name, min(link) AS link
    FROM assets GROUP BY ALL
)
SELECT endpoint AS category, workspace_id, id, if(is_fetched, f.name, k.name) AS name,
       if(is_fetched, f.link, k.link) AS link,
       CASE WHEN is_kept IS NULL THEN 'inserted' WHEN crawl_ts IS NULL THEN 'unchanged'
            WHEN is_fetched IS NULL THEN 'deleted'
            WHEN f.name IS DISTINCT FROM k.name OR f.link IS DISTINCT FROM k.link THEN 'updated'
            ELSE 'unchanged' END AS action
FROM kept k FULL JOIN fetched f USING (endpoint, workspace_id, id) LEFT JOIN refreshed USING (endpoint, workspace_id)
"""


def lineage_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lineage from each request's latest valid response, so failures are not treated as deletions."""
    return runs.build_from_responses(
        _responses(spark, data_dir), new_work_folder(spark, "lineage")
    )


LINEAGE_FROM_RESPONSES_SQL = (
    f"WITH {CRAWLED_CATALOG_CTE}, {LINEAGE_CTE} SELECT * FROM nodes"
)


def publish_and_compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot for each crawl, and return the changes reported against the previous run."""
    changes = runs.publish_and_compare_runs(
        _responses(spark, data_dir), new_work_folder(spark, "runs")
    )
    return changes.select(F.col("snapshot_ts").alias("crawl_ts"), *NODE_CHANGE_COLUMNS)


def incremental_lineage_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each crawl incrementally to a per-workspace node table, and return the run log for every workspace."""
    lineage = runs.IncrementalLineage(spark, new_work_folder(spark, "incremental"))
    lineage.update(_responses(spark, data_dir))
    return lineage.run_log()


def notify_workspace_admins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a digest per administrator and run, and return the changes with their recipients, if any."""
    return follow_up.write_admin_digests(
        _responses(spark, data_dir), new_work_folder(spark, "digests")
    )


def correct_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run six hours after its start, restate it with late-arriving responses, and return corrections."""
    return follow_up.correct_late_runs(
        _responses(spark, data_dir), new_work_folder(spark, "corrections")
    )
