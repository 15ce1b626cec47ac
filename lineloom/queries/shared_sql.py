"""DuckDB common table expressions and SQL fragments shared by the reference queries."""

SOURCE_ROWS_CTE = """
source_rows AS (
    SELECT *, CASE WHEN connection_details IS NULL THEN '{}'
                   WHEN json_valid(connection_details) THEN json_normalize(connection_details)::VARCHAR
                   ELSE connection_details END AS source
    FROM datasources
)"""

PEOPLE_CTE = """
people AS (
    SELECT workspace_id, lower(identifier) AS person, group_user_access_right AS access_right, display_name
    FROM workspace_users WHERE contains(identifier, '@')
)"""

ASSETS_CTE = """
assets AS (
    SELECT 'dataflows' AS type, workspace_id, object_id AS id, name, NULL::VARCHAR AS link FROM dataflows
    UNION ALL SELECT 'datasets', workspace_id, id, name, configured_by FROM datasets
    UNION ALL SELECT 'reports', workspace_id, id, name, dataset_id FROM reports
    UNION ALL SELECT 'dashboards', workspace_id, id, display_name, NULL FROM dashboards
)"""

LINEAGE_CTE = f"""{SOURCE_ROWS_CTE},
active AS (
    SELECT id AS workspace_id, name FROM workspaces
    WHERE id IN (SELECT workspace_id FROM workspace_users WHERE identifier IS NOT NULL)
),
user_rows AS (
    SELECT workspace_id, group_user_access_right || ':' || identifier AS id, display_name AS name
    FROM workspace_users WHERE contains(id, '@')
),
member_lists AS (SELECT workspace_id, string_agg(DISTINCT id, ',' ORDER BY id) AS members FROM user_rows GROUP BY ALL),
consumer_lists AS (
    SELECT workspace_id, source AS id, datasource_type AS name, category || '_datasources' AS type,
           string_agg(DISTINCT resource_id, ',' ORDER BY resource_id) AS consumers
    FROM source_rows WHERE datasource_type IS NOT NULL GROUP BY ALL
),
upstream_lists AS (
    SELECT workspace_id, dataset_object_id AS id,
           string_agg(DISTINCT dataflow_object_id, ',' ORDER BY dataflow_object_id) AS dataflows,
           string_agg(DISTINCT workspace_object_id, ',' ORDER BY workspace_object_id) AS providers
    FROM datasets_upstreamdataflows GROUP BY ALL
),
tile_lists AS (
    SELECT workspace_id, dashboard_id AS id,
           string_agg(DISTINCT report_id, ',' ORDER BY report_id) AS reports,
           string_agg(DISTINCT dataset_id, ',' ORDER BY dataset_id) AS datasets
    FROM tiles GROUP BY ALL
),
node_rows AS (
    SELECT * FROM (
        SELECT workspace_id, workspace_id AS id, name, 'workspaces' AS type, '' AS parent,
               coalesce(members, '') AS relatives
        FROM active LEFT JOIN member_lists USING (workspace_id)
        UNION ALL SELECT workspace_id, id, name, 'users', '', '' FROM user_rows
        UNION ALL SELECT workspace_id, object_id, name, 'dataflows', workspace_id, '' FROM dataflows
        UNION ALL SELECT workspace_id, id, name, type, consumers, '' FROM consumer_lists
        UNION ALL SELECT workspace_id, id, name, 'datasets', coalesce(providers, workspace_id),
                         concat_ws(',', configured_by, u.dataflows)
                  FROM datasets LEFT JOIN upstream_lists u USING (workspace_id, id)
        UNION ALL SELECT workspace_id, id, name, 'reports', concat_ws(',', workspace_id, dataset_id), '' FROM reports
        UNION ALL SELECT workspace_id, id, display_name, 'dashboards',
                         coalesce(t.reports || ',' || t.datasets, t.reports, t.datasets, workspace_id), ''
                  FROM dashboards LEFT JOIN tile_lists t USING (workspace_id, id)
    ) WHERE workspace_id IN (SELECT workspace_id FROM active)
),
scoped_nodes AS (SELECT DISTINCT * FROM node_rows),
nodes AS (SELECT DISTINCT id, name, type, parent, relatives FROM node_rows)"""

STYLED_NODES_CTE = f"""{LINEAGE_CTE},
styled AS (SELECT nodes.*, fill, image FROM nodes LEFT JOIN node_styles USING (type))"""

NODE_ORDER = "type, id, name NULLS FIRST, parent NULLS FIRST, relatives NULLS FIRST"

DIAGRAM_LINE = r"""regexp_replace(
    '"' || replace(id, '"', '""') || '",' || array_to_string([
        CASE WHEN regexp_matches(cell, '[,"]') THEN '"' || replace(cell, '"', '""') || '"' ELSE coalesce(cell, '') END
        FOR cell IN [name, type, parent, relatives, fill, image]
    ], ','), '[\r\n]', ' ', 'g')"""

CSV_CELLS = ", ".join(
    f"nullif({column}, '') AS {column}"
    for column in ("id", "name", "type", "parent", "relatives", "fill", "image")
)

FITS_CP1250 = (
    r"regexp_full_match(concat(id, name, type, parent, relatives, fill, image), '[\x00-\x7F"
    + bytes(range(0x80, 0x100)).decode("cp1250", errors="ignore")
    + "]*')"
)

SNAPSHOTS_CTE = """
bare_rows AS (SELECT * REPLACE (regexp_replace(id, '(?s)^"(.*)"$', '\\1') AS id) FROM snapshot_rows),
times AS (
    SELECT snapshot_ts, lag(snapshot_ts) OVER w AS previous_ts, lead(snapshot_ts) OVER w AS next_ts,
           row_number() OVER w AS step, make_timestamp(epoch_us(snapshot_ts)) AS utc
    FROM (SELECT DISTINCT snapshot_ts FROM snapshot_rows) WINDOW w AS (ORDER BY snapshot_ts)
),
links AS (
    SELECT DISTINCT * FROM (
        SELECT snapshot_ts, type, id, 'parent' AS kind, unnest(string_split(parent, ',')) AS target FROM bare_rows
        UNION ALL SELECT snapshot_ts, type, id, 'relative', unnest(string_split(relatives, ',')) FROM bare_rows
    ) WHERE target <> ''
),
merged AS (
    SELECT snapshot_ts, type, id, name, coalesce(parent, '') AS parent, coalesce(relatives, '') AS relatives,
           fill, image
    FROM (SELECT snapshot_ts, type, id, min(name) AS name, min(fill) AS fill, min(image) AS image
          FROM bare_rows GROUP BY ALL)
    LEFT JOIN (SELECT snapshot_ts, type, id,
                      string_agg(target, ',' ORDER BY target) FILTER (kind = 'parent') AS parent,
                      string_agg(target, ',' ORDER BY target) FILTER (kind = 'relative') AS relatives
               FROM links GROUP BY ALL) USING (snapshot_ts, type, id)
),
paired AS (
    SELECT snapshot_ts, previous_ts, type, id, older, newer,
           CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'removed'
                WHEN older.name IS DISTINCT FROM newer.name OR older.parent <> newer.parent
                     OR older.relatives <> newer.relatives THEN 'changed' ELSE 'unchanged' END AS change
    FROM (SELECT t.snapshot_ts, previous_ts, type, id, m AS older
          FROM merged m JOIN times t ON m.snapshot_ts = previous_ts)
    FULL JOIN (SELECT snapshot_ts, previous_ts, type, id, m AS newer FROM merged m JOIN times USING (snapshot_ts)
               WHERE step > 1) USING (snapshot_ts, previous_ts, type, id)
)"""

RESPONSES_CTE = """
responses AS (
    SELECT *, coalesce(json_type(body, '$.value') = 'ARRAY', false) AS valid,
           CASE WHEN valid THEN json_extract(body, '$.value[*]') END AS items
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM api_responses)
),
elements AS (
    SELECT *, coalesce(element ->> 'id', element ->> 'objectId') AS id,
           json_normalize(element ->> 'connectionDetails')::VARCHAR AS details
    FROM (SELECT response_id, crawl_ts, endpoint, workspace_id, resource_id, fetched_at,
                 unnest(items) AS element, (generate_subscripts(items, 1) - 1)::INTEGER AS position
          FROM responses)
)"""

SAME_REQUEST_CONDITION = """a.endpoint = b.endpoint AND a.workspace_id IS NOT DISTINCT FROM b.workspace_id
    AND a.resource_id IS NOT DISTINCT FROM b.resource_id"""

# The nine catalog tables, built from the latest valid responses. These CTEs shadow the stored tables of the same names.
CRAWLED_CATALOG_CTE = f"""{RESPONSES_CTE},
in_force AS (
    SELECT a.* FROM elements a
    JOIN (SELECT endpoint, workspace_id, resource_id, max(crawl_ts) AS crawl_ts
          FROM responses WHERE valid GROUP BY ALL) b
      ON {SAME_REQUEST_CONDITION} AND a.crawl_ts = b.crawl_ts
),
entities AS (SELECT *, element ->> 'name' AS name FROM in_force WHERE id IS NOT NULL),
workspaces AS (SELECT DISTINCT id, name FROM entities WHERE endpoint = 'workspaces'),
workspace_users AS (
    SELECT workspace_id, element ->> 'groupUserAccessRight' AS group_user_access_right,
           element ->> 'identifier' AS identifier, element ->> 'displayName' AS display_name
    FROM in_force WHERE endpoint = 'users'
),
dataflows AS (SELECT id AS object_id, workspace_id, name FROM entities WHERE endpoint = 'dataflows'),
datasets AS (
    SELECT id, workspace_id, name, element ->> 'configuredBy' AS configured_by FROM entities WHERE endpoint = 'datasets'
),
datasources AS (
    SELECT resource_id, workspace_id, split_part(endpoint, '_', 1) AS category,
           element ->> 'datasourceType' AS datasource_type, details AS connection_details
    FROM in_force s
    WHERE endpoint IN ('dataflows_datasources', 'datasets_datasources') AND EXISTS (
        FROM entities e WHERE e.endpoint || '_datasources' = s.endpoint AND e.workspace_id = s.workspace_id
                          AND e.id = s.resource_id)
),
datasets_upstreamdataflows AS (
    SELECT workspace_id, element ->> 'datasetObjectId' AS dataset_object_id,
           element ->> 'dataflowObjectId' AS dataflow_object_id, element ->> 'workspaceObjectId' AS workspace_object_id
    FROM in_force WHERE endpoint = 'datasets_upstreamdataflows'
),
reports AS (
    SELECT id, workspace_id, name, element ->> 'datasetId' AS dataset_id FROM entities WHERE endpoint = 'reports'
),
dashboards AS (
    SELECT id, workspace_id, element ->> 'displayName' AS display_name FROM entities WHERE endpoint = 'dashboards'
),
tiles AS (
    SELECT resource_id AS dashboard_id, workspace_id, element ->> 'reportId' AS report_id,
           element ->> 'datasetId' AS dataset_id
    FROM in_force WHERE endpoint = 'tiles'
)"""
