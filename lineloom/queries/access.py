"""Access queries for dataset owners, workspace administrators and members."""

from pyspark.sql import DataFrame, SparkSession

from lineloom.operators import access
from lineloom.operators import similar_workspaces as similar
from lineloom.queries.impact import SHOWN_DATASETS
from lineloom.queries.shared_sql import PEOPLE_CTE
from lineloom.sources.catalog import read_catalog
from lineloom.sources.tables import read_table

CROSS_WORKSPACE_DATASETS_CTE = """
borrowed AS (
    SELECT r.workspace_id AS consumer_id, d.workspace_id AS provider_id, r.id AS report_id, dataset_id
    FROM reports r JOIN datasets d ON d.id = dataset_id
    WHERE NOT EXISTS (FROM datasets own WHERE own.id = r.dataset_id AND own.workspace_id = r.workspace_id)
)"""

_ADMINS_CTE = f"""{PEOPLE_CTE},
admin_counts AS (
    SELECT workspace_id, count(DISTINCT person) AS admins, if(admins = 1, min(person), NULL) AS sole_admin
    FROM people WHERE access_right = 'Admin' GROUP BY workspace_id
)"""


def dataset_owner_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each dataset's owner to their user nodes, flagging owners who are missing or have no access."""
    return access.dataset_owner_resolution(read_catalog(spark, data_dir))


DATASET_OWNER_RESOLUTION_SQL = """
WITH members AS (
    SELECT workspace_id, lower(identifier) AS owner, group_user_access_right || ':' || identifier AS node_id
    FROM workspace_users
)
SELECT d.*,
       CASE WHEN d.owner IS NULL THEN 'no_owner' WHEN count(m.owner) > 0 THEN 'member'
            WHEN d.owner IN (SELECT owner FROM members) THEN 'elsewhere' ELSE 'unknown' END AS status,
       coalesce(string_agg(DISTINCT node_id, ',' ORDER BY node_id), '') AS node_ids
FROM (SELECT workspace_id, id AS dataset_id, lower(configured_by) AS owner FROM datasets) d
LEFT JOIN members m ON m.workspace_id = d.workspace_id AND m.owner = d.owner
GROUP BY d.workspace_id, dataset_id, d.owner
"""


def person_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person with their most common display name and workspace counts by role."""
    return access.person_access_summary(read_table(spark, data_dir, "workspace_users"))


PERSON_ACCESS_SUMMARY_SQL = f"""
WITH {PEOPLE_CTE},
usual AS (
    SELECT person, display_name FROM people WHERE display_name IS NOT NULL GROUP BY person, display_name
    QUALIFY row_number() OVER (PARTITION BY person ORDER BY count(DISTINCT workspace_id) DESC, display_name) = 1
)
SELECT person, usual.display_name, count(DISTINCT workspace_id) AS workspaces,
       count(DISTINCT workspace_id) FILTER (access_right = 'Admin') AS as_admin,
       count(DISTINCT workspace_id) FILTER (access_right = 'Member') AS as_member,
       count(DISTINCT workspace_id) FILTER (access_right = 'Contributor') AS as_contributor,
       count(DISTINCT workspace_id) FILTER (access_right = 'Viewer') AS as_viewer
FROM people LEFT JOIN usual USING (person) GROUP BY ALL
"""


def workspace_admin_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspaces with fewer than two human administrators and count their dependent workspaces."""
    return access.workspace_admin_gaps(read_catalog(spark, data_dir))


WORKSPACE_ADMIN_GAPS_SQL = f"""
WITH {_ADMINS_CTE}
SELECT id AS workspace_id, coalesce(a.admins, 0)::INTEGER AS admins, sole_admin,
       (SELECT count(DISTINCT u.workspace_id) FROM datasets_upstreamdataflows u
        WHERE u.workspace_object_id = id AND u.workspace_id <> id) AS dependents
FROM workspaces LEFT JOIN admin_counts a ON a.workspace_id = id WHERE coalesce(a.admins, 0) < 2
"""


def indirect_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspace pairs where reports in one expose the other's datasets to non-members."""
    return access.indirect_access(read_catalog(spark, data_dir))


INDIRECT_ACCESS_SQL = f"""
WITH {PEOPLE_CTE}, {CROSS_WORKSPACE_DATASETS_CTE}
SELECT consumer_id, provider_id, datasets, count(DISTINCT viewer.person) AS outsiders
FROM (SELECT consumer_id, provider_id, count(DISTINCT dataset_id) AS datasets FROM borrowed GROUP BY ALL)
JOIN people viewer ON viewer.workspace_id = consumer_id
ANTI JOIN people insider ON insider.workspace_id = provider_id AND insider.person = viewer.person
GROUP BY ALL
"""


def leaver_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the datasets and workspaces that lose their owner or sole admin if a person leaves, plus dependents."""
    return access.leaver_impact(read_catalog(spark, data_dir))


LEAVER_IMPACT_SQL = f"""
WITH {_ADMINS_CTE}, {SHOWN_DATASETS},
duties AS (
    SELECT sole_admin AS person, workspace_id FROM admin_counts WHERE admins = 1
    UNION ALL BY NAME
    SELECT lower(configured_by) AS person, id, report_id, dashboard_id
    FROM datasets LEFT JOIN consumers ON dataset_id = id WHERE contains(configured_by, '@')
)
SELECT person, count(workspace_id) AS sole_admin_of, count(DISTINCT id) AS datasets,
       count(DISTINCT report_id) AS reports, count(DISTINCT dashboard_id) AS dashboards
FROM duties GROUP BY ALL
"""


def similar_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspace pairs whose member sets have high Jaccard similarity, such as abandoned test copies."""
    return similar.similar_workspaces(read_table(spark, data_dir, "workspace_users"))


SIMILAR_WORKSPACES_SQL = f"""
WITH {PEOPLE_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY workspace_id) AS size
    FROM (SELECT DISTINCT workspace_id, person FROM people) QUALIFY size >= 5
)
SELECT a.workspace_id AS workspace_a, b.workspace_id AS workspace_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS jaccard
FROM members a JOIN members b ON a.person = b.person AND a.workspace_id < b.workspace_id
GROUP BY a.workspace_id, b.workspace_id, a.size, b.size HAVING 10 * shared >= 7 * (a.size + b.size - shared)
"""
