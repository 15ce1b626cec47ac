"""Input table schemas, plus type and column constants for the node table."""

TABLE_SCHEMAS = {
    "workspaces": "id string, name string",
    "workspace_users": (
        "workspace_id string, group_user_access_right string, identifier string, display_name string"
    ),
    "dataflows": "object_id string, workspace_id string, name string",
    "datasets": "id string, workspace_id string, name string, configured_by string",
    "datasources": (
        "resource_id string, workspace_id string, category string, datasource_type string, "
        "connection_details string"
    ),
    "datasets_upstreamdataflows": (
        "dataset_object_id string, workspace_id string, dataflow_object_id string, workspace_object_id string"
    ),
    "reports": "id string, workspace_id string, name string, dataset_id string",
    "dashboards": "id string, workspace_id string, display_name string",
    "tiles": "dashboard_id string, workspace_id string, report_id string, dataset_id string",
    "node_styles": "type string, fill string, image string",
    "snapshot_rows": (
        "row_id bigint, snapshot_ts timestamp, stored_at timestamp, id string, name string, type string, "
        "parent string, relatives string, fill string, image string"
    ),
    "api_responses": (
        "response_id bigint, crawl_ts timestamp, endpoint string, workspace_id string, resource_id string, "
        "fetched_at timestamp, landed_at timestamp, http_status int, payload string"
    ),
}

ASSET_TYPES = ("dataflows", "datasets", "reports", "dashboards")
SOURCE_TYPES = ("dataflows_datasources", "datasets_datasources")
SOURCE_TYPE_SUFFIX = "_datasources"
CONTENT_CATEGORIES = ("users", *ASSET_TYPES)

NODE_KEY_COLUMNS = ("type", "id")
NODE_COLUMNS = ("id", "name", "type", "parent", "relatives")
LINK_COLUMNS = ("parent", "relatives")
NODE_VALUE_COLUMNS = ("name", *LINK_COLUMNS)
STYLE_COLUMNS = ("fill", "image")
STYLED_NODE_COLUMNS = (*NODE_COLUMNS, *STYLE_COLUMNS)

# Ids are not unique, so the value columns break ties: unchanged data must produce byte-identical documents.
NODE_SORT_COLUMNS = (*NODE_KEY_COLUMNS, *NODE_VALUE_COLUMNS)


def build_string_schema(columns) -> str:
    """Return a DDL schema that declares each of the given columns as a string."""
    return ", ".join(f"`{column}` string" for column in columns)


SNAPSHOT_SCHEMA = f"snapshot_ts timestamp, {build_string_schema(STYLED_NODE_COLUMNS)}"
