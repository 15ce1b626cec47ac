"""Check each single-step query against hand-computed rows, using synthetic snapshots and responses."""

import inspect

import pytest

from lineloom.queries import all_queries, building_blocks
from tests import golden
from tests.golden import SQL_SOURCE
from tests.support import (
    assert_same_rows,
    day,
    make_response_rows,
    snapshot_rows,
    write_tables,
)

ANN = "Admin:ann@example.com"
VIEWER = "Viewer:lucja@example.com"
MEMBER = "Member:lucja@example.com"
WEB_SOURCE = '{"url":"u"}'
RENAMED = 'New, "EU"\nplan'
FILL_AND_IMAGE_BY_TYPE = {
    "reports": ("#eeeeaa", None),
    "users": ("#ffffff", "person.png"),
}
STYLES = {
    "reports": "label;image=;whiteSpace=wrap;html=1;rounded=1;fillColor=#eeeeaa;horizontal=1;",
    "users": "label;image=person.png;whiteSpace=wrap;html=1;rounded=1;fillColor=#ffffff;horizontal=1;",
}
DEFAULT_STYLE = "label;image=;whiteSpace=wrap;html=1;rounded=1;fillColor=;horizontal=1;"

TABLES = golden.TABLES | {
    "snapshot_rows": snapshot_rows(
        (1, "reports", "r1", "Old", "w1,d1", None),
        (1, "reports", "r2", "Gone", "w1", None),
        (2, "reports", "r1", RENAMED, "d1,,w1", None),
        (2, "datasets", "d1", "B", "w2,w1", "f1"),
        (2, "datasets", "d1", "A", "w3,w1", None),
    ),
    "api_responses": make_response_rows(
        (
            8,
            "dataflows",
            "w1",
            None,
            [{"objectId": "f1"}, {"id": "f2"}, {"id": "f3", "objectId": "other"}, {}],
        ),
        (8, "users", "w1", None, [{"id": "no asset"}]),
    ),
}


def append_columns(table: str, *extra_values: tuple) -> list[tuple]:
    """Return the table's rows, each extended with the corresponding tuple of extra values."""
    return [
        row + values for row, values in zip(TABLES[table], extra_values, strict=True)
    ]


# Workspace IDs for each golden node, in the same order as golden.NODES.
HOME_WORKSPACES = (
    "w1 w1 w1 w1 w2 w1 w2 w1 w1 w1 w1 w1 w1 w1 w2 w1+w2 w2 w1 w1 w2 w4".split()
)

EXPECTED = {
    "normalize_id": [(0, 0, "f1"), (0, 1, "f2"), (0, 2, "f3"), (0, 3, None)],
    "select_workspaces": [("w1", "Sales"), ("w2", "Finance")],
    "active_workspaces": [("w1", "Sales"), ("w2", "Finance"), ("w4", "Bots")],
    "principal_id": append_columns(
        "workspace_users",
        *zip([ANN, VIEWER, "Member:app-1", ANN, MEMBER, None, None, "Admin:app-2"]),
    ),
    "filter_people": [
        ("w1", ANN, "Ann"),
        ("w1", VIEWER, "Łucja"),
        ("w2", ANN, "Ann"),
        ("w2", MEMBER, "Łucja"),
    ],
    "workspace_members": [("w1", f"{ANN},{VIEWER}"), ("w2", f"{ANN},{MEMBER}")],
    "connection_key": append_columns(
        "datasources",
        *zip(
            [SQL_SOURCE, SQL_SOURCE, WEB_SOURCE, WEB_SOURCE, SQL_SOURCE, '{"url":"x"}']
        ),
    ),
    "source_consumers": [
        ("w1", SQL_SOURCE, "Sql", "dataflows_datasources", "f1"),
        ("w2", SQL_SOURCE, "Sql", "dataflows_datasources", "f2"),
        ("w1", SQL_SOURCE, "Sql", "datasets_datasources", "d2"),
        ("w1", WEB_SOURCE, "Web", "datasets_datasources", "d1,d2"),
    ],
    "upstream_rollup": [("w1", "d1", "f1,f2", "w1,w2"), ("w1", "d3", "f2", "w2")],
    "join_dataset_upstream": append_columns(
        "datasets", ("f1,f2", "w1,w2"), ("", ""), ("f2", "w2"), ("", "")
    ),
    "default_parent": [
        ("w1", "d1", "w1,w2"),
        ("w1", "d2", "w1"),
        ("w1", "d3", "w2"),
        ("w3", "d9", "w3"),
    ],
    "tile_rollup": [("w1", "b1", "r1", "d1,d2"), ("w1", "b3", "", "")],
    "join_dashboard_tiles": append_columns(
        "dashboards", ("r1", "d1,d2"), ("", ""), ("", "")
    ),
    "distinct_list": [
        ("w1", "Admin,Member,Viewer"),
        ("w2", "Admin,Member,Viewer"),
        ("w3", "Admin"),
        ("w4", "Admin"),
    ],
    "link_list": list(enumerate(["d1,w1", "w1", "d1,w1", "w1,w2,f1", "w1,w3"])),
    "drop_null_links": [("w1", "b1", "r1,d1"), ("w1", "b1", "d2"), ("w1", "b3", "")],
    "project_node": [
        (workspace_id, asset_id, name, node_type, "", "")
        for node_type in ("dataflows", "datasets", "reports", "dashboards")
        for asset_id, workspace_id, name, *_ in TABLES[node_type]
    ],
    "union_nodes": [
        (workspace_id, *node)
        for ids, node in zip(HOME_WORKSPACES, golden.NODES, strict=True)
        for workspace_id in ids.split("+")
    ],
    "distinct_nodes": [node for node in golden.NODES if node[2] == "users"],
    "sort_nodes": [
        (*node, position) for position, node in enumerate(golden.NODES, start=1)
    ],
    "style_nodes": [
        node + FILL_AND_IMAGE_BY_TYPE.get(node[2], (None, None))
        for node in golden.NODES
    ],
    "node_label": [
        (
            node_type,
            node_id,
            f"{name}<br><i>{node_type}</i>",
            STYLES.get(node_type, DEFAULT_STYLE),
        )
        for node_id, name, node_type, *_ in golden.NODES
    ],
    "diagram_line": [
        (0, '"r1",Old,reports,"w1,d1",,#fff,'),
        (1, '"r2",Gone,reports,w1,,#fff,'),
        (2, '"r1","New, ""EU"" plan",reports,"d1,,w1",,#fff,'),
        (3, '"d1",B,datasets,"w2,w1",f1,#fff,'),
        (4, '"d1",A,datasets,"w3,w1",,#fff,'),
    ],
    "quote_id": [
        (0, "r1", '"r1"'),
        (1, "r2", '"r2"'),
        (2, "r1", '"r1"'),
        (3, "d1", '"d1"'),
        (4, "d1", '"d1"'),
    ],
    "snapshot_stamp": [
        (row_id, f"2024-03-0{snapshot_day} 06:00", day(snapshot_day))
        for row_id, snapshot_day in enumerate([1, 1, 2, 2, 2])
    ],
    "unique_by_key": [
        (day(1), "reports", "r1", "Old", "d1,w1", ""),
        (day(1), "reports", "r2", "Gone", "w1", ""),
        (day(2), "reports", "r1", RENAMED, "d1,w1", ""),
        (day(2), "datasets", "d1", "A", "w1,w2,w3", "f1"),
    ],
    "diff_added": [("datasets", "d1")],
    "diff_removed": [("reports", "r2")],
    "diff_changed": [("reports", "r1", "name", "Old", RENAMED)],
    "diff_columns": [("column_added", "relatives")],
}

STEPS = [
    name
    for name, query in all_queries().items()
    if inspect.getmodule(query) is building_blocks
]


@pytest.mark.parametrize("name", STEPS)
def test_single_step_query_returns_expected_rows(spark, tmp_path, name):
    assert_same_rows(
        all_queries()[name](spark, write_tables(tmp_path, **TABLES)), EXPECTED[name]
    )
