"""Check queries against hand-computed results on small synthetic tables with nulls, ties and duplicate rows."""

import pytest

from lineloom.operators.downstream import compute_shared_reachability
from lineloom.queries import all_queries
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_response_rows,
    snapshot_rows,
    write_tables,
)

SERVER, CUT_OFF = '{"d":"b","s":"a"}', '{"cut'
ANN = "ann@x.test"
BOB = "bob@x.test"
CY = "cy@x.test"
UPSTREAM = "datasets_upstreamdataflows"
SOURCES = "datasets_datasources"

# IDs ending in x or y are dangling references.
CATALOG = {
    "workspaces": [("w1", "Sales"), ("w2", "Finance"), ("w3", None), ("w4", "Ghost")],
    "workspace_users": [
        *[("w1", "Admin", "Ann@x.test", "Ann")] * 3,
        ("w1", "Viewer", ANN, "Annie"),
        ("w1", None, BOB, None),
        ("w1", "Admin", "app", None),
        ("w2", "Admin", "ANN@x.test", "Annie"),
        ("w2", "Admin", CY, "Cy B"),
        ("w2", "Member", CY, "Cy A"),
        ("w4", "Admin", None, "Nobody"),
    ],
    "dataflows": [
        ("f1", "w1", None),
        ("f2", "w1", None),
        ("f3", "w3", None),
        ("f3", "w3", "Again"),
    ],
    "datasets": [
        *[("d1", "w1", None, "ANN@x.test")] * 2,
        ("d2", "w2", None, BOB),
        ("d3", "w1", None, None),
        ("d3", "w2", None, f"{ANN} "),
        ("d4", "w2", None, CY),
    ],
    "datasources": [
        ("f1", "w1", "dataflows", "Sql", '{"s": "a", "d": "b"}'),
        ("d1", "w1", "datasets", None, SERVER),
        ("d2", "w2", "datasets", "Web", None),
        ("dy", "w2", "datasets", "Web", CUT_OFF),
        ("d1", "wy", "other", "Web", "{}"),
    ],
    UPSTREAM: [
        *[("d1", "w1", "f1", "w1")] * 2,
        ("d2", "w2", "f1", "w1"),
        ("d4", "w2", "f1", "w1"),
        ("d3", "w1", "f2", "w2"),
        ("d3", "w1", None, None),
        ("dx", "w2", "f3", "wx"),
    ],
    "reports": [
        *[("r1", "w1", None, "d1")] * 2,
        ("r2", "w2", None, "d1"),
        ("r3", "w2", None, "d2"),
        ("r3", "w2", None, "d4"),
        ("r4", "w1", None, None),
        *[("r5", "w1", None, "ex")] * 2,
    ],
    "dashboards": [("b1", "w1", None), ("b2", "w2", None), ("b3", "w4", None)],
    "tiles": [
        ("b1", "w1", "r1", "d1"),
        *[("b1", "w1", "r3", "d1")] * 2,
        ("b2", "w2", "r3", None),
        ("b2", "w2", "r4", "d2"),
        ("b3", "w4", None, None),
        ("bx", "w2", "rx", None),
    ],
}

FIRST_DATASETS = [
    {"id": "d1", "name": "A", "size": 1},
    {"id": "d1", "name": "B"},
    {"id": "d2", "name": None},
]

# Two responses are delivered twice.
RESPONSES = make_response_rows(
    (8, "workspaces", None, None, [{"id": "w1"}, {"name": "No id"}]),
    (8, "datasets", "w1", None, FIRST_DATASETS),
    (
        8,
        SOURCES,
        "w1",
        "d1",
        [{"datasourceType": "Sql", "connectionDetails": {"s": "a", "d": "b"}}, {}],
    ),
    (8, SOURCES, "w1", "d2", '{"error": {}}'),
    (8, "tiles", "w1", "bx", [{"reportId": "r1"}]),
    (
        9,
        "datasets",
        "w1",
        None,
        [{"objectId": "d1", "name": "C", "tag": "1"}, {"id": "d3"}],
    ),
    (9, SOURCES, "w1", "d2", [{}]),
)
RESPONSES += RESPONSES[2:4]

# The first row arrives late: it is stored after the second snapshot.
SNAPSHOTS = snapshot_rows(
    (1, "workspaces", "w", "W", None, f"Admin:Ann@x.test,Viewer:{BOB},plain"),
    (1, SOURCES, "s", None, "d", None),
    (1, "datasets", "d", "D", "w", None),
    (1, "reports", "r", "R", "w,d", None),
    (1, "dashboards", "b", "B", "r", None),
    (2, "workspaces", "w", "W", None, f"Member:{ANN},Admin:{ANN},Viewer:{CY}"),
    (2, "datasets", "d", None, "w", None),
    (2, "reports", "r", "R", "d,,", None),
    (2, "reports", "r", "S", "w", None),
    (2, "dashboards", "b", "B", "r", None),
    (
        3,
        "workspaces",
        "w",
        "W",
        None,
        f"Viewer:{CY},Admin:{ANN},Member:{ANN},Admin:{ANN}",
    ),
    (3, SOURCES, "s", None, "d", None),
    (3, "datasets", "d", "D", "w", "f"),
    (3, "dashboards", "b", "B", "r", None),
)
SNAPSHOTS[0] = (0, day(1), day(2, hours=1), *SNAPSHOTS[0][3:])

EXPECTED = {
    "dataset_owner_resolution": [
        ("w1", "d1", ANN, "member", f"Admin:Ann@x.test,Viewer:{ANN}"),
        ("w2", "d2", BOB, "elsewhere", ""),
        ("w1", "d3", None, "no_owner", ""),
        ("w2", "d3", f"{ANN} ", "unknown", ""),
        ("w2", "d4", CY, "member", f"Admin:{CY},Member:{CY}"),
    ],
    "person_access_summary": [
        (ANN, "Annie", 2, 2, 0, 0, 1),
        (BOB, None, 1, 0, 0, 0, 0),
        (CY, "Cy A", 1, 1, 1, 0, 0),
    ],
    "workspace_admin_gaps": [("w1", 1, ANN, 1), ("w3", 0, None, 0), ("w4", 0, None, 0)],
    "indirect_access": [("w2", "w1", 1, 1)],
    "leaver_impact": [
        (ANN, 1, 1, 2, 1),
        (f"{ANN} ", 0, 1, 0, 0),
        (BOB, 0, 1, 1, 2),
        (CY, 0, 1, 1, 2),
    ],
    "cross_workspace_dependencies": [
        ("w2", "w1", 2, 1, True),
        ("w1", "w2", 1, 0, True),
        ("w2", "wx", 1, 0, False),
    ],
    "missing_categories": [
        ("w2", "dataflows"),
        *(
            ("w3", category)
            for category in ("users", "datasets", "reports", "dashboards")
        ),
        *(("w4", category) for category in ("dataflows", "datasets", "reports")),
    ],
    "skipped_workspaces": [
        ("w3", None, "no_members", 1, 0, 0, 0),
        ("w4", "Ghost", "no_identifier", 0, 0, 0, 1),
    ],
    "workspace_inventory": [
        ("w1", "Sales", 2, 2, 2, 3, 1, 1, 3),
        ("w2", "Finance", 2, 0, 3, 2, 1, 2, 3),
        ("w3", None, 0, 1, 0, 0, 0, 0, 0),
        ("w4", "Ghost", 0, 0, 0, 0, 1, 0, 1),
    ],
    "crawl_request_plan": [
        (None, "groups", 0),
        *(
            (workspace_id, f"groups/{workspace_id}/{endpoint}", 1)
            for workspace_id in ("w1", "w2", "w3", "w4")
            for endpoint in ("users", "dataflows", "datasets", "reports", "dashboards")
        ),
        ("w1", "groups/w1/dataflows/f1/datasources", 2),
        ("w1", "groups/w1/dataflows/f2/datasources", 2),
        ("w1", "groups/w1/datasets/d1/datasources", 2),
        ("w1", "groups/w1/datasets/d3/datasources", 2),
        ("w1", "groups/w1/datasets/upstreamdataflows", 2),
        ("w2", "groups/w2/datasets/d2/datasources", 2),
        ("w2", "groups/w2/datasets/d3/datasources", 2),
        ("w2", "groups/w2/datasets/d4/datasources", 2),
        ("w2", "groups/w2/datasets/upstreamdataflows", 2),
        ("w3", "groups/w3/dataflows/f3/datasources", 2),
        ("w1", "groups/w1/dashboards/b1/tiles", 2),
        ("w2", "groups/w2/dashboards/b2/tiles", 2),
        ("w4", "groups/w4/dashboards/b3/tiles", 2),
    ],
    "scan_children": [
        (2, 0, SOURCES, "w1", "d1", "Sql", SERVER, None, None),
        (2, 1, SOURCES, "w1", "d1", None, "{}", None, None),
    ],
    "crawl_gaps": [
        *(
            (day(8), name, "w1", None, 0, "never_made")
            for name in ("users", "dataflows", "reports", "dashboards")
        ),
        (day(8), UPSTREAM, "w1", None, 0, "never_made"),
        (day(8), SOURCES, "w1", "d2", 1, "failed"),
        (day(9), "workspaces", None, None, 0, "never_made"),
        (day(9), UPSTREAM, "w1", None, 0, "never_made"),
        (day(9), SOURCES, "w1", "d1", 0, "never_made"),
        (day(9), SOURCES, "w1", "d3", 0, "never_made"),
    ],
    "crawl_record_diff": [
        (day(9), "datasets", "w1", "added", "d3", None, None, None),
        (day(9), "datasets", "w1", "removed", "d2", None, None, None),
        (day(9), "datasets", "w1", "changed", "d1", "name", "A", "C"),
        (day(9), "datasets", "w1", "column_added", None, "tag", None, None),
        (day(9), "datasets", "w1", "column_removed", None, "size", None, None),
    ],
    "response_schema_profile": [
        ("workspaces", "id", "string", 1, 0.5, day(8), day(8)),
        ("workspaces", "name", "string", 1, 0.5, day(8), day(8)),
        ("datasets", "id", "string", 4, 0.8, day(8), day(9)),
        ("datasets", "name", "string", 3, 0.6, day(8), day(9)),
        ("datasets", "name", "null", 1, 0.2, day(8), day(8)),
        ("datasets", "size", "number", 1, 0.2, day(8), day(8)),
        ("datasets", "objectId", "string", 1, 0.2, day(9), day(9)),
        ("datasets", "tag", "string", 1, 0.2, day(9), day(9)),
        (SOURCES, "datasourceType", "string", 1, 1 / 3, day(8), day(8)),
        (SOURCES, "connectionDetails", "object", 1, 1 / 3, day(8), day(8)),
        ("tiles", "reportId", "string", 1, 1.0, day(8), day(8)),
    ],
    "change_summary": [
        (day(2), "workspaces", 0, 0, 1, 0),
        (day(2), SOURCES, 0, 1, 0, 0),
        (day(2), "datasets", 0, 0, 1, 0),
        (day(2), "reports", 0, 0, 0, 1),
        (day(2), "dashboards", 0, 0, 0, 1),
        (day(3), "workspaces", 0, 0, 0, 1),
        (day(3), SOURCES, 1, 0, 0, 0),
        (day(3), "datasets", 0, 0, 1, 0),
        (day(3), "reports", 0, 1, 0, 0),
        (day(3), "dashboards", 0, 0, 0, 1),
    ],
    "change_impact": [
        (day(2), SOURCES, "s", "removed", 1, 1),
        (day(3), "datasets", "d", "relinked", 1, 1),
        (day(3), "reports", "r", "removed", 0, 1),
    ],
    "link_changes": [
        (day(2), "workspaces", "w", "relative", "Admin:Ann@x.test", "removed", True),
        (day(2), "workspaces", "w", "relative", f"Viewer:{BOB}", "removed", True),
        (day(2), "workspaces", "w", "relative", "plain", "removed", True),
        (day(2), "workspaces", "w", "relative", f"Admin:{ANN}", "added", True),
        (day(2), "workspaces", "w", "relative", f"Member:{ANN}", "added", True),
        (day(2), "workspaces", "w", "relative", f"Viewer:{CY}", "added", True),
        (day(2), SOURCES, "s", "parent", "d", "removed", False),
        (day(3), SOURCES, "s", "parent", "d", "added", False),
        (day(3), "datasets", "d", "relative", "f", "added", True),
        (day(3), "reports", "r", "parent", "d", "removed", False),
        (day(3), "reports", "r", "parent", "w", "removed", False),
    ],
    "access_changes": [
        (day(2), "w", ANN, "role_changed", "Admin", "Admin,Member"),
        (day(2), "w", BOB, "revoked", "Viewer", None),
        (day(2), "w", CY, "granted", None, "Viewer"),
    ],
    "volatile_nodes": [
        ("workspaces", 1, "w", 1, day(2)),
        ("datasets", 1, "d", 2, day(3)),
    ],
    "transient_removals": [(SOURCES, "s", day(1), day(3), 1, 1)],
    "snapshot_index": [
        (day(3), "20240303T060000Z", "2024-03-03 06:00.csv", 4, 1)
        + (day(2), "2024-03-03 06:00 VS 2024-03-02 06:00.json", False),
        (day(2), "20240302T060000Z", "2024-03-02 06:00.csv", 5, 2)
        + (day(1), "2024-03-02 06:00 VS 2024-03-01 06:00.json", False),
        (day(1), "20240301T060000Z", "2024-03-01 06:00.csv", 5, 3, None, None, True),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path, **CATALOG, api_responses=RESPONSES, snapshot_rows=SNAPSHOTS
    )
    assert_same_rows(all_queries()[name](spark, data_dir), EXPECTED[name])


def test_node_in_cycle_is_not_its_own_dependent(spark, tmp_path):
    rows = snapshot_rows(
        (1, "reports", "r", "", "b", ""),
        (1, "dashboards", "b", "", "r,b", ""),
        (2, "users", "u", "", "", ""),
    )
    impact = all_queries()["change_impact"](
        spark, write_tables(tmp_path, snapshot_rows=rows)
    )
    assert_same_rows(
        impact,
        [
            (day(2), "reports", "r", "removed", 0, 1),
            (day(2), "dashboards", "b", "removed", 1, 0),
        ],
    )


def test_shared_reachability_avoids_cartesian_product_of_sources_and_reports(spark):
    edges = [(1, f"s{n}", "d") for n in range(1000)] + [
        (1, "d", f"r{n}") for n in range(1000)
    ]
    origins = make_df(spark, "step int, id string", [(1, f"s{n}") for n in range(1000)])
    origin_classes, reachable = compute_shared_reachability(
        make_df(spark, "step int, src string, dst string", edges), origins
    )
    assert (origin_classes.count(), reachable.count()) == (1000, 1001)
