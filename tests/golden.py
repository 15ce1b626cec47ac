"""A small synthetic catalog and its manually derived expected lineage."""

SQL_SOURCE = '{"database":"a","server":"s"}'

TABLES = {
    "workspaces": [
        ("w1", "Sales"),
        ("w2", "Finance"),
        ("w3", "Usage"),
        ("w4", "Bots"),
        ("w5", "Empty"),
    ],
    "workspace_users": [
        ("w1", "Admin", "ann@example.com", "Ann"),
        ("w1", "Viewer", "lucja@example.com", "Łucja"),
        ("w1", "Member", "app-1", "Loader"),
        ("w2", "Admin", "ann@example.com", "Ann"),
        ("w2", "Member", "lucja@example.com", "Łucja"),
        ("w2", "Viewer", None, "Ghost"),
        ("w3", "Admin", None, "System"),
        ("w4", "Admin", "app-2", "Bot"),
    ],
    "dataflows": [("f1", "w1", "Orders flow"), ("f2", "w2", "Ledger flow")],
    "datasets": [
        ("d1", "w1", "Orders", "ann@example.com"),
        ("d2", "w1", "Targets", "ann@example.com"),
        ("d3", "w1", "Ledger", None),
        ("d9", "w3", "Usage metrics", None),
    ],
    "datasources": [
        ("f1", "w1", "dataflows", "Sql", '{"server": "s", "database": "a"}'),
        ("f2", "w2", "dataflows", "Sql", '{"database": "a", "server": "s"}'),
        ("d1", "w1", "datasets", "Web", '{"url": "u"}'),
        ("d2", "w1", "datasets", "Web", '{"url": "u"}'),
        ("d2", "w1", "datasets", "Sql", '{"server": "s", "database": "a"}'),
        ("d3", "w1", "datasets", None, '{"url": "x"}'),
    ],
    "datasets_upstreamdataflows": [
        ("d1", "w1", "f1", "w1"),
        ("d1", "w1", "f1", "w1"),
        ("d1", "w1", "f2", "w2"),
        ("d3", "w1", "f2", "w2"),
    ],
    "reports": [
        ("r1", "w1", 'Sales, "EU"', "d1"),
        ("r2", "w1", "Unbound", None),
        ("r3", "w2", "NA", "d1"),
    ],
    "dashboards": [("b1", "w1", "Main"), ("b2", "w1", "Blank"), ("b3", "w1", "Notes")],
    "tiles": [
        ("b1", "w1", "r1", "d1"),
        ("b1", "w1", None, "d2"),
        ("b3", "w1", None, None),
    ],
    "node_styles": [("reports", "#eeeeaa", None), ("users", "#ffffff", "person.png")],
}

NODES = [
    ("b1", "Main", "dashboards", "r1,d1,d2", ""),
    ("b2", "Blank", "dashboards", "w1", ""),
    ("b3", "Notes", "dashboards", "w1", ""),
    ("f1", "Orders flow", "dataflows", "w1", ""),
    ("f2", "Ledger flow", "dataflows", "w2", ""),
    (SQL_SOURCE, "Sql", "dataflows_datasources", "f1", ""),
    (SQL_SOURCE, "Sql", "dataflows_datasources", "f2", ""),
    ("d1", "Orders", "datasets", "w1,w2", "ann@example.com,f1,f2"),
    ("d2", "Targets", "datasets", "w1", "ann@example.com"),
    ("d3", "Ledger", "datasets", "w2", "f2"),
    (SQL_SOURCE, "Sql", "datasets_datasources", "d2", ""),
    ('{"url":"u"}', "Web", "datasets_datasources", "d1,d2", ""),
    ("r1", 'Sales, "EU"', "reports", "w1,d1", ""),
    ("r2", "Unbound", "reports", "w1", ""),
    ("r3", "NA", "reports", "w2,d1", ""),
    ("Admin:ann@example.com", "Ann", "users", "", ""),
    ("Member:lucja@example.com", "Łucja", "users", "", ""),
    ("Viewer:lucja@example.com", "Łucja", "users", "", ""),
    ("w1", "Sales", "workspaces", "", "Admin:ann@example.com,Viewer:lucja@example.com"),
    (
        "w2",
        "Finance",
        "workspaces",
        "",
        "Admin:ann@example.com,Member:lucja@example.com",
    ),
    ("w4", "Bots", "workspaces", "", ""),
]
