"""Random test tables covering the edge cases that the schemas allow. All data is synthetic.

Values come from small pools, producing duplicate rows, id collisions across types and workspaces, and cycles.
Some connection details and payloads are deliberately malformed.
"""

import json
import random

from lineloom.sources.responses import CHILD_ENDPOINTS, ENDPOINT_COLUMNS
from tests.support import day

WORKSPACES = [
    "w1",
    "w2",
    "W2",
    "w 3",
    "w/4=%41:",
    "ż5",
    "w,6",
    "007",
    "",
    "w9",
    "w10",
    "w11",
]
DATAFLOWS = ["f1", "f2", "f3", "F3", "f,4", "same", "f6", "f7"]
DATASETS = [f"d{n}" for n in range(14)] + ["D1", 'd"2', "", "same", "😀"]
REPORTS = [f"r{n}" for n in range(20)] + ["#r", "r\n1", "same", "\uffee"]
DASHBOARDS = [f"b{n}" for n in range(14)] + [" b1", "same"]
NAMES = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        " padded ",
        "Sales",
        "sales",
        "Sale",
        "Finance",
        "Finance ",
    ),
    *(
        'Sales, "EU"',
        '"',
        "back\\slash",
        "two\r\nlines",
        "ends\r",
        "#hash",
        "<b>%type%</b>",
    ),
    *("Łódź €", "e\u0301", "日本", "😀", "long " * 300),
]
IDENTIFIERS = [
    *(f"p{n}@example.com" for n in range(6)),
    *(
        "P1@Example.com",
        " p2@example.com",
        "ż@example.com",
        "Ż@example.com",
        "app-1",
        "",
        None,
    ),
]
ACCESS_RIGHTS = ["Admin", "Admin", "Member", "Contributor", "Viewer", "admin", "", None]
CONNECTIONS = [
    {"server": "db.example", "database": "a"},
    {
        "server": "DB.example",
        "database": "ż\n",
        "options": {"z": "1", "a": {"y": "", "b": '"'}},
    },
    {"server": {"nested": "x"}, "url": "https://Site.example:8/a?b=://c"},
    {"server": "", "url": "https://hidden.example"},
    {"url": "no scheme"},
    {"path": "\\\\Files.example\\share, 1"},
    {"path": "C:\\local"},
    {},
]
MALFORMED_CONNECTION_DETAILS = [
    None,
    "",
    "plain text",
    '{"server": "cut',
    '{"server": "a"} trailing',
]
INVALID_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "<html>down</html>",
        "[]",
        "null",
        '{"value": [{"id": "cut',
        '{"value": []} trailing',
    ),
    *(
        '{"value": null}',
        '{"value": {}}',
        '{"value": "[]"}',
        '{"Value": []}',
        '{"error": null}',
    ),
    *('{"error": {"code": "Busy"}}', '{"error": {"code": 503}}', '{"error": "text"}'),
]


class _EdgeCaseDataGenerator(random.Random):
    def link(self, pool):
        return self.choice([*pool, None, None, "gone"])

    def spelled(self, value) -> str:
        """Serialize ``value`` to JSON with randomized key sorting, indentation and escaping."""
        return json.dumps(
            value,
            sort_keys=self.random() < 0.5,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )

    def details(self):
        return (
            self.choice(MALFORMED_CONNECTION_DETAILS)
            if self.random() < 0.2
            else self.spelled(self.choice(CONNECTIONS))
        )

    def rows(self, count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + self.sample(rows, count // 10)

    def catalog(self):
        pick = self.choice

        def pick_workspace():
            return pick([*WORKSPACES[:3] * 3, *WORKSPACES, "unlisted"])

        datasets = self.rows(
            30,
            lambda: (pick(DATASETS), pick_workspace(), pick(NAMES), pick(IDENTIFIERS)),
        )
        dashboards = self.rows(
            20, lambda: (pick(DASHBOARDS), pick_workspace(), pick(NAMES))
        )
        users = self.rows(
            90,
            lambda: (
                pick(WORKSPACES[:-2]),
                pick(ACCESS_RIGHTS),
                pick(IDENTIFIERS),
                pick(NAMES[:8]),
            ),
        )
        shared_users = [
            (workspace, "Viewer", identifier, None)
            for workspace in ("twin", "twin 2")
            for identifier in IDENTIFIERS[:6]
        ]

        def make_datasource():
            category, pool = pick(
                [
                    ("dataflows", DATAFLOWS),
                    *[("datasets", DATASETS)] * 3,
                    ("reports", REPORTS),
                ]
            )
            return (
                pick(pool),
                pick_workspace(),
                category,
                pick(["Sql", "Sql", "Web", "", None]),
                self.details(),
            )

        return {
            "workspaces": [
                ("w1", "Sales"),
                *((workspace, pick(NAMES[:11])) for workspace in WORKSPACES[1:]),
            ],
            "workspace_users": [*users, *shared_users, ("w10", "Admin", None, None)],
            "dataflows": self.rows(
                12, lambda: (pick([*DATAFLOWS, "idle"]), pick_workspace(), pick(NAMES))
            ),
            "datasets": [
                *datasets,
                ("copy a", "w1", None, None),
                ("copy b", "w2", None, None),
            ],
            "datasources": self.rows(40, make_datasource),
            "datasets_upstreamdataflows": [
                *self.rows(
                    30,
                    lambda: (
                        *pick(datasets)[:2],
                        self.link(DATAFLOWS),
                        self.link(WORKSPACES),
                    ),
                ),
                *(
                    (dataset_id, "w1", "f1", None)
                    for dataset_id in ("copy a", "copy b", "unlisted")
                ),
            ],
            "reports": self.rows(
                60,
                lambda: (
                    pick(REPORTS),
                    pick_workspace(),
                    pick(NAMES),
                    self.link(DATASETS),
                ),
            ),
            "dashboards": dashboards,
            "tiles": [
                *self.rows(
                    40,
                    lambda: (
                        *pick(dashboards)[:2],
                        self.link(REPORTS),
                        self.link(DATASETS),
                    ),
                ),
                ("unlisted", "w1", "r1", "d1"),
            ],
            "node_styles": [
                ("users", "#fff", 'a,"b".png'),
                ("reports", "#eea", None),
                ("unused", "#000", None),
            ],
        }

    def snapshots(self):
        pick = self.choice
        ids_by_type = {
            "workspaces": WORKSPACES[:4],
            "users": ["Admin:p1@example.com", '"', '""'],
            "dataflows": DATAFLOWS,
            "datasets": DATASETS[:6] + ["same"],
            "reports": REPORTS[:6] + ["same", "r\n1"],
            "dashboards": DASHBOARDS[:4],
            "datasets_datasources": ["{'a': 1, 'b': 2}", "s2"],
            "dataflows_datasources": ["s2"],
        }
        targets = [
            *DATAFLOWS[:3],
            *DATASETS[:5],
            *REPORTS[:4],
            "b1",
            "w1",
            "same",
            "gone",
            "",
            "",
        ]
        roles = [
            "Admin:p1@example.com",
            "Viewer:P1@example.com",
            "Member:p2@example.com",
            ":x",
            "A:b:c",
            "none",
            "",
        ]

        def make_node():
            node_type = pick(list(ids_by_type))
            relatives = self.sample(
                roles if node_type == "workspaces" else targets, self.randrange(4)
            )
            return (
                node_type,
                pick(ids_by_type[node_type]),
                pick(NAMES),
                self.sample(targets, self.randrange(3)),
                relatives,
            )

        def join_shuffled(entries):
            return ",".join(self.sample(entries, len(entries))) or None

        nodes, rows = [make_node() for _ in range(50)], []
        for snapshot_day, arrival_day in [
            (1, 1),
            (2, 2),
            (3, 3),
            (4, 7),
            (5, 5),
            (6, 6),
        ]:
            if snapshot_day != 2:
                nodes = [
                    make_node() if self.random() < 0.15 else node for node in nodes
                ]
            snapshot_nodes = [
                *(nodes[15:] if snapshot_day == 3 else nodes),
                ("reports", f"v{snapshot_day // 3}", "Moved", ["d1"], []),
            ]
            image = "icon.png" if snapshot_day in (3, 4, 5) else None
            for (
                node_type,
                node_id,
                name,
                parent,
                relatives,
            ) in snapshot_nodes + self.sample(snapshot_nodes, 4):
                stored_id = (
                    node_id
                    if self.random() < 0.1 and '"' not in node_id
                    else f'"{node_id}"'
                )
                fill = (
                    "#111"
                    if (node_type, snapshot_day) == ("reports", 6)
                    else pick(["#000"] * 9 + [None])
                )
                values = (
                    stored_id,
                    name,
                    node_type,
                    join_shuffled(parent),
                    join_shuffled(relatives),
                    fill,
                    image,
                )
                rows.append(
                    (
                        day(snapshot_day),
                        day(arrival_day, minutes=self.randrange(9)),
                        *values,
                    )
                )
        self.shuffle(rows)
        return [(3 * index, *row) for index, row in enumerate(rows)]

    def element(self, endpoint):
        pick = self.choice
        if self.random() < 0.04:
            return pick([None, 7, "text", []])
        ids_by_endpoint = {
            "workspaces": WORKSPACES,
            "dataflows": DATAFLOWS,
            "reports": REPORTS,
            "dashboards": DASHBOARDS,
        }
        fields = {
            pick(["id", "id", "objectId"]): pick(
                ids_by_endpoint.get(endpoint, DATASETS)[:3]
            ),
            "name": pick(NAMES[:14]),
            "displayName": pick(NAMES[:8]),
            "groupUserAccessRight": pick(ACCESS_RIGHTS),
            "identifier": pick(IDENTIFIERS),
            "configuredBy": pick(IDENTIFIERS),
            "datasourceType": pick(["Sql", "Web", None]),
            "connectionDetails": pick(
                [*CONNECTIONS, {"url": "new"}, {"url": "NEW"}, None]
            ),
            "datasetObjectId": pick(DATASETS[:3]),
            "dataflowObjectId": self.link(DATAFLOWS),
            "workspaceObjectId": self.link(WORKSPACES),
            "reportId": self.link(REPORTS),
            "datasetId": self.link(DATASETS),
            pick(["Name", "odd.field"]): pick(
                [1, 2.5, True, "3", [1], {"a": "b"}, None]
            ),
        }
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def responses(self):
        parent_ids = dict(
            zip(CHILD_ENDPOINTS.values(), (DATAFLOWS, DATASETS, DASHBOARDS))
        )
        requests = [("workspaces", None, None)] * 5 + [
            (endpoint, workspace, resource)
            for endpoint in [*list(ENDPOINT_COLUMNS)[1:], "unheard_of"]
            for workspace in [*WORKSPACES[:3], None]
            for resource in (
                [*parent_ids[endpoint][:2], None] if endpoint in parent_ids else [None]
            )
        ]
        rows = []
        for crawl_day in (8, 9, 10):
            for request in requests:
                for _ in range(self.choice([0, 1, 1, 1, 2, 3])):
                    elements = [
                        self.element(request[0]) for _ in range(self.randrange(5))
                    ]
                    is_invalid = self.random() < 0.25
                    payload = (
                        self.choice(INVALID_PAYLOADS)
                        if is_invalid
                        else self.spelled({"value": elements, "more": 1})
                    )
                    fetched_at = day(
                        crawl_day,
                        minutes=5 * self.randrange(12),
                        microseconds=self.choice([0, 0, 1]),
                    )
                    landed_at = day(crawl_day, minutes=self.choice([60, 90, 2000]))
                    status = self.choice([200, 200, 429, 500, None])
                    rows.append(
                        (
                            len(rows),
                            day(crawl_day),
                            *request,
                            fetched_at,
                            landed_at,
                            status,
                            payload,
                        )
                    )
        rows += self.sample(rows, 20)
        self.shuffle(rows)
        return rows


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all twelve input tables."""
    generator = _EdgeCaseDataGenerator(seed)
    return {
        **generator.catalog(),
        "snapshot_rows": generator.snapshots(),
        "api_responses": generator.responses(),
    }
