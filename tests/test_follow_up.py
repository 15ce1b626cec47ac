"""Tests for digests, corrections and change drawings. All responses, names and addresses are synthetic."""

import csv
import re
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from lineloom import read_table
from lineloom.jobs import archive, follow_up
from lineloom.operators.verdicts import STATUS_FILLS, _drop_unchanged_nodes
from lineloom.queries.shared_sql import CRAWLED_CATALOG_CTE, LINEAGE_CTE
from lineloom.schemas import TABLE_SCHEMAS
from lineloom.sinks.response_log import ResponseLog
from lineloom.sources.tables import read_snapshot_rows
from tests.support import (
    assert_same_rows,
    get_data_dir,
    day,
    make_df,
    make_response_rows,
    run_sql,
    snapshot_rows,
    to_tuples,
    write_tables,
)

RESPONSE_SCHEMA = TABLE_SCHEMAS["api_responses"]


def read_stored_responses(data_dir: str) -> list[tuple]:
    columns = ", ".join(field.split()[0] for field in RESPONSE_SCHEMA.split(","))
    return to_tuples(run_sql(data_dir, f"SELECT {columns} FROM api_responses"))


def build_expected_nodes(
    folder: Path, responses: list[tuple], key_columns: str
) -> dict:
    """Run the reference SQL on the responses and return each node's name, parent set and relative set."""
    data_dir = write_tables(folder / uuid4().hex, api_responses=responses)
    sql = f"WITH {CRAWLED_CATALOG_CTE}, {LINEAGE_CTE} SELECT {key_columns}, name, parent, relatives FROM scoped_nodes"
    grouped = defaultdict(lambda: (set(), set(), set()))
    for *node_key, name, parent, relatives in to_tuples(run_sql(data_dir, sql)):
        names, parent_ids, relative_ids = grouped[tuple(node_key)]
        names.update({name} - {None})
        parent_ids.update(filter(None, (parent or "").split(",")))
        relative_ids.update(filter(None, (relatives or "").split(",")))
    return {
        node_key: (min(names, default=None), *links)
        for node_key, (names, *links) in grouped.items()
    }


def classify_change(node_key: tuple, old: dict, new: dict) -> str:
    if old.get(node_key) == new.get(node_key):
        return "none"
    return (
        "added"
        if node_key not in old
        else "removed" if node_key not in new else "changed"
    )


def get_part_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def admin(identifier: str) -> dict:
    return {"groupUserAccessRight": "Admin", "identifier": identifier}


@pytest.mark.parametrize("tables", ["awkward", "sf0.001"])
def test_digests_match_reference_diff(spark, awkward_dir, tmp_path, output_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else get_data_dir(tables)
    landed = read_stored_responses(data_dir)
    run_times = sorted({row[1] for row in landed})
    responses_per_run = (
        [row for row in landed if row[1] <= run_ts] for run_ts in run_times
    )
    snapshots = [
        build_expected_nodes(tmp_path, responses, "workspace_id, type, id")
        for responses in responses_per_run
    ]
    expected = []
    for run_ts, (old, new) in zip(run_times[1:], pairwise(snapshots)):
        admins = defaultdict(set)
        for workspace, node_type, node_id in old | new:
            if node_type == "users" and node_id.startswith("Admin:"):
                admins[workspace].add(node_id.removeprefix("Admin:").lower())
        for node_key, (name, *_) in (old | new).items():
            if (change := classify_change(node_key, old, new)) != "none":
                expected += [
                    (run_ts, recipient, *node_key, change, name)
                    for recipient in admins[node_key[0]] or [None]
                ]
    assert expected
    assert_same_rows(
        follow_up.write_admin_digests(
            read_table(spark, data_dir, "api_responses"), output_dir
        ),
        expected,
    )


def test_late_page_retracts_digest_entry_and_replay_writes_nothing(spark, output_dir):
    landed = make_response_rows(
        (8, "workspaces", None, None, [{"id": "w1"}, {"id": "w2"}]),
        (8, "users", "w1", None, [admin("Ann@x.example"), admin("ann@X.example")]),
        (8, "users", "w2", None, [admin("app")]),
        (8, "reports", "w1", None, [{"id": "r1", "name": "Old"}]),
        (9, "reports", "w1", None, []),
        (9, "reports", "w2", None, [{"id": "r2", "name": "New"}]),
        (9, "reports", "w1", None, [{"id": "r1", "name": "Old"}]),
    )
    unaddressed = (day(9), None, "w2", "reports", "r2", "added", "New")
    initial_df = follow_up.write_admin_digests(
        make_df(spark, RESPONSE_SCHEMA, landed[:-1]), output_dir
    )
    assert_same_rows(
        initial_df,
        [
            unaddressed,
            (day(9), "ann@x.example", "w1", "reports", "r1", "removed", "Old"),
        ],
    )
    assert to_tuples(
        spark.read.parquet(f"{output_dir}/digests/snapshot_id=20240309T060000Z").select(
            "id"
        )
    ) == [("r1",)]
    assert to_tuples(
        spark.read.parquet(f"{output_dir}/unaddressed_changes").select("id")
    ) == [("r2",)]

    assert to_tuples(
        follow_up.write_admin_digests(
            make_df(spark, RESPONSE_SCHEMA, landed[-1:]), output_dir
        )
    ) == [unaddressed]
    mtimes_before = get_part_file_mtimes(output_dir)
    assert to_tuples(
        follow_up.write_admin_digests(
            make_df(spark, RESPONSE_SCHEMA, landed), output_dir
        )
    ) == [unaddressed]
    assert get_part_file_mtimes(output_dir) == mtimes_before


@pytest.mark.parametrize(("tables", "hours"), [("awkward", 1), ("sf0.01", 6)])
def test_corrections_match_reference_diff(
    spark, awkward_dir, tmp_path, output_dir, tables, hours
):
    data_dir = awkward_dir if tables == "awkward" else get_data_dir(tables)
    delay = timedelta(hours=hours)
    landed = read_stored_responses(data_dir)
    run_times = sorted({row[1] for row in landed})
    responses_per_run = {
        ts: [row for row in landed if row[1] <= ts] for ts in run_times
    }
    final_nodes = [
        build_expected_nodes(tmp_path, responses_per_run[ts], "type, id")
        for ts in run_times
    ]
    on_time_nodes = [
        build_expected_nodes(
            tmp_path,
            [row for row in responses_per_run[ts] if row[6] <= ts + delay],
            "type, id",
        )
        for ts in run_times
    ]
    expected = [
        (
            ts,
            *node_key,
            classify_change(node_key, *reported),
            classify_change(node_key, *actual),
        )
        for ts, reported, actual in zip(
            run_times[1:], pairwise(on_time_nodes), pairwise(final_nodes)
        )
        for node_key in set().union(*reported, *actual)
        if classify_change(node_key, *reported) != classify_change(node_key, *actual)
    ]
    assert expected
    responses_df = read_table(spark, data_dir, "api_responses")
    assert_same_rows(
        follow_up.correct_late_runs(responses_df, output_dir, delay), expected
    )


@pytest.mark.parametrize(
    "job", [follow_up.write_admin_digests, follow_up.correct_late_runs]
)
def test_empty_input_returns_no_rows(spark, output_dir, job):
    assert job(make_df(spark, RESPONSE_SCHEMA, []), output_dir).isEmpty()


def test_drawing_includes_changed_nodes_and_direct_neighbours(
    spark, tmp_path, output_dir
):
    unchanged_nodes = [
        ("workspaces", "w", "Far", None, None),
        ("datasets", "d1", "Was read", "w", "owner@x.example"),
        ("datasets", "d2", "Is read", "w", None),
        ("dashboards", "b", "Shows", "r,,d1", None),
    ]
    nodes = [
        (snapshot_day, *node) for snapshot_day in (1, 2) for node in unchanged_nodes
    ] + [
        (1, "reports", "r", "Named", "d1", None),
        (2, "reports", "r", None, "d2", None),
        (1, "reports", "gone", "Gone", None, None),
        (2, "reports", "new", "New", "unknown", None),
    ]
    snapshots_df = read_snapshot_rows(
        spark, write_tables(tmp_path / "data", snapshot_rows=snapshot_rows(*nodes))
    )
    expected = [
        ("dashboards", "b", "context", "Shows", "d1,r", ""),
        ("datasets", "d1", "context", "Was read", "", ""),
        ("datasets", "d2", "context", "Is read", "", ""),
        ("reports", "gone", "removed", "Gone", "", ""),
        ("reports", "new", "added", "New", "", ""),
        ("reports", "r", "changed", None, "d1,d2", ""),
    ]
    assert_same_rows(
        archive.draw_changes(snapshots_df, output_dir),
        [(*row, STATUS_FILLS[row[2]]) for row in expected],
    )
    assert len(set(STATUS_FILLS.values())) == 4

    lines = "".join(
        part.read_text() for part in sorted(get_part_file_mtimes(output_dir))
    ).splitlines()
    assert lines[0] == "## 2024-03-02 06:00 VS 2024-03-01 06:00"
    reader = csv.DictReader(line for line in lines if not line.startswith("#"))
    assert [(node["type"], node["id"], node["status"]) for node in reader] == [
        row[:3] for row in expected
    ]

    assert archive.draw_changes(
        snapshots_df.where(F.col("snapshot_ts") == day(1)), str(tmp_path / "single")
    ).isEmpty()
    assert not (tmp_path / "single").exists()


def test_due_run_uses_compacted_responses_unless_they_include_late_arrivals(
    spark, output_dir
):
    daily_rows = make_response_rows(
        *((crawl_day, "reports", "w1", None, []) for crawl_day in range(1, 8))
    )
    daily_rows[5] = (*daily_rows[5][:6], day(9), *daily_rows[5][7:])
    log = ResponseLog(spark, output_dir, settle_every=2)
    log.add(make_df(spark, TABLE_SCHEMAS["api_responses"], daily_rows))

    def get_required_ids(crawl_day, hours):
        responses_df = log.needed_when_due(
            day(crawl_day), log.newest_loads(), timedelta(hours=hours)
        )
        return sorted(row.response_id for row in responses_df.collect())

    # The day 6 response arrives on day 9, so a run due before then still needs the day 5 response.
    assert get_required_ids(7, 6) == [3, 4, 5, 6]
    assert get_required_ids(7, 48) == [5, 6]


def test_unchanged_nodes_are_dropped_before_link_comparison(spark):
    unchanged = [("same", None, "a,b", None, is_new) for is_new in (True, False, False)]
    changed = [
        ("grown", None, "a", None, True),
        ("grown", None, "a", None, False),
        ("grown", None, "b", None, True),
    ]
    changed += [(None, "gone", "a", None, False)]
    df = make_df(
        spark,
        "id string, name string, parent string, relatives string, is_new boolean",
        unchanged + changed,
    )
    assert_same_rows(_drop_unchanged_nodes(df, ["id"]), changed)
