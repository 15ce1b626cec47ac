"""Tests for jobs that process landed API responses: output, reruns and crash recovery. All responses are synthetic."""

import json
from collections import defaultdict
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lineloom import read_catalog, read_table
from lineloom.jobs import ingest, refresh, runs
from lineloom.operators.crawls import scan_children
from lineloom.queries import crawls
from lineloom.queries.shared_sql import CRAWLED_CATALOG_CTE, LINEAGE_CTE
from lineloom.schemas import TABLE_SCHEMAS
from lineloom.sinks import batches
from lineloom.sinks.change_reports import ChangeReportStore
from lineloom.sinks.response_log import ResponseLog
from lineloom.sources.responses import read_response_folder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    day,
    make_df,
    make_response_rows,
    run_sql,
    to_tuples,
    write_tables,
)

OUTAGE_PAYLOAD = '{"error": {"code": "Unavailable"}}'
FIRST_CRAWL = [
    (8, "workspaces", None, None, [{"id": "w1", "name": "Sales"}]),
    (8, "users", "w1", None, [{"identifier": "app"}]),
    (8, "reports", "w1", None, [{"id": "r1", "name": "Report"}]),
    (8, "dataflows", "w1", None, [{"objectId": "f1", "name": "Flow", "extra": 1}]),
]


def responses(spark, *specs):
    return make_df(spark, TABLE_SCHEMAS["api_responses"], make_response_rows(*specs))


def list_part_files(folder) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def inject_crash(patch, target, method_name, should_crash):
    original = getattr(target, method_name)

    def maybe_crash(*args, **kwargs):
        if should_crash(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    patch.setattr(target, method_name, maybe_crash)


@pytest.fixture(scope="module")
def nodes_per_run(awkward_tables, tmp_path_factory):
    """Compute each run's workspace-scoped nodes by running the reference SQL on responses up to that run."""
    result = {}
    for run_ts in (day(8), day(9), day(10)):
        landed = [row for row in awkward_tables["api_responses"] if row[1] <= run_ts]
        folder = write_tables(tmp_path_factory.mktemp("run"), api_responses=landed)
        result[run_ts] = set(
            to_tuples(
                run_sql(
                    folder,
                    f"WITH {CRAWLED_CATALOG_CTE}, {LINEAGE_CTE} FROM scoped_nodes",
                )
            )
        )
    return result


def test_ingest_writes_typed_tables_and_quarantines_invalid_responses(
    spark, output_dir
):
    catalog = ingest.IngestedCatalog(spark, output_dir)
    catalog.ingest(
        responses(
            spark,
            *FIRST_CRAWL,
            (8, "datasets", "w1", None, OUTAGE_PAYLOAD),
            (8, "apps", "w1", None, [{}]),
        )
    )
    assert to_tuples(catalog.table("dataflows")) == [
        (3, 0, day(8), "w1", None, "f1", "Flow")
    ]
    assert catalog.table("datasets").isEmpty()
    expected = [
        (OUTAGE_PAYLOAD, "service_error"),
        ('{"value": [{}]}', "unknown_endpoint"),
    ]
    assert_same_rows(catalog.quarantined().select("payload", "reason"), expected)


def test_ingest_is_idempotent_across_overlapping_loads_and_crashes(
    spark, awkward_dir, output_dir, monkeypatch
):
    landed = read_table(spark, awkward_dir, "api_responses")
    catalog = ingest.IngestedCatalog(spark, output_dir)
    catalog.ingest(landed.where(F.col("landed_at") < day(9, hours=5)))
    report_count = catalog.table("reports").count()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, batches, "write_table", lambda _, path: "/ledger/" in path)
        catalog.ingest(landed)
    assert catalog.table("reports").count() == report_count

    catalog.ingest(landed)
    files_before = list_part_files(output_dir)
    catalog.ingest(landed)
    assert list_part_files(output_dir) == files_before
    assert_matches_sql(catalog.summary(), awkward_dir, crawls.INGEST_CATALOG_SQL)


def test_json_folder_and_table_produce_same_lineage(spark, tmp_path, output_dir):
    crawl = [
        *FIRST_CRAWL,
        (
            8,
            "dataflows_datasources",
            "w1",
            "f1",
            [{"datasourceType": "Web", "connectionDetails": {"url": "u"}}],
        ),
        (8, "dashboards", "w1", None, [{"id": "b 1+"}]),
        (8, "tiles", "w1", "b 1+", [{"reportId": "r1"}]),
        (8, "datasets", "w1", None, OUTAGE_PAYLOAD),
    ]
    for _, endpoint, workspace, resource, body in crawl:
        ids = {"workspace_id": workspace, "resource_id": resource}
        partition_dirs = [f"{name}={value}" for name, value in ids.items() if value]
        folder = tmp_path.joinpath("landed", endpoint, *partition_dirs)
        folder.mkdir(parents=True)
        (folder / "page.json").write_text(
            body if body == OUTAGE_PAYLOAD else json.dumps({"value": body}, indent=2)
        )

    landed = read_response_folder(spark, str(tmp_path / "landed"), day(8))
    nodes_from_table = to_tuples(
        runs.build_from_responses(responses(spark, *crawl), output_dir)
    )
    assert len(nodes_from_table) == 5
    assert_same_rows(runs.build_from_responses(landed, output_dir), nodes_from_table)
    assert ingest.extract_entities(landed, output_dir).count() == 5
    assert to_tuples(
        spark.read.parquet(f"{output_dir}/rejected_responses").select("endpoint")
    ) == [("datasets",)]


def test_failed_request_falls_back_and_empty_listing_deletes_nodes(spark, output_dir):
    second_crawl = [
        (9, "reports", "w1", None, OUTAGE_PAYLOAD),
        (9, "dataflows", "w1", None, []),
        (9, "datasets", "w1", None, None),
    ]
    nodes_df = runs.build_from_responses(
        responses(spark, *FIRST_CRAWL, *second_crawl), output_dir
    )
    assert {node[0] for node in to_tuples(nodes_df)} == {"w1", "r1"}
    stale_df = spark.read.parquet(f"{output_dir}/stale_requests").select(
        "endpoint", "state"
    )
    fallback_rows = [
        (endpoint, "fell_back") for endpoint in ("workspaces", "users", "reports")
    ]
    assert_same_rows(stale_df, [*fallback_rows, ("datasets", "unanswered")])


def test_refresh_rewrites_only_changed_assets(spark, golden_dir, output_dir):
    catalog = read_catalog(spark, golden_dir)
    crawl_df = responses(
        spark,
        (
            8,
            "reports",
            "w1",
            None,
            [
                {"id": "r2", "name": "Bound", "datasetId": "d2"},
                {"id": "r4"},
                {"name": "No id"},
            ],
        ),
        (8, "dashboards", "w1", None, []),
        (8, "datasets", "w1", None, OUTAGE_PAYLOAD),
    )
    plan = refresh.refresh_catalog(catalog, crawl_df, output_dir)
    deleted_rows = [(asset, "deleted") for asset in ("r1", "b1", "b2", "b3")]
    changed_df = plan.where("action != 'unchanged'").select("id", "action")
    assert_same_rows(changed_df, [*deleted_rows, ("r2", "updated"), ("r4", "inserted")])
    assert_same_rows(
        refresh.asset_table(spark, output_dir).read(),
        plan.where("action != 'deleted'").drop("action"),
    )

    files_before = list_part_files(output_dir)
    assert (
        refresh.refresh_catalog(catalog, crawl_df, output_dir)
        .where("action != 'unchanged'")
        .isEmpty()
    )
    assert list_part_files(output_dir) == files_before


def merge_scoped_nodes(scoped_nodes) -> dict:
    grouped = defaultdict(list)
    for _, node_id, name, node_type, parent, relatives in scoped_nodes:
        grouped[node_type, node_id].append((name, parent, relatives))
    return {
        key: {
            "name": min((row[0] for row in rows if row[0] is not None), default=None),
            "parent": ",".join(
                sorted({entry for row in rows for entry in row[1].split(",") if entry})
            ),
            "relatives": ",".join(
                sorted({entry for row in rows for entry in row[2].split(",") if entry})
            ),
        }
        for key, rows in grouped.items()
    }


def test_publish_and_compare_resumes_and_reports_changes(
    spark, awkward_dir, nodes_per_run, output_dir, monkeypatch
):
    expected = []
    for previous_ts, run_ts in pairwise(nodes_per_run):
        old, new = merge_scoped_nodes(nodes_per_run[previous_ts]), merge_scoped_nodes(
            nodes_per_run[run_ts]
        )
        expected += [
            (run_ts, "added", *key, None, None, new[key]["name"])
            for key in new.keys() - old.keys()
        ]
        expected += [
            (run_ts, "removed", *key, None, old[key]["name"], None)
            for key in old.keys() - new.keys()
        ]
        expected += [
            (run_ts, "changed", *key, column, old[key][column], value)
            for key in old.keys() & new.keys()
            for column, value in new[key].items()
            if value != old[key][column]
        ]
    assert {change[1] for change in expected} == {"added", "removed", "changed"}

    landed = read_table(spark, awkward_dir, "api_responses")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(
            patch,
            ChangeReportStore,
            "write",
            lambda _, changes_df, pair: pair.latest == day(10),
        )
        runs.publish_and_compare_runs(landed, output_dir)
    committed_files = {
        path
        for path in list_part_files(output_dir)
        if "snapshot_id=2024030" in str(path)
    }
    changes_df = runs.publish_and_compare_runs(landed, output_dir)
    assert committed_files and committed_files <= list_part_files(output_dir)
    assert_same_rows(changes_df.drop("label", "previous_ts", "node"), expected)


def test_incremental_update_resumes_and_matches_rebuild(
    spark, awkward_dir, nodes_per_run, output_dir, monkeypatch
):
    expected, previous_nodes = [], set()
    for run_ts, current_nodes in nodes_per_run.items():
        for workspace in {node[0] for node in previous_nodes | current_nodes}:
            old, new = (
                {node for node in nodes if node[0] == workspace}
                for nodes in (previous_nodes, current_nodes)
            )
            action = (
                "inserted"
                if not old
                else (
                    "deleted" if not new else "untouched" if old == new else "rewritten"
                )
            )
            expected.append(
                (run_ts, workspace, action, len(new), len(new - old), len(old - new))
            )
        previous_nodes = current_nodes

    landed = read_table(spark, awkward_dir, "api_responses")
    lineage = runs.IncrementalLineage(spark, output_dir)
    lineage.update(landed.where(F.col("crawl_ts") == day(8)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash(patch, batches.UpsertTable, "upsert", lambda *_: True)
        lineage.update(landed)
    assert {row[0] for row in to_tuples(lineage.run_log())} == {day(8)}
    lineage.update(landed)
    lineage.update(landed)
    assert_same_rows(lineage.run_log(), expected)
    assert_same_rows(lineage.nodes(), nodes_per_run[day(10)])


def test_incremental_update_skips_unchanged_and_deletes_removed_workspaces(
    spark, output_dir
):
    lineage = runs.IncrementalLineage(spark, output_dir)
    lineage.update(
        responses(
            spark,
            *FIRST_CRAWL,
            (9, *FIRST_CRAWL[2][1:]),
            (10, "workspaces", None, None, []),
        )
    )
    assert [row[2] for row in sorted(to_tuples(lineage.run_log()))] == [
        "inserted",
        "untouched",
        "deleted",
    ]
    assert lineage.nodes().isEmpty()
    all_batches_df = spark.read.parquet(
        *map(str, list_part_files(f"{output_dir}/workspace_nodes"))
    )
    assert all_batches_df.where("id IS NOT NULL").count() == 3


def test_parses_large_payloads_and_duplicate_json_keys(spark, output_dir):
    duplicate_key_json = '{"value": [], "value": [{"id": "r1", "name": "A"}, 7, {"id": "r0", "id": "r2", "x": 1, "x": 1}]}'
    details_json = (
        '{"value": [{"connectionDetails": {"😀": "", "Ａ": "", "a": "", "a": "b"}}]}'
    )
    landed = responses(
        spark,
        (8, "datasets", "w1", None, duplicate_key_json),
        (8, "datasets", "w2", None, [{"id": "r3", "name": "LONG"}]),
        (8, "datasets", "w3", None, '{"error": {"code": "A", "code": "B"}}'),
        (8, "datasets", "w4", None, duplicate_key_json[:-1]),
        (8, "datasets_datasources", "w1", "r1", details_json),
    ).withColumn(
        "payload",
        F.replace(
            "payload", F.lit("LONG"), F.repeat(F.left("endpoint", F.lit(1)), 21_000_000)
        ),
    )
    entities_df = ingest.extract_entities(landed, output_dir).select(
        "position", "id", F.length("name")
    )
    assert_same_rows(
        entities_df,
        [(0, "r1", 1), (1, None, None), (2, "r2", None), (0, "r3", 21_000_000)],
    )
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_responses").select(
        "workspace_id", "reason", "error_code"
    )
    assert_same_rows(
        rejected_df, [("w3", "service_error", "B"), ("w4", "not_json", None)]
    )
    assert to_tuples(
        scan_children(landed.where("workspace_id = 'w1'")).select("source")
    ) == [('{"a":"b","Ａ":"","😀":""}',)]


def test_empty_file_is_quarantined(spark, tmp_path, output_dir):
    for workspace, body in (("w 1+", ""), ("w 2%", '{"value": [{"id": "r1"}]}')):
        folder = tmp_path / "landed" / "reports" / f"workspace_id={workspace}"
        folder.mkdir(parents=True)
        (folder / "page.json").write_text(body)
    landed = read_response_folder(spark, str(tmp_path / "landed"), day(8))
    with pytest.raises(ingest.UnrecoveredResponsesError):
        ingest.validate_responses(landed, output_dir, strict=True)
    rejected_df = spark.read.parquet(f"{output_dir}/rejected_responses")
    assert to_tuples(rejected_df.select("workspace_id", "reason")) == [
        ("w 1+", "no_body")
    ]


def test_refresh_ignores_older_crawls_and_merges_late_pages(
    spark, tmp_path, output_dir
):
    catalog = read_catalog(spark, write_tables(tmp_path / "data"))
    landed = responses(
        spark,
        (8, "reports", "w1", None, [{"id": "r1"}, {"id": "gone"}]),
        (8, "datasets", "w1", None, [{"id": "emptied"}]),
        (9, "reports", "w1", None, [{"id": "r1"}, {"id": "r2"}]),
        (9, "datasets", "w1", None, []),
        (9, "reports", "w1", None, [{"id": "r3"}]),
    )
    for response_ids in ([0, 1], [2, 3], [0, 1], [4]):
        refresh.refresh_catalog(
            catalog, landed.where(F.col("response_id").isin(response_ids)), output_dir
        )
    assert_same_rows(
        refresh.asset_table(spark, output_dir).read().select("id"),
        [("r1",), ("r2",), ("r3",)],
    )


# The last three responses arrive late: the second pages of two listings, and an entire out-of-order crawl (day 9).
CRAWL_WITH_LATE_PAGES = [
    *FIRST_CRAWL,
    (8, "users", "w2", None, [{"identifier": "app"}]),
    (8, "users", "w3", None, [{"identifier": "app"}]),
    (8, "workspaces", None, None, [{"id": "w2"}, {"id": "w3"}]),
    (10, "workspaces", None, None, [{"id": "w1", "name": "Sales"}, {"id": "w3"}]),
    (10, "reports", "w1", None, [{"id": "r2"}]),
    (10, "reports", "w1", None, [{"id": "r1", "name": "Report"}]),
    (10, "workspaces", None, None, [{"id": "w2"}]),
    (9, "dataflows", "w1", None, []),
]
ON_TIME_FILTER = f"response_id < {len(CRAWL_WITH_LATE_PAGES) - 3}"


def test_late_pages_retract_false_removals(spark, output_dir):
    landed = responses(spark, *CRAWL_WITH_LATE_PAGES)
    assert (
        runs.publish_and_compare_runs(landed.where(ON_TIME_FILTER), output_dir)
        .where("change = 'removed'")
        .count()
        == 2
    )
    for batch_df in (
        landed.where(f"NOT {ON_TIME_FILTER}"),
        landed.where(ON_TIME_FILTER),
    ):
        changes_df = runs.publish_and_compare_runs(batch_df, output_dir).select(
            "snapshot_ts", "change", "id"
        )
        assert_same_rows(
            changes_df, [(day(9), "removed", "f1"), (day(10), "added", "r2")]
        )


def test_late_pages_correct_incremental_table_and_run_log(spark, output_dir):
    landed = responses(spark, *CRAWL_WITH_LATE_PAGES)
    lineage = runs.IncrementalLineage(spark, output_dir)
    for batch_df in (
        landed.where(ON_TIME_FILTER),
        landed,
        landed.where(ON_TIME_FILTER),
    ):
        lineage.update(batch_df)
    assert sorted(node.id for node in lineage.nodes().collect()) == [
        "r1",
        "r2",
        "w1",
        "w2",
        "w3",
    ]
    expected = [
        (day(8), "w1", "inserted", 3, 3, 0),
        (day(9), "w1", "rewritten", 2, 0, 1),
        (day(10), "w1", "rewritten", 3, 1, 0),
        *((day(8), workspace, "inserted", 1, 1, 0) for workspace in ("w2", "w3")),
        *(
            (day(crawl_day), workspace, "untouched", 1, 0, 0)
            for workspace in ("w2", "w3")
            for crawl_day in (9, 10)
        ),
    ]
    assert_same_rows(lineage.run_log(), expected)


def update_nodes(landed, output_dir):
    lineage = runs.IncrementalLineage(landed.sparkSession, output_dir)
    lineage.update(landed)
    return lineage.run_log().unionByName(lineage.nodes(), allowMissingColumns=True)


def report_changes(landed, output_dir):
    return runs.publish_and_compare_runs(landed, output_dir).withColumn(
        "node", F.to_json("node")
    )


@pytest.mark.parametrize("job", [report_changes, update_nodes])
def test_loads_in_arrival_order_match_single_load(spark, tmp_path, output_dir, job):
    landed = read_table(spark, get_data_dir("sf0.001"), "api_responses")
    is_early = F.col("landed_at") < day(10, hours=2)
    assert not landed.where(~is_early & (F.col("crawl_ts") < day(10))).isEmpty()
    for batch_filter in (is_early, ~is_early, is_early):
        result_df = job(landed.where(batch_filter), output_dir)
    assert_same_rows(result_df, job(landed, str(tmp_path / "at_once")))


def test_new_crawl_parses_only_new_payloads_and_builds_only_affected_workspaces(
    spark, tmp_path, monkeypatch
):
    response_rows = make_response_rows(
        *CRAWL_WITH_LATE_PAGES[:7], (9, "reports", "w2", None, [{"id": "r9"}])
    )
    landed = read_table(
        spark,
        write_tables(tmp_path / "data", api_responses=response_rows),
        "api_responses",
    )
    lineage = runs.IncrementalLineage(spark, str(tmp_path / "output"))
    built_workspaces = []
    original = runs.union_nodes
    lineage.update(landed.where(F.col("crawl_ts") == day(8)))

    def spy_union_nodes(catalog):
        built_workspaces.extend(to_tuples(original(catalog).select("workspace_id")))
        return original(catalog)

    monkeypatch.setattr(runs, "union_nodes", spy_union_nodes)
    guarded_payload = F.when(F.col("crawl_ts") == day(9), F.col("payload")).otherwise(
        F.raise_error("Read again.")
    )
    lineage.update(landed.withColumn("payload", guarded_payload))
    assert set(built_workspaces) == {("w2",)} and lineage.nodes().count() == 6


def test_response_log_skips_superseded_responses_and_recomputes_after_late_arrival(
    spark, output_dir
):
    daily_specs = [(crawl_day, "reports", "w1", None, []) for crawl_day in range(1, 7)]
    sparse_specs = [
        (1, "users", "w1", None, []),
        (3, "users", "w1", None, OUTAGE_PAYLOAD),
        (2, "users", "w1", None, []),
    ]
    landed = responses(spark, *daily_specs, *sparse_specs)
    log = ResponseLog(spark, output_dir, settle_every=2)

    def get_required_ids(crawl_day):
        return sorted(
            row.response_id
            for row in log.needed_for(day(crawl_day), log.newest_loads()).collect()
        )

    log.add(landed.where("response_id < 8"))
    assert get_required_ids(3) == [1, 2, 3, 4, 5, 6, 7]
    assert get_required_ids(6) == get_required_ids(5) == [3, 4, 5, 6]
    log.add(landed)
    assert get_required_ids(6) == [3, 4, 5, 8]
