"""Tests for query plan properties that only matter at scale and are not visible in query results."""

import random
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lineloom import lineage_nodes, read_catalog
from lineloom.operators.snapshots import SnapshotPair, compare_snapshots
from lineloom.plans import staging
from lineloom.plans.numbering import number_rows, with_exclusive_running_sum
from lineloom.queries import all_queries
from lineloom.sources.responses import parse_with_variant
from lineloom.sources.tables import read_snapshot_rows, read_table
from tests.support import (
    assert_same_rows,
    get_data_dir,
    day,
    get_file_scans,
    make_df,
    write_tables,
)

# These settings make Spark plan a few thousand rows the way it would plan billions.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_query_plan(spark, name) -> str:
    return plan(all_queries()[name](spark, get_data_dir("sf0.001")))


def get_staging_dir(staged_df) -> Path:
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


@pytest.fixture(scope="module")
def hot_workspace_dir(spark, tmp_path_factory):
    """Write a skewed catalog in which one workspace holds a third of the members and of each asset type."""
    workspace_ids = ["hot" if n % 3 == 0 else f"w{n % 500}" for n in range(9000)]
    tables = {
        "workspaces": [(workspace_id, None) for workspace_id in set(workspace_ids)],
        "workspace_users": [
            (workspace_id, "Admin", f"p{n}@example.com", None)
            for n, workspace_id in enumerate(workspace_ids)
        ],
        "reports": [
            (f"r{n}", workspace_id, None, None)
            for n, workspace_id in enumerate(workspace_ids)
        ],
        "dashboards": [
            (f"b{n}", workspace_id, None)
            for n, workspace_id in enumerate(workspace_ids)
        ],
        "tiles": [
            (f"b{n}", workspace_id, "r0", None)
            for n, workspace_id in enumerate(workspace_ids)
        ],
    }
    source_dir = write_tables(tmp_path_factory.mktemp("single"), **tables)
    split_dir = tmp_path_factory.mktemp("split")
    for name in tables:
        spark.read.parquet(f"{source_dir}/{name}.parquet").repartition(8).write.parquet(
            f"{split_dir}/{name}.parquet"
        )
    for table_path in Path(source_dir).iterdir():
        if table_path.stem not in tables:
            (split_dir / table_path.name).write_bytes(table_path.read_bytes())
    return str(split_dir)


@pytest.mark.parametrize("name", ["user_nodes", "report_nodes", "dashboard_nodes"])
def test_skewed_workspace_is_split_across_tasks(
    spark, settings, hot_workspace_dir, name
):
    settings(LARGE_DATA_SETTINGS)
    nodes = all_queries()[name](spark, hot_workspace_dir)
    assert len(nodes.collect()) == 9000
    assert "skew=true" in plan(nodes)


def test_tiles_are_deduplicated_before_aggregating_by_dashboard(spark):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?)\)", get_query_plan(spark, "tile_rollup")
    )
    assert ["report_id" in keys for keys in shuffle_keys] == [False, True]


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    ("name", "scans"), [("lineage_edges", 1), ("relative_edges", 0)]
)
def test_edge_queries_scan_tiles_at_most_once(spark, settings, name, scans, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    edges = all_queries()[name](spark, get_data_dir("sf0.001"))
    assert edges.collect()
    assert (
        sum("dashboard_id" in scan.toString() for scan in get_file_scans(edges))
        == scans
    )


def test_diff_columns_plan_has_no_joins_or_file_scans(spark):
    assert not re.search("Join|FileScan", get_query_plan(spark, "diff_columns"))


def test_workspace_selection_filters_tiles_before_shuffle(spark):
    lines = plan(
        lineage_nodes(read_catalog(spark, get_data_dir("sf0.001")), ["Sales"])
    ).splitlines()
    scan_index = next(
        index
        for index, line in enumerate(lines)
        if "FileScan parquet [dashboard_id" in line
    )
    assert "BroadcastHashJoin" in lines[scan_index - 1]


def test_snapshot_comparison_pushes_down_filter_and_shuffles_once(spark):
    snapshots_df = read_snapshot_rows(spark, get_data_dir("sf0.001"))
    query_plan = plan(
        compare_snapshots(
            snapshots_df, [SnapshotPair(day(1), day(2))], detect_columns=False
        )
    )
    assert (
        "PushedFilters: [In(snapshot_ts" in query_plan and "stored_at" not in query_plan
    )
    assert query_plan.count("Exchange hash") == 1


def test_payload_is_parsed_once_and_not_reparsed_downstream(spark):
    parse_plan = plan(
        parse_with_variant(read_table(spark, get_data_dir("sf0.001"), "api_responses"))
    )
    assert parse_plan.count("parseJson") == parse_plan.count("FileScan") == 1
    assert "payload" not in get_query_plan(spark, "scan_children")


@pytest.mark.parametrize("name", ["diff_added", "diff_removed"])
def test_added_and_removed_diffs_use_one_anti_join_and_read_only_key_columns(
    spark, name
):
    keys_df = all_queries()[name](spark, get_data_dir("sf0.001"))
    assert plan(keys_df).count("Join") == plan(keys_df).count(
        "LeftAnti"
    ) == 1 and "collect_" not in plan(keys_df)
    assert keys_df.collect()
    assert [
        set(scan.requiredSchema().fieldNames()) for scan in get_file_scans(keys_df)
    ] == [{"snapshot_ts", "type", "id"}] * 2


def test_row_numbers_and_running_sums_across_many_partitions(spark, settings):
    settings(LARGE_DATA_SETTINGS)
    rows = [
        ("hot" if value % 3 else random.Random(value).choice(["a", "z", None]), value)
        for value in range(900)
    ]
    df = make_df(spark, "key string, value int", rows[::-1])
    key_counts = Counter()
    expected_numbered = []
    for key, value in rows:
        key_counts[key] += 1
        expected_numbered.append((key, value, key_counts[key]))
    assert_same_rows(
        number_rows(df, "number", ["value"], within=["key"]), expected_numbered
    )
    expected_totals = [
        (*row, total) for row, total in zip(rows, accumulate(range(900), initial=0))
    ]
    assert_same_rows(
        with_exclusive_running_sum(df, "total", "value", ["value"]), expected_totals
    )


def test_staging_uses_checkpoint_dir_and_removes_only_temporary_data(spark):
    retained_dir = get_staging_dir(staging.stage(spark.range(3)))
    with staging.short_lived_stages(spark):
        temp_dir = get_staging_dir(staging.stage(spark.range(3)))
    assert retained_dir.is_relative_to(
        urlparse(staging.get_checkpoint_folder(spark)).path
    )
    assert retained_dir.exists() and not temp_dir.exists()


def test_stage_and_clean_up_keeps_result_removes_intermediates_and_restores_config(
    spark, settings
):
    original_conf = spark.conf.getAll
    intermediates = []

    def build():
        intermediates.append(staging.stage(spark.range(3)))
        return intermediates[0].groupBy().count()

    assert staging.stage_and_clean_up(spark, build).first()[0] == 3
    assert not get_staging_dir(intermediates[0]).exists()
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
    assert original_conf.items() <= spark.conf.getAll.items()


def test_iterate_until_converged_keeps_only_last_iteration(spark):
    states = []

    def decrement(state):
        states.append(state)
        return state.select(
            (F.col("id") - 1).alias("id"), (F.col("id") > 1).alias("changed")
        )

    assert staging.iterate_until_converged(spark.range(3, 4), decrement).first().id == 0
    assert [get_staging_dir(state).exists() for state in states[1:]] == [False, False]


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_folder(cluster_session)


def test_sorted_rows_are_staged_with_zstd_and_numbered_without_hash_shuffle(spark):
    numbered_df = number_rows(spark.range(50), "number", [F.desc("id")])
    assert_same_rows(numbered_df, [(value, 50 - value) for value in range(50)])
    assert any(".zstd." in file for file in numbered_df.inputFiles())
    assert "Exchange hashpartitioning" not in plan(numbered_df)


@pytest.mark.parametrize("name", ["join_dashboard_tiles", "join_dataset_upstream"])
def test_aggregated_links_are_not_reshuffled_for_join(spark, settings, name):
    settings(LARGE_DATA_SETTINGS)
    assert get_query_plan(spark, name).count("Exchange hash") == 3
