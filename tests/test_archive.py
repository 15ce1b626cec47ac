"""Tests for archive import, change detection, history table updates and pruning."""

import ast
import csv
import json
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lineloom import lineage_nodes
from lineloom.jobs import archive
from lineloom.operators.history import republished_assets
from lineloom.operators.snapshots import nodes_as_of
from lineloom.operators.versions import node_validity_intervals
from lineloom.queries.snapshots import legacy_source_ids
from lineloom.sources.tables import read_snapshot_rows
from tests.support import (
    assert_same_rows,
    get_data_dir,
    day,
    snapshot_rows,
    to_tuples,
    write_tables,
)


@pytest.fixture
def archive_of(spark, tmp_path):
    def build(*nodes):
        return read_snapshot_rows(
            spark, write_tables(tmp_path / "data", snapshot_rows=snapshot_rows(*nodes))
        )

    return build


def read_report_lines(output_dir) -> list[dict]:
    files = Path(output_dir).glob("change_reports/*/*/part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize("text", ["", "some,other\nfile,entirely\n"])
def test_import_rejects_invalid_snapshot_file(spark, tmp_path, output_dir, text):
    (tmp_path / "2024-03-01 06:00.csv").write_text(text)
    with pytest.raises(ValueError, match="2024-03-01 06:00.csv"):
        archive.import_archive(spark, str(tmp_path), output_dir)


def test_legacy_source_ids_convert_to_current_format(spark, tmp_path):
    connections = [
        {"server": "s", "database": "it's"},
        {"path": "\\\\ż\\\"a', b", "options": {"z": "", "a": "\n"}},
        {},
    ]
    edge_case_ids = [repr(connection) for connection in connections] + [
        "nan",
        "{cut",
        "{no: json}",
    ]
    synthetic_dir = write_tables(
        tmp_path,
        snapshot_rows=snapshot_rows(
            *((1, "x_datasources", i, "", "", "") for i in edge_case_ids)
        ),
    )

    def to_current_id(legacy_id):
        try:
            return json.dumps(
                ast.literal_eval(legacy_id),
                sort_keys=True,
                ensure_ascii=False,
                separators=(",", ":"),
            )
        except (SyntaxError, ValueError):
            return legacy_id

    for data_dir in (synthetic_dir, get_data_dir("sf0.01")):
        id_mapping = {
            row.legacy_id: row.id
            for row in legacy_source_ids(spark, data_dir).collect()
        }
        assert len(id_mapping) >= len(edge_case_ids)
        assert id_mapping == {
            legacy_id: to_current_id(legacy_id) for legacy_id in id_mapping
        }


def test_change_report_has_label_and_full_nodes_and_is_overwritten_on_rerun(
    archive_of, output_dir
):
    snapshots_df = archive_of(
        (1, "reports", "ancient", "Old", "w", None),
        (2, "reports", "r1", "Gone", "w,d", None),
        (2, "datasets", "d", "Targets", "w", "b,a"),
        (3, "datasets", "d", None, "w", "a,,b"),
        (3, "dashboards", "b0", "New", "w", None),
    )
    archive.check_changes(snapshots_df, output_dir)
    changes_df = archive.check_changes(snapshots_df, output_dir).select(
        "change", "id", "column_name", "old_value", "new_value"
    )
    expected = [
        ("removed", "r1", None, "Gone", None),
        ("added", "b0", None, None, "New"),
        ("changed", "d", "name", "Targets", None),
    ]
    assert_same_rows(changes_df, expected)

    lines_by_id = {line["id"]: line for line in read_report_lines(output_dir)}
    assert len(read_report_lines(output_dir)) == 3
    assert lines_by_id["r1"]["label"] == "2024-03-03 06:00 VS 2024-03-02 06:00"
    assert lines_by_id["r1"]["node"] == {
        "name": "Gone",
        "parent": "d,w",
        "relatives": "",
        "fill": "#fff",
        "image": None,
    }


def test_change_check_is_skipped_for_single_snapshot(archive_of, output_dir, caplog):
    assert archive.check_changes(
        archive_of((1, "users", "u", "U", None, None)), output_dir
    ).isEmpty()
    assert not Path(output_dir).exists()
    assert "Fewer than two snapshots" in caplog.text


def test_republished_assets_match_on_merged_parents_only_when_unambiguous(archive_of):
    snapshots_df = archive_of(
        (1, "reports", "old", "Sales", "w,d", None),
        (1, "reports", "old", None, None, None),
        (2, "reports", "new", "Sales", "d,,w", None),
        (1, "datasets", "bare", "Orphan", ",", None),
        (2, "datasets", "still bare", "Orphan", None, None),
        (1, "reports", "one", "Twice", "w", None),
        (2, "reports", "two", "Twice", "w", None),
        (2, "reports", "three", "Twice", "w", None),
    )
    assert_same_rows(
        republished_assets(snapshots_df).select("old_id", "new_id"),
        [("old", "new"), ("bare", "still bare")],
    )


def test_incremental_snapshot_merge_matches_full_rebuild(
    spark, awkward_dir, output_dir
):
    snapshots_df = read_snapshot_rows(spark, awkward_dir)
    for latest_day in (2, 3, 4, 6, 6):
        history_df = archive.update_history(
            snapshots_df.where(F.col("snapshot_ts") <= day(latest_day)), output_dir
        )
    assert_same_rows(history_df, node_validity_intervals(snapshots_df))


@pytest.mark.parametrize(
    "cumulative", [True, False], ids=["all_so_far", "only_new_rows"]
)
def test_incremental_merge_with_late_arriving_rows_matches_full_rebuild(
    spark, output_dir, cumulative
):
    snapshots_df = read_snapshot_rows(spark, get_data_dir("sf0.001"))
    arrivals = sorted(to_tuples(snapshots_df.select("stored_at", "snapshot_ts")))
    first_late_at = next(
        stored_at
        for (_, prev_ts), (stored_at, ts) in pairwise(arrivals)
        if ts < prev_ts
    )
    # The first batch ends partway through a snapshot; the second ends just before the late-arriving snapshot.
    in_first_batch = (F.col("stored_at") < day(1)) | (
        F.col("stored_at") < first_late_at
    ) & (F.col("row_id") % 2 == 0)
    batch_col = (
        F.when(in_first_batch, 1)
        .when(F.col("stored_at") < first_late_at, 2)
        .otherwise(3)
    )
    for batch_id in (1, 2, 3, 2):
        history_df = archive.update_history(
            snapshots_df.where(
                batch_col <= batch_id if cumulative else batch_col == batch_id
            ),
            output_dir,
        )
    assert_same_rows(history_df, node_validity_intervals(snapshots_df))


def test_pruning_copies_only_changed_snapshots(spark, archive_of, output_dir):
    snapshots_df = archive_of(
        (1, "reports", "r", "A", "w,d", None),
        (2, "reports", "r", "A", "d", None),
        (2, "reports", "r", "B", "w,,", None),
        (3, "reports", "r", "A", "w", None),
    )
    index_df = archive.prune_archive(snapshots_df, output_dir)
    assert_same_rows(
        index_df,
        [
            (day(1), 1, True, day(1)),
            (day(2), 1, False, day(1)),
            (day(3), 1, True, day(3)),
        ],
    )
    pruned_df = spark.read.parquet(f"{output_dir}/pruned_snapshots").drop("snapshot_id")
    assert_same_rows(pruned_df, snapshots_df.where(F.col("snapshot_ts") != day(2)))


@pytest.mark.parametrize(
    ("moment", "chosen"),
    [(day(1), set()), (day(4, hours=9), {day(3)}), (day(9), {day(6)})],
)
def test_time_travel_ignores_snapshots_not_yet_stored(
    spark, awkward_dir, moment, chosen
):
    assert {
        row[0]
        for row in to_tuples(
            nodes_as_of(read_snapshot_rows(spark, awkward_dir), moment)
        )
    } == chosen
