"""Tests for diffing tables by key."""

import hypothesis
from hypothesis import strategies as st
from lineloom.queries.building_blocks import diff_added, diff_removed
from tests.support import assert_same_rows, snapshot_rows, write_tables

_TABLES = st.dictionaries(
    st.sampled_from([None, "", "a", "b", "c", "d"]),
    st.tuples(st.sampled_from([None, "", "NA", "x"]), st.sampled_from([None, 0, 1])),
    min_size=3,
)


def test_diff_deduplicates_nodes_and_compares_only_latest_two_snapshots(
    spark, tmp_path
):
    nodes = [
        (1, "reports", "back", "Was here before", "w", None),
        (1, "reports", "long gone", None, "w", None),
        (2, "reports", "kept", "Old name", "w", None),
        (2, "datasets", "retyped", None, "w", None),
        (2, "datasets", "retyped", None, "v", None),
        (3, "reports", "kept", "New name", "v", None),
        (3, "dataflows", "retyped", None, "w", None),
        (3, "reports", "back", "One", "w", None),
        (3, "reports", "back", "Two", "w", None),
    ]
    data_dir = write_tables(tmp_path / "three", snapshot_rows=snapshot_rows(*nodes))
    assert_same_rows(
        diff_added(spark, data_dir), [("dataflows", "retyped"), ("reports", "back")]
    )
    assert_same_rows(diff_removed(spark, data_dir), [("datasets", "retyped")])
    single_snapshot_dir = write_tables(
        tmp_path / "one", snapshot_rows=snapshot_rows(*nodes[:2])
    )
    assert (
        diff_added(spark, single_snapshot_dir).isEmpty()
        and diff_removed(spark, single_snapshot_dir).isEmpty()
    )
