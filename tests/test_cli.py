"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pytest

from lineloom.cli import main
from tests.support import assert_same_rows


def test_reports_and_draws_changes_between_published_snapshots(
    spark, golden_dir, output_dir
):
    publish_args = ["publish", "--data", golden_dir, "--output", output_dir]
    main(
        [
            *publish_args,
            "--run-time",
            "2024-03-08T05:00+01:00",
            "--workspaces",
            "Sales",
            "Bots",
        ],
        spark,
    )
    main(
        [*publish_args, "--run-time", "2024-03-09T04:00", "--workspaces", "Sales"],
        spark,
    )
    main(["check-changes", "--output", output_dir], spark)
    report_df = spark.read.json(f"{output_dir}/change_reports").select(
        "comparison", "change", "id"
    )
    assert_same_rows(
        report_df, [("2024-03-09 04:00 VS 2024-03-08 04:00", "removed", "w4")]
    )

    main(["draw-changes", "--output", output_dir], spark)
    drawing = "".join(
        part.read_text()
        for part in sorted(Path(output_dir, "change_drawings").rglob("part-*"))
    )
    assert any(
        line.startswith('"w4",') and line.endswith(",removed")
        for line in drawing.splitlines()
    )


def test_deliver_writes_csv_and_text_files(spark, golden_dir, output_dir):
    main(
        [
            "deliver",
            "--data",
            golden_dir,
            "--output",
            output_dir,
            "--workspaces",
            "Sales",
        ],
        spark,
    )
    assert (
        Path(output_dir, "lineage.csv").is_file()
        and Path(output_dir, "lineage.txt").is_file()
    )


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("export-legacy --plain", "legacy.csv"),
        ("validate", "rejected_responses"),
        ("write-digests", "digests"),
        ("correct-runs --due-after 1.5", "corrections"),
        ("update-history", "node_history"),
        ("stream new-sources --files-per-batch 1", "new_sources"),
    ],
)
def test_command_writes_under_output_dir(
    spark, awkward_dir, output_dir, command, written
):
    main([*command.split(), "--data", awkward_dir, "--output", output_dir], spark)
    assert list(Path(output_dir, written).rglob("part-*"))
