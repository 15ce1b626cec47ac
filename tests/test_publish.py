"""Byte-level tests for the files written by the publishing jobs."""

import csv
import gzip
import io
import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lineloom import lineage_nodes, read_catalog, read_table
from lineloom.schemas import STYLED_NODE_COLUMNS
from lineloom.sinks.documents import write_import_text, write_node_csv
from lineloom.sinks.outputs import write_partitions, write_table
from tests.support import day, make_df, to_tuples

STYLED_SCHEMA = ", ".join(f"{column} string" for column in STYLED_NODE_COLUMNS)
JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def parts(directory) -> list[Path]:
    return sorted(Path(directory).glob("part-*"))


def content(directory) -> bytes:
    return b"".join(part.read_bytes() for part in parts(directory))


def records(text: str) -> list[tuple]:
    return [tuple(record) for record in csv.reader(io.StringIO(text, newline=""))]


@pytest.fixture
def inputs(spark, golden_dir, output_dir):
    return (
        read_catalog(spark, golden_dir),
        read_table(spark, golden_dir, "node_styles"),
        output_dir,
    )


@pytest.fixture
def mixed_scripts(spark):
    names = {"a": "Łucja €", "b": "日本"}
    return make_df(
        spark,
        STYLED_SCHEMA,
        [
            (node_id, name, "users", "", "", "#fff", None)
            for node_id, name in names.items()
        ],
    )


def test_directory_with_unrelated_files_is_not_overwritten(mixed_scripts, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_node_csv(mixed_scripts, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    "write", [write_table, lambda df, path: write_partitions(df, path, "type")]
)
def test_externally_written_table_is_not_overwritten(
    spark, mixed_scripts, output_dir, write
):
    mixed_scripts.write.partitionBy("type").parquet(output_dir)
    for path in (output_dir, f"{output_dir}/type=users"):
        with pytest.raises(FileExistsError):
            write(mixed_scripts.limit(1), path)
    assert spark.read.parquet(output_dir).count() == 2


def test_import_text_header_contains_diagram_directives(mixed_scripts, output_dir):
    write_import_text(mixed_scripts, output_dir)
    header_lines = [
        line
        for line in content(output_dir).decode().splitlines()
        if line.startswith("#")
    ]
    directives = [
        line[2:].split(": ", 1) for line in header_lines if line.startswith("# ")
    ]
    solid, dashed = (
        json.loads(value) for name, value in directives if name == "connect"
    )
    settings = dict(directives)

    assert len(header_lines) == 16 and "layout" not in settings
    assert settings["label"] == "%name%<br><i>%type%</i>"
    assert {"image=%image%", "fillColor=%fill%", "html=1"} <= set(
        settings["style"].split(";")
    )
    assert (
        solid["from"],
        solid["to"],
        solid["invert"],
        "dashed=1" in solid["style"],
    ) == ("parent", "id", True, False)
    assert (dashed["from"], dashed["to"], "invert" in dashed) == (
        "relatives",
        "id",
        False,
    )
    assert "dashed=1" in dashed["style"]
    assert [settings[f"{prefix}spacing"] for prefix in ("node", "level", "edge")] == [
        "150",
        "200",
        "150",
    ]
    assert set(settings["ignore"].split(",")) == {"fill", "image"}
